"""Standardize descriptive attributes and move them into dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts
from starwright.functions.conditions import all_of, any_of
from starwright.functions.numbers import null_to_zero, parse_digits
from starwright.functions.text import normalize_code, null_if_in, parse_flag
from starwright.operators.dimensions import conform_spellings, resolve_attributes
from starwright.operators.keys import (
    UNKNOWN_KEY,
    key_or_unknown,
    generate_surrogate_keys,
)
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.sources.scratch import materialize
from starwright.sources.staging import read_current_invoices, read_deduplicated
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
)

INVOICE_CODES = ("status", "channel", "terms")
DEPOT_ATTRIBUTES = ("depot_name", "depot_region", "time_zone")


def _parse_label(value: Column) -> Column:
    return null_if_in(value, "", "n/a")


def _parse_count(value: Column) -> Column:
    return parse_digits(value, max_digits=9)


# Product attributes to pivot into columns, mapped to their parsers.
PRODUCT_ATTRIBUTE_PARSERS = {
    "color": _parse_label,
    "material": _parse_label,
    "weight_g": _parse_count,
    "pack_size": _parse_count,
    "hazardous": parse_flag,
}


def junk_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize the four inconsistently coded invoice flags and move them into a junk dimension.

    Writes ``dim_invoice_flags``, with the observed flag combinations, and ``fact_invoice``, with the flags
    replaced by ``junk_key``.
    """
    flags = {
        **{name: null_if_in(normalize_code(name), "") for name in INVOICE_CODES},
        "is_rush": parse_flag("rush"),
    }
    combinations = (
        read_current_invoices(spark, source, *INVOICE_CODES, "rush")
        .withColumns(flags)
        .groupBy(*flags)
        .agg(F.count("*").alias("invoice_count"))
    )
    members = generate_surrogate_keys(combinations, list(flags), "junk_key").select(
        "junk_key", *combinations.columns
    )
    with Store(spark, output).commit() as commit:
        dimension = commit.replace("dim_invoice_flags", members)
        invoices = read_current_invoices(spark, source).withColumns(flags)
        keyed_invoices = lookup_join(
            invoices, dimension.drop("invoice_count"), list(flags), nulls_match=True
        )
        commit.replace("fact_invoice", keyed_invoices.drop("rush", *flags))
    return dimension


def extract_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract a depot dimension from denormalized invoices, resolving conflicts to the most frequent value.

    Writes ``dim_depot``, with an unknown member for invoices without a depot, and ``fact_invoice``, with the
    depot columns replaced by ``depot_key``.
    """
    invoice_depots = read_current_invoices(
        spark, source, "depot_code", *DEPOT_ATTRIBUTES
    )
    invoice_depots = invoice_depots.withColumns(
        {name: null_if_in(F.trim(name), "") for name in DEPOT_ATTRIBUTES}
    )
    variants = materialize(
        invoice_depots.groupBy("depot_code", *DEPOT_ATTRIBUTES).count(),
        "depot-variants",
    )
    unknown_member = variants.where(F.isnull("depot_code")).agg(
        F.lit(UNKNOWN_KEY).alias("depot_key"),
        sum_counts("count").alias("invoice_count"),
        F.lit(0).alias("conflicting_invoices"),
    )
    depots = _resolve_depot_attributes(variants.where(F.isnotnull("depot_code")))
    members = generate_surrogate_keys(depots, ["depot_code"], "depot_key").select(
        "depot_key", *depots.columns
    )
    with Store(spark, output).commit() as commit:
        dimension = commit.replace(
            "dim_depot", union_by_name([members, unknown_member])
        )
        invoices = read_current_invoices(spark, source).drop(*DEPOT_ATTRIBUTES)
        keyed_invoices = invoices.join(
            dimension.select("depot_code", "depot_key"), "depot_code", "left"
        )
        commit.replace(
            "fact_invoice",
            keyed_invoices.withColumn("depot_key", key_or_unknown("depot_key")).drop(
                "depot_code"
            ),
        )
    return dimension


def _resolve_depot_attributes(variants: DataFrame) -> DataFrame:
    resolved_df = resolve_attributes(
        variants, "depot_code", DEPOT_ATTRIBUTES, weight="count"
    )
    observed_df = variants.select(
        "depot_code", "count", F.struct(*DEPOT_ATTRIBUTES).alias("stated")
    )
    has_conflict = any_of(
        F.col("stated")[name] != F.col(name) for name in DEPOT_ATTRIBUTES
    )
    return (
        lookup_join(observed_df, resolved_df, ["depot_code"])
        .groupBy("depot_code", *DEPOT_ATTRIBUTES)
        .agg(
            F.sum("count").alias("invoice_count"),
            sum_counts("count", where=has_conflict).alias("conflicting_invoices"),
        )
    )


def conform_labels(spark: SparkSession, source: str) -> DataFrame:
    """Map every spelling of a city in the three account sources to one conformed label."""
    source_dfs = [
        ACCOUNTS.read(spark, source),
        ACCOUNT_VERSIONS.read(spark, source),
        read_deduplicated(ACCOUNT_LOG, spark, source, "city"),
    ]
    cities = union_by_name(
        df.select(F.col("city").alias("raw_city")) for df in source_dfs
    )
    return conform_spellings(cities, "raw_city").withColumnRenamed(
        "conformed", "conformed_city"
    )


def pivot_attributes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pivot entity-attribute-value records into typed columns, using the latest value per product and attribute.

    Writes ``dim_product_attributes``, and ``quarantine`` with any of those latest values that fail to parse.
    """
    products = PRODUCTS.read(spark, source).select("product_id")
    eav_records = PRODUCT_ATTRIBUTES.read(spark, source).withColumn(
        "attr_name", normalize_code("attr_name")
    )
    latest_records = materialize(
        get_latest_records(
            eav_records, ["product_id", "attr_name"], ["set_at", "entry_id"]
        ),
        "attributes",
    )

    name = F.col("attr_name")
    value = normalize_code("attr_value")
    parsed_columns = {
        column: F.when(name == column, parser(value))
        for column, parser in PRODUCT_ATTRIBUTE_PARSERS.items()
    }
    pivoted_df = latest_records.groupBy("product_id").agg(
        *(F.max(expr).alias(column) for column, expr in parsed_columns.items()),
        F.count_if(~name.isin(*parsed_columns)).alias("other_attributes"),
    )
    dimension = products.join(pivoted_df, "product_id", "left").withColumn(
        "other_attributes", null_to_zero("other_attributes")
    )
    parse_failed = (
        name.isin(*parsed_columns)
        & value.isNotNull()
        & all_of(expr.isNull() for expr in parsed_columns.values())
    )
    quarantine = latest_records.where(parse_failed).join(products, "product_id", "semi")
    store = Store(spark, output).publish(
        dim_product_attributes=dimension, quarantine=quarantine
    )
    return store.read("dim_product_attributes")
