"""Build the sales star schema from the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.functions.aggregates import sum_money
from starwright.functions.dates import date_key, month_start
from starwright.operators.dimensions import build_date_dimension
from starwright.operators.history import build_versions
from starwright.operators.integrity import require_no_violations
from starwright.operators.keys import (
    UNKNOWN_KEY,
    key_or_unknown,
    generate_surrogate_keys,
    with_unknown_member,
)
from starwright.operators.relational import union_by_name
from starwright.operators.temporal import as_of_join
from starwright.plans.history.versions import get_effective_changes
from starwright.sources.staging import is_delete
from starwright.sources.store import Layout, Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    INVOICE_LINES,
    PRODUCTS,
    VERSION_ATTRIBUTES,
    read_and_validate_tables,
)

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_account": "account_key",
}


def rebuild_star_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the sales star schema with surrogate keys, and return its sales by month, segment and category.

    Writes ``dim_date``, ``dim_product`` and the SCD Type 2 ``dim_account``, each with an unknown member,
    and ``fact_sales`` partitioned by month. The tables are published atomically, after the facts' foreign keys
    and totals are validated. Keys depend only on the input, so a rerun produces the same tables.
    """
    lines, products, account_log = read_and_validate_tables(
        spark, source, INVOICE_LINES, PRODUCTS, ACCOUNT_LOG
    )
    members = {
        "dim_date": build_date_dimension(lines, "sold_at"),
        "dim_product": generate_surrogate_keys(products, ["product_id"], "product_key"),
        "dim_account": generate_surrogate_keys(
            _build_account_versions(account_log),
            ["account_id", "valid_from"],
            "account_key",
        ),
    }
    store = Store(spark, output)
    with store.commit() as commit:
        dimensions = commit.replace_all(
            {
                table: with_unknown_member(members[table], key)
                for table, key in DIMENSION_KEYS.items()
            }
        )
        facts = _assign_dimension_keys(
            lines.distinct(), dimensions["dim_product"], dimensions["dim_account"]
        )
        facts = commit.replace("fact_sales", facts, Layout.by_month("sold_at"))
        validate_foreign_keys(facts, dimensions)
        reconcile(facts, lines)
    return build_sales_report(store)


def build_sales_report(store: Store) -> DataFrame:
    """Return line count, amount and unknown account and product counts per month, segment and category."""
    facts = (
        store.read("fact_sales")
        # Broadcast only the date dimension: its size is bounded, while the other two grow with the data.
        .join(F.broadcast(store.read("dim_date")), "date_key")
        .join(store.read("dim_product"), "product_key")
        .join(store.read("dim_account"), "account_key")
    )
    return facts.groupBy(
        month_start("calendar_date").alias("month_start"), "segment", "category"
    ).agg(
        F.count("*").alias("line_count"),
        sum_money("amount").alias("amount"),
        F.count_if(F.col("account_key") == UNKNOWN_KEY).alias("unknown_accounts"),
        F.count_if(F.col("product_key") == UNKNOWN_KEY).alias("unknown_products"),
    )


def validate_foreign_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise unless every foreign key in the facts matches exactly one dimension row."""
    fact_keys = facts.unpivot(
        [], list(DIMENSION_KEYS.values()), "key_column", "key"
    ).distinct()
    dim_keys = (
        dimensions[table].select(F.lit(key), key).toDF(*fact_keys.columns)
        for table, key in DIMENSION_KEYS.items()
    )
    unique_keys = (
        union_by_name(dim_keys)
        .groupBy(fact_keys.columns)
        .count()
        .where(F.col("count") == 1)
    )
    require_no_violations(
        fact_keys.join(unique_keys, fact_keys.columns, "anti"),
        "A fact key does not have exactly one dimension row",
    )


def reconcile(facts: DataFrame, lines: DataFrame) -> None:
    """Raise unless the facts' row count and total amount match the deduplicated source lines."""
    actual, expected = (
        tuple(df.agg(F.count("*"), sum_money("amount")).first())
        for df in (facts, lines.select("line_id", "amount").distinct())
    )
    if actual != expected:
        raise IntegrityError(
            f"The facts have count and amount {actual}, but the source has {expected}"
        )


def _build_account_versions(account_log: DataFrame) -> DataFrame:
    changes = get_effective_changes(account_log, VERSION_ATTRIBUTES)
    versions = build_versions(
        changes, ["account_id"], "changed_at", VERSION_ATTRIBUTES, is_delete()
    )
    return versions.select(
        "account_id", "version_no", "valid_from", "valid_to", *VERSION_ATTRIBUTES
    )


def _assign_dimension_keys(
    lines: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    account_versions = accounts.select(
        "account_id",
        F.col("valid_from").alias("sold_at"),
        F.struct("account_key", "valid_to").alias("version"),
    )
    is_valid_at_sale = F.isnull("version.valid_to") | (
        F.col("sold_at") < F.col("version.valid_to")
    )
    foreign_keys = {
        "date_key": date_key("sold_at"),
        "product_key": F.col("product_key"),
        "account_key": F.when(is_valid_at_sale, F.col("version.account_key")),
    }
    return (
        as_of_join(
            lines, account_versions, ["account_id"], "sold_at", "version", ["line_id"]
        )
        .join(products.select("product_id", "product_key"), "product_id", "left")
        .withColumns({name: key_or_unknown(key) for name, key in foreign_keys.items()})
        .drop("account_id", "product_id", "version")
    )
