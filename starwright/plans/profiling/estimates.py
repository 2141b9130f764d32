"""Approximate statistics for tables where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import all_not_null
from starwright.functions.dates import month_start
from starwright.operators.relational import union_by_name
from starwright.operators.sketches import (
    estimate_column_cardinalities,
    build_hll_sketch,
    estimate_quantile_boundaries,
    estimate_join_size,
    build_count_sketch,
    estimate_distinct_from_sketches,
)
from starwright.sources.staging import read_deduplicated_lines
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    INVOICE_LINES,
    INVOICES,
    PRODUCTS,
    STOCK_COUNTS,
)

# Maps each join key to the table that the invoice lines would be joined to.
PROPOSED_JOINS = {
    "invoice_id": INVOICES,
    "account_id": ACCOUNT_LOG,
    "product_id": STOCK_COUNTS,
}
# Aggregation levels of a cube over depot and month, ordered by grouping ID.
SUMMARY_LEVELS = ["depot_month", "depot", "month", "all"]


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every invoice line column in a single scan, without shuffling input rows."""
    return estimate_column_cardinalities(INVOICE_LINES.read(spark, source))


def approx_distinct_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct purchasing accounts per depot, month, both and overall from daily HyperLogLog sketches.

    Writes ``daily_accounts``, with one mergeable sketch per depot and day, and estimates from that table alone.
    """
    lines = INVOICE_LINES.read(spark, source).where(
        all_not_null("sold_at", "account_id")
    )
    daily = lines.groupBy("depot_code", F.to_date("sold_at").alias("sale_date"))
    daily = daily.agg(build_hll_sketch("account_id").alias("accounts"))
    stored_sketches = (
        Store(spark, output).publish(daily_accounts=daily).read("daily_accounts")
    )
    return (
        stored_sketches.withColumn("month_start", month_start("sale_date"))
        .cube("depot_code", "month_start")
        .agg(
            F.get(F.lit(SUMMARY_LEVELS), F.grouping_id().cast("int")).alias(
                "summary_level"
            ),
            F.count_distinct("sale_date").alias("active_days"),
            estimate_distinct_from_sketches("accounts").alias("accounts_estimate"),
        )
        .select(
            "summary_level",
            "depot_code",
            "month_start",
            "active_days",
            "accounts_estimate",
        )
    )


def approx_value_bands(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the nine decile boundaries of the line amounts in each category."""
    categories = PRODUCTS.read(spark, source).select("product_id", "category")
    lines = read_deduplicated_lines(spark, source, "product_id", "amount").join(
        categories, "product_id", "left"
    )
    return estimate_quantile_boundaries(
        lines, ["category"], "amount", bands=10
    ).withColumnRenamed("row_count", "line_count")


def approx_join_size(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the output row counts of three proposed invoice line joins without running them.

    Writes ``key_sketches``, with one fixed-size sketch per table and join key, and estimates from that table alone.
    """
    sketches = union_by_name(
        build_count_sketch(table.read(spark, source), join_key).withColumn(
            "key_column", F.lit(f"{table.name}.{join_key}")
        )
        for join_key, right_table in PROPOSED_JOINS.items()
        for table in (INVOICE_LINES, right_table)
    )
    stored_sketches = (
        Store(spark, output).publish(key_sketches=sketches).read("key_sketches")
    )
    return union_by_name(
        estimate_join_size(
            stored_sketches.where(
                F.col("key_column") == f"{INVOICE_LINES.name}.{join_key}"
            ),
            stored_sketches.where(
                F.col("key_column") == f"{right_table.name}.{join_key}"
            ),
        ).select(F.lit(join_key).alias("join_key"), "*")
        for join_key, right_table in PROPOSED_JOINS.items()
    )
