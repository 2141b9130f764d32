"""Audits of row loss and fan-out in naive joins. Each counts matches without producing the joined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts, sum_money
from starwright.functions.dates import month_start
from starwright.functions.numbers import to_money
from starwright.operators.integrity import measure_join_impact
from starwright.operators.relational import explode_labelled_rows
from starwright.operators.temporal import count_covering_versions
from starwright.sources.staging import read_deduplicated_lines, read_deduplicated
from starwright.sources.tables import (
    ACCOUNT_VERSIONS,
    LINEITEM,
    ORDERS,
    PRODUCTS,
    STOCK_COUNTS,
)


def audit_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Measure how joining orders to their lines drops or duplicates order totals."""
    orders = ORDERS.read(spark, source).select(
        "o_orderkey", to_money(F.col("o_totalprice")).alias("amount")
    )
    lines = LINEITEM.read(spark, source).select(F.col("l_orderkey").alias("o_orderkey"))
    return measure_join_impact(orders, lines, ["o_orderkey"], "amount")


def audit_chasm_trap(spark: SparkSession, source: str) -> DataFrame:
    """Measure the fan-out and row loss per category from joining sales to stock counts on product."""
    sales = read_deduplicated_lines(spark, source, "product_id", "amount").groupBy(
        "product_id"
    )
    sales = sales.agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    stock = read_deduplicated(STOCK_COUNTS, spark, source, "product_id").groupBy(
        "product_id"
    )
    stock = stock.agg(F.count("*").alias("counts"))
    products = (
        PRODUCTS.read(spark, source)
        .join(sales, "product_id", "left")
        .join(stock, "product_id", "left")
    )
    return products.groupBy("category").agg(
        sum_counts("lines").alias("line_count"),
        sum_counts("counts").alias("count_rows"),
        sum_counts(F.col("lines") * F.col("counts")).alias("joined_rows"),
        sum_counts("lines", where=F.isnull("counts")).alias("lost_lines"),
        sum_counts("counts", where=F.isnull("lines")).alias("lost_counts"),
        sum_money("amount").alias("true_amount"),
        sum_money(F.col("amount") * F.col("counts")).alias("joined_amount"),
    )


def audit_version_join(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines dropped and duplicated per month by four styles of join to the account history.

    The styles are ``natural_key`` alone, ``current_flag``, ``between_dates`` with inclusive start and
    end dates, and the correct ``half_open`` interval.
    """
    lines = read_deduplicated_lines(
        spark, source, "account_id", "sold_at", "amount"
    ).where(F.isnotnull("sold_at"))
    intervals = _spans_by_join_style()
    match_counts = count_covering_versions(
        lines,
        ACCOUNT_VERSIONS.read(spark, source),
        ["account_id"],
        "sold_at",
        "line_id",
        intervals,
    )
    metrics = [
        F.struct(
            F.count("*").alias("line_count"),
            F.count_if(F.col(style) == 0).alias("lost_lines"),
            F.count_if(F.col(style) > 1).alias("multiplied_lines"),
            sum_money("amount").alias("true_amount"),
            sum_money(F.col("amount") * F.col(style)).alias("joined_amount"),
        ).alias(style)
        for style in intervals
    ]
    monthly_df = match_counts.groupBy(month_start("sold_at").alias("month_start")).agg(
        *metrics
    )
    style_rows = explode_labelled_rows(
        "join_style", {style: {"figures": F.col(style)} for style in intervals}
    )
    return monthly_df.select("month_start", style_rows).select(
        "join_style", "month_start", "figures.*"
    )


def _spans_by_join_style() -> dict[str, Column]:
    """Return the interval of sale times that a version matches under each join style, or null if none."""

    def make_interval(start: Column, end: Column) -> Column:
        return F.struct(
            start.cast("timestamp_ntz").alias("start"),
            end.cast("timestamp_ntz").alias("end"),
        )

    unbounded = make_interval(F.lit(None), F.lit(None))
    return {
        "natural_key": unbounded,
        "current_flag": F.when(F.col("is_current"), unbounded),
        "between_dates": make_interval(
            F.to_date("valid_from"), F.date_add(F.to_date("valid_to"), 1)
        ),
        "half_open": make_interval(F.col("valid_from"), F.col("valid_to")),
    }
