"""Subtotals and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_money
from starwright.functions.numbers import to_money
from starwright.operators.relational import lookup_join
from starwright.operators.summaries import (
    FactAggregation,
    cube_value_counts,
    compute_lower_medians,
    side_by_side,
    compute_subtotals,
    compute_running_totals,
)
from starwright.plans.dimensions.members import flatten_dimension
from starwright.sources.scratch import materialize, scratch_scope
from starwright.sources.staging import read_deduplicated_lines
from starwright.sources.tables import ORDERS, PRODUCTS


def summary_table(spark: SparkSession, source: str) -> DataFrame:
    """Subtotal orders by region, nation and market segment.

    The average is stored as ``amount_sum`` and ``amount_count`` so that rows can be re-aggregated.
    """
    amount = to_money(F.col("o_totalprice"))
    customer_totals = (
        ORDERS.read(spark, source)
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(
            F.count("*").alias("orders"),
            F.count(amount).alias("amounts"),
            F.sum(amount).alias("amount"),
        )
    )
    return compute_subtotals(
        customer_totals.join(flatten_dimension(spark, source), "c_custkey", "left"),
        ["r_name", "n_name", "c_mktsegment"],
        F.sum("orders").alias("order_count"),
        F.sum("amounts").alias("amount_count"),
        sum_money("amount").alias("amount_sum"),
    )


def summary_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube over year, depot and category, with exact distinct counts and medians.

    ``rolled_up`` is a bitmask of the dimensions that were aggregated away: year = 4, depot = 2, category = 1.
    """
    dimensions = ["year_no", "depot_code", "category"]
    lines = (
        read_deduplicated_lines(
            spark,
            source,
            "sold_at",
            "depot_code",
            "product_id",
            "invoice_id",
            "account_id",
            "amount",
        )
        .join(
            PRODUCTS.read(spark, source).select("product_id", "category"),
            "product_id",
            "left",
        )
        .withColumn("year_no", F.year("sold_at"))
    )
    with scratch_scope() as scope:
        lines = materialize(
            lines.select(*dimensions, "invoice_id", "account_id", "amount"),
            "cube-lines",
        )
        return scope.keep(_aggregate_cube_cells(lines, dimensions), "cube")


def _aggregate_cube_cells(lines: DataFrame, dimensions: list[str]) -> DataFrame:
    amount_counts = materialize(
        cube_value_counts(lines, dimensions, "amount"), "cube-amounts"
    )
    cell_keys = ["rolled_up", *dimensions]
    aggregations = [
        FactAggregation(
            amount_counts,
            {
                "line_count": F.sum("count"),
                "amount": sum_money(F.col("amount") * F.col("count")),
            },
        ),
        FactAggregation(
            cube_value_counts(lines, dimensions, "invoice_id"),
            {"invoice_count": F.count("invoice_id")},
        ),
        FactAggregation(
            cube_value_counts(lines, dimensions, "account_id"),
            {"account_count": F.count("account_id")},
        ),
    ]
    medians = compute_lower_medians(
        amount_counts, cell_keys, "amount"
    ).withColumnRenamed("median", "median_amount")
    return lookup_join(
        side_by_side(aggregations, cell_keys), medians, cell_keys, nulls_match=True
    )


def period_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Derive each depot's period-to-date, rolling 28-day and prior-year sales per day, instead of storing them."""
    lines = read_deduplicated_lines(
        spark, source, "depot_code", "sold_at", "amount"
    ).where(F.isnotnull("sold_at"))
    lines = lines.withColumn("calendar_date", F.to_date("sold_at"))
    totals = compute_running_totals(
        lines, "depot_code", "calendar_date", "amount", moving_days=28
    )
    return totals.withColumnRenamed("moving_total", "last_28_days")
