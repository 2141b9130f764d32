"""Derive stock levels from irregular stock counts, forward-filling each level until the next valid count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import null_to_zero
from starwright.operators.balances import (
    closing_totals,
    daily_levels,
    monthly_snapshots,
)
from starwright.operators.ordered import OrderedGroups, lag, running_sum
from starwright.operators.relational import get_latest_records, union_by_name
from starwright.sources.staging import read_deduplicated_lines
from starwright.sources.tables import STOCK_COUNTS

STOCK_KEY = ("depot_code", "product_id")


def closing_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each depot's daily closing stock, forward-filling levels on days without a count."""
    counts = _read_valid_stock_counts(spark, source)
    totals = closing_totals(
        _compute_daily_stock_levels(counts),
        STOCK_KEY,
        ["depot_code"],
        through=_last_count_date(counts),
    )
    return totals.withColumnsRenamed(
        {"day": "balance_date", "total": "closing_units", "entities": "products_known"}
    )


def periodic_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Build a monthly snapshot of opening, closing and average stock levels per depot and product."""
    counts = _read_valid_stock_counts(spark, source)
    snapshots = monthly_snapshots(
        _compute_daily_stock_levels(counts.distinct()),
        STOCK_KEY,
        through=_last_count_date(counts),
    )
    return snapshots.withColumnsRenamed(
        {
            "opening": "opening_units",
            "closing": "closing_units",
            "average": "average_units",
            "readings": "counts_taken",
        }
    )


def derive_stock_movements(spark: SparkSession, source: str) -> DataFrame:
    """Derive additive stock movements between consecutive counts and reconcile them against sales.

    ``sold_units`` covers sales after the previous count, up to and including the current one.
    ``unexplained_units`` is the implied receipts minus losses. The first count for a depot and product uses a
    baseline of 0. Sales and counts are sorted into one timeline, so each sale is compared with at most one count.
    """
    counts = get_latest_records(
        _read_valid_stock_counts(spark, source),
        [*STOCK_KEY, "counted_at"],
        ["count_id"],
    )
    sales = read_deduplicated_lines(
        spark, source, *STOCK_KEY, "sold_at", "quantity"
    ).dropna()
    # Sales have a null count_id, so they sort before a count with the same timestamp.
    events = union_by_name([counts, sales.withColumnRenamed("sold_at", "counted_at")])
    movements = (
        OrderedGroups.of(events, STOCK_KEY, ["counted_at", "count_id", "line_id"])
        .scan(sold_so_far=running_sum("quantity"))
        .where(F.isnotnull("count_id"))
        .scan(before=lag(F.struct("counted_at", "on_hand", "sold_so_far")))
    )
    net_change = F.col("on_hand").cast("bigint") - null_to_zero("before.on_hand")
    sold_units = null_to_zero(F.col("sold_so_far") - F.col("before.sold_so_far"))
    return movements.rows.select(
        "count_id",
        *STOCK_KEY,
        "counted_at",
        F.col("before.counted_at").alias("previous_at"),
        net_change.alias("net_change"),
        sold_units.alias("sold_units"),
        (net_change + sold_units).alias("unexplained_units"),
    )


def _read_valid_stock_counts(spark: SparkSession, source: str) -> DataFrame:
    return (
        STOCK_COUNTS.read(spark, source).where(F.isnotnull("on_hand")).drop("loaded_at")
    )


def _compute_daily_stock_levels(counts: DataFrame) -> DataFrame:
    return daily_levels(
        counts, STOCK_KEY, time="counted_at", tiebreak="count_id", level="on_hand"
    )


def _last_count_date(counts: DataFrame) -> Column:
    return counts.agg(F.to_date(F.max("counted_at"))).scalar()
