"""Semi-additive balances (levels), which can be summed across entities but not over time.

Readings are first reduced to one per entity and day, so each window partition holds at most one
row per calendar day regardless of how many readings an entity has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.functions.dates import months_spanned
from starwright.functions.numbers import null_to_zero
from starwright.operators.relational import get_latest_records


def daily_levels(
    readings: DataFrame,
    entity_cols: Sequence[str],
    time: str,
    tiebreak: str,
    level: str,
) -> DataFrame:
    """Return the latest ``level`` and the number of ``readings`` for each entity and ``day`` with readings."""
    df = readings.select(
        *entity_cols,
        F.to_date(time).alias("day"),
        time,
        tiebreak,
        F.col(level).alias("level"),
    )
    return get_latest_records(
        df, [*entity_cols, "day"], [time, tiebreak], readings=F.count("*")
    ).drop(time, tiebreak)


def closing_totals(
    levels: DataFrame,
    entity_cols: Sequence[str],
    group_cols: Sequence[str],
    through: Column,
) -> DataFrame:
    """Sum ``daily_levels`` per group for each day from the group's first day to ``through``, inclusive.

    ``group_cols`` must be a subset of ``entity_cols``. Returns ``day``, ``total`` and the number of ``entities``
    with a level. Only deltas are summed, which avoids generating per-entity rows for days without readings.
    """
    previous_level = F.lag("level").over(
        Window.partitionBy(*entity_cols).orderBy("day")
    )
    deltas = levels.select(
        *group_cols,
        "day",
        (F.col("level").cast("bigint") - null_to_zero(previous_level)).alias("_change"),
        previous_level.isNull().alias("_is_new"),
    )
    group_deltas = deltas.groupBy(*group_cols, "day").agg(
        F.sum("_change").alias("_change"), F.count_if("_is_new").alias("_new")
    )
    running_window = Window.partitionBy(*group_cols).orderBy("day")
    totals = group_deltas.select(
        *group_cols,
        F.sequence("day", _last_effective_day(running_window, through)).alias("_days"),
        F.sum("_change").over(running_window).alias("total"),
        F.sum("_new").over(running_window).alias("entities"),
    )
    return totals.select(
        *group_cols, F.explode("_days").alias("day"), "total", "entities"
    )


def monthly_snapshots(
    levels: DataFrame, entity_cols: Sequence[str], through: Column
) -> DataFrame:
    """Roll up ``daily_levels`` to one row per entity and month, from its first month to that of ``through``.

    Returns ``month_start``, the ``opening``, ``closing`` and daily ``average`` level, and ``readings``.
    """
    entity_window = Window.partitionBy(*entity_cols).orderBy("day")
    intervals = levels.withColumn(
        "_held_to", _last_effective_day(entity_window, F.last_day(through))
    )
    intervals = intervals.withColumn(
        "month_start", F.explode(months_spanned(F.col("day"), F.col("_held_to")))
    )
    effective_days = (
        F.datediff(
            F.least("_held_to", F.last_day("month_start")),
            F.greatest("day", "month_start"),
        )
        + 1
    )
    monthly = intervals.groupBy(*entity_cols, "month_start").agg(
        F.max_by("level", "day").alias("closing"),
        (
            F.sum(F.col("level").cast("bigint") * effective_days)
            / F.sum(effective_days)
        ).alias("average"),
        F.sum(
            F.when(F.col("day") >= F.col("month_start"), F.col("readings")).otherwise(0)
        ).alias("readings"),
    )
    opening = F.lag("closing").over(
        Window.partitionBy(*entity_cols).orderBy("month_start")
    )
    return monthly.select(
        *entity_cols,
        "month_start",
        opening.alias("opening"),
        "closing",
        "average",
        "readings",
    )


def _last_effective_day(window: WindowSpec, through: Column) -> Column:
    return F.coalesce(F.date_sub(F.lead("day").over(window), 1), through)
