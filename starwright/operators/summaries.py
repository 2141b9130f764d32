"""Fact table aggregations that avoid double counting."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts, sum_money
from starwright.functions.numbers import MONEY_TOTAL, null_to_zero
from starwright.operators.discovery import count_combinations
from starwright.operators.grouping import AnchoredRows
from starwright.operators.ordered import OrderedGroups, group_sum, running_sum
from starwright.operators.relational import union_by_name
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize


class FactAggregation(NamedTuple):
    """A fact table and the named additive measures to compute from it."""

    rows: DataFrame
    measures: Mapping[str, Column]


def side_by_side(facts: Sequence[FactAggregation], grain: Sequence[str]) -> DataFrame:
    """Drill across fact tables: aggregate each to the shared ``grain``, then combine. Missing measures are 0."""
    aggregated = union_by_name(
        fact.rows.groupBy(*grain).agg(
            *(expr.alias(name) for name, expr in fact.measures.items())
        )
        for fact in facts
    )
    measure_names = [name for fact in facts for name in fact.measures]
    return aggregated.groupBy(*grain).agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in measure_names)
    )


def compute_subtotals(
    df: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate at every level of a hierarchy; ``level_no`` is the number of ``levels`` grouped by."""
    level_no = len(levels) - F.bit_count(F.grouping_id())
    totals = df.rollup(*levels).agg(level_no.alias("level_no"), *aggregates)
    return totals.select(
        "level_no", *(name for name in totals.columns if name != "level_no")
    )


def cube_value_counts(
    df: DataFrame, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows by ``value_col`` in every cell of the cube; ``rolled_up`` is the cell's grouping id.

    Rows with the same value are co-located once, so that rolling them up needs no further shuffle.
    """
    grouping_sets = sorted(
        powerset(dimensions),
        key=lambda group_cols: _grouping_id(dimensions, group_cols),
    )
    column_sets = [(value_col, *group_cols) for group_cols in grouping_sets]
    parts = AnchoredRows.of(df, column_sets).grouped(
        column_sets, F.count("*").alias("count")
    )
    return union_by_name(part for _, part in parts).select(
        value_col, F.col("_set").alias("rolled_up"), *dimensions, "count"
    )


def compute_lower_medians(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact lower ``median`` of the non-null values per group, given one ``count`` per value.

    Values are ranked in slices, so no single task has to process a large group.
    """
    ranked = OrderedGroups.of(
        value_counts.where(F.isnotnull(value_col)), group_cols, [value_col]
    ).scan(_through=running_sum("count"), _all=group_sum("count"))
    preceding_count = F.col("_through") - F.col("count")
    is_median = (2 * preceding_count < F.col("_all")) & (
        F.col("_all") <= 2 * F.col("_through")
    )
    return ranked.rows.where(is_median).select(
        *group_cols, F.col(value_col).alias("median")
    )


def compute_running_totals(
    df: DataFrame, group_col: str, date_col: str, measure: str, moving_days: int
) -> DataFrame:
    """Compute daily sums and running totals of ``measure`` per group over a shared, gap-free date spine.

    The totals are ``month_to_date``, ``year_to_date``, the ``moving_total`` over ``moving_days``, and
    ``prior_year_to_date``. Window partitions hold one row per calendar day.
    """
    daily = materialize(
        df.groupBy(group_col, date_col).agg(sum_money(measure).alias(measure)), "daily"
    )
    first_date, last_date = (
        daily.agg(agg_fn(date_col)).scalar() for agg_fn in (F.min, F.max)
    )
    date_spine = (
        daily.select(group_col)
        .distinct()
        .select(group_col, F.sequence(first_date, last_date).alias("_days"))
    )
    date_spine = date_spine.select(group_col, F.explode("_days").alias(date_col))
    dense = (
        union_by_name([daily, date_spine])
        .groupBy(group_col, date_col)
        .agg(sum_money(measure).alias(measure))
    )

    date_window = Window.partitionBy(group_col).orderBy(date_col)
    windows = {
        "month_to_date": Window.partitionBy(
            group_col, F.trunc(date_col, "month")
        ).orderBy(date_col),
        "year_to_date": Window.partitionBy(group_col, F.year(date_col)).orderBy(
            date_col
        ),
        "moving_total": date_window.rowsBetween(1 - moving_days, Window.currentRow),
    }
    # Apply the window partitioned only by group first, so that the finer-grained windows reuse its shuffle.
    for name, window in reversed(windows.items()):
        dense = dense.withColumn(name, F.sum(measure).over(window).cast(MONEY_TOTAL))
    spans_leap_day = F.datediff(date_col, F.add_months(date_col, -12)) == 366
    leap_ytd, non_leap_ytd = (
        F.lag("year_to_date", days).over(date_window) for days in (366, 365)
    )
    prior_ytd = F.when(spans_leap_day, leap_ytd).otherwise(non_leap_ytd)
    return dense.select(
        group_col, date_col, measure, *windows, prior_ytd.alias("prior_year_to_date")
    )


def select_materialized_views(
    facts: DataFrame, dimensions: Sequence[str], row_count: int, num_views: int
) -> DataFrame:
    """Greedily select the views that most reduce rows scanned (Harinarayan, Rajaraman and Ullman, 1996).

    ``facts`` may contain duplicates; ``row_count`` is its deduplicated size. Bit i of ``view_code``
    represents ``dimensions[i]``. Spark computes the sizes of all 2^n views; the selection
    assumes that each view is queried equally often.
    """
    views = powerset(dimensions)
    distinct_counts = count_combinations(facts, views[1:])
    view_sizes = [distinct_counts.get(view, 1) for view in views]

    def total_cost(selected: Sequence[int]) -> int:
        return sum(
            min(
                (
                    view_sizes[mask]
                    for mask in selected
                    if mask & query_mask == query_mask
                ),
                default=row_count,
            )
            for query_mask in range(len(views))
        )

    selected, report_rows = [], []
    for pick_no in range(1, num_views + 1):
        cost, mask = min(
            (total_cost([*selected, mask]), mask)
            for mask in range(len(views))
            if mask not in selected
        )
        report_rows.append(
            (pick_no, mask, view_sizes[mask], total_cost(selected) - cost, cost)
        )
        selected.append(mask)
    schema = "pick_no int, view_code int, view_rows bigint, benefit bigint, total_cost bigint"
    return create_literal_df(facts.sparkSession, report_rows, schema)


def count_distinct_ids(df: DataFrame, column: str) -> int:
    """Count distinct non-null integers using bitmaps, so that 64 consecutive ids shuffle as one row."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col(column).bitwiseAND(63).cast("int")
    )
    bitmap_counts = df.groupBy(F.shiftright(column, 6)).agg(
        F.bit_count(F.bit_or(bit)).alias("ids")
    )
    return bitmap_counts.agg(sum_counts("ids")).first()[0]


def powerset(names: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all subsets, ordered so that bit i of a subset's index indicates whether it contains ``names[i]``."""
    return [
        tuple(name for bit, name in enumerate(names) if mask >> bit & 1)
        for mask in range(2 ** len(names))
    ]


def _grouping_id(columns: Sequence[str], group_cols: Sequence[str]) -> int:
    """Return Spark's ``grouping_id``: one bit set per omitted column, with the first column most significant."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(columns)) if name not in group_cols
    )
