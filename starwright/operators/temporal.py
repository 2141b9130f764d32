"""Temporal joins that avoid pairing each fact with every version of its key.

A range join on a key with n facts and m versions does O(n * m) work in one task. These operators
instead sort facts and versions into one sequence per key and resolve each fact from the preceding rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.conditions import all_not_null
from starwright.functions.dates import previous_instant, interval_since_epoch
from starwright.operators.ordered import (
    OrderedGroups,
    forward_fill,
    running_max,
    running_min,
    running_sum,
)
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.sources.scratch import materialize, materialize_and_count


def interleave_facts_and_changes(
    facts: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    time: str,
    tiebreaks: Sequence[str],
) -> OrderedGroups:
    """Union facts and changes and order them by time within each key, with changes first on ties.

    The added ``is_fact`` column flags the fact rows. Changes with a null key are dropped, and a
    fact with a null time sorts before every change with a non-null time.
    """
    combined_df = union_by_name(
        [
            facts.withColumn("is_fact", F.lit(True)),
            changes.where(all_not_null(*key)).withColumn("is_fact", F.lit(False)),
        ]
    )
    return OrderedGroups.of(combined_df, key, [time, "is_fact", *tiebreaks])


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    tiebreaks: Sequence[str],
) -> DataFrame:
    """Join each fact to the ``value`` of its key's latest change at or before its ``time``, or null if none.

    Both sides must use the same ``key`` and ``time`` column names. ``tiebreaks`` lists columns from either
    side that order rows with the same key and time; among tied changes, the highest takes precedence.
    """
    wrapped_changes = (
        _select_existing_columns(changes, *key, time, value, *tiebreaks)
        .where(all_not_null(time))
        .withColumn(value, F.struct(value))
    )
    filled_df = (
        interleave_facts_and_changes(facts, wrapped_changes, key, time, tiebreaks)
        .scan(_found=forward_fill(value))
        .rows
    )
    return filled_df.where("is_fact").select(
        *facts.columns, F.col("_found")[value].alias(value)
    )


def bitemporal_join(
    facts: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    time: str,
    known: str,
    value: str,
    tiebreaks: Sequence[str] = (),
) -> DataFrame:
    """Run an ``as_of_join`` limited to changes whose system time (``known``) is at or before the fact's.

    A single pass resolves facts for which either the latest change is visible or no change is. Only the
    remaining facts search earlier changes, at a cost logarithmic in the length of their key's history.
    """
    changes = _select_existing_columns(
        changes, *key, time, known, value, *tiebreaks
    ).where(all_not_null(time, known))
    wrapped_changes = changes.withColumn(value, F.struct(known, value))
    scanned = interleave_facts_and_changes(
        facts, wrapped_changes, key, time, tiebreaks
    ).scan(
        _changes_so_far=running_sum(F.when(~F.col("is_fact"), 1)),
        _found=forward_fill(value),
        _first_known=running_min(F.col(value)[known]),
    )
    is_latest_known = F.col("_found")[known] <= F.col(known)
    is_unresolved = F.coalesce(
        ~is_latest_known & (F.col("_first_known") <= F.col(known)), F.lit(False)
    )
    scanned_df, unresolved_count = materialize_and_count(
        scanned.rows.drop(value), "as-known", is_unresolved
    )

    resolved_df = scanned_df.where(F.col("is_fact") & ~is_unresolved)
    resolved_df = resolved_df.select(
        *facts.columns, F.when(is_latest_known, F.col("_found")[value]).alias(value)
    )
    if not unresolved_count:
        return resolved_df
    fallback_df = _find_last_known_change(
        scanned_df.where(is_unresolved).select(*facts.columns, "_changes_so_far"),
        scanned_df.where(~F.col("is_fact")).select(
            *key, known, "_changes_so_far", "_found"
        ),
        key,
        known,
        [name for name in (time, *tiebreaks) if name in facts.columns],
    )
    return union_by_name(
        [
            resolved_df,
            fallback_df.select(*facts.columns, F.col("_found")[value].alias(value)),
        ]
    )


def _find_last_known_change(
    facts: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    known: str,
    fact_order: Sequence[str],
) -> DataFrame:
    """For each fact, find the latest visible change among the ``_changes_so_far`` that precede it.

    Each key's changes are split into blocks of 1, 2, 4, ... rows. The changes preceding a fact decompose
    into one full block per set bit of their count. Within a block only ``known`` needs to be
    compared, so a running maximum resolves all facts at once.
    """
    max_positions = facts.groupBy(*key).agg(F.max("_changes_so_far").alias("_reach"))
    changes = lookup_join(changes, max_positions, key, "inner").where(
        F.col("_changes_so_far") <= F.col("_reach")
    )
    combined_df = union_by_name(
        [
            facts.withColumns(
                {"is_fact": F.lit(True), "_reach": F.col("_changes_so_far")}
            ),
            changes.withColumn("is_fact", F.lit(False)),
        ]
    )
    block_index = F.expr("shiftright(_changes_so_far - if(is_fact, 0, 1), _level)")
    blocks_df = (
        combined_df.withColumn(
            "_level", F.explode(F.sequence(F.lit(0), F.length(F.bin("_reach")) - 1))
        )
        # A fact in an odd block follows every change in the preceding even block, so pair the two blocks.
        .where((block_index % 2 == 1) == F.col("is_fact")).withColumn(
            "_pair", F.shiftright(block_index, 1)
        )
    )
    candidate = F.when(~F.col("is_fact"), F.struct("_changes_so_far", "_found"))
    order_columns = [known, "is_fact", "_changes_so_far", *fact_order]
    best_matches = OrderedGroups.of(
        blocks_df, [*key, "_level", "_pair"], order_columns
    ).scan(_best=running_max(candidate))
    return (
        best_matches.rows.where("is_fact")
        .groupBy(*facts.columns)
        .agg(F.max("_best")["_found"].alias("_found"))
    )


def resolve_overlaps(
    versions: DataFrame, key: Sequence[str], value: str, tiebreak: str
) -> DataFrame:
    """Convert possibly overlapping versions into change records of ``key``, ``valid_from`` and ``value``.

    A version is valid over ``[valid_from, valid_to)``; a null ``valid_to`` is open-ended. On overlap, the
    latest start takes precedence, then the highest ``tiebreak``; when that version expires, an older
    one may apply again. The value is null where no version is valid. The result is materialized.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    valid_versions = versions.where(end.isNull() | (end > start))
    boundaries = valid_versions.select(
        *key, F.explode(F.array(start, end)).alias("valid_from")
    )
    boundaries = boundaries.where(start.isNotNull()).distinct()

    # Negating the timestamps turns "not yet expired" into the bitemporal join's "already known" condition.
    open_end_sentinel = F.expr("INTERVAL '-100000000' DAY")
    negated_end = F.coalesce(
        -interval_since_epoch(previous_instant(end)), open_end_sentinel
    )
    timeline = bitemporal_join(
        boundaries.withColumn("_countdown", -interval_since_epoch(start)),
        valid_versions.select(
            *key, "valid_from", tiebreak, value, negated_end.alias("_countdown")
        ),
        key,
        time="valid_from",
        known="_countdown",
        value=value,
        tiebreaks=[tiebreak],
    )
    return materialize(timeline.drop("_countdown"), "timeline")


def count_covering_versions(
    facts: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time: str,
    fact_id: str,
    intervals: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry of ``intervals``, counting the versions of each fact's key that cover its ``time``.

    An interval is a struct of ``start`` and exclusive ``end`` derived from a version, where null means
    unbounded. The count is the number of intervals that have started minus the number that have ended.
    """
    boundary_events = []
    for name, interval in intervals.items():
        is_valid = interval.isNotNull() & F.coalesce(
            interval["start"] < interval["end"], F.lit(True)
        )
        for boundary, delta, condition in (
            ("start", 1, is_valid),
            ("end", -1, is_valid & interval["end"].isNotNull()),
        ):
            event = F.struct(
                F.lit(name).alias("span"),
                interval[boundary].alias("time"),
                F.lit(delta).alias("step"),
            )
            boundary_events.append(F.when(condition, event))
    changes = (
        versions.select(*key, F.explode(F.array(*boundary_events)).alias("edge"))
        .where(F.isnotnull("edge"))
        .groupBy(*key, F.col("edge.time").alias(time))
        .agg(
            *(
                F.sum(F.when(F.col("edge.span") == name, F.col("edge.step"))).alias(
                    name
                )
                for name in intervals
            )
        )
    )
    timeline = interleave_facts_and_changes(facts, changes, key, time, [fact_id])
    timeline = timeline.scan(**{name: running_sum(name) for name in intervals})
    return timeline.rows.where("is_fact").select(*facts.columns, *intervals)


def forward_fill_daily(
    df: DataFrame, key: Sequence[str], date: str, max_days: int, day: str
) -> DataFrame:
    """Forward-fill each row for up to ``max_days`` days after its date, or until the next row for its key.

    The result has one row per ``key`` and ``day``, so a bounded as-of join can run as an equi-join.
    """
    date_range = F.sequence(F.col(date), F.date_add(date, max_days))
    return get_latest_records(
        df.withColumn(day, F.explode(date_range)), [*key, day], [date]
    )


def _select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the requested columns that exist in ``df``, so other columns cannot collide with fact columns."""
    return df.select(*(name for name in df.columns if name in columns))
