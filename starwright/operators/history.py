"""Building, validating and comparing SCD Type 2 histories.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for an open version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts
from starwright.functions.conditions import is_distinct_from
from starwright.functions.dates import previous_instant, interval_since_epoch
from starwright.functions.numbers import null_to_zero
from starwright.operators.ordered import (
    OrderedGroups,
    preceding_max,
    lead,
    forward_fill,
    lag,
    running_min,
    running_sum,
)
from starwright.operators.relational import (
    aggregate_by_label,
    explode_labelled_rows,
    union_by_name,
)
from starwright.operators.temporal import bitemporal_join
from starwright.sources.scratch import materialize


def build_versions(
    changes: DataFrame,
    key: Sequence[str],
    time: str,
    tracked_cols: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Build one SCD Type 2 version per run of consecutive changes with equal ``tracked_cols``.

    ``changes`` must have one row per ``key`` and ``time``. A delete closes the open version without opening
    a new one. Each version keeps the columns of the change that opened it, plus ``valid_from``, ``valid_to``,
    ``version_no`` and ``previous``, a struct of the previous version's tracked values.
    """
    state = F.when(~is_delete, F.struct(*tracked_cols))
    transitions = (
        OrderedGroups.of(changes, key, [time])
        .scan(_state_before=lag(state))
        .where(is_distinct_from(state, F.col("_state_before")))
        .scan(
            valid_to=lead(time),
            version_no=running_sum((~is_delete).cast("int")),
            previous=forward_fill("_state_before"),
        )
        .with_columns(version_no=F.col("version_no").cast("int"))
    )
    return (
        transitions.rows.where(~is_delete)
        .withColumnRenamed(time, "valid_from")
        .drop("_state_before")
    )


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tracked_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Merge consecutive rows with equal ``tracked_cols``. ``df`` must have one row per ``key`` and ``time``.

    Returns ``key``, ``tracked_cols``, ``valid_from``, ``valid_to`` (the next run's start) and ``aggregates``
    over the rows of each run.
    """
    return collapse_ordered_runs(
        OrderedGroups.of(df, key, [time]), key, time, tracked_cols, *aggregates
    )


def collapse_ordered_runs(
    groups: OrderedGroups,
    key: Sequence[str],
    time: str,
    tracked_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Merge runs like ``collapse_runs``, but on already ordered rows to avoid a shuffle."""
    state = F.struct(*tracked_cols)
    is_run_start = is_distinct_from(state, F.col("_state_before"))
    labelled = groups.scan(_state_before=lag(state), _next_time=lead(time))
    labelled = labelled.scan(_run_start=forward_fill(F.when(is_run_start, F.col(time))))
    runs = labelled.rows.groupBy(
        *key, *tracked_cols, F.col("_run_start").alias("valid_from")
    )
    return runs.agg(F.max_by("_next_time", time).alias("valid_to"), *aggregates)


def find_validity_errors(
    versions: DataFrame, key: Sequence[str], tiebreak: str
) -> DataFrame:
    """Return versions with validity errors, adding ``flaw`` (empty, inverted, overlap or gap) and ``gap_from``.

    Each version is compared with the latest end of all earlier well-formed intervals for its key, because
    one long interval can overlap several later ones.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    end_bound = F.when(
        end.isNull() | (end > start), F.struct(end.isNull().alias("endless"), end)
    )
    df = (
        OrderedGroups.of(versions, key, ["valid_from", tiebreak])
        .scan(_covered=preceding_max(end_bound))
        .rows
    )
    covered_to = F.col("_covered.valid_to")
    error_type = (
        F.when(end == start, "empty")
        .when(end < start, "inverted")
        .when(F.col("_covered.endless") | (start < covered_to), "overlap")
        .when(start > covered_to, "gap")
    )
    invalid_versions = df.withColumn("flaw", error_type).where(F.isnotnull("flaw"))
    return invalid_versions.withColumn(
        "gap_from", F.when(F.col("flaw") == "gap", covered_to)
    ).drop("_covered")


def attribute_churn(
    states: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Count changes per attribute between consecutive states. Expects one row per ``key`` and ``order_by``.

    Returns ``attribute_name``, ``change_count``, ``sole_changes`` (no other attribute changed with it),
    ``members_changed`` and ``max_changes`` (for a single member).
    """
    lagged = (
        OrderedGroups.of(states, key, order_by)
        .scan(_before=lag(F.struct(*attributes)))
        .rows
    )
    change_flags = {
        name: is_distinct_from(F.col(name), F.col("_before")[name])
        for name in attributes
    }
    is_sole_change = sum(flag.cast("int") for flag in change_flags.values()) == 1
    change_counts = [
        F.struct(
            F.count_if(flag).alias("changes"),
            F.count_if(flag & is_sole_change).alias("sole"),
        ).alias(name)
        for name, flag in change_flags.items()
    ]
    per_member = lagged.where(F.isnotnull("_before")).groupBy(*key).agg(*change_counts)
    measures = {
        name: {
            "change_count": sum_counts(F.col(name)["changes"]),
            "sole_changes": sum_counts(F.col(name)["sole"]),
            "members_changed": F.count_if(F.col(name)["changes"] > 0),
            "max_changes": null_to_zero(F.max(F.col(name)["changes"])),
        }
        for name in attributes
    }
    return aggregate_by_label(per_member, "attribute_name", measures)


def compare_timelines(
    left: DataFrame, right: DataFrame, key: Sequence[str], time: str, value_col: str
) -> DataFrame:
    """Return the intervals in which two timelines differ, merging adjacent intervals with the same values.

    Each side has one row per ``key`` and ``time``, whose ``value_col`` applies until the next row; before the
    first row the value is null. Returns ``key``, ``left``, ``right``, ``valid_from`` and ``valid_to``.
    """
    sides = {"left": left, "right": right}
    change_points = (
        union_by_name(
            df.select(*key, time, F.struct(value_col).alias(side))
            for side, df in sides.items()
        )
        .groupBy(*key, time)
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    states = (
        OrderedGroups.of(change_points, key, [time])
        .scan(**{side: forward_fill(side) for side in sides})
        .with_columns(**{side: F.col(side)[value_col] for side in sides})
    )
    return collapse_ordered_runs(states, key, time, list(sides)).where(
        is_distinct_from(F.col("left"), F.col("right"))
    )


def build_bitemporal(
    changes: DataFrame, key: Sequence[str], time: str, known: str, rank: str
) -> DataFrame:
    """Build a bitemporal history with the valid-time and transaction-time intervals of each change.

    ``time`` is the valid time and ``known`` the transaction time. Among the known changes for a ``key`` and
    ``time``, the one with the highest ``rank`` applies until the next known valid time. Returns the change's
    other columns, ``valid_from``, ``valid_to``, ``known_from`` and ``known_to``, with a new row whenever
    a later-arriving change shortens the validity interval.
    """
    payload_cols = [
        name for name in changes.columns if name not in (*key, time, known, rank)
    ]
    change_events = changes.select(
        *key,
        F.col(time).alias("valid_from"),
        F.col(known).alias("known_from"),
        F.struct(rank, *payload_cols).alias("_change"),
    )
    version_key = [*key, "valid_from"]
    updates = (
        union_by_name([change_events, _compute_validity_ends(change_events, key)])
        .groupBy(*version_key, "known_from")
        .agg(F.max("_change").alias("_change"), F.min("_new_end").alias("_new_end"))
    )
    effective_change = F.greatest("_change", "_in_force_before")
    revisions = (
        OrderedGroups.of(updates, version_key, ["known_from"])
        .scan(
            _in_force_before=preceding_max("_change"), valid_to=running_min("_new_end")
        )
        .where(
            F.isnotnull("_new_end")
            | is_distinct_from(effective_change, F.col("_in_force_before"))
        )
        .scan(known_to=lead("known_from"))
    )
    return revisions.rows.withColumn("_change", effective_change).select(
        *key, "_change.*", "valid_from", "valid_to", "known_from", "known_to"
    )


def _compute_validity_ends(change_events: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each successive end (``_new_end``) per ``valid_from``, with the ``known_from`` of that end.

    When a version first becomes known, it ends at the next known ``valid_from`` and closes the nearest
    known version before it. Each version therefore produces at most two rows.
    """
    version_starts = change_events.groupBy(*key, "valid_from").agg(
        F.min("known_from").alias("known_from")
    )
    offset = interval_since_epoch(F.col("valid_from"))
    directions = explode_labelled_rows(
        "_way", {"back": {"_position": offset}, "ahead": {"_position": -offset}}
    )
    bidirectional = version_starts.select("*", directions)
    neighbours = bitemporal_join(
        bidirectional.withColumn("_position", previous_instant(F.col("_position"))),
        bidirectional.withColumnRenamed("valid_from", "_neighbour"),
        [*key, "_way"],
        time="_position",
        known="known_from",
        value="_neighbour",
    )
    validity_ends = neighbours.where(F.isnotnull("_neighbour")).select(
        *key,
        F.least("valid_from", "_neighbour").alias("valid_from"),
        "known_from",
        F.greatest("valid_from", "_neighbour").alias("_new_end"),
    )
    return materialize(validity_ends, "validity-ends")
