"""Tests for history operators and temporal joins, using small examples and a brute-force reference."""

import random

from pyspark.sql import functions as F

from starwright.operators.balances import closing_totals, daily_levels
from starwright.operators.history import (
    build_bitemporal,
    build_versions,
    find_validity_errors,
)
from starwright.operators.relational import get_latest_records
from starwright.operators.temporal import bitemporal_join, as_of_join, resolve_overlaps
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.warehouses import day

CHANGES = [
    (1, day(2), 1, None),
    (1, day(3), 2, "X"),
    (1, day(3), 3, "A"),
    (1, day(5), 4, "A"),
    (1, day(7), 5, "B"),
]
CHANGE_SCHEMA = "k int, ts timestamp_ntz, seq int, v string"
VERSION_SCHEMA = "k int, sk int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def build_test_history(spark, changes):
    deduplicated = get_latest_records(
        create_literal_df(spark, changes, CHANGE_SCHEMA), ["k", "ts"], ["seq"]
    )
    return build_versions(deduplicated, ["k"], "ts", ["v"], F.lit(False)).select(
        "v", "valid_from", "valid_to"
    )


def test_initial_null_starts_version_and_unchanged_values_do_not(spark):
    assert_rows_equal(
        build_test_history(spark, CHANGES),
        [(None, day(2), day(3)), ("A", day(3), day(7)), ("B", day(7), None)],
    )


def test_late_change_turns_repeated_value_into_new_version(spark):
    version_starts = build_test_history(spark, [*CHANGES, (1, day(4), 6, "C")]).drop(
        "valid_to"
    )
    assert_rows_equal(
        version_starts,
        [(None, day(2)), ("A", day(3)), ("C", day(4)), ("A", day(5)), ("B", day(7))],
    )


def test_as_of_join_uses_latest_change_even_if_value_is_null(spark):
    changes = [
        *CHANGES,
        (1, day(9), 6, None),
        (None, day(1), 7, "N"),
        (1, None, 8, "N"),
    ]
    facts = [
        (1, 1, day(1)),
        (2, 1, day(3)),
        (3, 1, day(7)),
        (4, 1, day(9)),
        (5, None, day(9)),
        (6, 1, None),
    ]
    facts = create_literal_df(spark, facts, "id int, k int, ts timestamp_ntz")
    joined = as_of_join(
        facts,
        create_literal_df(spark, changes, CHANGE_SCHEMA),
        ["k"],
        "ts",
        "v",
        ["seq", "id"],
    )
    assert_rows_equal(
        joined.select("id", "v"),
        [(1, None), (2, "A"), (3, "B"), (4, None), (5, None), (6, None)],
    )


def test_bitemporal_join_matches_brute_force(spark, tiny_slices):
    rng = random.Random(8)
    changes, facts = (
        [
            (n, rng.choice([1, 1, 1, 2, n]), rng.randrange(90), rng.randrange(90))
            for n in range(300)
        ]
        for _ in range(2)
    )
    expected = [
        (
            n,
            max(
                (
                    (c[2], c[0])
                    for c in changes
                    if c[1] == key and c[2] <= ts and c[3] <= known_at
                ),
                default=(0, None),
            )[1],
        )
        for n, key, ts, known_at in facts
    ]
    joined = bitemporal_join(
        create_literal_df(spark, facts, "id int, k int, ts int, known int"),
        create_literal_df(
            spark, changes, "seq int, k int, ts int, known int"
        ).withColumn("v", F.col("seq")),
        ["k"],
        time="ts",
        known="known",
        value="v",
        tiebreaks=["seq", "id"],
    )
    assert_rows_equal(joined.select("id", "v"), expected)


def test_detects_and_resolves_overlaps_between_non_adjacent_versions(spark):
    intervals = [(1, 10), (2, 3), (5, 6), (12, None), (15, 16)]
    versions = create_literal_df(
        spark,
        [(1, start, day(start), end and day(end)) for start, end in intervals],
        VERSION_SCHEMA,
    )
    errors = find_validity_errors(versions, ["k"], "sk").select(
        "sk", "flaw", "gap_from"
    )
    assert_rows_equal(
        errors,
        [
            (2, "overlap", None),
            (5, "overlap", None),
            (12, "gap", day(10)),
            (15, "overlap", None),
        ],
    )

    timeline = resolve_overlaps(
        versions.withColumn("v", F.col("sk")), ["k"], "v", "sk"
    ).select("valid_from", "v")
    active_sk_by_start = {
        1: 1,
        2: 2,
        3: 1,
        5: 5,
        6: 1,
        10: None,
        12: 12,
        15: 15,
        16: 12,
    }
    assert_rows_equal(
        timeline, [(day(start), sk) for start, sk in active_sk_by_start.items()]
    )


def test_backdated_change_shortens_previously_recorded_validity(spark):
    changes = [
        (1, day(1), day(1), 1),
        (1, day(9), day(9), 2),
        (1, day(5), day(20), 3),
        (1, day(1), day(25), 0),
    ]
    changes = create_literal_df(
        spark, changes, "k int, ts timestamp_ntz, known timestamp_ntz, seq int"
    )
    assert_rows_equal(
        build_bitemporal(changes, ["k"], "ts", "known", "seq").drop("k"),
        [
            (1, day(1), None, day(1), day(9)),
            (1, day(1), day(9), day(9), day(20)),
            (1, day(1), day(5), day(20), None),
            (2, day(9), None, day(9), None),
            (3, day(5), day(9), day(20), None),
        ],
    )


def test_balances_are_forward_filled_on_days_without_readings(spark):
    readings = [
        ("a", day(1), 1, 100),
        ("a", day(1), 2, 120),
        ("b", day(1), 3, 50),
        ("a", day(3), 4, 90),
    ]
    readings = create_literal_df(
        spark, readings, "account string, ts timestamp_ntz, seq int, balance int"
    )
    daily_balances = daily_levels(
        readings.withColumn("bank", F.lit(1)),
        ["bank", "account"],
        "ts",
        "seq",
        "balance",
    )
    totals = closing_totals(
        daily_balances, ["bank", "account"], ["bank"], through=F.lit(day(3).date())
    )
    assert_rows_equal(
        totals.select(F.dayofmonth("day"), "total"), [(1, 170), (2, 170), (3, 140)]
    )
