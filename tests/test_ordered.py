"""Tests for window functions over groups split across partitions, checked against a pure Python reference."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starwright.operators import ordered
from starwright.operators.ordered import MIN_SLICE_ROWS_SETTING, OrderedGroups
from starwright.session import configured
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal, sort_rows


@pytest.mark.parametrize(
    ("min_slice_rows", "is_sliced"), [("2", True), ("50000", False)]
)
def test_window_functions_match_python_reference(spark, min_slice_rows, is_sliced):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            n,
            rng.choice([None, None, n * 7 % 31]),
        )
        for n in range(400)
    ]
    rows += [("hot", None, 3), *(("hot", n, None) for n in range(400, 460))]

    expected = []
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group = sorted(group, key=lambda row: -1 if row[1] is None else row[1])
        values = [row[2] for row in group]
        for index, row in enumerate(group):
            preceding, cumulative = (
                [value for value in values[:end] if value is not None]
                for end in (index, index + 1)
            )
            lag_lead_fill = (
                [None, *values][index],
                [*values, None][index + 1],
                cumulative[-1] if cumulative else None,
            )
            sums = (sum(cumulative), sum(filter(None, values)), index + 1)
            extrema = (
                min(cumulative, default=None),
                max(cumulative, default=None),
                max(preceding, default=None),
            )
            expected.append(row + lag_lead_fill + sums + extrema)

    with configured(spark, {MIN_SLICE_ROWS_SETTING: min_slice_rows}):
        groups = OrderedGroups.of(
            create_literal_df(spark, rows, "key string, n int, value int"),
            ["key"],
            ["n"],
        )
    amount = F.coalesce("value", F.lit(0))
    result = groups.scan(
        previous=ordered.lag("value"),
        following=ordered.lead("value"),
        last_known=ordered.forward_fill("value"),
        running_sum=ordered.running_sum(amount),
        group_sum=ordered.group_sum(amount),
        row_number=ordered.row_number(),
        running_min=ordered.running_min("value"),
        running_max=ordered.running_max("value"),
        earlier_max=ordered.preceding_max("value"),
    )
    assert groups.is_sliced == is_sliced
    assert_rows_equal(result.rows, expected)


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    settings = {
        MIN_SLICE_ROWS_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        numbered_df = (
            OrderedGroups.of(skewed_df, ["key"], ["id"])
            .scan(place=ordered.row_number())
            .rows
        )
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("place"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 200_000 / 4
    assert max(stats[2] for stats in partition_stats) == 100_000
