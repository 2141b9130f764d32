"""Tests for surrogate keys, lookup joins, referential integrity metrics and column type checks."""

import pytest
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.operators.column_types import (
    count_conversion_losses,
    infer_narrowest_types,
)
from starwright.operators.dimensions import ParentDimension, flatten
from starwright.operators.integrity import reference_coverage
from starwright.operators.keys import assign_surrogate_keys, generate_surrogate_keys
from starwright.operators.relational import lookup_join
from starwright.session import configured
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal, collect_sorted


def make_single_column_df(spark, values, data_type="bigint"):
    return create_literal_df(spark, [(value,) for value in values], f"k {data_type}")


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark):
    members = spark.range(3000)
    keyed_rows = collect_sorted(
        generate_surrogate_keys(members, ["id"], "key", after=40)
    )
    assert sorted(key for _, key in keyed_rows) == list(range(41, 3041))
    assert_rows_equal(
        generate_surrogate_keys(
            members.orderBy(F.desc("id")).repartition(5), ["id"], "key", after=40
        ),
        keyed_rows,
    )


def test_existing_surrogate_keys_are_preserved(spark):
    existing_df = create_literal_df(
        spark, [(1, 7), (None, 3), (9, 8)], "k bigint, key bigint"
    )
    keyed_df = assign_surrogate_keys(
        make_single_column_df(spark, [1, 2, None]), existing_df, ["k"], "key", after=8
    )
    assert_rows_equal(keyed_df, [(1, 7), (None, 3), (2, 9)])


def test_adaptive_execution_splits_skewed_lookup_join(spark):
    facts = spark.range(0, 120_000, 1, 8).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, settings):
        joined = lookup_join(
            facts.withColumn("noise", F.xxhash64("id")),
            facts.groupBy("k").count(),
            ["k"],
        )
        assert joined.toArrow().num_rows == 120_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_duplicate_parent_keys_match_once_and_null_keys_never_match(spark):
    coverage = reference_coverage(
        make_single_column_df(spark, [1, 2, 3, None]),
        "k",
        make_single_column_df(spark, [1, 1, 2, None]),
        "k",
    )
    assert_rows_equal(coverage, [(2, 1, 1, 1)])


def test_flatten_rejects_duplicate_parent_keys(spark):
    with pytest.raises(IntegrityError, match="repeats a key"):
        flatten(
            make_single_column_df(spark, [1]),
            [ParentDimension(make_single_column_df(spark, [1, 1]), "k", "k")],
        )


def test_conversion_losses_distinguish_failed_and_lossy_casts(spark):
    df = make_single_column_df(spark, ["7", "007", "x", "2147483648", None], "string")
    assert_rows_equal(
        count_conversion_losses(df, [("k", "int")]), [("k", "int", 1, 10, 2, 1)]
    )


def test_infers_narrowest_types_for_boundary_values(spark):
    cases = {
        "tinyint": (-128.0, 127.0),
        "smallint": (0.0, 128.0),
        "bigint": (-9e18, 1e15),
        "decimal(2,2)": (0.07, -0.5),
        "decimal(18,6)": (1e-6, 999999999999.0),
        "double": (0.5, 1e17),
        None: (None, None),
    }
    columns = [f"c{index}" for index in range(len(cases))]
    df = create_literal_df(
        spark,
        zip(*cases.values(), strict=True),
        ", ".join(f"{column} double" for column in columns),
    )
    assert_rows_equal(
        infer_narrowest_types(df, columns).select("column_name", "best_type"),
        zip(columns, cases, strict=True),
    )
