"""Tests that aggregations are exact and that larger tables use more tasks instead of larger partitions."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.discovery import (
    all_dependency_errors,
    find_candidate_keys,
    count_combinations,
    value_containment,
)
from starwright.operators.grouping import (
    GROUPS_PER_TASK_SETTING,
    AnchoredRows,
    aggregate_by,
)
from starwright.operators.summaries import cube_value_counts, powerset
from starwright.plans.design.aggregates import build_aggregates
from starwright.plans.design.evidence import measure_table
from starwright.session import configured
from starwright.sources.store import Store
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted
from tests.warehouses import write_warehouse

ROWS, GROUPS_PER_TASK = 12_000, 1000
COLUMNS = ("account", "product", "depot")


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    with configured(spark, {GROUPS_PER_TASK_SETTING: str(GROUPS_PER_TASK)}):
        yield


@pytest.fixture(scope="module")
def sales(spark) -> DataFrame:
    """Return skewed sales rows: a third have a null account, a quarter share one product, and some do both."""
    return spark.range(0, ROWS, 1, 2).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 5003) AS account",
        "if(id % 4 = 0, 'common', string(nullif(id % 1009, 7))) AS product",
        "int(nullif(id % 7, 0)) AS depot",
    )


@contextmanager
def spread_over_tasks(spark, groups: int) -> Iterator[None]:
    """Assert that the block runs a stage with enough tasks for the given number of groups."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    max_tasks = max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    assert max_tasks * int(spark.conf.get(GROUPS_PER_TASK_SETTING)) >= groups


def count_distinct_combinations(records, columns) -> int:
    return len({tuple(record[column] for column in columns) for record in records})


def test_count_combinations_is_exact_and_parallel(spark, sales):
    column_sets = powerset(COLUMNS)[1:]
    records = sales.collect()
    with spread_over_tasks(spark, 4 * ROWS):
        counts = count_combinations(sales, column_sets)
    assert counts == {
        columns: count_distinct_combinations(records, columns)
        for columns in column_sets
    }


def test_frequent_values_do_not_skew_partitions(sales):
    column_sets = powerset(COLUMNS)[1:]
    grouped_by_anchor = dict(
        AnchoredRows.of(sales, column_sets).grouped(column_sets, F.count("*"))
    )
    assert set(grouped_by_anchor) == {"account", "product", None}
    for grouped_df in grouped_by_anchor.values():
        partition_sizes = grouped_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 2 * GROUPS_PER_TASK


def test_dependency_error_counting_is_exact_and_parallel(spark, sales):
    records, expected = sales.collect(), []
    for lhs, rhs in permutations(sales.columns, 2):
        rhs_counts_by_lhs = defaultdict(Counter)
        for record in records:
            rhs_counts_by_lhs[record[lhs]][record[rhs]] += 1
        violating_groups = sum(len(counts) > 1 for counts in rhs_counts_by_lhs.values())
        consistent_rows = sum(
            max(counts.values()) for counts in rhs_counts_by_lhs.values()
        )
        expected.append(
            (
                lhs,
                rhs,
                ROWS,
                len(rhs_counts_by_lhs),
                violating_groups,
                ROWS - consistent_rows,
            )
        )
    with spread_over_tasks(spark, 6 * ROWS):
        errors = all_dependency_errors(sales, sales.columns)
    assert_rows_equal(errors, expected)


def test_candidate_key_discovery_is_exact_and_parallel(spark, sales):
    records = sales.collect()
    with spread_over_tasks(spark, 7 * ROWS):
        report = find_candidate_keys(sales, sales.columns, max_size=3).collect()
    expected = {
        ",".join(columns): count_distinct_combinations(records, columns)
        for columns in powerset(sorted(sales.columns))[1:-1]
    }
    assert {row.column_set: row.distinct_count for row in report} == expected
    assert [row.column_set for row in report if row.is_minimal] == ["id"]


def test_high_cardinality_aggregation_is_exact_and_parallel(spark, sales):
    expected = collect_sorted(sales.groupBy(*COLUMNS).agg(F.sum("id")))
    with spread_over_tasks(spark, len(expected)):
        assert_rows_equal(
            aggregate_by(
                sales, COLUMNS, F.sum("id").alias("total"), groups=len(expected)
            ),
            expected,
        )


def test_build_aggregates_is_exact_and_parallel(spark, sales, tmp_path, output):
    invoice_lines = sales.selectExpr(
        "id AS line_id",
        "account AS account_id",
        "xxhash64(product) AS product_id",
        "string(depot) AS depot_code",
        "make_timestamp_ntz(2024, int(id % 11 + 1), 1, 0, 0, 0) AS sold_at",
        "cast(nullif(id % 97, 0) AS decimal(18,2)) AS amount",
    )
    source = write_warehouse(
        tmp_path / "source", invoice_lines=invoice_lines.toArrow().to_pylist()
    )
    with spread_over_tasks(spark, 8 * ROWS):
        build_aggregates(spark, source, output)
    store = Store(spark, output)
    assert len(store.tables) == 5
    for summary in map(store.read, store.tables):
        select_list = ", ".join(
            [*summary.columns[:-2], "count(*), coalesce(sum(amount), 0)"]
        )
        lines_query = "SELECT DISTINCT *, date_trunc('month', sold_at)::DATE AS month_start FROM invoice_lines"
        expected = (
            connect_duckdb(source)
            .execute(f"SELECT {select_list} FROM ({lines_query}) GROUP BY ALL")
            .fetchall()
        )
        assert_rows_equal(summary, expected)


def test_cube_value_counts_is_exact_and_parallel(spark, sales):
    expected = Counter(
        (
            row.account,
            grouping_id,
            None if grouping_id & 2 else row.depot,
            None if grouping_id & 1 else row.product,
        )
        for row in sales.collect()
        for grouping_id in range(4)
    )
    with spread_over_tasks(spark, 4 * ROWS):
        counts = cube_value_counts(sales, ["depot", "product"], "account")
        assert_rows_equal(counts, [(*cell, count) for cell, count in expected.items()])


def test_value_containment_is_exact_and_parallel(spark, sales):
    account_count = len({row.account for row in sales.collect()} - {None})
    skewed_accounts = sales.select(F.coalesce("account", F.lit(-1)))
    with spread_over_tasks(spark, 2 * ROWS):
        containment = value_containment(
            {"id": sales.select("id"), "account": skewed_accounts}
        )
        assert_rows_equal(
            containment,
            [
                ("account", "id", account_count + 1, account_count, True),
                ("id", "account", ROWS, account_count, False),
            ],
        )


def test_measure_table_is_exact_and_parallel_with_many_duplicates(spark):
    df = spark.range(0, 2 * ROWS, 1, 2).selectExpr(f"least(id, {ROWS - 1}) AS id")
    with spread_over_tasks(spark, ROWS):
        profile = measure_table(df)
    assert (profile.row_count, profile.key) == (ROWS, ("id",))
