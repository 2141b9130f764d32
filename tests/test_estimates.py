"""Tests that compare approximate statistics with exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starwright.plans.profiling import estimates
from tests.compare import connect_duckdb, sort_rows, collect_sorted


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_column_cardinality(spark, source):
    column_stats = collect_sorted(estimates.approx_column_cardinality(spark, source))
    assert len(column_stats) == 12
    for name, row_count, null_count, estimate in column_stats:
        query = f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM invoice_lines"
        *counts, distinct_count = connect_duckdb(source).execute(query).fetchone()
        assert (
            counts == [row_count, null_count]
            and is_close(estimate, distinct_count)
            and estimate <= row_count - null_count
        )


def test_approx_distinct_summary(spark, source):
    exact = connect_duckdb(source).execute(
        """SELECT ['depot_month', 'depot', 'month', 'all'][grouping(depot_code, month) + 1], depot_code, month,
                  count(DISTINCT sold_at::DATE), count(DISTINCT account_id)
           FROM (SELECT *, date_trunc('month', sold_at)::DATE AS month FROM invoice_lines)
           WHERE sold_at IS NOT NULL AND account_id IS NOT NULL
           GROUP BY CUBE (depot_code, month) HAVING count(*) > 0"""
    )
    actual = collect_sorted(estimates.approx_distinct_summary(spark, source))
    for row, expected in zip(actual, sort_rows(exact.fetchall()), strict=True):
        assert row[:4] == expected[:4] and is_close(row[4], expected[4]) and row[4] >= 1


def test_approx_value_bands(spark, source):
    query = """SELECT category, list(amount ORDER BY amount)
               FROM (SELECT DISTINCT * FROM invoice_lines) LEFT JOIN products USING (product_id)
               WHERE amount IS NOT NULL GROUP BY category"""
    amounts = dict(connect_duckdb(source).execute(query).fetchall())
    deciles = collect_sorted(estimates.approx_value_bands(spark, source))
    assert len(deciles) == 9 * len(amounts)
    for category, decile, line_count, boundary in deciles:
        min_rank = bisect_left(amounts[category], boundary) + 1
        max_rank = bisect_right(amounts[category], boundary)
        tolerance = 0.005 * line_count + 1
        assert line_count == len(amounts[category])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= decile * line_count / 10 <= max_rank + tolerance
        )


def test_approx_join_size(spark, source):
    joins = collect_sorted(estimates.approx_join_size(spark, source))
    assert len(joins) == 3
    for join_key, left_rows, right_rows, estimate in joins:
        left_counts, right_counts = (
            dict(
                connect_duckdb(source)
                .execute(
                    f"SELECT {join_key}, count({join_key}) FROM {table} GROUP BY 1"
                )
                .fetchall()
            )
            for table in ("invoice_lines", estimates.PROPOSED_JOINS[join_key].name)
        )
        exact = sum(
            count * right_counts.get(value, 0) for value, count in left_counts.items()
        )
        assert (left_rows, right_rows) == (
            sum(left_counts.values()),
            sum(right_counts.values()),
        )
        assert abs(estimate - exact) <= 0.05 * math.hypot(
            *left_counts.values()
        ) * math.hypot(*right_counts.values())
