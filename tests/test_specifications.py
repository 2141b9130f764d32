"""Test that every job with a SQL specification returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starwright.catalog import JOBS
from starwright.operators.ordered import MIN_SLICE_ROWS_SETTING
from starwright.session import configured
from starwright.specification import load_specification_sql
from tests.compare import assert_matches_sql

JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if load_specification_sql(job)]


def compare(spark, name: str, source: str) -> None:
    assert_matches_sql(JOBS[name](spark, source), JOBS[name], source)


def compare_selected_jobs(spark, request, source: str) -> dict[str, Future]:
    """Return a future per job tested with this fixture. Jobs run concurrently because small ones leave cores idle."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = {item.callspec.params["name"] for item in test_items}
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, spark, name, source)
            for name in sorted(job_names, reverse=True)
        }


@pytest.fixture(
    scope="module", params=["small_sample", "odd_sample", "awkward", "empty"]
)
def comparisons(spark, request) -> dict[str, Future]:
    return compare_selected_jobs(spark, request, request.getfixturevalue(request.param))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()


@pytest.fixture(scope="module")
def sliced_comparisons(spark, request, awkward) -> dict[str, Future]:
    with configured(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        return compare_selected_jobs(spark, request, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "allocate_freight",
        "as_was_as_is_totals",
        "audit_attribute_churn",
        "audit_history",
        "audit_mixed_units",
        "audit_version_join",
        "bitemporal_history",
        "build_history",
        "close_monthly_books",
        "derive_stock_movements",
        "invoice_status_spans",
        "load_account_dimension",
        "lookup_version",
        "mini_dimension",
        "rebuild_star_schema",
        "reconcile_history",
        "rekey_late_changes",
        "remap_fact_keys",
        "repair_history",
        "stream_build_history",
        "stream_load_facts",
        "summary_cube",
    ],
)
def test_slicing_skewed_keys_preserves_results(sliced_comparisons, name):
    sliced_comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "accumulating_snapshot",
        "audit_version_join",
        "bitemporal_history",
        "lookup_version",
        "refresh_monthly_summary",
        "stream_feed_health",
        "stream_match_headers",
    ],
)
def test_handles_timestamps_from_year_1_to_9999(spark, extreme_times, name):
    compare(spark, name, extreme_times)
