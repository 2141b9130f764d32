"""Streams under stops, redeliveries and rows that arrive out of order."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from starwright.catalog import JOBS_BY_TOPIC
from starwright.errors import PublishConflict
from starwright.plans.history.lookups import build_version_timeline
from starwright.session import run_concurrently, configured
from starwright.sources.batches import DEFAULT_BATCHES
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    EVENTS,
    INVOICE_LINES,
    PRODUCTS,
    STOCK_COUNTS,
)
from starwright.streaming import dimensions, facts, matching, monitoring
from starwright.streaming.feeds import MAX_BATCH_BYTES_SETTING
from tests.compare import assert_matches_sql, assert_rows_equal, list_scratch_tables
from tests.faults import stopped_at_commit
from tests.warehouses import TABLES, day, write_warehouse

# Deliveries and micro-batches commit in turn, so this is the second micro-batch.
SECOND_BATCH = 4
ARRIVAL_JOBS = [
    matching.stream_match_headers,
    facts.stream_daily_totals,
    monitoring.stream_feed_health,
]


@pytest.mark.parametrize(
    ("job", "table", "published"),
    [
        (dimensions.stream_latest_version, ACCOUNT_LOG, False),
        (dimensions.stream_build_history, EVENTS, False),
        (facts.stream_load_facts, INVOICE_LINES, False),
        (facts.stream_daily_totals, INVOICE_LINES, True),
        (facts.stream_stock_balance, STOCK_COUNTS, True),
    ],
)
def test_a_stream_resumes_after_a_stop_and_counts_redeliveries_once(
    spark, awkward, output, job, table, published
):
    with stopped_at_commit(SECOND_BATCH, published=published):
        job(spark, awkward, output)
    rows = table.read(spark, awkward)
    rows.where(F.hash(*rows.columns) % 2 == 0).write.parquet(
        f"{output}/inbox/{table.name}/out-of-turn"
    )
    assert_matches_sql(job(spark, awkward, output), job, awkward)
    assert Store(spark, output).progress["batch_id"] >= 2


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize(
    ("job", "commit_no"),
    [
        (matching.stream_match_headers, SECOND_BATCH),
        (monitoring.stream_feed_health, SECOND_BATCH),
        (monitoring.stream_feed_health, SECOND_BATCH + 1),
    ],
)
def test_a_stream_of_arrivals_resumes_after_a_stop(
    spark, awkward, output, job, commit_no, published
):
    with stopped_at_commit(commit_no, published=published):
        job(spark, awkward, output)
    assert_matches_sql(job(spark, awkward, output), job, awkward)


@pytest.mark.parametrize("job", ARRIVAL_JOBS)
def test_a_delivery_that_was_not_recorded_counts_once(spark, awkward, output, job):
    with stopped_at_commit(SECOND_BATCH - 1):
        job(spark, awkward, output)
    assert_matches_sql(job(spark, awkward, output), job, awkward)


def test_matches_span_deliveries_and_include_the_last_line(spark, tmp_path, output):
    def at(minutes: int, microseconds: int = 0):
        return day(2) + timedelta(minutes=minutes, microseconds=microseconds)

    arrivals = [at(-60, -1), at(-60), at(60), at(60, 1)]
    lines = [
        {"line_id": number, "invoice_id": 7, "loaded_at": time}
        for number, time in enumerate(arrivals)
    ]
    headers = [{"invoice_id": 7, "revision": 1, "loaded_at": at(0)}]
    source = write_warehouse(tmp_path / "source", invoice_lines=lines, invoices=headers)
    matches = matching.stream_match_headers(spark, source, output)
    assert_rows_equal(
        matches.select("line_id", "wait_seconds"),
        [(0, None), (1, 3600), (2, -3600), (3, None)],
    )


def test_lines_wait_for_a_lagging_header_feed(spark, tmp_path, output):
    def deliver(name: str, **rows: list[dict]) -> Store:
        source = write_warehouse(tmp_path / name, **rows)
        for table in rows:
            TABLES[table].read(spark, source).write.parquet(
                str(tmp_path / "inbox" / table / name)
            )
        matching.follow_lines_and_headers(spark, str(tmp_path / "inbox"), output)
        return Store(spark, output)

    lines = [
        {"line_id": number, "invoice_id": number, "loaded_at": day(number)}
        for number in (1, 2, 5)
    ]
    headers = [
        {"invoice_id": number, "revision": 1, "loaded_at": day(number)}
        for number in (1, 4)
    ]
    assert deliver("first", invoice_lines=lines).read("settled").isEmpty()

    store = deliver("second", invoices=headers, invoice_lines=lines[:1])
    assert_rows_equal(
        store.read("settled").select("line_id", "is_orphan"), [(1, False), (2, True)]
    )
    assert_rows_equal(store.read("provisional").select("line_id"), [(5,)])

    late_line = {"line_id": 4, "invoice_id": 4, "loaded_at": day(4)}
    late_header = {"invoice_id": 2, "revision": 1, "loaded_at": day(2)}
    store = deliver("third", invoices=[late_header], invoice_lines=[late_line])
    assert_rows_equal(
        store.read("settled").select("line_id", "is_orphan"),
        [(1, False), (2, False), (4, False)],
    )


def test_a_rerun_after_one_late_row_equals_a_fresh_run(spark, tmp_path):
    def warehouse(name: str, days: list[int]) -> str:
        rows = [
            {
                **dict.fromkeys(
                    [
                        "line_id",
                        "change_id",
                        "count_id",
                        "event_id",
                        "revision",
                        "on_hand",
                    ],
                    number,
                ),
                **dict.fromkeys(
                    ["loaded_at", "sold_at", "changed_at", "counted_at", "ts"],
                    day(number),
                ),
                **dict.fromkeys(
                    ["invoice_id", "account_id", "product_id", "user_id"], number % 2
                ),
                **{
                    "depot_code": "D",
                    "op": "U",
                    "event_type": str(number == 3),
                    "amount": Decimal(number),
                },
            }
            for number in days
        ]
        tables = ["invoice_lines", "invoices", "account_log", "stock_counts", "events"]
        return write_warehouse(tmp_path / name, **dict.fromkeys(tables, rows))

    days = [1, 2, 2, 4, 5, 9, 10]
    before = warehouse("before", days)
    after = warehouse("after", [*days, 3])

    def rerun(job) -> None:
        output = str(tmp_path / job.__name__)
        job(spark, before, output)
        assert_matches_sql(job(spark, after, output), job, after)

    run_concurrently(spark, rerun, JOBS_BY_TOPIC["Streams"])


def test_micro_batches_leave_no_scratch_tables(spark, tmp_path, output):
    changes = [
        {"change_id": n, "account_id": n % 3, "op": "U", "changed_at": day(n)}
        for n in range(1, 11)
    ]
    log = ACCOUNT_LOG.read(
        spark, write_warehouse(tmp_path / "source", account_log=changes)
    )
    log.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "inbox" / "account_log" / "backlog")
    )
    before = list_scratch_tables(spark)
    with configured(spark, {MAX_BATCH_BYTES_SETTING: "1"}):
        dimensions.follow_account_changes(spark, str(tmp_path / "inbox"), output)
    assert (
        Store(spark, output).progress["batch_id"] == 9
        and list_scratch_tables(spark) == before
    )
    assert_rows_equal(
        Store(spark, output).read("dim_account").select("change_id"),
        [(8,), (9,), (10,)],
    )


@pytest.mark.parametrize("job", ARRIVAL_JOBS)
def test_deliveries_larger_than_a_batch_lose_nothing(spark, tmp_path, output, job):
    times = [day(number) for number in (9, 1, 3, 2, 8, 1)]
    lines = [
        {"line_id": n, "invoice_id": 7, "sold_at": day(1), "loaded_at": time}
        for n, time in enumerate(times)
    ]
    headers = [
        {"invoice_id": 7, "revision": n, "loaded_at": time}
        for n, time in enumerate(times)
    ]
    source = write_warehouse(tmp_path / "source", invoice_lines=lines, invoices=headers)
    with configured(
        spark, {MAX_BATCH_BYTES_SETTING: "1", "spark.sql.files.maxRecordsPerFile": "2"}
    ):
        assert_matches_sql(job(spark, source, output), job, source)
    assert Store(spark, output).progress["batch_id"] >= DEFAULT_BATCHES


def test_a_follower_takes_files_from_any_producer(spark, awkward, tmp_path, output):
    timeline = build_version_timeline(ACCOUNT_VERSIONS.read(spark, awkward))
    follow = partial(
        facts.follow_lines,
        spark,
        str(tmp_path),
        output,
        timeline,
        PRODUCTS.read(spark, awkward),
    )
    follow()
    assert Store(spark, output).tables == []

    lines = INVOICE_LINES.read(spark, awkward).dropna()
    lines.write.parquet(str(tmp_path / "invoice_lines" / "monday"))
    follow()
    assert_rows_equal(
        Store(spark, output).read("fact_line").select(lines.columns),
        lines.distinct().collect(),
    )


def test_an_output_without_its_checkpoint_is_refused(spark, tmp_path, output):
    with Store(spark, output).commit(batch_id=5):
        pass
    with pytest.raises(PublishConflict, match="has lost its _checkpoint"):
        facts.follow_daily_totals(spark, str(tmp_path), output)
