"""Tests for load jobs with interruptions, replays, late-arriving rows and invalid input."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.errors import IntegrityError, SchemaMismatch
from starwright.plans.loads import star
from starwright.plans.loads.accounts import (
    load_account_dimension,
    merge_account_changes,
    merge_full_extract,
)
from starwright.plans.loads.extracts import load_payment_extract, load_shipment_payloads
from starwright.plans.loads.lines import (
    backfill_late_partitions,
    publish_validated_loads,
)
from starwright.plans.loads.revisions import (
    refresh_monthly_summary,
    refresh_summary,
    upsert_headers,
    upsert_invoice_headers,
)
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    INVOICES,
    PAYMENT_EXTRACT,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted
from tests.faults import stopped_at_commit
from tests.warehouses import day, write_warehouse


def read_store_tables(spark, output: str) -> dict[str, list[tuple]]:
    store = Store(spark, output)
    return {table: collect_sorted(store.read(table)) for table in store.tables}


def make_invoice_line(
    line_id: int, sold_at: datetime, loaded_at: datetime, product_id: int = 1
) -> dict:
    timestamps = {"sold_at": sold_at, "loaded_at": loaded_at}
    return {
        "line_id": line_id,
        "invoice_id": 1,
        "product_id": product_id,
        "amount": Decimal(1),
        **timestamps,
    }


@pytest.mark.parametrize(
    ("job", "table", "merge"),
    [
        (load_account_dimension, ACCOUNT_LOG, merge_account_changes),
        (upsert_invoice_headers, INVOICES, upsert_headers),
        (refresh_monthly_summary, INVOICES, refresh_summary),
    ],
)
def test_batch_load_resumes_and_replay_is_idempotent(
    spark, awkward, output, job, table, merge
):
    with stopped_at_commit(2):
        job(spark, awkward, output)
    resumed = job(spark, awkward, output)
    assert_matches_sql(resumed, job, awkward)

    with Store(spark, output).commit() as commit:
        merge(commit, table.read(spark, awkward).where(F.year("loaded_at") == 2023))
    assert_rows_equal(job(spark, awkward, output), collect_sorted(resumed))


def test_surrogate_keys_are_stable_and_never_reused(spark, tmp_path, output):
    change_log = []

    def load_changes(*changes: tuple[int, str]) -> dict[int, int]:
        loaded_at = day(20 + len(change_log))
        for change_day, city in changes:
            change = {
                "account_id": 1,
                "op": "U",
                "changed_at": day(change_day),
                "city": city,
                "loaded_at": loaded_at,
            }
            change_log.append({"change_id": len(change_log), **change})
        dimension = load_account_dimension(
            spark,
            write_warehouse(tmp_path / str(len(change_log)), account_log=change_log),
            output,
            1,
        )
        return dict(
            collect_sorted(dimension.select(F.dayofmonth("valid_from"), "account_sk"))
        )

    assert load_changes((1, "A")) == {None: -1, 1: 1}
    assert load_changes((5, "B")) == {None: -1, 1: 1, 5: 2}
    assert load_changes((5, "A")) == {None: -1, 1: 1}
    keys_after_split = load_changes((3, "C"))
    assert keys_after_split[1] == 1 and {keys_after_split[3], keys_after_split[5]} == {
        3,
        4,
    }


@pytest.fixture
def revised_invoices(tmp_path) -> str:
    """Write three days of revisions that void the largest January invoice and leave February empty."""
    revisions = [
        (1, 1, 1, 1, "open", 90),
        (1, 2, 1, 1, "open", 10),
        (1, 3, 2, 2, "open", 30),
        (1, 4, 1, 4, "open", 40),
        (2, 1, 3, 1, "void", 90),
        (2, 3, 3, 3, "paid", 35),
        (3, 1, 2, 1, "paid", 95),
    ]
    rows = [
        {
            "loaded_at": day(load_day),
            "invoice_id": invoice_id,
            "revision": revision,
            "issued_at": datetime(2023, month, 9),
            "status": status,
            "total": Decimal(total),
        }
        for load_day, invoice_id, revision, month, status, total in revisions
    ]
    return write_warehouse(tmp_path / "source", invoices=rows)


def test_upsert_logs_row_counts_per_batch(spark, revised_invoices, output):
    upsert_invoice_headers(spark, revised_invoices, output)
    batch_log = collect_sorted(Store(spark, output).read("batch_log"))
    assert [counts for _, *counts in batch_log] == [[4, 0, 0], [0, 1, 1], [0, 0, 0]]


def test_refresh_retracts_old_values_and_skips_unaffected_partitions(
    spark, revised_invoices, output
):
    with stopped_at_commit(2):
        refresh_monthly_summary(spark, revised_invoices, output)
    april_paths = Store(spark, output).paths("summary", ["2023-04-01"])
    summary = refresh_monthly_summary(spark, revised_invoices, output)
    monthly_totals = summary.select(F.month("month_start"), "total", "largest_total")
    assert_rows_equal(monthly_totals, [(1, 10, 10), (3, 35, 35), (4, 40, 40)])
    assert (
        april_paths
        and Store(spark, output).paths("summary", ["2023-04-01"]) == april_paths
    )


def test_invalid_batch_fails_after_valid_batches_are_committed(spark, tmp_path, output):
    rows = [
        {"invoice_id": 1, "revision": 1, "loaded_at": day(1)},
        {"invoice_id": 2, "loaded_at": day(9)},
    ]
    with pytest.raises(SchemaMismatch):
        upsert_invoice_headers(
            spark,
            write_warehouse(tmp_path / "source", invoices=rows),
            output,
            batches=2,
        )
    assert_rows_equal(Store(spark, output).read("headers").select("invoice_id"), [(1,)])


def test_full_extract_merge_preserves_history_and_is_idempotent(spark, awkward, output):
    with stopped_at_commit(1):
        merge_full_extract(spark, awkward, output)
    assert Store(spark, output).tables == []

    merge_full_extract(spark, awkward, output)
    merged = Store(spark, output).read("dim_account")
    first_snapshot = read_store_tables(spark, output)
    immutable_columns = [
        "account_sk",
        "account_id",
        "valid_from",
        "name",
        "segment",
        "city",
    ]
    assert (
        ACCOUNT_VERSIONS.read(spark, awkward)[immutable_columns]
        .exceptAll(merged[immutable_columns])
        .isEmpty()
    )
    assert merged.select("account_sk").distinct().count() == merged.count()
    current_accounts = merged.where("valid_to IS NULL").select("account_id")
    assert_rows_equal(
        current_accounts,
        collect_sorted(ACCOUNTS.read(spark, awkward).select("account_id")),
    )

    assert_rows_equal(
        merge_full_extract(spark, awkward, output).select("merge_action").distinct(),
        [("unchanged",)],
    )
    assert read_store_tables(spark, output) == first_snapshot


def test_full_extract_merge_rejects_duplicate_keys(spark, tmp_path, output):
    with pytest.raises(IntegrityError, match="repeats a key"):
        merge_full_extract(
            spark,
            write_warehouse(tmp_path / "source", accounts=[{"account_id": 1}] * 2),
            output,
        )


def test_backfill_rewrites_only_partitions_with_new_lines(spark, tmp_path, output):
    february = datetime(2024, 2, 1)
    late_arrival = datetime(2024, 12, 9)
    lines = [
        make_invoice_line(1, day(1), day(1)),
        make_invoice_line(2, february, february),
        make_invoice_line(3, day(2), late_arrival),
        make_invoice_line(3, day(2), late_arrival),
    ]
    source = write_warehouse(tmp_path / "source", invoice_lines=lines)
    with stopped_at_commit(2):
        backfill_late_partitions(spark, source, output)
    store_before = Store(spark, output)

    backfill_late_partitions(spark, source, output)
    store_after = Store(spark, output)
    unchanged_paths = set(store_before.paths("fact_line")) & set(
        store_after.paths("fact_line")
    )
    assert list(unchanged_paths) == store_after.paths("fact_line", ["2024-02-01"]) != []

    assert_matches_sql(
        backfill_late_partitions(spark, source, output),
        backfill_late_partitions,
        source,
    )
    assert Store(spark, output).paths("fact_line") == store_after.paths("fact_line")


def test_held_load_is_published_when_missing_product_arrives(spark, tmp_path, output):
    lines = [make_invoice_line(n, day(1), day(1)) for n in range(19)] + [
        make_invoice_line(19, day(1), day(1), 8),
        make_invoice_line(20, day(2), day(2), 9),
    ]

    def publish(*product_ids: int) -> dict[str, list[int]]:
        products = [{"product_id": product_id} for product_id in product_ids]
        source = write_warehouse(
            tmp_path / str(len(product_ids)), invoice_lines=lines, products=products
        )
        assert_matches_sql(
            publish_validated_loads(spark, source, output),
            publish_validated_loads,
            source,
        )
        stored_tables = read_store_tables(spark, output)
        return {
            table: [row[0] for row in stored_tables[table]]
            for table in ("fact_line", "quarantine", "held")
        }

    assert publish(1) == {
        "fact_line": list(range(19)),
        "quarantine": [19],
        "held": [20],
    }
    assert publish(1, 9) == {
        "fact_line": [*range(19), 20],
        "quarantine": [19],
        "held": [],
    }


def test_payments_are_parsed_or_quarantined_unchanged(spark, awkward, output):
    load_payment_extract(spark, awkward, output)
    outcomes = load_payment_extract(spark, awkward, output)
    store = Store(spark, output)
    raw_df = PAYMENT_EXTRACT.read(spark, awkward)
    invalid_df = raw_df.join(outcomes.where("outcome LIKE 'bad%'"), "row_id", "semi")
    assert_rows_equal(
        store.read("quarantine").select(raw_df.columns), collect_sorted(invalid_df)
    )
    assert (
        store.read("payments").count()
        == store.read("payments").select("payment_id").distinct().count()
        > 0
    )
    assert_rows_equal(
        store.read("load_counts").agg(F.sum("row_count")), [(raw_df.count(),)]
    )


def test_weights_are_converted_without_floating_point_error(spark, tmp_path, output):
    # Synthetic messages with extreme values, plus one with truncated JSON.
    expected_grams = {
        "0.0005": 1,
        "0.000" + "4" + "9" * 50: 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "-0.0": 0,
        "10E5": 10**9,
    }
    expected_grams |= {"1000000.00000000000000000001": None, "-1e-400": None, "[": None}
    messages = [
        {
            "message_id": message_id,
            "payload": f'{{"weight_kg": {raw_weight}}}',
            "loaded_at": day(1),
        }
        for message_id, raw_weight in enumerate(expected_grams)
    ]
    loaded = load_shipment_payloads(
        spark, write_warehouse(tmp_path / "source", shipment_events=messages), output
    )
    assert_rows_equal(
        loaded.select("message_id", "weight_g"), enumerate(expected_grams.values())
    )
    assert_rows_equal(
        Store(spark, output).read("quarantine").select("payload"),
        [('{"weight_kg": [}',)],
    )


def test_restarted_star_schema_build_matches_uninterrupted_build(
    spark, awkward, tmp_path, output
):
    star.rebuild_star_schema(spark, awkward, str(tmp_path / "undisturbed"))
    with stopped_at_commit(1):
        star.rebuild_star_schema(spark, awkward, output)
    assert Store(spark, output).tables == []
    star.rebuild_star_schema(spark, awkward, output)
    assert read_store_tables(spark, output) == read_store_tables(
        spark, str(tmp_path / "undisturbed")
    )


def test_star_schema_validation_detects_duplicate_dimension_keys_and_missing_facts(
    spark,
):
    facts = spark.range(3).withColumns(
        dict.fromkeys([*star.DIMENSION_KEYS.values(), "line_id", "amount"], F.col("id"))
    )
    dimensions = dict.fromkeys(star.DIMENSION_KEYS, facts)
    star.validate_foreign_keys(facts, dimensions)
    with pytest.raises(IntegrityError):
        star.validate_foreign_keys(
            facts, {**dimensions, "dim_product": facts.union(facts.limit(1))}
        )
    with pytest.raises(IntegrityError):
        star.reconcile(facts.limit(2), facts)
