"""Test month-end close, key remapping, archiving and PII erasure with interruptions and reruns."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.plans.loads import upkeep
from starwright.plans.loads.ledger import close_monthly_books, post_revisions
from starwright.plans.loads.upkeep import (
    archive_old_facts,
    erase_pii,
    erase_deleted_accounts,
    remap_fact_keys,
)
from starwright.sources.staging import read_deduplicated_lines
from starwright.sources.store import Store
from starwright.sources.tables import INVOICES
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted
from tests.faults import stopped_at_commit
from tests.warehouses import day, write_warehouse


def test_corrections_post_to_open_month(spark, tmp_path, output):
    def post_to_ledger(name: str, *revisions: tuple) -> list[tuple]:
        rows = [
            {
                "invoice_id": invoice_id,
                "revision": revision,
                "status": status,
                "total": Decimal(total),
            }
            | {"issued_at": day(5), "loaded_at": datetime(2024, month, 9)}
            for invoice_id, revision, month, status, total in revisions
        ]
        ledger_df = close_monthly_books(
            spark, write_warehouse(tmp_path / name, invoices=rows), output, batches=1
        )
        return collect_sorted(
            ledger_df.select(
                "invoice_id", "revision", F.month("posting_month"), "amount"
            )
        )

    revisions = [
        (1, 1, 1, "open", 10),
        (1, 3, 2, "open", 12),
        (1, 2, 3, "open", 99),
        (1, 4, 3, "void", 12),
    ]
    expected = [(1, 1, 1, 10), (1, 3, 2, -10), (1, 3, 2, 12), (1, 4, 3, -12)]
    assert post_to_ledger("on time", *revisions) == expected
    assert post_to_ledger("slipped in", *revisions, (2, 1, 1, "open", 5)) == [
        *expected,
        (2, 1, 3, 5),
    ]
    totals_df = (
        Store(spark, output)
        .read("monthly_totals")
        .withColumn("posting_month", F.month("posting_month"))
    )
    assert_rows_equal(totals_df, [(1, 10, 0), (2, 2, 2), (3, -7, -7)])


def test_ledger_resumes_and_ignores_replayed_revisions(spark, awkward, output):
    with stopped_at_commit(2):
        close_monthly_books(spark, awkward, output)
    committed_paths = Store(spark, output).paths("ledger")
    close_monthly_books(spark, awkward, output)
    with Store(spark, output).commit() as commit:
        post_revisions(commit, INVOICES.read(spark, awkward))
    assert_matches_sql(
        Store(spark, output).read("ledger"), close_monthly_books, awkward
    )
    assert set(committed_paths) < set(Store(spark, output).paths("ledger"))


def test_remapping_rewrites_only_partitions_with_retired_keys(spark, tmp_path, output):
    history = [(1, 1, "Oslo"), (2, 2, "Oslo "), (3, 3, "Rome"), (4, 3, "Bern")]
    versions = [
        {"account_sk": key, "account_id": 1, "valid_from": day(n), "city": city}
        for key, n, city in history
    ]
    month_key_pairs = [(1, 1), (1, 99), (1, None), (2, 2), (2, 4), (None, 3)]
    facts = [
        {"fact_id": i, "sale_date": month and date(2024, month, 9), "account_sk": key}
        for i, (month, key) in enumerate(month_key_pairs)
    ]
    source = write_warehouse(
        tmp_path / "source", account_versions=versions, sales_facts=facts
    )
    with stopped_at_commit(2):
        remap_fact_keys(spark, source, output)
    store_before = Store(spark, output)

    expected = [
        (0, 1, False),
        (1, 99, False),
        (2, None, False),
        (3, 1, True),
        (4, 4, True),
        (5, 4, True),
    ]
    for _ in range(2):
        assert_rows_equal(
            remap_fact_keys(spark, source, output).select(
                "fact_id", "account_sk", "restated"
            ),
            expected,
        )
        unchanged_paths = set(store_before.paths("fact_sales")) & set(
            Store(spark, output).paths("fact_sales")
        )
        assert list(unchanged_paths) == store_before.paths("fact_sales", ["2024-01-01"])


def test_every_line_is_either_live_or_archived(spark, awkward, output):
    with stopped_at_commit(3):
        archive_old_facts(spark, awkward, output)
    for _ in range(2):
        assert_matches_sql(
            archive_old_facts(spark, awkward, output), archive_old_facts, awkward
        )
    store = Store(spark, output)
    assert_rows_equal(
        store.read("live").union(store.read("archive")),
        collect_sorted(read_deduplicated_lines(spark, awkward)),
    )


def test_archiving_aborts_when_totals_do_not_reconcile(
    spark, awkward, output, monkeypatch
):
    original_daily_totals = upkeep._daily_totals
    monkeypatch.setattr(
        upkeep, "_daily_totals", lambda lines: original_daily_totals(lines).limit(1)
    )
    with pytest.raises(IntegrityError):
        archive_old_facts(spark, awkward, output)
    assert Store(spark, output).tables == ["live"]


def test_pii_erasure_is_atomic_and_idempotent(spark, awkward, output):
    with stopped_at_commit(1):
        erase_deleted_accounts(spark, awkward, output)
    assert Store(spark, output).tables == []

    assert (
        erase_deleted_accounts(spark, awkward, output)
        .agg(F.sum("erased_values"))
        .first()[0]
        > 0
    )
    store = Store(spark, output)
    erased_dfs = {table: store.read(table) for table in store.tables}
    assert_rows_equal(
        erased_dfs["invoices"].drop("note"),
        collect_sorted(INVOICES.read(spark, awkward).drop("note")),
    )
    assert_rows_equal(
        erase_pii(store, erased_dfs).select("erased_values").distinct(), [(0,)]
    )
    assert all(
        collect_sorted(store.read(table)) == collect_sorted(df)
        for table, df in erased_dfs.items()
    )
