"""Tests for the tables that remodelling jobs publish in addition to their returned DataFrame."""

import pytest
from pyspark.sql import functions as F

from starwright.errors import SchemaMismatch
from starwright.operators.history import find_validity_errors
from starwright.plans.audits.scorecard import audit_warehouse
from starwright.plans.dimensions.attributes import (
    extract_dimension,
    junk_dimension,
    pivot_attributes,
)
from starwright.plans.dimensions.members import assign_keys, infer_members
from starwright.plans.facts.invoices import allocate_freight
from starwright.plans.history.lookups import mini_dimension, rekey_late_changes
from starwright.plans.history.repair import repair_history
from starwright.sources.staging import read_current_invoices, read_deduplicated_lines
from starwright.sources.store import Store
from starwright.sources.tables import ACCOUNT_VERSIONS
from tests.compare import assert_rows_equal, collect_sorted
from tests.warehouses import day, write_warehouse


def test_audit_findings_match_failure_counts_after_rerun(spark, awkward, output):
    audit_warehouse(spark, awkward, output)
    failed_checks = (
        audit_warehouse(spark, awkward, output)
        .where(~F.col("passed"))
        .select("check_name", "failed")
    )
    findings = Store(spark, output).read("findings")
    assert failed_checks.count() == 8
    assert_rows_equal(
        findings.groupBy("check_name").agg(F.sum("failures")),
        collect_sorted(failed_checks),
    )


def test_audit_rejects_nulls_in_required_columns(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="null in a required column"):
        audit_warehouse(
            spark,
            write_warehouse(
                tmp_path / "source", invoice_lines=[{"line_id": 1, "invoice_id": 1}]
            ),
        )


def test_member_keys_are_stable_across_loads(spark, tmp_path, output):
    def load_accounts(source_name: str, account_ids: range) -> dict[int, int]:
        versions = [
            {"account_sk": key, "account_id": 5, "valid_from": day(key)}
            for key in (3, 10)
        ]
        extract = [{"account_id": account_id} for account_id in account_ids]
        source = write_warehouse(
            tmp_path / source_name, accounts=extract, account_versions=versions
        )
        return dict(
            collect_sorted(
                assign_keys(spark, source, output).select("account_id", "member_key")
            )
        )

    first_keys = load_accounts("first", range(5, 9))
    second_keys = load_accounts("second", range(8))
    assert first_keys[5] == 3 and sorted(first_keys.values()) == [3, 11, 12, 13]
    assert first_keys.items() <= second_keys.items() and sorted(
        second_keys.values()
    ) == [3, *range(11, 19)]


def test_infer_members_is_idempotent(spark, awkward, output):
    first_result = collect_sorted(infer_members(spark, awkward, output))
    assert_rows_equal(infer_members(spark, awkward, output), first_result)


def test_invoices_reference_junk_dimension(spark, awkward, output):
    dimension = junk_dimension(spark, awkward, output)
    facts = Store(spark, output).read("fact_invoice")
    assert not {"status", "channel", "terms", "rush", "is_rush"} & set(facts.columns)
    key_counts = facts.where("junk_key > 0").groupBy("junk_key").count()
    assert_rows_equal(
        key_counts, collect_sorted(dimension["junk_key", "invoice_count"])
    )


def test_invoices_reference_depot_dimension(spark, awkward, output):
    dimension = extract_dimension(spark, awkward, output)
    facts = Store(spark, output).read("fact_invoice")
    assert not {"depot_code", "depot_name", "depot_region", "time_zone"} & set(
        facts.columns
    )
    assert_rows_equal(
        facts.groupBy("depot_key").count(),
        collect_sorted(dimension["depot_key", "invoice_count"]),
    )
    assert_rows_equal(
        dimension.where("depot_key <= 0").select("depot_key", "depot_code"),
        [(-1, None)],
    )


def test_every_line_references_credit_profile(spark, awkward, output):
    dimension = mini_dimension(spark, awkward, output)
    joined = Store(spark, output).read("fact_line").join(dimension, "profile_key")
    assert_rows_equal(
        joined.select("line_id"),
        collect_sorted(read_deduplicated_lines(spark, awkward, "line_id")),
    )
    assert_rows_equal(
        dimension.where("profile_key <= 0").select("profile_key", "limit_band"),
        [(-1, None)],
    )


def test_only_latest_invalid_values_of_known_products_are_quarantined(
    spark, tmp_path, output
):
    entries = [
        (1, "weight_g", "old junk"),
        (1, "weight_g", "12 kg"),
        (1, "color", "red"),
        (2, "weight_g", "stray"),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "product_id": product_id,
            "attr_name": name,
            "attr_value": value,
        }
        for entry_id, (product_id, name, value) in enumerate(entries)
    ]
    source = write_warehouse(
        tmp_path / "source", products=[{"product_id": 1}], product_attributes=entries
    )
    pivot_attributes(spark, source, output)
    assert_rows_equal(
        Store(spark, output).read("quarantine").select("attr_value"), [("12 kg",)]
    )


def test_allocated_and_unallocated_freight_reconcile_with_invoices(
    spark, awkward, output
):
    allocated_freight = (
        allocate_freight(spark, awkward, output)
        .groupBy("invoice_id")
        .agg(F.sum("freight_share").alias("freight"))
    )
    all_freight = allocated_freight.where("freight <> 0").union(
        Store(spark, output).read("unallocated_freight")
    )
    assert_rows_equal(
        all_freight,
        collect_sorted(
            read_current_invoices(spark, awkward, "freight").where("freight <> 0")
        ),
    )


def test_corrections_reverse_and_rebook_amounts_to_correct_segment(
    spark, awkward, output
):
    lines = rekey_late_changes(spark, awkward, output).collect()
    expected = [
        (line.line_id, "rebooking", line.right_segment, line.amount) for line in lines
    ]
    expected += [
        (line.line_id, "reversal", line.booked_segment, line.amount and -line.amount)
        for line in lines
    ]
    assert lines
    assert_rows_equal(
        Store(spark, output)
        .read("corrections")
        .select("line_id", "entry", "segment", "amount"),
        expected,
    )


def test_repaired_history_is_valid_and_maps_every_original_key(spark, awkward, output):
    repaired = repair_history(spark, awkward, output)
    assert find_validity_errors(repaired, ["account_id"], "account_sk").isEmpty()
    repaired_versions = collect_sorted(
        repaired.select("account_id", "valid_from", "account_sk")
    )
    original_versions = collect_sorted(
        ACCOUNT_VERSIONS.read(spark, awkward).select(
            "account_id", "valid_from", "account_sk"
        )
    )
    expected = [
        (
            row[2],
            max(version for version in repaired_versions if version[:2] <= row[:2])[2],
        )
        for row in original_versions
    ]
    assert_rows_equal(Store(spark, output).read("key_map"), expected)
