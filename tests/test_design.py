"""Tests for star schema proposals, file layouts and aggregate tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwright.plans.design.aggregates import build_aggregates, choose_aggregates
from starwright.plans.design.layout import relayout_fact_table
from starwright.plans.design.proposal import TABLES, propose, propose_star_schema
from starwright.sources.store import Store
from starwright.sources.tables import INVOICE_LINES
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted


@pytest.mark.parametrize("sample", ["medium_sample", "large_sample"])
def test_proposal_infers_sample_star_schema(spark, request, sample):
    rows = propose_star_schema(spark, request.getfixturevalue(sample)).collect()
    proposal = {f"{row.source_table}.{row.column_name}": row for row in rows}
    assert {row.source_table: (row.table_kind, row.grain) for row in rows} == {
        "accounts": ("dimension", "account_id"),
        "products": ("dimension", "product_id"),
        "account_log": ("history", "account_id,changed_at"),
        "account_versions": ("history", "account_id,valid_from"),
        "invoices": ("fact", "invoice_id,revision"),
        "invoice_lines": ("fact", "invoice_id,line_no"),
        "stock_counts": ("fact", "depot_code,product_id,counted_at"),
        "shipment_events": ("fact", "invoice_id,milestone"),
        "budget_sheet": ("fact", "account_id,budget_year,department"),
    }
    assert proposal["invoice_lines.product_id"].refers_to == "dim_products"
    assert (
        proposal["invoices.depot_name"].target_table
        == proposal["stock_counts.depot_code"].refers_to
    )
    assert proposal["products.category"].role == "hierarchy_level"
    assert proposal["budget_sheet.m03"].role == "measure_to_unpivot"
    assert proposal["accounts.segment"].history_type == "versioned"
    assert proposal["account_log.risk_score"].history_type == "mini_dimension"


def test_detects_high_cardinality_embedded_dimension(spark):
    columns = {
        "store_code": F.col("id") % 5000,
        "store_name": F.col("id") % 5000 * 7,
        "region": F.col("id") % 50,
    }
    sales_df = spark.range(60_000).withColumns(
        {name: value.cast("string") for name, value in columns.items()}
    )
    proposal_df = propose(spark, {"sales": sales_df}).where("column_name <> 'id'")
    expected = [("store_code", "fact_sales", "dim_store_code")]
    expected += [(name, "dim_store_code", None) for name in ("store_name", "region")]
    assert_rows_equal(
        proposal_df.select("column_name", "target_table", "refers_to"), expected
    )


def test_detects_three_column_composite_key_and_exact_row_counts(spark):
    key_columns = {
        name: (F.col("id") / 30**position % 30).cast("int")
        for position, name in enumerate("abc")
    }
    tables = {
        "cube": spark.range(27_000).withColumns(key_columns),
        "keyless": spark.range(26_999).selectExpr("id / 7 AS x"),
    }
    proposal_df = propose(spark, {name: df.drop("id") for name, df in tables.items()})
    assert_rows_equal(
        proposal_df.select("grain", "row_count").distinct(),
        [("a,b,c", 27_000), ("", 26_999)],
    )


@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_proposal_maps_every_column_of_edge_case_tables(spark, request, warehouse):
    proposal_df = propose_star_schema(spark, request.getfixturevalue(warehouse)).dropna(
        subset=["target_table", "role"]
    )
    expected = [(table.name, column) for table in TABLES for column in table.columns()]
    assert_rows_equal(proposal_df.select("source_table", "column_name"), expected)


@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_relayout_preserves_rows(spark, request, output, warehouse):
    source = request.getfixturevalue(warehouse)
    lines = collect_sorted(INVOICE_LINES.read(spark, source))
    assert sum(
        partition.row_count
        for partition in relayout_fact_table(spark, source, output).collect()
    ) == len(lines)
    assert_rows_equal(Store(spark, output).read("fact_line"), lines)


def test_partitions_and_files_scale_with_data_volume(spark, medium_sample, output):
    assert {
        row.folder_period for row in relayout_fact_table(spark, medium_sample).collect()
    } == {"year"}
    partitions = relayout_fact_table(
        spark, medium_sample, output, target_file_bytes=8000
    ).collect()
    assert {(row.folder_period, row.sorted_by) for row in partitions} == {
        ("month", "product_id")
    }

    paths = Store(spark, output).read("fact_line").inputFiles()
    ids_per_file = [
        pq.ParquetFile(path).read()["product_id"].drop_null().to_pylist()
        for path in paths
    ]
    assert len(ids_per_file) > len(partitions) and all(
        product_ids == sorted(product_ids) for product_ids in ids_per_file
    )
    assert max(map(len, ids_per_file)) < 3 * sum(map(len, ids_per_file)) / len(
        ids_per_file
    )


@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_rolled_up_aggregates_match_direct_aggregation(
    spark, request, output, warehouse
):
    source = request.getfixturevalue(warehouse)
    row_counts_df = build_aggregates(spark, source, output).select("row_count")
    assert_rows_equal(
        row_counts_df,
        collect_sorted(choose_aggregates(spark, source).select("view_rows")),
    )
    store = Store(spark, output)
    for aggregate_df in map(store.read, store.tables):
        columns = ", ".join(
            [*aggregate_df.columns[:-2], "count(*), coalesce(sum(amount), 0)"]
        )
        lines_query = "SELECT DISTINCT *, date_trunc('month', sold_at)::DATE AS month_start FROM invoice_lines"
        assert_rows_equal(
            aggregate_df,
            connect_duckdb(source)
            .execute(f"SELECT {columns} FROM ({lines_query}) GROUP BY ALL")
            .fetchall(),
        )
