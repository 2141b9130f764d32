"""Nightly data quality audit of the whole warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import SchemaMismatch
from starwright.functions.aggregates import sum_counts
from starwright.functions.conditions import any_of, is_distinct_from, all_not_null
from starwright.functions.numbers import null_to_zero
from starwright.operators.relational import (
    explode_labelled_rows,
    lookup_join,
    union_by_name,
)
from starwright.plans.audits.integrity import is_line_amount_consistent
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize
from starwright.sources.staging import read_current_invoices, read_deduplicated_lines
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    INVOICE_LINES,
    INVOICES,
    PRODUCTS,
    read_and_validate_tables,
)

LINE_CHECKS = (
    "line_repeats",
    "line_invoice",
    "line_product",
    "line_account",
    "line_amount",
)


def audit_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the standard data quality checks on the warehouse and publish a scorecard.

    Writes ``scorecard``, with the checked and failed record counts per check, and ``findings``, with the
    key of each failing record and its number of ``failures``. A rerun overwrites both tables.
    """
    lines = INVOICE_LINES.check_columns(spark.read.parquet(INVOICE_LINES.path(source)))
    invoices, products, accounts, versions = read_and_validate_tables(
        spark, source, INVOICES, PRODUCTS, ACCOUNTS, ACCOUNT_VERSIONS
    )
    parents = {"invoice_id": invoices, "product_id": products, "account_id": accounts}
    headers = read_current_invoices(spark, source, "total")
    with Store(spark, output).commit() as commit:
        line_count, orphans = _check_line_keys(lines, parents)
        findings = [
            _check_duplicate_lines(lines),
            _check_lines(lines, orphans),
            _check_invoice_totals(
                headers, read_deduplicated_lines(spark, source, "invoice_id", "amount")
            ),
            _check_product_hierarchy(products),
            _check_open_versions(versions),
        ]
        checked_counts = [
            create_literal_df(
                spark,
                [(check, line_count) for check in LINE_CHECKS],
                "check_name string, checked bigint",
            ),
            _count_checked_records(
                invoices, F.count_distinct("invoice_id"), "invoice_total"
            ),
            _count_checked_records(
                products, F.count_distinct("subcategory"), "product_hierarchy"
            ),
            _count_checked_records(
                versions, F.count_distinct("account_id"), "open_versions"
            ),
        ]
        findings_df = commit.replace(
            "findings", union_by_name(findings).where(F.col("failures") > 0)
        )
        scores = union_by_name([*checked_counts, findings_df]).groupBy("check_name")
        scores = scores.agg(
            sum_counts("checked").alias("checked"),
            sum_counts("failures").alias("failed"),
        )
        return commit.replace(
            "scorecard", scores.withColumn("passed", F.col("failed") == 0)
        )


def _check_line_keys(
    lines: DataFrame, parents: dict[str, DataFrame]
) -> tuple[int, dict[str, DataFrame]]:
    """Count the lines, validate required columns and find orphaned foreign key values in a single scan."""
    child_keys = lines.withColumn("is_complete", all_not_null(*INVOICE_LINES.required))
    child_keys = child_keys.unpivot("is_complete", list(parents), "column_name", "key")
    parent_keys = (
        df.select(F.lit(name), name).toDF("column_name", "key")
        for name, df in parents.items()
    )
    parent_keys = (
        union_by_name(parent_keys).dropna().withColumn("is_matched", F.lit(True))
    )
    key_counts = union_by_name(
        [child_keys.withColumn("is_matched", F.lit(False)), parent_keys]
    ).groupBy("column_name", "key")
    key_counts = key_counts.agg(
        F.bool_or("is_matched").alias("is_matched"),
        F.count("is_complete").alias("lines"),
        F.count_if("is_complete").alias("complete"),
    )
    # Collapse each column's matched keys into one row, so little more than the unmatched keys is materialized.
    key_counts = key_counts.groupBy(
        "column_name",
        "is_matched",
        F.when(~F.col("is_matched"), F.col("key")).alias("key"),
    )
    totals = [sum_counts(name).alias(name) for name in ("lines", "complete")]
    key_counts = materialize(key_counts.agg(*totals), "key-tally")
    unpivoted_count, complete_count = key_counts.agg(*totals).first()
    if complete_count < unpivoted_count:
        raise SchemaMismatch(
            f"{INVOICE_LINES.name}: null in a required column ({', '.join(INVOICE_LINES.required)})"
        )
    unmatched_df = key_counts.where(~F.col("is_matched"))
    orphans = {
        name: unmatched_df.where(F.col("column_name") == name).select(
            F.col("key").alias(name)
        )
        for name in parents
    }
    return unpivoted_count // len(parents), orphans


def _check_duplicate_lines(lines: DataFrame) -> DataFrame:
    return _build_check_results(
        lines.groupBy("line_id").count(), "line_id", line_repeats=F.col("count") - 1
    )


def _check_lines(lines: DataFrame, orphans: dict[str, DataFrame]) -> DataFrame:
    """Check each line's foreign keys and amount.

    Joins only to the orphaned keys, which, unlike the parent tables, are usually small enough to broadcast.
    """
    flagged_df = lines
    for key, orphan_keys in orphans.items():
        flagged_df = lookup_join(
            flagged_df,
            orphan_keys.withColumn(f"orphaned_{key}", F.lit(True)),
            [key],
            nulls_match=True,
        )
    failure_conditions = {
        "line_invoice": F.col("orphaned_invoice_id"),
        "line_product": F.col("orphaned_product_id"),
        "line_account": F.col("orphaned_account_id"),
        "line_amount": ~is_line_amount_consistent().eqNullSafe(True),
    }
    failed_lines = flagged_df.where(any_of(failure_conditions.values())).groupBy(
        "line_id"
    )
    failed_lines = failed_lines.agg(
        *(
            F.count_if(condition).alias(check)
            for check, condition in failure_conditions.items()
        )
    )
    return _build_check_results(
        failed_lines, "line_id", **{check: F.col(check) for check in failure_conditions}
    )


def _check_invoice_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    line_totals = lines.groupBy("invoice_id").agg(F.sum("amount").alias("amount"))
    is_mismatch = is_distinct_from(F.col("total"), null_to_zero("amount"))
    return _build_check_results(
        headers.join(line_totals, "invoice_id", "left"),
        "invoice_id",
        invoice_total=is_mismatch,
    )


def _check_product_hierarchy(products: DataFrame) -> DataFrame:
    subcategories = products.where(F.isnotnull("subcategory")).groupBy("subcategory")
    subcategories = subcategories.agg(F.count_distinct("category").alias("categories"))
    return _build_check_results(
        subcategories, "subcategory", product_hierarchy=F.col("categories") > 1
    )


def _check_open_versions(versions: DataFrame) -> DataFrame:
    open_version_counts = (
        versions.where(F.isnull("valid_to")).groupBy("account_id").count()
    )
    return _build_check_results(
        open_version_counts, "account_id", open_versions=F.col("count") > 1
    )


def _build_check_results(df: DataFrame, key: str, **failures: Column) -> DataFrame:
    """Return one row per record and check. Each ``failures`` value is a failure count or a boolean failure flag."""
    checks = {
        name: {"failures": count.cast("bigint")} for name, count in failures.items()
    }
    return df.select(key, explode_labelled_rows("check_name", checks)).select(
        "check_name",
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        "failures",
    )


def _count_checked_records(
    df: DataFrame, count_expr: Column, check_name: str
) -> DataFrame:
    return df.agg(F.lit(check_name).alias("check_name"), count_expr.alias("checked"))
