"""Audits of grain, referential integrity, functional dependencies and business rules."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import all_not_null
from starwright.operators.integrity import (
    dependency_violations,
    grain_violations,
    reference_coverage,
    evaluate_rules,
    total_mismatches,
)
from starwright.operators.profiling import find_date_gaps
from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.staging import read_current_invoices, read_deduplicated_lines
from starwright.sources.tables import (
    ACCOUNTS,
    INVOICE_LINES,
    INVOICES,
    PRODUCTS,
    SHIPMENT_EVENTS,
    STOCK_COUNTS,
)

# Foreign keys that the warehouse does not enforce: (child table, foreign key, parent table, primary key).
FOREIGN_KEYS = (
    (INVOICE_LINES, "invoice_id", INVOICES, "invoice_id"),
    (INVOICE_LINES, "product_id", PRODUCTS, "product_id"),
    (INVOICE_LINES, "account_id", ACCOUNTS, "account_id"),
    (SHIPMENT_EVENTS, "invoice_id", INVOICES, "invoice_id"),
    (STOCK_COUNTS, "product_id", PRODUCTS, "product_id"),
    (ACCOUNTS, "parent_id", ACCOUNTS, "account_id"),
)
PRODUCT_DEPENDENCIES = {
    "subcategory": "category",
    "category": "department",
    "sku": "name",
}
TOTAL_TOLERANCE = Decimal("0.01")


def is_line_amount_consistent() -> Column:
    """Return whether a line's amount equals ``quantity * unit_price - discount``, or null if any input is null."""
    return F.col("amount") == F.col("quantity") * F.col("unit_price") - F.col(
        "discount"
    )


def audit_grain(spark: SparkSession, source: str) -> DataFrame:
    """List the ``(invoice_id, line_no)`` keys that occur in more than one fact row.

    The ``cause`` is a ``redelivery`` of the same line, a ``collision`` of different lines, or ``both``.
    Deduplication fixes a redelivery; a collision means that the declared grain is wrong.
    """
    violations = grain_violations(
        INVOICE_LINES.read(spark, source),
        ["invoice_id", "line_no"],
        INVOICE_LINES.identity,
    )
    return violations.withColumnRenamed("distinct_rows", "distinct_lines")


def audit_references(spark: SparkSession, source: str) -> DataFrame:
    """Count the matched, orphaned and null rows for each unenforced foreign key."""
    return union_by_name(
        reference_coverage(
            child.read(spark, source),
            foreign_key,
            parent.read(spark, source),
            primary_key,
        ).select(F.lit(f"{child.name}.{foreign_key}").alias("child_column"), "*")
        for child, foreign_key, parent, primary_key in FOREIGN_KEYS
    )


def audit_dependency(spark: SparkSession, source: str) -> DataFrame:
    """Find product hierarchy members with multiple parents, and SKUs that map to multiple product names."""
    return dependency_violations(PRODUCTS.read(spark, source), PRODUCT_DEPENDENCIES)


def audit_rules(spark: SparkSession, source: str) -> DataFrame:
    """For each business rule, count the invoice lines that pass, fail, or cannot be evaluated due to nulls."""
    columns = [
        "invoice_id",
        "account_id",
        "sold_at",
        "quantity",
        "unit_price",
        "discount",
        "amount",
        "loaded_at",
    ]
    lines = read_deduplicated_lines(spark, source, *columns)
    headers = read_current_invoices(
        spark, source, "account_id", "issued_at", "due_date"
    )
    headers = headers.withColumnRenamed("account_id", "header_account_id")
    rules = {
        "amount_adds_up": is_line_amount_consistent(),
        "quantity_nonzero": F.col("quantity") != 0,
        "loaded_after_sale": F.col("loaded_at") >= F.col("sold_at"),
        "account_matches_header": F.col("account_id") == F.col("header_account_id"),
        "day_matches_header": F.to_date("sold_at") == F.to_date("issued_at"),
        "due_after_sale": F.col("due_date") >= F.to_date("sold_at"),
    }
    return evaluate_rules(lookup_join(lines, headers, ["invoice_id"]), rules)


def audit_totals(spark: SparkSession, source: str) -> DataFrame:
    """List invoices whose total differs from the sum of their lines by over a cent, or that lack a header or lines."""
    headers = read_current_invoices(spark, source, "total")
    lines = read_deduplicated_lines(spark, source, "invoice_id", "amount")
    return total_mismatches(
        headers, lines, ["invoice_id"], "total", "amount", TOTAL_TOLERANCE
    )


def audit_load_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find date ranges in which a depot has no invoice lines, with the expected line count for each gap."""
    lines = read_deduplicated_lines(spark, source, "depot_code", "sold_at").where(
        all_not_null("depot_code", "sold_at")
    )
    gaps = find_date_gaps(
        lines.withColumn("sale_date", F.to_date("sold_at")), "depot_code", "sale_date"
    )
    return gaps.withColumnRenamed("expected_rows", "expected_lines")
