"""Staging table readers that deduplicate redelivered rows and select the latest revisions.

Each reader takes the columns to return, because deduplication shuffles every column in
its input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.tables import INVOICE_LINES, INVOICES, Table


def read_deduplicated(
    table: Table, spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Read a table's distinct rows, selecting its ``identity`` key and ``columns`` (all columns by default)."""
    df = table.read(spark, source)
    return (
        df.select(*dict.fromkeys([*table.identity, *columns])) if columns else df
    ).distinct()


def read_deduplicated_lines(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Read invoice lines with duplicates removed."""
    return read_deduplicated(INVOICE_LINES, spark, source, *columns)


def read_current_invoices(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read each invoice's latest revision, even if void, selecting ``invoice_id`` and ``columns`` (all by default)."""
    revisions = INVOICES.read(spark, source)
    value_columns = [
        name for name in columns or revisions.columns if name != "invoice_id"
    ]
    return revisions.groupBy("invoice_id").agg(
        *(F.max_by(name, "revision").alias(name) for name in value_columns)
    )


def aggregate_sales_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct invoice ``lines`` and sum their ``amount`` per ``account_id``, including the null group."""
    lines = read_deduplicated_lines(spark, source, "account_id", "amount")
    return lines.groupBy("account_id").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )


def is_delete() -> Column:
    """Return a predicate matching delete operations in the account log."""
    return F.col("op") == "D"


def is_void() -> Column:
    """Return a predicate matching void invoice revisions; a null status is not void."""
    return F.col("status").eqNullSafe("void")
