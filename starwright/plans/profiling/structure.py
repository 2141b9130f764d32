"""Infer candidate keys, functional dependencies and foreign keys from the data alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.discovery import (
    all_dependency_errors,
    find_candidate_keys,
    classify_dependency,
    is_foreign_key,
    value_containment,
)
from starwright.sources.staging import read_deduplicated
from starwright.sources.tables import (
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    INVOICE_LINES,
    INVOICES,
    PRODUCTS,
    STOCK_COUNTS,
)

ID_COLUMNS = {
    INVOICE_LINES: ("invoice_id", "account_id", "product_id"),
    INVOICES: ("invoice_id", "account_id"),
    ACCOUNTS: ("account_id", "parent_id"),
    ACCOUNT_VERSIONS: ("account_sk", "account_id"),
    PRODUCTS: ("product_id",),
    STOCK_COUNTS: ("product_id",),
}


def discover_keys(spark: SparkSession, source: str) -> DataFrame:
    """Test combinations of up to three invoice columns as candidate keys to determine the table's grain."""
    columns = [
        "account_id",
        "depot_code",
        "invoice_id",
        "issued_at",
        "revision",
        "total",
    ]
    return find_candidate_keys(
        read_deduplicated(INVOICES, spark, source, *columns), columns, max_size=3
    )


def discover_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Find exact and approximate functional dependencies in invoices, which suggest a denormalized dimension."""
    depot_columns = ["depot_code", "depot_name", "depot_region", "time_zone"]
    columns = ["invoice_id", "account_id", *depot_columns, "currency", "channel"]
    errors = all_dependency_errors(
        read_deduplicated(INVOICES, spark, source, *columns), columns
    )
    return errors.withColumn("verdict", classify_dependency()).drop("row_count")


def discover_references(spark: SparkSession, source: str) -> DataFrame:
    """Find likely foreign keys: ID columns whose values are almost all contained in a unique column."""
    columns = {
        f"{table.name}.{name}": table.read(spark, source).select(name)
        for table, names in ID_COLUMNS.items()
        for name in names
    }
    return value_containment(columns).select(
        "child_column",
        "parent_column",
        "child_values",
        "shared_values",
        (F.col("shared_values") / F.col("child_values")).alias("containment"),
        "parent_unique",
        is_foreign_key().alias("is_candidate"),
    )
