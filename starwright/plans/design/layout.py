"""Optimize a fact table's partitioning, file sizes and sort order for its query patterns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.functions.aggregates import sum_counts
from starwright.operators.profiling import value_counts
from starwright.operators.relational import explode_labelled_rows
from starwright.sources.store import Layout, Store
from starwright.sources.tables import INVOICE_LINES

MIN_FILE_BYTES = 2**20
MAX_FILE_BYTES = 256 * 2**20
# Columns that reports use to filter invoice lines, other than the sale timestamp.
FILTER_COLUMNS = ("account_id", "product_id", "depot_code")
# Candidate partition layouts, from finest to coarsest granularity.
LAYOUTS = (
    Layout("day", "to_date(sold_at)"),
    Layout.by_month("sold_at"),
    Layout("year", "year(sold_at)"),
)


def relayout_fact_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target_file_bytes: int | None = None,
) -> DataFrame:
    """Rewrite the invoice lines into evenly sized, sorted files and return statistics for each partition.

    By default, the target file size is the largest that still lets a full scan use every core. The table is
    partitioned by the shortest period whose median partition fills a file. Within each partition, rows are
    sorted by the most selective filter column to enable data skipping. Range partitioning on that sort order
    spreads a skewed value across several files. Writes ``fact_line`` with exactly the source rows, including
    duplicates, and verifies the row count and checksum before publishing.
    """
    lines = INVOICE_LINES.read_checked(spark, source)
    row_count, byte_count = (
        _count_rows_per_file(lines).agg(sum_counts("rows"), sum_counts("bytes")).first()
    )
    bytes_per_core = byte_count // spark.sparkContext.defaultParallelism
    target_file_bytes = target_file_bytes or min(
        max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES
    )
    file_count = max(math.ceil(byte_count / target_file_bytes), 1)
    layout = _choose_layout(
        lines, rows_per_file=row_count * target_file_bytes / max(byte_count, 1)
    )
    sort_column = _find_most_selective_column(lines, FILTER_COLUMNS)

    def repartition_and_sort(df: DataFrame, partition_column: str) -> DataFrame:
        sort_keys = [partition_column, sort_column, "sold_at", "line_id"]
        # Use the source file's row index as a tiebreaker so that even duplicate rows can be split across files.
        return df.repartitionByRange(
            file_count, *sort_keys, "_metadata.row_index"
        ).sortWithinPartitions(*sort_keys)

    with Store(spark, output).commit() as commit:
        written_df = commit.replace("fact_line", lines, layout, repartition_and_sort)
        if _compute_checksum(written_df) != _compute_checksum(lines):
            raise IntegrityError(
                "The rewritten table does not have the rows of its source"
            )
    # An empty table has no files to inspect, so build the equivalent empty report from the source.
    file_stats = _count_rows_per_file(
        written_df if row_count else lines, layout.label().alias("folder")
    )
    return file_stats.groupBy("folder").agg(
        F.lit(layout.name).alias("folder_period"),
        F.lit(sort_column).alias("sorted_by"),
        F.sum("rows").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("largest_file_bytes"),
    )


def _count_rows_per_file(df: DataFrame, *group_columns: Column) -> DataFrame:
    grouped_by_file = df.groupBy(
        *group_columns,
        "_metadata.file_path",
        F.col("_metadata.file_size").alias("bytes")
    )
    return grouped_by_file.agg(F.count("*").alias("rows"))


def _choose_layout(lines: DataFrame, rows_per_file: float) -> Layout:
    daily_counts = lines.groupBy(F.to_date("sold_at").alias("sold_at")).count()
    partition_exprs = {layout.name: {"folder": layout.label()} for layout in LAYOUTS}
    daily_counts_by_layout = daily_counts.select(
        "count", explode_labelled_rows("layout", partition_exprs)
    )
    partition_sizes = daily_counts_by_layout.groupBy("layout", "folder").agg(
        F.sum("count").alias("rows")
    )
    median_rows = dict(
        partition_sizes.groupBy("layout").agg(F.median("rows")).collect()
    )
    return next(
        (
            layout
            for layout in LAYOUTS
            if median_rows.get(layout.name, -1) >= rows_per_file
        ),
        LAYOUTS[-1],
    )


def _find_most_selective_column(lines: DataFrame, columns: Sequence[str]) -> str:
    """Return the column where an equality filter on a random row's value matches the fewest rows on average."""
    sum_squared_counts = F.sum(F.pow("row_count", 2))
    costs = dict(
        value_counts(lines, columns)
        .groupBy("key_name")
        .agg(sum_squared_counts)
        .collect()
    )
    return min(columns, key=lambda name: costs.get(name, 0))


def _compute_checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
        ).first()
    )
