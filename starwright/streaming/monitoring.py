"""Data quality monitoring for streaming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.relational import union_by_name
from starwright.sources.store import Commit, Store
from starwright.sources.tables import INVOICE_LINES
from starwright.streaming.feeds import process_available_batches, read_feed, replay

MONITORED_COLUMNS = ("account_id", "product_id", "sold_at", "amount")
MAX_MISSING_PERCENT = 10


def stream_feed_health(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream invoice lines into daily null counts with an alert flag; see ``follow_feed_health``."""
    return replay(
        Store(spark, output), source, [INVOICE_LINES], follow_feed_health
    ).read("feed_health")


def follow_feed_health(spark: SparkSession, inbox: str, output: str) -> None:
    """Maintain the row count and each monitored column's null count in ``feed_health``, per ``loaded_at`` date.

    Every batch updates the stored counts, so ``is_alarming`` is set while a bad load is still in progress, and
    late rows are never dropped. Rows are counted as delivered, including duplicates.
    """
    process_available_batches(
        read_feed(spark, INVOICE_LINES, inbox).select("loaded_at", *MONITORED_COLUMNS),
        output,
        _update_feed_health,
    )


def _update_feed_health(commit: Commit, batch: DataFrame) -> None:
    null_flags = {f"missing_{name}": F.isnull(name) for name in MONITORED_COLUMNS}
    metrics = {"row_count": F.lit(1), **null_flags}
    deltas = batch.select(
        F.to_date("loaded_at").alias("load_date"),
        *(value.cast("bigint").alias(name) for name, value in metrics.items()),
    )
    daily_metrics = union_by_name(
        [commit.store.read("feed_health", like=deltas), deltas]
    ).groupBy("load_date")
    daily_metrics = daily_metrics.agg(*(F.sum(name).alias(name) for name in metrics))
    is_alarming = (
        F.greatest(*null_flags) * 100 > F.col("row_count") * MAX_MISSING_PERCENT
    )
    commit.replace("feed_health", daily_metrics.withColumn("is_alarming", is_alarming))
