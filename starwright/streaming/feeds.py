"""Helpers to read inboxes as streams, process micro-batches exactly once, and replay tables as feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import PublishConflict
from starwright.operators.relational import union_by_name
from starwright.sources.batches import DEFAULT_BATCHES, get_pending_windows
from starwright.sources.files import Folder
from starwright.sources.store import Commit, Store
from starwright.sources.tables import Table, read_and_validate_tables

MAX_BATCH_BYTES_SETTING = "spark.starwright.maxBatchBytes"
_DEFAULT_MAX_BATCH_BYTES = str(256 * 2**30)
_CHECKPOINT = "_checkpoint"


def read_feed(spark: SparkSession, table: Table, inbox: str) -> DataFrame:
    """Stream the Parquet files in ``<inbox>/<table name>/<any folder>/``, splitting a large backlog into several batches."""
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, _DEFAULT_MAX_BATCH_BYTES)
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(f"{inbox}/{table.name}/*")


def process_available_batches(
    stream: DataFrame, output: str, process_batch: Callable[[Commit, DataFrame], None]
) -> None:
    """Run ``process_batch`` on each currently available micro-batch, publishing its writes as one commit.

    Spark reruns the last batch if the query stopped before checkpointing it as complete. Each commit records
    its batch id, so a batch that was already published is skipped on restart.
    """
    spark = stream.sparkSession
    if "batch_id" in Store(spark, output).progress and not Folder(spark, output).has(
        _CHECKPOINT
    ):
        raise PublishConflict(
            f"{output} has lost its {_CHECKPOINT}, so new batches would be taken for old ones."
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        if batch_id > store.progress.get("batch_id", -1):
            with store.commit(batch_id=batch_id) as commit:
                process_batch(commit, batch)

    writer = stream.writeStream.foreachBatch(process_batch_once).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=f"{output}/{_CHECKPOINT}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    store: Store,
    source: str,
    tables: Sequence[Table],
    run_stream: Callable[[SparkSession, str, str], None],
    arrival: str = "loaded_at",
) -> Store:
    """Deliver staging tables to ``<output>/inbox`` in ``arrival`` order, calling ``run_stream`` after each delivery.

    Progress is recorded, so an interrupted replay resumes with the next delivery. No row is delivered twice,
    and late rows that fall within an already delivered range are sent separately. Returns the output store in
    its final state.
    """
    spark = store.spark
    inbox = Store(spark, f"{store.path}/inbox")
    source_dfs = read_and_validate_tables(spark, source, *tables)
    windows = get_pending_windows(
        union_by_name(df.select(arrival) for df in source_dfs),
        arrival,
        DEFAULT_BATCHES,
        inbox.progress,
    )
    if is_rerun := bool(inbox.progress):
        # A previous run may have stopped after writing a delivery but before consuming it.
        run_stream(spark, inbox.path, store.path)
    for window in windows:
        with inbox.commit(**window.progress()):
            for table, df in zip(tables, source_dfs, strict=True):
                feed_path, df = f"{inbox.path}/{table.name}", window.select(df)
                if is_rerun:
                    df = df.exceptAll(
                        window.select(
                            spark.read.schema(table.schema).parquet(f"{feed_path}/*")
                        )
                    )
                _write_delivery_if_absent(df, f"{feed_path}/{window.name()}")
        run_stream(spark, inbox.path, store.path)
    return Store(spark, store.path)


def _write_delivery_if_absent(df: DataFrame, path: str) -> None:
    """Write a delivery, unless an interrupted run already wrote it without recording its progress."""
    if not Folder(df.sparkSession, path).has("_SUCCESS"):
        df.write.mode("append").parquet(path)
