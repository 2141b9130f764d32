"""Intermediate tables stored in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from starwright.errors import ConfigurationError

# Maps each DataFrame returned by `materialize` to its scratch directory.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = f"file://{_get_local_root().name}"
    return f"{root.rstrip('/')}/starwright-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates lineage like ``checkpoint()``, but preserves column pruning and gives the optimizer accurate
    size statistics, whereas a checkpoint inherits an estimate that squares with every self-join.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[materialized_df] = path
    if (scope_tables := _SCOPE.get()) is not None:
        scope_tables.append(materialized_df)
    return materialized_df


def materialize_and_count(
    df: DataFrame, label: str, condition: Column, *to_release: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize one iteration's result, release the ``to_release`` tables, and count rows matching ``condition``."""
    materialized_df = materialize(df, label)
    release(*to_release)
    return materialized_df, materialized_df.where(condition).count()


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``; other DataFrames are ignored."""
    for table in tables:
        if path := _FOLDERS.pop(table, None):
            _delete_scratch_folder(table.sparkSession, path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        _delete_scratch_folder(spark, path)


class ScratchScope:
    """Tracks the scratch tables written inside one ``scratch_scope`` block."""

    def __init__(self, outer_tables: list[DataFrame] | None):
        self._outer = outer_tables
        self.tables: list[DataFrame] = []

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a result that outlives this scope, transferring ownership to the enclosing scope, if any."""
        materialized_df = materialize(df, label)
        self.tables.remove(materialized_df)
        if self._outer is not None:
            self._outer.append(materialized_df)
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, release all scratch tables written in the block, except those created with ``keep``."""
    scope = ScratchScope(_SCOPE.get())
    token = _SCOPE.set(scope.tables)
    try:
        yield scope
    finally:
        _SCOPE.reset(token)
        release(*scope.tables)


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``, which must have been generated by ``new_scratch_path`` in this process."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starwright-", ignore_cleanup_errors=True)
