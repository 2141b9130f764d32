"""Incremental table updates that write only what a batch changes, and periodic compaction."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.conditions import is_distinct_from
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.sources.scratch import materialize
from starwright.sources.store import Commit, Layout, Store

_MAX_LISTED_KEYS = 1000
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class TouchedFolders:
    """The partitions affected by a batch. Other partitions are neither read nor rewritten."""

    commit: Commit
    batch: DataFrame
    layout: Layout
    labels: Sequence[str]

    @classmethod
    def by_month(
        cls, commit: Commit, batch: DataFrame, time_col: str
    ) -> "TouchedFolders":
        """Find the affected partitions for tables partitioned by the month of ``time_col``."""
        layout = Layout.by_month(time_col)
        return cls(commit, batch, layout, layout.folders_of(batch))

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read the affected partitions from the table's last committed version; see ``Store.read``."""
        return self.commit.store.read(table, self.labels, like=like)

    def unseen(
        self,
        table: str,
        df: DataFrame,
        dedup_key: Sequence[str],
        arrival_col: str | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``dedup_key`` is not yet in the table.

        If duplicates share the same time in ``arrival_col``, stored rows older than the whole batch can be
        skipped. For a mostly ordered feed, this leaves very little data to shuffle.
        """
        if table not in self.commit.store.tables:
            return df
        existing = self.read(table)
        if arrival_col:
            existing = existing.where(
                F.col(arrival_col) >= self.batch.agg(F.min(arrival_col)).scalar()
            )
        return df.join(existing.select(*dedup_key), list(dedup_key), "anti").select(
            df.columns
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` as new files and return the written rows."""
        return self.commit.append(table, df, self.layout)

    def restate(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the affected partitions with ``df`` and return the written rows."""
        return self.commit.restate(table, df, self.layout, self.labels)


@dataclass(frozen=True)
class TouchedKeys:
    """The keys affected by a batch, such as invoice or account IDs, taken from a non-null ``column``.

    Only stored rows with these keys are merged, and only changed rows are written. Files are sorted by the column,
    so scans can use Parquet statistics to skip row groups that contain none of the keys.
    """

    commit: Commit
    column: str
    _in_reach: Column
    _members: DataFrame | None

    @classmethod
    def of(cls, commit: Commit, batch: DataFrame, column: str) -> "TouchedKeys":
        """Choose a lookup by batch size: an IN filter if small, a broadcast join if medium, else a regular join."""
        row_count, min_key, max_key = batch.agg(
            F.count("*"), F.min(column), F.max(column)
        ).first()
        batch_keys = batch.select(column)
        if row_count <= _MAX_LISTED_KEYS:
            return cls(
                commit,
                column,
                F.col(column).isin({key for (key,) in batch_keys.collect()}),
                None,
            )
        batch_keys = (
            F.broadcast(batch_keys)
            if row_count <= _MAX_BROADCAST_KEYS
            else batch_keys.distinct()
        )
        return cls(commit, column, F.col(column).between(min_key, max_key), batch_keys)

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read the last committed rows for these keys. A missing table reads as empty, with the schema of ``like``."""
        df = self.commit.store.read(table, like=like).where(self._in_reach)
        return (
            df
            if self._members is None
            else lookup_join(df, self._members, [self.column], "semi")
        )

    def unseen(self, table: str, df: DataFrame, dedup_key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``dedup_key`` is not yet in the table."""
        return lookup_join(
            df,
            self.read(table, like=df).select(*dedup_key),
            dedup_key,
            "anti",
            nulls_match=True,
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to an append-only table and return the written rows."""
        return self.commit.append(table, df.sortWithinPartitions(self.column))

    def amend(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        deleted: Column | None = None,
    ) -> DataFrame:
        """See ``Commit.amend``."""
        return self.commit.amend(
            table, df.sortWithinPartitions(self.column), key, deleted
        )

    def exchange(
        self, table: str, old: DataFrame, new: DataFrame, key: Sequence[str]
    ) -> None:
        """Replace the stored ``old`` rows with ``new``, writing only inserted, updated and deleted keys."""
        row = F.struct(*new.columns)
        by_key = union_by_name(
            [old.select(*key, row.alias("_old")), new.select(*key, row.alias("_new"))]
        ).groupBy(*key)
        changes = by_key.agg(*(F.max(side).alias(side) for side in ("_old", "_new")))
        changes = changes.where(
            is_distinct_from(F.col("_old"), F.col("_new"))
        ).sortWithinPartitions(self.column)
        changes = changes.select(
            F.coalesce("_new", "_old").alias("_row"), F.isnull("_new").alias("_deleted")
        )
        self.commit.amend(
            table, changes.select("_row.*", "_deleted"), key, F.col("_deleted")
        )

    def upsert(
        self, table: str, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert ``df``, keeping the latest row per key by ``order_by``. Return the written and the replaced rows."""
        latest = get_latest_records(df, key, order_by)
        existing = self.read(table, like=latest).select(
            *key, F.struct("*").alias("_old")
        )
        is_newer = F.struct(*order_by) > F.struct(
            *(f"_old.{name}" for name in order_by)
        )
        upserts = latest.join(existing, list(key), "left").where(
            F.isnull("_old") | is_newer
        )
        upserts = materialize(upserts, "winners")
        self.amend(table, upserts.drop("_old"), key)
        return upserts.drop("_old"), upserts.where(F.isnotnull("_old")).select("_old.*")


def compact(store: Store, tables: Sequence[str] | None = None) -> list[str]:
    """Compact tables that have appends or amendments in a single commit, and return their names.

    The data is unchanged. Amendments are merged in, and unpartitioned tables are re-sorted by their key (or first
    column if they have none), so that ranges reflect the table's current size and reads no longer need a join.
    """
    fragmented_tables = [
        table for table in tables or store.tables if store.is_scattered(table)
    ]
    if fragmented_tables:
        with store.commit() as commit:
            for table in fragmented_tables:
                df, layout = store.read(table), store.layout(table)
                order_by = store.key(table) or [df.columns[0], F.xxhash64(*df.columns)]
                compacted = (
                    df
                    if layout
                    else df.repartitionByRange(*order_by).sortWithinPartitions(
                        *order_by
                    )
                )
                commit.replace(table, compacted, layout)
    return fragmented_tables
