"""A job's output store: Parquet tables published through atomic multi-table commits.

Every write goes to a new directory, and a small manifest lists the directories that make up each table::

    <output>/facts/<write id>/month=2024-03-01/part-....parquet
    <output>/_manifests/0000000002.json

Readers use the latest manifest, so an interrupted job leaves the previous state intact.
Nothing is overwritten or deleted; superseded directories are left to the deployment's retention policy.

Row-level upserts and deletes are written as *amendments*: merge-on-read delta directories whose rows
replace existing rows with the same key.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import MissingTable, PublishConflict
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.session import run_concurrently
from starwright.sources.files import Folder
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import new_scratch_path, scratch_scope

_UNPARTITIONED_LABEL = ""
_AMENDMENT_COLUMNS = (("_deleted", "boolean"), ("_amendment", "int"))

# Takes a DataFrame and the name of its partition column, and repartitions it for writing.
WriteLayout = Callable[[DataFrame, str], DataFrame]


def rebalance(rows: DataFrame, folder: str) -> DataFrame:
    """Apply the default write distribution: small partitions get one file, and large ones are split across tasks."""
    return rows.hint("rebalance", folder)


@dataclass(frozen=True)
class Layout:
    """A partition spec: rows are written to directories named ``<name>=<value of the SQL expression>``."""

    name: str
    expression: str

    @classmethod
    def by_month(cls, column: str) -> "Layout":
        """Partition by calendar month, with a separate partition for nulls."""
        return cls("month", f"trunc(to_date(`{column}`), 'month')")

    def label(self) -> Column:
        """Return each row's partition value as a string, with ``none`` for nulls."""
        return F.coalesce(F.expr(self.expression).cast("string"), F.lit("none"))

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self.label()).distinct().collect()]


class Store:
    """The published tables in one output directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self._manifest = {"version": 0, "progress": {}, "tables": {}}
        if manifest_names := self._manifests.names():
            self._manifest = json.loads(self._manifests.read_text(manifest_names[-1]))

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._manifest["tables"])

    @property
    def progress(self) -> dict:
        """The progress recorded by previous commits, used to resume a job."""
        return dict(self._manifest["progress"])

    def layout(self, table: str) -> Layout | None:
        """Return a table's partition spec, or None if it is unpublished or unpartitioned."""
        fields = self._manifest["tables"].get(table, {}).get("layout")
        return Layout(**fields) if fields else None

    def folders(self, table: str) -> list[str]:
        """Return a table's sorted partition values."""
        return sorted(self._entry(table)["folders"])

    def key(self, table: str) -> list[str]:
        """Return the merge key columns for a table's amendments, or an empty list if it has no amendments."""
        return self._entry(table).get("key", [])

    def is_scattered(self, table: str) -> bool:
        """Whether a table has amendments, or any of its folders was written in several goes."""
        return len(self.paths(table)) > len(self.folders(table))

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return a table's current data paths, optionally limited to ``partitions``, plus its amendment paths."""
        return _get_data_paths(
            self.path, self._entry(table), partitions
        ) + _get_amendment_paths(self.path, self._entry(table))

    def superseded_paths(self) -> list[str]:
        """Return paths referenced only by older manifests; they can be deleted once no reader is using them."""
        manifests = (
            json.loads(self._manifests.read_text(name))
            for name in self._manifests.names()
        )
        older_manifests = (
            manifest
            for manifest in manifests
            if manifest["version"] < self._manifest["version"]
        )
        entries = (
            entry
            for manifest in older_manifests
            for entry in manifest["tables"].values()
        )
        previous_paths = {
            path
            for entry in entries
            for path in _get_data_paths(self.path, entry)
            + _get_amendment_paths(self.path, entry)
        }
        return sorted(previous_paths.difference(*map(self.paths, self.tables)))

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        *,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. If ``like`` is given, a missing table reads as empty with its schema."""
        if like is not None and table not in self.tables:
            return create_literal_df(self.spark, [], like.schema)
        return _read_amended(self, self._entry(table), partitions)

    @contextmanager
    def commit(self, **progress) -> Iterator["Commit"]:
        """Stage writes and publish them atomically with ``progress``, unless the block raises.

        Scratch tables written in the block are released on exit.
        """
        pending_manifest = deepcopy(self._manifest)
        pending_manifest["version"] += 1
        pending_manifest["progress"].update(progress)
        with scratch_scope():
            yield Commit(self, pending_manifest)
        if not self._manifests.create_text(
            f"{pending_manifest['version']:010d}.json", json.dumps(pending_manifest)
        ):
            raise PublishConflict(
                f"Another run has published to {self.path} meanwhile; run this one again."
            )
        self._manifest = pending_manifest

    def publish(self, **tables: DataFrame) -> "Store":
        """Replace the given tables in one commit."""
        with self.commit() as commit:
            commit.replace_all(tables)
        return self

    def _entry(self, table: str) -> dict:
        if table not in self.tables:
            raise MissingTable(
                f"{self.path} has no table {table}, only: {', '.join(self.tables) or 'none'}"
            )
        return self._manifest["tables"][table]


class Commit:
    """Staged writes that are not yet visible to readers. Each write returns its rows, read back from storage."""

    def __init__(self, store: Store, pending_manifest: dict):
        self.store = store
        self.progress = pending_manifest["progress"]
        self._tables = pending_manifest["tables"]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or selected partitions, including this commit's staged writes."""
        return _read_amended(self.store, self._tables[table], partitions)

    def withdraw(self, *tables: str) -> None:
        """Remove tables from the manifest without deleting their files."""
        for table in tables:
            self._tables.pop(table, None)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        repartition: WriteLayout = rebalance,
    ) -> DataFrame:
        """Replace the entire table with ``rows``."""
        self.withdraw(table)
        return self.append(table, rows, layout, repartition)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.store.spark, lambda table: self.replace(table, tables[table]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def restate(
        self, table: str, rows: DataFrame, layout: Layout, partitions: Collection[str]
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows``, leaving all others unchanged."""
        partition_paths = self._entry(table, rows, layout)["folders"]
        for partition in partitions:
            partition_paths.pop(partition, None)
        return self.append(table, rows, layout)

    def append(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        repartition: WriteLayout = rebalance,
    ) -> DataFrame:
        """Append ``rows`` to the table. If it is partitioned, ``repartition`` first distributes them across tasks."""
        spark, root = self.store.spark, self.store.path
        entry = self._entry(table, rows, layout)
        target = _new_unique_path(table)
        if "amendments" in entry:
            raise PublishConflict(
                f"{table} has amendments, which could hide appended rows; amend or compact it."
            )
        if layout:
            partitioned_df = repartition(
                rows.withColumn(layout.name, layout.label()), layout.name
            )
            partitioned_df.write.partitionBy(layout.name).parquet(f"{root}/{target}")
            partition_dirs = Folder(spark, f"{root}/{target}").names()
            written_paths = {
                name.partition("=")[2]: f"{target}/{name}" for name in partition_dirs
            }
        else:
            rows.write.parquet(f"{root}/{target}")
            written_paths = {_UNPARTITIONED_LABEL: target}
        for partition, path in written_paths.items():
            entry["folders"].setdefault(partition, []).append(path)
        return _read_parquet(
            spark, [f"{root}/{path}" for path in written_paths.values()], entry
        )

    def amend(
        self,
        table: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        deleted: Column | None = None,
    ) -> DataFrame:
        """Upsert one row per key into an unpartitioned table, or delete the row where ``deleted`` is true.

        Existing data is not rewritten. Returns the upserted rows, excluding deletes.
        """
        flagged_df = rows.withColumn(
            "_deleted", F.lit(False) if deleted is None else deleted
        )
        if table not in self._tables:
            return self.append(
                table, flagged_df.where(~F.col("_deleted")).drop("_deleted")
            )
        entry = self._entry(table, flagged_df.drop("_deleted"), None)
        target = _new_unique_path(table)
        entry.update(
            key=list(key_columns), amendments=[*entry.get("amendments", []), target]
        )
        path = f"{self.store.path}/{target}"
        flagged_df.withColumn(
            "_amendment", F.lit(len(entry["amendments"]))
        ).write.parquet(path)
        return _drop_tombstones(
            _read_parquet(self.store.spark, [path], entry, _AMENDMENT_COLUMNS)
        )

    def _entry(self, table: str, rows: DataFrame, layout: Layout | None) -> dict:
        metadata = {
            "columns": [list(column) for column in rows.dtypes],
            "layout": layout and asdict(layout),
        }
        entry = self._tables.setdefault(table, {**metadata, "folders": {}})
        for field, incoming_value in metadata.items():
            if entry[field] != incoming_value:
                raise PublishConflict(
                    f"{table} is stored with {field} {entry[field]}, not {incoming_value}"
                )
        return entry


def _new_unique_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex[:12]}"


def _get_data_paths(
    root: str, entry: dict, partitions: Collection[str] | None = None
) -> list[str]:
    selected_partitions = entry["folders"] if partitions is None else partitions
    return [
        f"{root}/{path}"
        for partition in selected_partitions
        for path in entry["folders"].get(partition, [])
    ]


def _get_amendment_paths(root: str, entry: dict) -> list[str]:
    return [f"{root}/{path}" for path in entry.get("amendments", [])]


def _read_parquet(
    spark: SparkSession, paths: list[str], entry: dict, extra_columns: Sequence = ()
) -> DataFrame:
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in [*entry["columns"], *extra_columns]
    )
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )


def _read_amended(
    store: Store, entry: dict, partitions: Collection[str] | None
) -> DataFrame:
    base_df = _read_parquet(
        store.spark, _get_data_paths(store.path, entry, partitions), entry
    )
    if "amendments" not in entry:
        return base_df
    key_columns = entry["key"]
    latest_amendments = get_latest_records(
        _read_parquet(
            store.spark,
            _get_amendment_paths(store.path, entry),
            entry,
            _AMENDMENT_COLUMNS,
        ),
        key_columns,
        ["_amendment"],
    )
    return union_by_name(
        [
            lookup_join(
                base_df,
                latest_amendments.select(*key_columns),
                key_columns,
                "anti",
                nulls_match=True,
            ),
            _drop_tombstones(latest_amendments),
        ]
    )


def _drop_tombstones(amendments: DataFrame) -> DataFrame:
    return amendments.where(~F.col("_deleted")).drop("_deleted", "_amendment")
