"""Exact aggregation over multiple grouping sets, with task size independent of table size.

Native grouping sets would shuffle each row once per set. Here rows are shuffled once per *anchor*, a high-cardinality
partition key, and the sets that contain it are aggregated within those partitions. Spark would size partitions by
compressed bytes, but a task needs memory per group, and a row can create a group in every set. The partition count
therefore scales with the number of rows times the number of sets.

A hot key would skew its partition, so its rows fall through to the set's next anchor. Rows that fall through every
anchor contain only frequent values, which partial aggregation combines before the shuffle. The choice of anchors and
hot keys affects only load balancing, never the result.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import all_of, any_of
from starwright.operators.relational import union_by_name

ColumnSet = tuple[str, ...]

GROUPS_PER_TASK_SETTING = "spark.starwright.groupsPerTask"
_DEFAULT_GROUPS_PER_TASK = 400_000
# Below this cardinality, partial aggregation already combines most rows before the shuffle.
MIN_ANCHOR_VALUES = 200
_SAMPLES_PER_FREQUENT_VALUE = 32


def estimate_num_partitions(spark: SparkSession, groups: int) -> int:
    """Return the number of partitions needed for the given number of groups."""
    return math.ceil(
        groups
        / int(spark.conf.get(GROUPS_PER_TASK_SETTING, str(_DEFAULT_GROUPS_PER_TASK)))
    )


def repartition_for_groups(rows: DataFrame, key: str, groups: int) -> DataFrame:
    """Repartition by ``key``, sized for the given number of groups. AQE preserves an explicit partition count."""
    num_partitions = estimate_num_partitions(rows.sparkSession, groups)
    if num_partitions <= 1:
        return rows.repartition(key)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), key
    )


@dataclass(frozen=True)
class AnchoredRows:
    """A DataFrame with the statistics needed to aggregate it without skew."""

    _rows: DataFrame
    _row_count: int
    anchors: Mapping[str, Sequence[int]]
    """Hot key hashes for each high-cardinality column, in descending order of cardinality."""

    @classmethod
    def of(cls, rows: DataFrame, column_sets: Sequence[ColumnSet]) -> "AnchoredRows":
        """Profile ``rows`` for these grouping sets. The input is scanned repeatedly, so materialize it if expensive."""
        columns = sorted({name for column_set in column_sets for name in column_set})
        row_count, *cardinalities = rows.agg(
            F.count("*"), *map(F.approx_count_distinct, columns)
        ).first()
        by_cardinality = sorted(zip(cardinalities, columns, strict=True), reverse=True)
        anchors = [
            name
            for cardinality, name in by_cardinality
            if cardinality >= MIN_ANCHOR_VALUES
        ]
        if not anchors:
            return cls(rows, row_count, {})
        sets_per_row = max(
            sum(anchor in column_set for column_set in column_sets)
            for anchor in anchors
        )
        num_partitions = max(
            estimate_num_partitions(rows.sparkSession, row_count * sets_per_row),
            MIN_ANCHOR_VALUES,
        )
        return cls(
            rows,
            row_count,
            _find_hot_key_hashes(rows, anchors, row_count / num_partitions),
        )

    def most_varied_first(self, column_set: ColumnSet) -> ColumnSet:
        """Put a set's anchors first, by descending cardinality, so that as many sets as possible share a shuffle."""
        return tuple(
            name
            for name in dict.fromkeys([*self.anchors, *column_set])
            if name in column_set
        )

    def grouped(
        self, column_sets: Sequence[ColumnSet], *aggregates: Column
    ) -> Iterator[tuple[str | None, DataFrame]]:
        """Aggregate by each grouping set, yielding (anchor, DataFrame) pairs.

        ``_set`` is the index of the grouping set; columns outside that set are null. Each group appears in exactly
        one DataFrame. A DataFrame with an anchor is partitioned by it and, for sets that list it as their first
        anchor, contains every group for the anchor values it covers.
        """
        routes_by_anchor = {}
        for set_id, column_set in enumerate(column_sets):
            set_anchors = [name for name in column_set if name in self.anchors]
            for index, anchor in enumerate([*set_anchors, None]):
                routes_by_anchor.setdefault(anchor, {})[set_id] = set_anchors[:index]
                if not self.anchors.get(anchor):
                    break
        for anchor, routes in routes_by_anchor.items():
            filters = {
                set_id: all_of(map(self._is_frequent, skipped))
                for set_id, skipped in routes.items()
            }
            rows = self._rows.where(any_of(filters.values()))
            if anchor:
                rows = repartition_for_groups(
                    rows.where(~self._is_frequent(anchor)),
                    anchor,
                    self._row_count * len(filters),
                )
            set_ids = F.array(
                *(F.when(condition, set_id) for set_id, condition in filters.items())
            )
            exploded = rows.withColumn("_set", F.explode(set_ids)).where(
                F.isnotnull("_set")
            )
            columns = sorted(
                {name for set_id in filters for name in column_sets[set_id]}
            )
            masked_cols = {
                name: F.when(
                    F.col("_set").isin([i for i in filters if name in column_sets[i]]),
                    F.col(name),
                )
                for name in columns
                if name != anchor
            }
            yield anchor, exploded.withColumns(masked_cols).groupBy(
                "_set", *columns
            ).agg(*aggregates)

    def _is_frequent(self, anchor: str) -> Column:
        return F.xxhash64(anchor).isin(self.anchors[anchor])


def aggregate_by(
    rows: DataFrame, key: ColumnSet, *aggregates: Column, groups: int
) -> DataFrame:
    """Aggregate by ``key``, repartitioning if ``groups``, the estimated maximum group count, exceeds one task's limit."""
    if estimate_num_partitions(rows.sparkSession, groups) <= 1:
        return rows.groupBy(*key).agg(*aggregates)
    anchored = AnchoredRows.of(rows, [key])
    aggregated = union_by_name(
        part
        for _, part in anchored.grouped([anchored.most_varied_first(key)], *aggregates)
    )
    return aggregated.select(*key, *aggregated.drop("_set", *key).columns)


def _find_hot_key_hashes(
    rows: DataFrame, columns: Sequence[str], min_rows: float
) -> dict[str, list[int]]:
    """Return, per column, the hashes of values estimated from a sample to occur in at least ``min_rows`` rows."""
    sample = rows.select(*columns).sample(
        min(_SAMPLES_PER_FREQUENT_VALUE / min_rows, 1.0), seed=0
    )
    hashes = sample.select(
        F.posexplode(F.array(*map(F.xxhash64, columns))).alias("place", "hash")
    )
    hot_keys = (
        hashes.groupBy("place", "hash")
        .count()
        .where(F.col("count") >= _SAMPLES_PER_FREQUENT_VALUE)
        .collect()
    )
    return {
        name: [row["hash"] for row in hot_keys if row["place"] == index]
        for index, name in enumerate(columns)
    }
