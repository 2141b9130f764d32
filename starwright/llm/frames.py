"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.relational import lookup_join
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
# monotonically_increasing_id stores the row number in the lower bits and the partition id in the upper bits.
_ROW_NUMBER_BITS = 33


def row_identity(key: str, content: Column | str) -> Column:
    """Build a composite key of id and content hash to handle null or duplicate ids. Sorts by ``id``, nulls first."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(content).alias("content"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unpack_struct(
    struct_col: str, field_names: Sequence[str], overrides: Mapping[str, Column]
) -> list[Column]:
    """Expand a struct holding the input row into columns; ``overrides`` add or replace columns by name."""
    columns = {
        name.lower(): F.col(struct_col)[name].alias(name) for name in field_names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in overrides.items()}
    )
    return list(columns.values())


def broadcast_if_small(table: DataFrame, array_col: str | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small. Each ``array_col`` element counts as a row."""
    row_count = (
        table.select(F.explode_outer(array_col)).count() if array_col else table.count()
    )
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def prefilter_for_join(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Drop ``rows`` that cannot match the materialized table ``lookup``, to reduce the shuffle in a later join.

    Returns ``rows`` unfiltered if ``lookup`` is too large to broadcast one hash per row.
    """
    if lookup.count() > MAX_BROADCAST_ROWS:
        return rows
    key_hashes = F.broadcast(lookup.select(F.xxhash64(join_key).alias("_wanted")))
    return rows.join(key_hashes, F.xxhash64(join_key) == F.col("_wanted"), "semi")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but without sending a whole group to one task.

    Rows are salted by ``salt_by``, and each group's aggregates are replicated only to the salts present in that group.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    aggregated = rows.groupBy(key).agg(
        F.explode(F.collect_set("_salt")).alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return lookup_join(
        rows, aggregated, [key, "_salt"], "inner", nulls_match=True
    ).drop("_salt")


def with_global_rank(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based global row number ordered by ``order_by``. Only partition sizes are collected to the driver."""
    ranked = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranked = materialize(
        ranked.withColumn(name, F.monotonically_increasing_id()), "ranked"
    )
    ranked = ranked.withColumn("_part", F.shiftright(name, _ROW_NUMBER_BITS))
    offsets, running_count = [], 0
    for partition_id, row_count in sorted(ranked.groupBy("_part").count().collect()):
        offsets.append(
            (partition_id, running_count - (partition_id << _ROW_NUMBER_BITS))
        )
        running_count += row_count
    offsets = F.broadcast(
        create_literal_df(rows.sparkSession, offsets, "_part bigint, _shift bigint")
    )
    return (
        ranked.join(offsets, "_part")
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_part", "_shift")
    )
