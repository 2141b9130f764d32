"""Surrogate keys and the unknown member."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize

UNKNOWN_KEY = -1
_NUM_BUCKETS = 16384


def key_or_unknown(surrogate_key: Column | str) -> Column:
    """Return the surrogate key, or the unknown member's key if it is null."""
    return F.coalesce(surrogate_key, F.lit(UNKNOWN_KEY))


def with_unknown_member(dimension: DataFrame, surrogate_key: str) -> DataFrame:
    """Add the unknown member row, which facts reference when a lookup fails. All its attributes are null."""
    unknown = create_literal_df(
        dimension.sparkSession, [(UNKNOWN_KEY,)], dimension.select(surrogate_key).schema
    )
    return union_by_name([dimension, unknown])


def get_max_surrogate_key(dimension: DataFrame, surrogate_key: str) -> int:
    """Return the maximum surrogate key in use, or 0 if none is positive."""
    return max(dimension.agg(F.max(surrogate_key)).first()[0] or 0, 0)


def generate_surrogate_keys(
    members: DataFrame, natural_key: Sequence[str], surrogate_key: str, after: int = 0
) -> DataFrame:
    """Generate consecutive surrogate keys starting at ``after + 1``. Expects one row per ``natural_key``."""
    return fill_missing_surrogate_keys(
        members.withColumn(surrogate_key, F.lit(None).cast("bigint")),
        natural_key,
        surrogate_key,
        after,
    )


def assign_surrogate_keys(
    members: DataFrame,
    existing: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    after: int,
) -> DataFrame:
    """Reuse surrogate keys from ``existing``, and generate keys for new members starting at ``after + 1``."""
    keyed = lookup_join(
        members,
        existing.select(*natural_key, surrogate_key),
        natural_key,
        nulls_match=True,
    )
    return fill_missing_surrogate_keys(keyed, natural_key, surrogate_key, after)


def fill_missing_surrogate_keys(
    members: DataFrame, natural_key: Sequence[str], surrogate_key: str, after: int
) -> DataFrame:
    """Replace null surrogate keys with consecutive values starting at ``after + 1``.

    Members are numbered within hash buckets, each offset by the total size of the preceding buckets. This avoids
    a single-partition window, and the keys depend only on the set of members, not on row order or partitioning.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_NUM_BUCKETS))
    members = materialize(members, "members")
    new_members = members.where(F.isnull(surrogate_key)).withColumn("_bucket", bucket)

    offset_rows = []
    for bucket_id, bucket_size in sorted(
        new_members.groupBy("_bucket").count().collect()
    ):
        offset_rows.append((bucket_id, after))
        after += bucket_size
    offsets = F.broadcast(
        create_literal_df(
            members.sparkSession, offset_rows, "_bucket bigint, _offset bigint"
        )
    )

    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*natural_key)
    )
    numbered = new_members.join(offsets, "_bucket").withColumn(
        surrogate_key, F.col("_offset") + row_number
    )
    return union_by_name(
        [members.where(F.isnotnull(surrogate_key)), numbered.select(members.columns)]
    )
