"""Common relational operations, implemented to tolerate key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.conditions import all_of, all_not_null


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last record per key when sorted by ``order`` (nulls first), plus any named ``aggregates``.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*key, *aggregates)]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    latest_df = df.groupBy(*key).agg(
        latest_record, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return latest_df.select(*key, "_winner.*", *aggregates)


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a many-to-one join in which adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed partition only if no other operator shares the join's partitioning, as an
    aggregation on the same key just before or after it would. Null-safe equality is partitioned
    differently from any aggregation, so using it as the join condition gives the join its own shuffles.
    """
    if not nulls_match:
        dimension = dimension.where(all_not_null(*on))
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(dimension.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_labelled_rows(
    label_col: str, fields_by_label: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator column that explodes a wide row into one row per label, stored in ``label_col``."""
    return F.inline(_build_labelled_array(label_col, fields_by_label))


def aggregate_by_label(
    df: DataFrame, label_col: str, measures: Mapping[str | int, Mapping[str, Column]]
) -> DataFrame:
    """Compute labelled sets of aggregates in one pass, returning one row per label even for empty input."""
    return df.agg(_build_labelled_array(label_col, measures).alias("_rows")).select(
        F.inline("_rows")
    )


def _build_labelled_array(label_col: str, fields_by_label: Mapping) -> Column:
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in fields.items()),
        )
        for label, fields in fields_by_label.items()
    ]
    return F.array(*structs)
