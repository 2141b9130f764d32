"""Approximate statistics from fixed-size sketches that can be merged across tasks, days and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts
from starwright.functions.numbers import MONEY, null_to_zero
from starwright.operators.relational import aggregate_by_label

# HyperLogLog with 2^15 registers has a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# A KLL sketch of this size has a rank error below 0.1%.
_KLL_SIZE = 4096
# One count sketch of this width has a standard error of 0.8% of the product of the L2 norms of both
# sides' key frequencies; taking the median of several makes a larger error very unlikely.
_COUNT_SKETCH_WIDTH = 32768
_COUNT_SKETCH_DEPTH = 5


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LOG_REGISTERS
    )


def hash_columns(columns: Sequence[str]) -> Column:
    """Hash several columns into one value. Spark's hashes skip nulls, so null indicators are hashed as well."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def estimate_distinct_from_sketches(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count``, and a ``distinct_estimate``, per ``column_name``."""
    measures = {
        name: {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(name),
            "distinct_estimate": F.least(
                F.hll_sketch_estimate(build_hll_sketch(name)), F.count(name)
            ),
        }
        for name in df.columns
    }
    return aggregate_by_label(df, "column_name", measures)


def estimate_quantile_boundaries(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, bands: int
) -> DataFrame:
    """Estimate the quantiles that split each group's non-null amounts into ``bands`` equal-frequency buckets.

    Returns ``cut_no``, ``row_count`` and ``cut_amount``. The sketch stores integer cents, so every
    boundary is an amount that occurs in the data.
    """
    cents = (F.col(amount_col) * 100).cast("bigint")
    ranks = F.array(*(F.lit(i / bands) for i in range(1, bands)))
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(cents, _KLL_SIZE), ranks
    )
    return (
        df.where(F.isnotnull(amount_col))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), quantiles.alias("_cuts"))
        .select(
            *group_cols, "row_count", F.posexplode("_cuts").alias("_index", "_cents")
        )
        .select(
            *group_cols,
            (F.col("_index") + 1).alias("cut_no"),
            "row_count",
            (F.col("_cents").cast("decimal(20,0)") / 100)
            .cast(MONEY)
            .alias("cut_amount"),
        )
    )


def build_count_sketch(df: DataFrame, key_col: str) -> DataFrame:
    """Build a count sketch of non-null key frequencies (Charikar et al., 2002).

    In each ``layer`` a key adds +1 or -1 to the ``balance`` of one ``cell``; ``row_count`` is unsigned.
    """
    key_hash = F.xxhash64("layer", key_col)
    return (
        df.where(F.isnotnull(key_col))
        .select(
            key_col, F.explode(F.lit(list(range(_COUNT_SKETCH_DEPTH)))).alias("layer")
        )
        .groupBy("layer", F.pmod(key_hash, F.lit(_COUNT_SKETCH_WIDTH)).alias("cell"))
        .agg(
            F.sum(F.when(key_hash < 0, -1).otherwise(1)).alias("balance"),
            F.count("*").alias("row_count"),
        )
    )


def estimate_join_size(left_sketch: DataFrame, right_sketch: DataFrame) -> DataFrame:
    """Estimate join cardinality from two ``build_count_sketch`` results.

    Returns one row with the exact ``left_rows`` and ``right_rows``, and ``rows_estimate``.
    """
    product = F.col("left.balance").cast("double") * F.col("right.balance")
    layer_estimates = (
        left_sketch.alias("left")
        .join(right_sketch.alias("right"), ["layer", "cell"], "full")
        .groupBy("layer")
        .agg(
            sum_counts("left.row_count").alias("left_rows"),
            sum_counts("right.row_count").alias("right_rows"),
            null_to_zero(F.sum(product)).alias("estimate"),
        )
    )
    return layer_estimates.agg(
        null_to_zero(F.max("left_rows")).alias("left_rows"),
        null_to_zero(F.max("right_rows")).alias("right_rows"),
        F.floor(F.greatest(F.median("estimate"), F.lit(0))).alias("rows_estimate"),
    )
