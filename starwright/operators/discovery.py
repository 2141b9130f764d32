"""Discovery of undeclared candidate keys, functional dependencies and foreign keys.

All counts are exact, and nulls compare as equal.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import null_to_zero
from starwright.operators.grouping import AnchoredRows, ColumnSet, aggregate_by
from starwright.operators.relational import union_by_name
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize, scratch_scope

NEAR_DEPENDENCY_PERCENT = 2
FOREIGN_KEY_PERCENT = 90


def count_combinations(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the number of distinct value combinations in each set of columns."""
    if not column_sets:
        return {}
    anchored = AnchoredRows.of(df, column_sets)
    grouped = anchored.grouped(
        [anchored.most_varied_first(names) for names in column_sets], F.count("*")
    )
    distinct_counts = dict(
        union_by_name(counts.select("_set") for _, counts in grouped)
        .groupBy("_set")
        .count()
        .collect()
    )
    return {
        names: distinct_counts.get(index, 0) for index, names in enumerate(column_sets)
    }


def find_candidate_keys(
    df: DataFrame, columns: Sequence[str], max_size: int
) -> DataFrame:
    """Report whether each set of up to ``max_size`` columns is unique (``is_key``) and, if so, ``is_minimal``."""
    column_sets = [
        names
        for size in range(1, max_size + 1)
        for names in combinations(sorted(columns), size)
    ]
    with scratch_scope():
        df = materialize(df.select(*columns), "candidates")
        row_count = df.count()
        distinct_counts = count_combinations(df, column_sets)
    keys = [set(names) for names in column_sets if distinct_counts[names] == row_count]
    report = [
        (
            ",".join(names),
            len(names),
            distinct_counts[names],
            row_count - distinct_counts[names],
            set(names) in keys,
            set(names) in keys and not any(key < set(names) for key in keys),
        )
        for names in column_sets
    ]
    schema = """column_set string, set_size int, distinct_count bigint, surplus_rows bigint,
        is_key boolean, is_minimal boolean"""
    return create_literal_df(df.sparkSession, report, schema)


def dependency_errors(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Count violations of the functional dependency ``lhs -> rhs`` for each column pair.

    Returns ``lhs_column``, ``rhs_column``, ``row_count``, the distinct ``lhs_values``, the ``broken_values``
    among them, and ``violating_rows``: the minimum number of rows to remove for the dependency to hold.
    """
    anchored = AnchoredRows.of(df, pairs)
    # Both directions share counts, unless each has a high-cardinality LHS to aggregate without another shuffle.
    column_set_by_pair = {
        pair: pair if set(pair) <= set(anchored.anchors) else tuple(sorted(pair))
        for pair in pairs
    }
    column_sets = sorted(set(column_set_by_pair.values()))
    pairs_df = create_literal_df(
        df.sparkSession,
        [
            (index, *pair, column_sets.index(column_set_by_pair[pair]))
            for index, pair in enumerate(pairs)
        ],
        "_pair int, lhs_column string, rhs_column string, _set int",
    )
    agg_exprs = [
        F.count("*").alias("_partners"),
        F.sum("_rows").alias("_rows"),
        F.max("_rows").alias("_majority"),
    ]
    local_aggs, to_shuffle = [], []
    for anchor, counts in anchored.grouped(column_sets, F.count("*").alias("_rows")):
        pair_counts = counts.join(F.broadcast(pairs_df), "_set")
        is_anchored = F.col("lhs_column").eqNullSafe(anchor)
        if anchor:
            local_aggs.append(
                pair_counts.where(is_anchored)
                .groupBy("_pair", anchor)
                .agg(*agg_exprs)
                .drop(anchor)
            )
        lhs_strings = (
            F.when(F.col("lhs_column") == name, F.col(name).cast("string"))
            for name in counts.columns
        )
        to_shuffle.append(
            pair_counts.where(~is_anchored).select(
                "_pair", F.coalesce(*lhs_strings).alias("_value"), "_rows"
            )
        )
    lhs_stats = union_by_name(
        [
            *local_aggs,
            union_by_name(to_shuffle).groupBy("_pair", "_value").agg(*agg_exprs),
        ]
    )
    metrics = {
        "row_count": F.sum("_rows"),
        "lhs_values": F.count("*"),
        "broken_values": F.count_if(F.col("_partners") > 1),
        "violating_rows": F.sum(F.col("_rows") - F.col("_majority")),
    }
    errors = lhs_stats.groupBy("_pair").agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    return pairs_df.join(errors, "_pair", "left").select(
        "lhs_column",
        "rhs_column",
        *(null_to_zero(name).alias(name) for name in metrics)
    )


def all_dependency_errors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``dependency_errors`` for every ordered pair of columns, evaluating ``df`` only once."""
    with scratch_scope():
        errors = dependency_errors(
            materialize(df.select(*columns), "columns"), list(permutations(columns, 2))
        )
        return create_literal_df(df.sparkSession, errors.collect(), errors.schema)


def classify_dependency() -> Column:
    """Classify a row of ``dependency_errors``: ``exact``, ``near`` if few rows violate it, or ``none``."""
    is_near = (
        F.col("violating_rows") * 100 <= F.col("row_count") * NEAR_DEPENDENCY_PERCENT
    )
    return (
        F.when(F.col("violating_rows") == 0, "exact")
        .when(is_near, "near")
        .otherwise("none")
    )


def value_containment(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the overlap in distinct non-null values between named single-column DataFrames of the same type.

    Returns each overlapping ``child_column`` and ``parent_column`` pair, the number of ``child_values``
    and ``shared_values``, and whether the parent's values are unique. The input columns are never joined:
    each value is mapped to the columns that contain it, and only those membership patterns are compared.
    """
    names = list(column_dfs)
    stacked = union_by_name(
        df.toDF("value").withColumn("index", F.lit(index))
        for index, df in enumerate(column_dfs.values())
    )
    # Per column: 0 if the value is absent, 1 if it occurs once, 2 if it is duplicated.
    occurrences = [
        F.least(F.count_if(F.col("index") == index), F.lit(2))
        for index in range(len(names))
    ]
    pattern = F.array(*occurrences).alias("pattern")
    value_patterns = aggregate_by(
        stacked.where(F.isnotnull("value")), ("value",), pattern, groups=stacked.count()
    )
    pattern_counts = materialize(value_patterns.groupBy("pattern").count(), "patterns")
    containing_cols = F.map_filter(
        F.map_from_arrays(F.lit(names), "pattern"), lambda _, count: count > 0
    )
    memberships = pattern_counts.select(
        "count",
        containing_cols.alias("holders"),
        F.explode(containing_cols).alias("child_column", "times"),
    )
    column_stats = memberships.groupBy("child_column").agg(
        F.sum("count").alias("child_values"),
        (F.max("times") == 1).alias("parent_unique"),
    )
    overlaps = (
        memberships.select(
            "count",
            "child_column",
            F.explode(F.map_keys("holders")).alias("parent_column"),
        )
        .where(F.col("child_column") != F.col("parent_column"))
        .groupBy("child_column", "parent_column")
        .agg(F.sum("count").alias("shared_values"))
    )
    parents = column_stats.select(
        F.col("child_column").alias("parent_column"), "parent_unique"
    )
    return (
        overlaps.join(column_stats.drop("parent_unique"), "child_column")
        .join(parents, "parent_column")
        .select(
            "child_column",
            "parent_column",
            "child_values",
            "shared_values",
            "parent_unique",
        )
    )


def is_foreign_key() -> Column:
    """Check whether a ``value_containment`` row has a unique parent that contains nearly all child values."""
    return F.col("parent_unique") & (
        F.col("shared_values") * 100 >= F.col("child_values") * FOREIGN_KEY_PERCENT
    )
