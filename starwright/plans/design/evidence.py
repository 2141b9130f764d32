"""Data profiling for schema proposals. Spark scans every row; only column-level statistics are collected.

Keys declared by the staging tables are not used. Data types are the main heuristic: IDs are bigints.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.discovery import (
    all_dependency_errors,
    count_combinations,
    value_containment,
)
from starwright.operators.grouping import ColumnSet, aggregate_by
from starwright.operators.history import attribute_churn
from starwright.operators.sketches import estimate_column_cardinalities, hash_columns
from starwright.sources.scratch import materialize, scratch_scope

AUDIT_COLUMN = "loaded_at"
TIME_TYPES = ("timestamp", "date")
NUMBER_TYPES = ("decimal", "double", "int")
# Minimum average rows per distinct value for a string column to be categorical rather than a name or free text.
MIN_ROWS_PER_CATEGORY = 5
# Staging data is dirty, so grains, functional dependencies and foreign keys only need to hold for this fraction.
MIN_SHARE = 0.9


@dataclass(frozen=True)
class TableProfile:
    """Profiling results for a single table."""

    types: dict[str, str]
    distinct: dict[str, int]
    """The approximate distinct count of each column."""
    never_null: set[str]
    categories: list[str]
    """Categorical columns: string columns with frequently repeated values, with no cap on cardinality."""
    row_count: int
    """The exact number of distinct rows."""
    key: ColumnSet
    """The smallest unique key of integer and categorical columns, highest cardinality first; empty if none exists."""
    grain: ColumnSet
    """The smallest set of business columns that uniquely identifies nearly every row; falls back to the key."""
    hidden_by_time: list[str]
    """If the grain has a time column, the ID and categorical columns not determined by its non-time columns."""
    dependencies: dict[tuple[str, str], float]
    """Maps (determinant, dependent) categorical column pairs to the fraction of rows satisfying the dependency."""

    def of_type(self, *prefixes: str) -> list[str]:
        """Return the business columns whose type name starts with one of the prefixes."""
        return _get_columns_by_type(self.types, *prefixes)


@dataclass(frozen=True)
class ForeignKeyCandidate:
    """An inferred reference to the leading key column of ``parent``, with the fraction of child values found in it."""

    parent: str
    containment: float


def measure_table(rows: DataFrame) -> TableProfile:
    """Profile a table's key, grain and functional dependencies. Sketches prune candidates before exact counting."""
    types = dict(rows.dtypes)
    column_stats = estimate_column_cardinalities(
        rows.withColumn("_row", hash_columns(rows.columns))
    ).collect()
    cardinalities = {
        stats["column_name"]: stats["distinct_estimate"] for stats in column_stats
    }
    non_null_counts = {
        stats["column_name"]: stats["row_count"] - stats["null_count"]
        for stats in column_stats
    }
    string_columns = _get_columns_by_type(types, "string")
    categoricals = [
        name
        for name in string_columns
        if 1 < cardinalities[name] <= non_null_counts[name] / MIN_ROWS_PER_CATEGORY
    ]
    row_count, key = _find_key(rows, cardinalities, categoricals)
    grain = _find_grain(rows, cardinalities, key, categoricals) or key
    return TableProfile(
        types=types,
        distinct=cardinalities,
        never_null={
            name for name in types if non_null_counts[name] == non_null_counts["_row"]
        },
        categories=categoricals,
        row_count=row_count,
        key=key,
        grain=grain,
        hidden_by_time=_find_missing_grain_columns(
            rows, grain, [*_get_columns_by_type(types, "bigint"), *categoricals]
        ),
        dependencies=_find_functional_dependencies(rows, categoricals),
    )


def infer_foreign_keys(
    tables: Mapping[str, DataFrame], profiles: Mapping[str, TableProfile]
) -> dict[tuple[str, str], ForeignKeyCandidate]:
    """Infer the most likely parent table, if any, for each (table, ID column) pair."""
    table_by_key = {
        f"{table}.{profile.key[0]}": table
        for table, profile in profiles.items()
        if profile.key
    }
    id_columns = {
        f"{table}.{name}": (table, name)
        for table, profile in profiles.items()
        for name in profile.of_type("bigint")
    }
    if not id_columns:
        return {}
    with scratch_scope():
        overlaps = value_containment(
            {
                label: tables[table].select(name)
                for label, (table, name) in id_columns.items()
            }
        )
        containment = F.col("shared_values") / F.col("child_values")
        overlaps = overlaps.select(
            "child_column", "parent_column", containment
        ).collect()
    candidates = [
        (child, parent, ratio)
        for child, parent, ratio in overlaps
        if parent in table_by_key and child not in table_by_key and ratio >= MIN_SHARE
    ]
    # ID ranges can overlap by chance, so prefer a parent column with the same name. The best match sorts last.
    candidates.sort(
        key=lambda fk: (id_columns[fk[0]][1] == id_columns[fk[1]][1], fk[2], fk[1])
    )
    return {
        id_columns[child]: ForeignKeyCandidate(table_by_key[parent], ratio)
        for child, parent, ratio in candidates
    }


def measure_change_rates(
    history_df: DataFrame,
    member_key: str,
    order_by: Sequence[str],
    attributes: Sequence[str],
    member_count: int,
) -> dict[str, float]:
    """Return each attribute's mean changes per member, skipping rows with all-null attributes, such as deletes."""
    history_df = history_df.select(member_key, *order_by, *attributes).dropna(
        how="all", subset=list(attributes)
    )
    churn_df = attribute_churn(
        history_df.distinct(), [member_key], order_by, attributes
    )
    return {
        row["attribute_name"]: row["change_count"] / max(member_count, 1)
        for row in churn_df.collect()
    }


def _get_columns_by_type(types: Mapping[str, str], *prefixes: str) -> list[str]:
    return [
        name
        for name, data_type in types.items()
        if data_type.startswith(prefixes) and name != AUDIT_COLUMN
    ]


def _find_high_cardinality_sets(
    columns: Sequence[str], size: int, cardinalities: Mapping[str, int]
) -> list[ColumnSet]:
    """Return the sets of ``size`` columns whose cardinality product is large enough to identify nearly every row."""
    column_sets = combinations(columns, size)
    return [
        names
        for names in column_sets
        if prod(cardinalities[name] for name in names)
        > MIN_SHARE * cardinalities["_row"]
    ]


def _find_key(
    rows: DataFrame, cardinalities: Mapping[str, int], categoricals: Sequence[str]
) -> tuple[int, ColumnSet]:
    """Return the distinct row count and the smallest unique key, preferring integer-only keys at each size."""
    columns = (*_get_columns_by_type(dict(rows.dtypes), "bigint", "int"), *categoricals)
    with scratch_scope():
        hashed_df = rows.select(*columns, hash_columns(rows.columns).alias("_row"))
        deduped_df = aggregate_by(
            hashed_df,
            (*columns, "_row"),
            F.count("*").alias("_copies"),
            groups=cardinalities["_row"],
        )
        rows = materialize(deduped_df.drop("_copies"), "rows")
        row_count = rows.count()
        for size in range(1, len(columns) + 1):
            # Most keys have few columns. Only search for wider keys if all columns combined are unique.
            if size == 3 and count_combinations(rows, [columns])[columns] < row_count:
                break
            candidates = _find_high_cardinality_sets(columns, size, cardinalities)
            for has_categorical in (False, True):
                batch = [
                    names
                    for names in candidates
                    if has_categorical == bool(set(names) & set(categoricals))
                ]
                distinct_counts = count_combinations(rows, batch)
                if keys := [
                    names for names in batch if distinct_counts[names] == row_count
                ]:
                    return row_count, tuple(
                        sorted(keys[0], key=cardinalities.get, reverse=True)
                    )
    return row_count, ()


def _estimate_distinct_combinations(
    rows: DataFrame, column_sets: Sequence[ColumnSet]
) -> list[int]:
    hashed_df = rows.select(
        *(
            hash_columns(names).alias(f"set_{index}")
            for index, names in enumerate(column_sets)
        )
    )
    return [
        stats["distinct_estimate"]
        for stats in estimate_column_cardinalities(hashed_df).collect()
    ]


def _find_missing_grain_columns(
    rows: DataFrame, grain: ColumnSet, columns: Sequence[str]
) -> list[str]:
    """If the grain has a time column, return the columns that its non-time columns do not determine.

    A high-resolution timestamp can make rows unique even when the grain is missing a column.
    """
    non_time_grain = tuple(
        name
        for name in grain
        if name not in _get_columns_by_type(dict(rows.dtypes), *TIME_TYPES)
    )
    candidates = [name for name in columns if name not in grain]
    if non_time_grain == grain:
        return []
    baseline, *estimates = _estimate_distinct_combinations(
        rows, [non_time_grain, *((*non_time_grain, name) for name in candidates)]
    )
    return [
        name
        for name, estimate in zip(candidates, estimates, strict=True)
        if baseline < MIN_SHARE * estimate
    ]


def _find_grain(
    rows: DataFrame,
    cardinalities: Mapping[str, int],
    key: ColumnSet,
    categoricals: Sequence[str],
) -> ColumnSet:
    """Treat a single-column key as a surrogate and find a natural grain: an ID plus up to two more columns."""
    types = dict(rows.dtypes)
    id_columns = [
        name for name in _get_columns_by_type(types, "bigint") if name not in key
    ]
    # A high-resolution timestamp can make any row unique, so among equal-sized sets prefer those without a time column.
    time_columns = _get_columns_by_type(types, *TIME_TYPES)
    columns = [
        *id_columns,
        *_get_columns_by_type(types, "int"),
        *categoricals,
        *time_columns,
    ]
    candidates = [
        names
        for size in (2, 3)
        for names in _find_high_cardinality_sets(columns, size, cardinalities)
        if names[0] in id_columns
    ]
    if len(key) != 1 or not candidates:
        return ()
    estimates = _estimate_distinct_combinations(rows, candidates)
    ranked = [
        (len(names), bool(set(names) & set(time_columns)), -estimate, names)
        for names, estimate in zip(candidates, estimates, strict=True)
        if estimate >= MIN_SHARE * cardinalities["_row"]
    ]
    return min(ranked)[-1] if ranked else ()


def _find_functional_dependencies(
    rows: DataFrame, categoricals: Sequence[str]
) -> dict[tuple[str, str], float]:
    """Find approximate functional dependencies that eliminate most errors of a most-frequent-value baseline."""
    if len(categoricals) < 2:
        return {}
    errors = all_dependency_errors(
        rows.withColumn("_nothing", F.lit("")), [*categoricals, "_nothing"]
    ).collect()
    violation_counts = {
        (row["lhs_column"], row["rhs_column"]): row["violating_rows"] for row in errors
    }
    return {
        (lhs, rhs): 1 - violations / errors[0]["row_count"]
        for (lhs, rhs), violations in violation_counts.items()
        if "_nothing" not in (lhs, rhs)
        and violations <= (1 - MIN_SHARE) * violation_counts["_nothing", rhs]
    }
