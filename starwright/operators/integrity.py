"""Data quality checks for key uniqueness, referential integrity, functional dependencies and business rules."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.functions.aggregates import most_frequent, sum_counts, sum_money
from starwright.functions.conditions import all_not_null
from starwright.functions.numbers import MONEY_TOTAL, null_to_zero
from starwright.operators.relational import (
    aggregate_by_label,
    explode_labelled_rows,
    lookup_join,
)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with an example row if ``violations`` is not empty."""
    if example := violations.take(1):
        raise IntegrityError(f"{message}, for example {example[0].asDict()}")


def require_unique(df: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise ``IntegrityError`` if the join key has duplicates. Keys containing nulls are ignored."""
    key_counts = df.where(all_not_null(*key)).groupBy(*key).count()
    require_no_violations(
        key_counts.where(F.col("count") > 1), f"{dataset_name} repeats a key"
    )


def grain_violations(
    df: DataFrame, grain: Sequence[str], dedup_key: Sequence[str]
) -> DataFrame:
    """Return each duplicated ``grain`` value with its ``row_count``, ``distinct_rows`` and ``cause``.

    The cause is ``redelivery`` if all rows share a ``dedup_key``, ``collision`` if none do, and ``both`` otherwise.
    """
    record_counts = df.groupBy(*grain, *dedup_key).count()
    counts = record_counts.groupBy(*grain).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    cause = (
        F.when(F.col("distinct_rows") == 1, "redelivery")
        .when(F.col("distinct_rows") == F.col("row_count"), "collision")
        .otherwise("both")
    )
    return counts.where(F.col("row_count") > 1).withColumn("cause", cause)


def key_usage(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> DataFrame:
    """Return each foreign key value, including null, with its ``row_count`` and whether it ``matched`` a parent."""
    parent_keys = (
        parent.select(F.col(primary_key).alias(foreign_key))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    usage = child.groupBy(foreign_key).agg(F.count("*").alias("row_count"))
    return usage.join(parent_keys, foreign_key, "left").select(
        *usage.columns, F.isnotnull("_found").alias("matched")
    )


def reference_coverage(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> DataFrame:
    """Return one row with the child's ``matched_rows``, ``orphan_rows``, ``null_rows`` and ``orphan_keys`` counts."""
    is_orphan = F.isnotnull(foreign_key) & ~F.col("matched")
    return key_usage(child, foreign_key, parent, primary_key).agg(
        sum_counts("row_count", where=F.col("matched")).alias("matched_rows"),
        sum_counts("row_count", where=is_orphan).alias("orphan_rows"),
        sum_counts("row_count", where=F.isnull(foreign_key)).alias("null_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def dependency_violations(df: DataFrame, dependencies: Mapping[str, str]) -> DataFrame:
    """Return the values that violate functional dependencies between string columns.

    Null counts as a value. Returns ``lhs_column``, ``lhs_value``, the number of distinct ``rhs_values``,
    ``row_count``, the ``majority_value`` and the number of ``minority_rows`` that differ from it.
    """
    sides = {
        lhs: {"lhs_value": F.col(lhs), "rhs_value": F.col(rhs)}
        for lhs, rhs in dependencies.items()
    }
    pairs = (
        df.select(explode_labelled_rows("lhs_column", sides))
        .groupBy("lhs_column", "lhs_value", "rhs_value")
        .count()
    )
    lhs_stats = pairs.groupBy("lhs_column", "lhs_value").agg(
        F.count("*").alias("rhs_values"),
        F.sum("count").alias("row_count"),
        most_frequent("rhs_value", "count", count_null=True).alias("majority_value"),
        (F.sum("count") - F.max("count")).alias("minority_rows"),
    )
    return lhs_stats.where(F.col("rhs_values") > 1)


def evaluate_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that evaluate to true, false and null for each ``rule_name``, in a single pass."""
    results = df.select(*(rule.alias(name) for name, rule in rules.items()))
    counts = {
        name: {
            "true_count": F.count_if(name),
            "false_count": F.count_if(~F.col(name)),
            "null_count": F.count_if(F.isnull(name)),
        }
        for name in rules
    }
    return aggregate_by_label(results, "rule_name", counts)


def measure_join_impact(
    left: DataFrame, right: DataFrame, on: Sequence[str], amount_col: str
) -> DataFrame:
    """Measure how dropped rows and fan-out in an inner join would affect the sum of ``amount_col``, without running it.

    Returns one row with the left side's ``dropped_rows`` and its total over all rows (``base_total``),
    matched rows (``matched_total``) and joined rows (``joined_total``).
    """
    match_counts = right.groupBy(*on).agg(F.count("*").alias("_matches"))
    totals = {
        "base_total": F.col(amount_col),
        "matched_total": F.when(F.isnotnull("_matches"), F.col(amount_col)),
        "joined_total": F.col(amount_col) * F.col("_matches"),
    }
    return lookup_join(left, match_counts, on).agg(
        F.count_if(F.isnull("_matches")).alias("dropped_rows"),
        *(F.sum(value).cast(MONEY_TOTAL).alias(name) for name, value in totals.items()),
    )


def total_mismatches(
    headers: DataFrame,
    details: DataFrame,
    on: Sequence[str],
    total_col: str,
    amount_col: str,
    tolerance: Decimal,
) -> DataFrame:
    """Reconcile header ``total_col`` with the sum of detail ``amount_col``; return failing keys and the ``problem``."""
    header_totals = headers.select(
        *on, F.col(total_col).alias("header_total"), F.lit(True).alias("_has_header")
    )
    detail_totals = details.groupBy(*on).agg(
        sum_money(amount_col).alias("detail_total"), F.count("*").alias("line_count")
    )
    difference = (F.col("header_total") - F.col("detail_total")).cast(MONEY_TOTAL)
    mismatch_type = (
        F.when(F.isnull("_has_header"), "no_header")
        .when(F.isnull("line_count"), "no_lines")
        .when(F.isnull("header_total"), "null_total")
        .when(F.abs(difference) > tolerance, "mismatch")
    )
    reconciliation = header_totals.join(detail_totals, list(on), "full").select(
        *on,
        mismatch_type.alias("problem"),
        "header_total",
        "detail_total",
        null_to_zero("line_count").alias("line_count"),
        difference.alias("difference"),
    )
    return reconciliation.where(F.isnotnull("problem"))
