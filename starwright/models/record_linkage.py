"""Probabilistic record linkage for businesses, based on Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Candidate pairs come from a multi-pass sorted neighbourhood (Hernandez and Stolfo, 1995), and from exact and
fuzzy matches regardless of sort position. The cost stays linear even when many records share a value. Each
comparison assigns an agreement level per field, weighted by the likelihood ratio of that level between
confirmed duplicates and other pairs.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starwright.functions.conditions import all_not_null
from starwright.functions.numbers import null_to_zero
from starwright.operators.graphs import shared_value_edges
from starwright.operators.ordered import OrderedGroups, lag
from starwright.operators.relational import explode_labelled_rows
from starwright.operators.similarity import find_similar_text_pairs
from starwright.sources.scratch import materialize

NUM_FOLDS = 5
DIFFERENT, SIMILAR, EQUAL = LEVELS = (0, 1, 2)
# Pseudocounts added to the observed pair counts at each level. They smooth rare levels and act
# as a prior while few merges are confirmed.
_MATCH_PRIOR_COUNTS = {DIFFERENT: 3.0, SIMILAR: 1.0, EQUAL: 4.0}
_NON_MATCH_PRIOR_COUNTS = {DIFFERENT: 80.0, SIMILAR: 2.0, EQUAL: 1.0}


class ComparisonField(NamedTuple):
    """A column to compare, with an optional similarity predicate for unequal values."""

    name: str
    similar: Callable[[Column, Column], Column] | None = None

    def level(self, left: Column, right: Column) -> Column:
        """Return the agreement level between two records, or null if either value is null."""
        left_value = left[self.name]
        right_value = right[self.name]
        is_similar = (
            self.similar(left_value, right_value) if self.similar else F.lit(False)
        )
        return (
            F.when(left_value == right_value, EQUAL)
            .when(is_similar, SIMILAR)
            .when(left_value != right_value, DIFFERENT)
        )


def sorted_neighbourhood_pairs(
    records: DataFrame, key: str, sort_keys: Mapping[str, Column]
) -> DataFrame:
    """Return ``id`` and ``other_id`` for records that are adjacent by any non-null sort key."""
    sort_passes = explode_labelled_rows(
        "_order", {name: {"_sort_key": value} for name, value in sort_keys.items()}
    )
    entries = records.select(F.col(key).alias("id"), sort_passes).where(
        F.isnotnull("_sort_key")
    )
    adjacent = OrderedGroups.of(entries, ["_order"], ["_sort_key", "id"]).scan(
        other_id=lag("id")
    )
    return adjacent.rows.where(F.isnotnull("other_id")).select("id", "other_id")


def exact_match_pairs(
    records: DataFrame, key: str, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each record with the first record that matches it on every column of a set. Nulls never match."""
    match_keys = {
        f"_set_{i}": F.when(all_not_null(*names), F.xxhash64(*names))
        for i, names in enumerate(column_sets)
    }
    pairs = shared_value_edges(
        records.withColumns(match_keys), key, list(match_keys)
    ).toDF("id", "other_id")
    return pairs.where(F.col("id") != F.col("other_id"))


def fuzzy_match_pairs(
    records: DataFrame, key: str, column: str, max_edits: int
) -> DataFrame:
    """Pair text values within an edit distance of ``max_edits``, representing each by its lowest record key."""
    first_ids = (
        records.where(F.isnotnull(column))
        .groupBy(F.col(column).alias("text"))
        .agg(F.min(key).alias("id"))
    )
    first_ids = materialize(first_ids, "first-records")
    pairs = find_similar_text_pairs(first_ids, max_edits).join(first_ids, "text")
    return pairs.join(first_ids.toDF("other_text", "other_id"), "other_text").select(
        "id", "other_id"
    )


def compare_pairs(
    pairs: DataFrame, records: DataFrame, key: str, fields: Sequence[ComparisonField]
) -> DataFrame:
    """Compare each distinct pair of ids field by field.

    ``records`` must have a ``known_group`` column, null unless the record is a confirmed duplicate. Returns
    ``id``, ``other_id``, an agreement level per field, ``is_duplicate``, and the two records' ``fold`` and
    ``other_fold``. All members of a known group share a fold; other records have a null fold.
    """
    ordered_ids = [
        F.least(*pairs.columns).alias("id"),
        F.greatest(*pairs.columns).alias("other_id"),
    ]
    pairs = pairs.select(*ordered_ids).distinct()
    for prefix in ("", "other_"):
        record_structs = records.select(
            F.col(key).alias(f"{prefix}id"), F.struct("*").alias(f"{prefix}record")
        )
        pairs = pairs.join(record_structs, f"{prefix}id")
    record = F.col("record")
    other = F.col("other_record")
    return pairs.select(
        "id",
        "other_id",
        *(field.level(record, other).alias(field.name) for field in fields),
        F.coalesce(record["known_group"] == other["known_group"], F.lit(False)).alias(
            "is_duplicate"
        ),
        _assign_fold(record["known_group"]).alias("fold"),
        _assign_fold(other["known_group"]).alias("other_fold"),
    )


def find_best_matches(
    comparisons: DataFrame, fields: Sequence[ComparisonField]
) -> DataFrame:
    """Return the ``other_id`` with the highest match probability (``score``) for each ``id``.

    Records in a fold are scored out of fold: their weights exclude every pair with a record in that fold.
    """
    field_names = [field.name for field in fields]
    # Unconfirmed pairs may also be duplicates, so train only on pairs with a record in a known group.
    # The collected counts have at most one row per combination of folds and levels.
    training_pairs = comparisons.where(F.isnotnull("fold") | F.isnotnull("other_fold"))
    pattern_counts = (
        training_pairs.groupBy("fold", "other_fold", "is_duplicate", *field_names)
        .count()
        .collect()
    )

    log_odds = _log_odds(pattern_counts, field_names)
    for fold in range(NUM_FOLDS):
        out_of_fold_counts = [
            row
            for row in pattern_counts
            if fold not in (row["fold"], row["other_fold"])
        ]
        log_odds = F.when(
            F.col("fold") == fold, _log_odds(out_of_fold_counts, field_names)
        ).otherwise(log_odds)

    symmetric_pairs = F.inline(
        F.array(
            F.struct("id", "other_id", "fold"),
            F.struct(
                F.col("other_id").alias("id"),
                F.col("id").alias("other_id"),
                F.col("other_fold").alias("fold"),
            ),
        )
    )
    scored = comparisons.where(
        F.greatest(F.lit(DIFFERENT), *field_names) > DIFFERENT
    ).select(*field_names, symmetric_pairs)
    scored = scored.withColumn("_log_odds", log_odds)
    return scored.groupBy("id").agg(
        F.min_by("other_id", F.struct(-F.col("_log_odds"), "other_id")).alias(
            "other_id"
        ),
        (1 / (1 + F.exp(-F.max("_log_odds")))).alias("score"),
    )


def _log_odds(pattern_counts: Sequence[Row], field_names: Sequence[str]) -> Column:
    """Return the log odds that a compared pair is a duplicate. Null fields contribute zero weight."""
    priors = {True: _MATCH_PRIOR_COUNTS, False: _NON_MATCH_PRIOR_COUNTS}
    class_counts = {is_match: sum(prior.values()) for is_match, prior in priors.items()}
    level_counts = {
        (name, is_match): Counter(prior)
        for name in field_names
        for is_match, prior in priors.items()
    }
    for row in pattern_counts:
        class_counts[row["is_duplicate"]] += row["count"]
        for name in field_names:
            if row[name] is not None:
                level_counts[name, row["is_duplicate"]][row[name]] += row["count"]

    log_odds = F.lit(math.log(class_counts[True] / class_counts[False]))
    for name in field_names:
        matches, non_matches = level_counts[name, True], level_counts[name, False]
        weights = [
            math.log(
                matches[level]
                / matches.total()
                * non_matches.total()
                / non_matches[level]
            )
            for level in LEVELS
        ]
        log_odds += null_to_zero(F.get(F.lit(weights), name))
    return log_odds


def _assign_fold(group: Column) -> Column:
    return F.when(group.isNotNull(), F.pmod(F.xxhash64(group), F.lit(NUM_FOLDS)))
