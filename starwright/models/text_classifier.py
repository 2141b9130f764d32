"""Text classification: predict a label from text columns.

Uses complement naive Bayes (Rennie et al., 2003), which handles small training sets and class imbalance.
The model is a table with one row per co-occurring word and label, and prediction is a join against that
table, so there is no limit on the vocabulary size or the number of labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import generate_surrogate_keys
from starwright.operators.relational import lookup_join, union_by_name
from starwright.session import run_concurrently
from starwright.sources.scratch import materialize

_NUM_FOLDS = 3
_SMOOTHING = 0.5
# Store weights as decimals so that sums do not depend on aggregation order.
_WEIGHT_TYPE = "decimal(14,10)"
# Sentinel token appended to every row at prediction time. Real tokens are never empty.
_ANY_WORD = ""


def tokenize_columns(columns: Sequence[str]) -> Column:
    """Return an array of each text column's distinct lowercase tokens, prefixed with the column name."""

    def tokenize(name: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(name, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return F.transform(
            F.array_distinct(tokens), lambda token: F.concat(F.lit(f"{name}:"), token)
        )

    return F.concat(*map(tokenize, columns))


@dataclass(frozen=True)
class TextClassifier:
    """Classifier that scores the ``words`` array column against the ``weights`` table.

    A label's score is its ``base`` times the row's word count, plus the ``gain`` of each word seen with it in
    training. Among labels that share no word with a row, only the one with the highest base can be predicted.
    That default label is stored under the empty sentinel token, along with ``label_count`` and ``mean_base``.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, label_col: str) -> "TextClassifier":
        """Train on all labelled rows. Only counts are summed, so the result is deterministic."""
        pairs = (
            df.where(F.isnotnull(label_col))
            .select(F.explode_outer("words"), label_col)
            .toDF("word", "label")
        )
        counts = materialize(
            pairs.groupBy("word", "label").agg(F.count("word").alias("count")),
            "word-counts",
        )
        total_count, vocab_size = counts.agg(
            F.sum("count"), F.count_distinct("word")
        ).first()

        complement_count = (
            F.lit(total_count) - F.sum("count") + _SMOOTHING * (vocab_size + 1)
        )
        bases = counts.groupBy("label").agg(
            F.log(complement_count).cast(_WEIGHT_TYPE).alias("base")
        )
        word_totals = counts.groupBy("word").agg(
            (F.sum("count") + _SMOOTHING).alias("anywhere")
        )
        gain = (
            F.log(F.col("anywhere") / (F.col("anywhere") - F.col("count")))
            .cast(_WEIGHT_TYPE)
            .alias("gain")
        )
        word_weights = lookup_join(
            lookup_join(counts, word_totals, ["word"], "inner"), bases, ["label"]
        ).select("word", "label", "base", gain)
        default_weights = bases.groupBy(
            F.lit(_ANY_WORD).alias("word"), F.lit(0).cast(_WEIGHT_TYPE).alias("gain")
        ).agg(
            F.min_by("label", F.struct(-F.col("base"), "label")).alias("label"),
            F.max("base").alias("base"),
            F.count("*").alias("label_count"),
            F.avg("base").alias("mean_base"),
        )
        return cls(
            materialize(union_by_name([word_weights, default_weights]), "word-weights")
        )

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Add the ``predicted`` label and its ``confidence`` from 0 to 1. Both are null if the model is empty."""
        words = df.select(
            key,
            F.size("words").alias("size"),
            F.explode(F.array_append("words", _ANY_WORD)),
        )
        weighted_words = words.withColumnRenamed("col", "word").join(
            self.weights, "word"
        )
        scores = weighted_words.groupBy(key, "label").agg(
            (F.sum("gain") + F.max(F.col("size") * F.col("base")))
            .cast("double")
            .alias("score"),
            F.max(F.col("size") * F.col("mean_base"))
            .cast("double")
            .alias("mean_score"),
            F.max("label_count").alias("label_count"),
        )
        max_score = F.max("score")
        # Approximate the scores of labels that share no word with the row using the mean base.
        unmatched_mass = (F.max("label_count") - F.count("*")) * F.exp(
            F.max("mean_score") - max_score
        )
        normalizer = F.aggregate(
            F.sort_array(F.collect_list("score")),
            unmatched_mass,
            lambda acc, x: acc + F.exp(x - max_score),
        )
        predicted = F.min_by("label", F.struct(-F.col("score"), "label")).alias(
            "predicted"
        )
        return df.join(
            scores.groupBy(key).agg(predicted, (1 / normalizer).alias("confidence")),
            key,
            "left",
        )


def predict_out_of_fold(
    df: DataFrame, key: str, label_col: str
) -> tuple[DataFrame, TextClassifier]:
    """Return out-of-fold predictions and the full model trained on all labelled rows.

    Each fold of labelled rows is predicted by a model trained on the others. Unlabelled rows use the full model.
    """
    # Assign folds round-robin so that even a small set of labelled rows is spread across folds.
    labelled = materialize(
        generate_surrogate_keys(df.where(F.isnotnull(label_col)), [key], "_number"),
        "labelled",
    )
    fold_filters = [F.col("_number") % _NUM_FOLDS == fold for fold in range(_NUM_FOLDS)]
    training_sets = [labelled, *(labelled.where(~in_fold) for in_fold in fold_filters)]
    full_model, *fold_models = run_concurrently(
        df.sparkSession,
        lambda train_df: TextClassifier.fit(train_df, label_col),
        training_sets,
    )
    predictions = [
        model.predict(labelled.where(in_fold), key)
        for model, in_fold in zip(fold_models, fold_filters, strict=True)
    ]
    return (
        union_by_name(
            [full_model.predict(df.where(F.isnull(label_col)), key), *predictions]
        ).drop("_number"),
        full_model,
    )
