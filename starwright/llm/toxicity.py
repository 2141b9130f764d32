"""Toxicity grading with cumulative-link ordinal regression.

Uses the proportional-odds model from McCullagh, "Regression Models for Ordinal Data" (1980). Each text gets one
score, a weighted sum of its features, and exceeds grade k with probability sigmoid(score - threshold k). Weights
are shared across grades, so rare grades benefit from common ones and the cumulative probabilities stay monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.training import (
    SPARSE_FIELDS,
    Adam,
    SparseMatrix,
    sample_labelled_rows,
    sigmoid,
)
from starwright.llm.words import Words, sizes_to_offsets, hash_strings
from starwright.llm.workers import make_batch_udf, to_list_array
from starwright.sources.scratch import materialize, scratch_scope

# Word prefixes (stems) are also features, so the model generalises to unseen word forms.
_STEM_LENGTH = 5
_PRESENCE, _TYPICAL_WORDS = 0.5, 300
_STEPS, _RATE = 400, 0.3
_RESULT_SCHEMA = (
    "expected_severity double, grade int, grade_probabilities array<double>"
)


@dataclass(frozen=True)
class OrdinalToxicityModel:
    """Ordinal model with ``weights`` for sorted hashed ``features`` and ascending ``thresholds`` between ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade: str,
        key: str = "doc_id",
        text: str = "text",
        max_examples: int = 20_000,
        max_features: int = 4096,
        l1: float = 1.0,
    ) -> "OrdinalToxicityModel":
        """Fit the model on at most ``max_examples`` documents that have an integer ``grade`` in ``labels``.

        Selects the ``max_features`` words and stems most correlated with the grade; the ``l1`` penalty then zeroes
        most of their weights. See ``sample_labelled_rows`` for null and duplicate handling. If the training data
        has a single grade, the model always predicts it. With no examples, it predicts 0.
        """
        inputs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        with scratch_scope():
            examples = materialize(
                sample_labelled_rows(inputs, labels, key, grade, max_examples),
                "examples",
            )
            features = _select_top_features(examples, max_features)
            vector = make_batch_udf(
                lambda texts: _build_feature_matrix(texts, features).as_lists(),
                SPARSE_FIELDS,
            )("text")
            table = (
                examples.select("draw", "label", vector.alias("row"))
                .select("draw", "label", "row.*")
                .toArrow()
            )
        if not len(table):
            return cls(features, np.zeros(0), np.zeros(0), np.zeros(1, np.int32))
        table = table.sort_by("draw")
        grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
        weights, thresholds = _maximise_likelihood(
            SparseMatrix.from_lists(table, len(features)), ranks, l1
        )
        return cls(
            features[weights != 0],
            weights[weights != 0],
            thresholds,
            grades.astype(np.int32),
        )

    def grade(self, text: Column | str) -> Column:
        """Return a struct of ``expected_severity``, median ``grade`` and ``grade_probabilities`` for the full text.

        Null and empty texts are scored as texts with no matching features.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_batch_udf(
            lambda texts: broadcast_model.value.predict(texts), _RESULT_SCHEMA
        )(text)

    def predict(self, texts: pa.Array) -> dict:
        """Score a batch of texts, returning the same fields as ``grade``."""
        p_exceeds = sigmoid(
            _build_feature_matrix(texts, self.features).times(self.weights)[:, None]
            - self.thresholds
        )
        probabilities = np.diff(1 - p_exceeds, axis=1, prepend=0, append=1)
        return {
            "expected_severity": probabilities @ self.grades,
            "grade": self.grades[(p_exceeds > 0.5).sum(axis=1)],
            "grade_probabilities": to_list_array(
                np.arange(len(texts) + 1) * len(self.grades), probabilities.ravel()
            ),
        }


def _word_features(words: Words) -> np.ndarray:
    """Return the word hash and stem hash of each vocabulary entry."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, _STEM_LENGTH
    ).dictionary_encode()
    stem_hashes = hash_strings(stems.dictionary, seed=1)[stems.indices.to_numpy()]
    return np.stack([hash_strings(words.vocabulary), stem_hashes], axis=1).view(
        np.int64
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix with one row per text. Each entry is a presence constant plus ``log1p(density)``."""
    words = Words.alphanumeric(texts)
    columns = (
        pc.index_in(_word_features(words).ravel(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    columns = columns.reshape(-1, 2).take(words.codes, axis=0).ravel()
    matches = np.flatnonzero(columns >= 0)
    shape = len(texts), len(features)
    counts = SparseMatrix.summing(
        words.owners[matches // 2], columns[matches], np.ones(len(matches)), shape
    )
    density = (
        counts.values
        * _TYPICAL_WORDS
        / (np.diff(words.bounds)[counts.rows] + _TYPICAL_WORDS / 10)
    )
    return counts.with_values(_PRESENCE + np.log1p(density))


def _extract_presence_features(texts: pa.Array) -> dict:
    words = Words.alphanumeric(texts)
    text_indices, codes, _ = words.bags()
    sizes = 2 * np.bincount(text_indices, minlength=len(texts))
    return {
        "features": to_list_array(
            sizes_to_offsets(sizes), _word_features(words)[codes].ravel()
        )
    }


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose presence correlates most with the label, among those in at least two documents."""
    n_docs, mean = examples.agg(F.count("*"), F.avg("label")).first()
    features = make_batch_udf(_extract_presence_features, "features array<bigint>")(
        "text"
    )["features"]
    doc_features = examples.select("label", features.alias("features"))
    doc_features = doc_features.select(
        "label", F.explode_outer(F.array_distinct("features")).alias("feature")
    )
    doc_freq = F.count("feature")
    score = F.try_divide(
        F.abs(F.sum("label") - doc_freq * F.lit(mean)),
        F.sqrt(doc_freq * (n_docs - doc_freq)),
    )
    feature_stats = doc_features.groupBy("feature").agg(
        doc_freq.alias("holders"), score.alias("strength")
    )
    top_features = (
        feature_stats.where(F.col("holders") > 1)
        .orderBy(F.desc("strength"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _maximise_likelihood(
    design_matrix: SparseMatrix, ranks: np.ndarray, l1: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Gaps between thresholds are learned in log space to keep them ordered."""
    weights = np.zeros(design_matrix.shape[1])
    empirical_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    spacing = np.concatenate(
        [initial_thresholds[:1], np.log(np.diff(initial_thresholds))]
    )

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))

    weight_optimiser = Adam(weights, _RATE, _STEPS)
    spacing_optimiser = Adam(spacing, _RATE / 3, _STEPS)
    for _ in range(_STEPS):
        scores = design_matrix.times(weights)
        edges = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        upper = sigmoid(edges[ranks + 1] - scores)
        lower = sigmoid(edges[ranks] - scores)
        # Gradients of the loss, -ln(upper - lower), with respect to the two edges of each example's grade.
        gap_term = 1 / np.expm1(np.diff(edges))[ranks]
        grad_upper = upper - 1 - gap_term
        grad_lower = lower + gap_term
        grad_edges = np.bincount(ranks + 1, grad_upper, len(edges)) + np.bincount(
            ranks, grad_lower, len(edges)
        )
        grad_spacing = np.cumsum(grad_edges[-2:0:-1])[::-1]
        grad_spacing[1:] *= np.exp(spacing[1:])
        weight_optimiser.step(
            design_matrix.transposed_times(-grad_upper - grad_lower), l1
        )
        spacing_optimiser.step(grad_spacing)
    return weights, compute_thresholds()
