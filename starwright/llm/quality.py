"""Document quality scoring with a factorisation machine.

The model, from Rendle, "Factorization Machines" (2010), learns a weight and a latent vector per feature, and
models pairwise interactions as dot products of those vectors. It can therefore learn that a word or source
indicates low quality only in combination with a certain text structure, without a separate weight per pair.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starwright.llm.training import (
    SPARSE_FIELDS,
    Adam,
    SparseMatrix,
    sample_labelled_rows,
    sigmoid,
)
from starwright.llm.words import (
    Words,
    byte_class,
    hash_strings,
    byte_mask,
    mix64,
    utf8_bytes,
)
from starwright.llm.workers import make_batch_udf

# Each character class contributes one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = tuple(
    byte_class(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
        ".",
        ",;:",
        "!?",
        "#$%&*+/<=>@[\\]^_`{|}~",
    )
)
_SHORT_WORD_LENGTH = 3
# Feature layout: text statistics, then hashed metadata, then hashed words.
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
_METADATA_SLOTS, _WORD_SLOTS = 2**10, 2**14
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_SLOTS + _WORD_SLOTS
_MAX_Z_SCORE = 4
_BATCH_ROWS, _EPOCHS, _LEAST_STEPS = 128, 4, 200
_WEIGHT_RATE, _FACTOR_RATE = 0.05, 0.01
_WEIGHT_DECAY, _FACTOR_DECAY = 1e-3, 1e-2


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a one-element ``bias`` array, linear ``weights`` and latent ``factors`` (a column per feature)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SparseMatrix, np.ndarray]],
        num_features: int,
        rank: int,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss over (features, labels) batches. With no batches, all logits are 0."""
        factors = np.random.default_rng(0).normal(
            0, 0.02 if batches else 0, (rank, num_features)
        )
        model = cls(np.zeros(1), np.zeros(num_features), factors)
        steps = max(_LEAST_STEPS, _EPOCHS * len(batches))
        bias_optimiser = Adam(model.bias, _WEIGHT_RATE, steps)
        weight_optimiser = Adam(model.weights, _WEIGHT_RATE, steps)
        factor_optimiser = Adam(factors, _FACTOR_RATE, steps)
        for features, labels in islice(cycle(batches), steps):
            logits, factor_sums = model._forward(features)
            errors = (sigmoid(logits) - labels) / len(labels)
            diagonal_term = features.with_values(features.values**2).transposed_times(
                errors
            )
            interaction_term = np.stack(
                [
                    features.transposed_times(errors * factor_sum)
                    for factor_sum in factor_sums
                ]
            )
            bias_optimiser.step(errors.sum(keepdims=True))
            weight_optimiser.step(
                features.transposed_times(errors) + _WEIGHT_DECAY * model.weights
            )
            factor_optimiser.step(
                interaction_term + (_FACTOR_DECAY - diagonal_term) * factors
            )
        return model

    def logits(self, features: SparseMatrix) -> np.ndarray:
        """Compute the log-odds for each row, in time linear in the number of stored entries."""
        return self._forward(features)[0]

    def _forward(self, features: SparseMatrix) -> tuple[np.ndarray, np.ndarray]:
        # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
        factor_sums = np.stack([features.times(factor) for factor in self.factors])
        sum_squares = features.with_values(features.values**2).times(
            (self.factors**2).sum(axis=0)
        )
        return (
            self.bias
            + features.times(self.weights)
            + ((factor_sums**2).sum(axis=0) - sum_squares) / 2,
            factor_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine over hashed words, text statistics and metadata columns.

    ``metadata`` maps each column name to whether it is numeric. Numeric values are binned by order of magnitude,
    other values are treated as categorical, and null is a separate category.
    """

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata: dict[str, bool]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str,
        key: str = "doc_id",
        text: str = "text",
        metadata: Sequence[str] = (),
        max_examples: int = 10_000,
        rank: int = 8,
    ) -> "QualityModel":
        """Train on at most ``max_examples`` documents whose ``label`` in ``labels`` is 0 (bad) or 1 (good).

        See ``sample_labelled_rows`` for null and duplicate handling. With no examples, every score is 0.5.
        """
        metadata = {
            name: isinstance(docs.schema[name].dataType, NumericType)
            for name in metadata
        }
        inputs = docs.select(
            F.col(key).alias("id"),
            F.col(text).alias("text"),
            _hash_metadata(metadata).alias("slots"),
        )
        features = make_batch_udf(
            lambda texts, slots: _build_feature_matrix(texts, slots).as_lists(),
            SPARSE_FIELDS,
        )("text", "slots")
        examples = sample_labelled_rows(
            inputs, labels, key, label, max_examples
        ).select("draw", "label", features.alias("row"))
        table = examples.select("draw", "label", "row.*").toArrow()

        order = pc.sort_indices(table["draw"]).to_numpy()
        batch_indices = (
            np.array_split(order, -(-len(order) // _BATCH_ROWS)) if len(order) else []
        )
        statistics = pc.list_flatten(
            pc.list_slice(table["values"], 0, _NUM_STATISTICS)
        ).to_numpy()
        statistics = (
            statistics.reshape(-1, _NUM_STATISTICS)
            if batch_indices
            else np.zeros((1, _NUM_STATISTICS))
        )
        means = statistics.mean(axis=0, dtype=float)
        stddevs = statistics.std(axis=0, dtype=float) + 1e-3
        batches = [
            (
                _standardise(
                    SparseMatrix.from_lists(batch, _NUM_FEATURES), means, stddevs
                ),
                batch["label"].to_numpy(),
            )
            for batch in map(table.combine_chunks().take, batch_indices)
        ]
        return cls(
            FactorisationMachine.fit(batches, _NUM_FEATURES, rank),
            means,
            stddevs,
            metadata,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, given the row's metadata. Null text is treated as empty."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        score_udf = make_batch_udf(
            lambda texts, slots: {"score": broadcast_model.value.predict(texts, slots)},
            "score double",
        )
        return score_udf(text, _hash_metadata(self.metadata))["score"]

    def predict(self, texts: pa.Array, slots: pa.Array) -> np.ndarray:
        """Score a batch of texts, given a list of hashed metadata slots for each."""
        return sigmoid(
            self.machine.logits(
                _standardise(
                    _build_feature_matrix(texts, slots), self.means, self.deviations
                )
            )
        )


def _hash_metadata(metadata: dict[str, bool]) -> Column:
    def to_category(name: str) -> Column:
        magnitude = F.signum(name) * F.floor(
            F.log2(F.abs(F.col(name).cast("double")) + 1)
        )
        return magnitude if metadata[name] else F.col(name)

    slots = (
        F.pmod(F.xxhash64(F.lit(name), to_category(name)), F.lit(_METADATA_SLOTS))
        for name in metadata
    )
    return F.array(*slots).cast("array<bigint>")


def _build_feature_matrix(texts: pa.Array, slots: pa.Array) -> SparseMatrix:
    """Build one feature row per text. Statistics are stored densely, and word features have roughly unit L2 norm."""
    words = Words.alphanumeric(texts)
    vocab_hashes = hash_strings(words.vocabulary)
    word_rows, codes, counts = words.bags()
    frequencies = np.log1p(counts)
    frequencies /= np.sqrt(np.bincount(word_rows, frequencies**2))[word_rows]
    word_columns = (
        _NUM_STATISTICS
        + _METADATA_SLOTS
        + (vocab_hashes % np.uint64(_WORD_SLOTS)).astype(np.int64)[codes]
    )
    metadata_rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(slots).to_numpy()
    )
    entries = [
        (
            *np.divmod(np.arange(len(texts) * _NUM_STATISTICS), _NUM_STATISTICS),
            _compute_text_statistics(texts, words, vocab_hashes).ravel(),
        ),
        (
            metadata_rows,
            _NUM_STATISTICS + slots.flatten().to_numpy(),
            np.ones(len(metadata_rows)),
        ),
        (word_rows, word_columns, frequencies),
    ]
    return SparseMatrix.summing(
        *map(np.concatenate, zip(*entries, strict=True)), (len(texts), _NUM_FEATURES)
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, vocab_hashes: np.ndarray
) -> np.ndarray:
    """Compute character class ratios, word count, word length statistics and repetition ratios for each text."""
    data, byte_offsets = utf8_bytes(texts)
    word_counts = np.diff(words.bounds)

    def byte_ratio(char_class: bytes) -> np.ndarray:
        match_counts = np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, char_class)), byte_offsets)
        )
        return match_counts / np.maximum(np.diff(byte_offsets), 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / np.maximum(
            word_counts, 1
        )

    def duplicate_ratio(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            words.owners << 32 | (values >> np.uint64(32)).view(np.int64)
        )
        return average_over_words(np.diff(sorted_keys, prepend=-1) == 0)

    def lag(values: np.ndarray) -> np.ndarray:
        values = np.roll(values, 1)
        values[words.bounds[:-1][word_counts > 0]] = 0
        return values

    unigrams = vocab_hashes[words.codes]
    trigrams = mix64(unigrams + mix64(lag(mix64(lag(unigrams)) + unigrams)))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    ratios = [
        *map(byte_ratio, _CHARACTER_CLASSES),
        average_over_words(word_lengths <= _SHORT_WORD_LENGTH),
        average_over_words(unigrams == lag(unigrams)),
        duplicate_ratio(unigrams),
        duplicate_ratio(trigrams),
    ]
    # The square root spreads out small ratios, where good and bad texts differ most.
    return np.stack(
        [
            *np.sqrt(ratios),
            np.log1p(word_counts),
            np.log1p(average_over_words(word_lengths)),
        ],
        axis=1,
    )


def _standardise(
    features: SparseMatrix, means: np.ndarray, stddevs: np.ndarray
) -> SparseMatrix:
    values = features.values.copy()
    is_statistic = features.columns < _NUM_STATISTICS
    z_scores = (values[is_statistic].reshape(-1, _NUM_STATISTICS) - means) / stddevs
    values[is_statistic] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE).ravel()
    return features.with_values(values)
