"""Language identification for documents that may contain several languages.

Each document is modelled as a mixture in which every word is drawn from one language, with word likelihoods
computed from character n-grams. Expectation-maximisation (EM) estimates the mixture proportions, and a language
is added to a document's mixture only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.words import Words, sizes_to_offsets
from starwright.llm.workers import (
    SLICE_BYTES,
    make_batch_udf,
    to_list_array,
    ship_library,
    slice_batch,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 17
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of each language's probability mass that is distributed uniformly over all n-grams.
_SMOOTHING = 0.01
# Floor on a word's relative likelihood, which limits how much a single word can penalise a language.
_MIN_LIKELIHOOD = 1e-6
_RANKING_STEPS, _REFITTING_STEPS = 8, 3
_RESULT_SCHEMA = "language string, score double, known_share double, mixture array<struct<language: string, share: double>>"


@dataclass(frozen=True)
class LanguageMixtureModel:
    """Mixture model that stores hashed n-gram log-probabilities, one row per language.

    The last row is ``und``, a uniform distribution over n-grams. It is the fallback for words that fit no trained
    language, such as those in an unseen script.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", language_col: str = "lang"
    ) -> "LanguageMixtureModel":
        """Fit on n-gram counts from the full text of every row, ignoring null texts and null or ``und`` languages.

        The model uses 0.5 MB per language, regardless of corpus size. Raises ``ValueError`` for more than
        512 languages.
        """
        examples = docs.select(
            F.col(language_col).alias("language"), F.col(text_col).alias("text")
        )
        examples = examples.where(F.col("language") != UNDETERMINED)
        if (
            num_languages := examples.select("language").distinct().count()
        ) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {language_col} has {num_languages} values, but a model holds at most {MAX_LANGUAGES}"
            )
        ship_library(docs.sparkSession)
        partial_counts = examples.mapInArrow(
            _count_ngrams, "language string, slot int, count double"
        )
        totals = (
            partial_counts.groupBy("language", "slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        languages = pc.unique(totals["language"]).sort()
        counts = np.zeros((len(languages) + 1, _NUM_HASH_BUCKETS))
        counts[pc.index_in(totals["language"], languages), totals["slot"]] = totals[
            "count"
        ]
        counts[-1] = 1
        probabilities = (1 - _SMOOTHING) * counts / counts.sum(
            axis=1, keepdims=True
        ) + _SMOOTHING / _NUM_HASH_BUCKETS
        return cls(
            (*languages.to_pylist(), UNDETERMINED),
            np.log(probabilities).astype(np.float32),
        )

    def identify(self, text: Column | str, penalty: float = 2.0) -> Column:
        """Return a struct of the primary ``language``, its share of the words as ``score``, and the full ``mixture``.

        ``known_share`` is the combined share of all trained languages. Each additional language must improve the
        log-likelihood by ``penalty`` times the log of the word count. The primary language is always a trained
        one, with ties broken by name, unless the text is null or has no letters, or the model has no trained
        languages. In those cases it is ``und``, with shares of 0 and an empty mixture.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        max_bytes = SLICE_BYTES * 8 // max(len(self.languages), 8)
        return make_batch_udf(
            lambda texts: broadcast_model.value.infer(texts, penalty),
            _RESULT_SCHEMA,
            max_bytes,
        )(text)

    def infer(self, texts: pa.Array, penalty: float) -> dict:
        """Compute the output fields of ``identify`` for a batch of texts."""
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        valid_indices = np.flatnonzero(has_letter & (len(self.languages) > 1))
        shares = np.zeros((len(self.languages), len(texts)))
        primary_lang = np.full(len(texts), len(self.languages) - 1)
        if len(valid_indices):
            evidence = self._evidence(Words.alphabetic(texts.take(valid_indices)))
            shares[:, valid_indices], unpenalised = evidence.select_languages(penalty)
            primary_lang[valid_indices] = np.lexsort(
                (-unpenalised[:-1], -shares[:-1, valid_indices]), axis=0
            )[0]

        names = pa.array(self.languages)
        doc_indices, lang_indices = np.nonzero(shares.T)
        lang_indices = lang_indices[
            np.lexsort((-shares[lang_indices, doc_indices], doc_indices))
        ]
        components = pa.StructArray.from_arrays(
            [names.take(lang_indices), shares[lang_indices, doc_indices]],
            ["language", "share"],
        )
        return {
            "language": names.take(primary_lang),
            "score": shares[primary_lang, np.arange(len(texts))],
            "known_share": np.minimum(shares[:-1].sum(axis=0), 1),
            "mixture": to_list_array(
                sizes_to_offsets(np.count_nonzero(shares, axis=0)), components
            ),
        }

    def _evidence(self, words: Words) -> "_Evidence":
        buckets, word_starts = _hash_ngrams(words.vocabulary)
        # N-grams of different lengths overlap, so average them to get one observation per character.
        scores = np.stack(
            [
                np.add.reduceat(row[buckets].mean(axis=0), word_starts)
                for row in self.log_probabilities
            ]
        )
        likelihoods = np.maximum(np.exp(scores - scores.max(axis=0)), _MIN_LIKELIHOOD)
        doc_indices, word_ids, counts = words.bags()
        return _Evidence(
            likelihoods.take(word_ids, axis=1),
            counts.astype(np.float32),
            np.bincount(doc_indices),
        )


@dataclass(frozen=True)
class _Evidence:
    """Per-language word ``likelihoods`` and word ``counts``, flattened with ``sizes`` distinct words per document."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def select_languages(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's shares over its selected languages, and its unpenalised shares over all languages.

        Uses forward selection in descending order of unpenalised share, until the gain no longer exceeds the penalty.
        """
        num_languages = len(self.likelihoods)
        num_docs = len(self.sizes)
        unpenalised = self._maximise(
            np.ones((num_languages, num_docs), np.float32), _RANKING_STEPS
        )
        ranks = np.argsort(np.argsort(-unpenalised, axis=0, kind="stable"), axis=0)
        min_gain = penalty * np.log1p(self._per_document(self.counts))
        best_shares = (ranks == 0).astype(np.float32)
        log_likelihood = self._log_likelihood(best_shares)
        active_docs = np.arange(num_docs)
        evidence = self
        for top_k in range(2, num_languages + 1):
            shares = evidence._maximise(
                unpenalised[:, active_docs] * (ranks[:, active_docs] < top_k),
                _REFITTING_STEPS,
            )
            new_log_likelihood = evidence._log_likelihood(shares)
            improved = new_log_likelihood - log_likelihood > min_gain[active_docs]
            if not improved.any():
                break
            log_likelihood = new_log_likelihood[improved]
            active_docs = active_docs[improved]
            evidence = evidence._of(improved)
            best_shares[:, active_docs] = shares[:, improved]
        return best_shares, unpenalised

    def _maximise(self, shares: np.ndarray, num_steps: int) -> np.ndarray:
        for _ in range(num_steps):
            joint = self._joint(shares)
            joint *= self.counts / joint.sum(axis=0)
            expected_counts = self._per_document(joint)
            # Flush near-zero counts to zero, because arithmetic on subnormal floats is very slow.
            expected_counts[expected_counts < _MIN_LIKELIHOOD] = 0
            shares = expected_counts / expected_counts.sum(axis=0)
        return shares

    def _log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self._per_document(
            self.counts * np.log(self._joint(shares).sum(axis=0), dtype=np.float64)
        )

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.sizes, axis=1) * self.likelihoods

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1], axis=-1)

    def _of(self, doc_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(doc_mask, self.sizes)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.counts[word_mask],
            self.sizes[doc_mask],
        )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of n-grams ending at each letter or word boundary, by length, and word start offsets."""
    joined_words = " ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
    word_starts = np.concatenate(
        [[0], np.flatnonzero(code_points[:-1] == ord(" ")) + 1]
    )
    buckets = []
    prefix_hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            prefix_hashes ^ (prefix_hashes >> np.uint32(15)) ^ code_points
        ) * _HASH_MULTIPLIER
        buckets.append(hashes >> np.uint32(32 - _HASH_BITS))
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[word_starts] = length << 24
    return np.stack(buckets).astype(np.intp), word_starts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_HASH_BUCKETS))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            for [texts] in slice_batch(
                [batch["text"].filter(pc.equal(batch["language"], language))]
            ):
                words = Words.alphabetic(texts)
                if len(words.codes):
                    buckets, word_starts = _hash_ngrams(words.vocabulary)
                    weights = np.repeat(
                        np.bincount(words.codes),
                        np.diff(word_starts, append=buckets.shape[1]),
                    )
                    counts[language] += sum(
                        np.bincount(row, weights, _NUM_HASH_BUCKETS) for row in buckets
                    )
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals).astype(np.int32)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(nonzero)),
                "slot": nonzero,
                "count": totals[nonzero],
            }
        )
