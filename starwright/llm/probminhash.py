"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018). It reduces to standard Jaccard similarity when no shingle repeats.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from starwright.llm.words import (
    Words,
    sizes_to_offsets,
    hash_strings,
    mix64,
    offsets_to_parent_indices,
)

# 2^64 divided by the golden ratio, the standard SplitMix64 state increment.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """The sorted distinct shingle ``hashes`` of each text, with ``weights`` that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build ``size``-word shingles, weighted by 1 + log10(count) so that repeated phrases cannot dominate.

        A text with fewer words yields one shingle. So does a text with no words, which matches only exact duplicates.
        """
        words = Words.alphanumeric(texts)
        lengths = np.diff(words.bounds)
        # Zero-pad each text so that a short text's only shingle does not extend into the next text.
        padded = np.zeros(len(words.codes) + size * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + size * words.owners] = hash_strings(
            words.vocabulary
        )[words.codes]
        rolling = np.zeros(len(padded) - size + 1, np.uint64)
        for shift in range(size):
            rolling = rolling * _STEP + padded[shift : shift + len(rolling)]

        counts = np.maximum(lengths - size + 1, 1)
        offsets = sizes_to_offsets(counts)
        padded_starts = words.bounds[:-1] + size * np.arange(len(texts))
        hashes = mix64(
            rolling[
                np.arange(offsets[-1]) + np.repeat(padded_starts - offsets[:-1], counts)
            ]
        )
        hashes[offsets[:-1][lengths == 0]] = hash_strings(
            texts.filter(lengths == 0).fill_null("")
        )
        return cls._weighted(hashes, offsets)

    @classmethod
    def _weighted(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Shingles":
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = 1 + np.log10(np.diff(run_starts, append=len(hashes)))
        offsets = np.searchsorted(run_starts, offsets)
        return cls(
            hashes[run_starts],
            weights
            / np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets)),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def span(self, text_idx: int) -> slice:
        """Return the slice of ``hashes`` and ``weights`` that belongs to a text."""
        return slice(self.bounds[text_idx], self.bounds[text_idx + 1])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text; identical weighted shingles produce identical digests."""
        spans = map(self.span, range(len(self)))
        weights = self.weights.astype(np.float32)
        return [
            xxh3_128_digest(self.hashes[span].tobytes() + weights[span].tobytes())
            for span in spans
        ]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Sample one shingle per text and slot; two texts match in a slot with probability equal to their similarity.

        Implements ProbMinHash1 from Ertl, "ProbMinHash" (2020). Each shingle seeds a Poisson process whose rate
        is its weight. Each arrival is assigned to a random slot, and each slot keeps its earliest arrival. A
        shingle stops once its arrival time exceeds every slot minimum for its text, as it can no longer update any.
        """
        min_times = np.full(len(self) * num_slots, np.inf)
        signatures = np.zeros(len(self) * num_slots, np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_indices = offsets_to_parent_indices(self.bounds)
        last_times, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            # Shingles of short texts need many arrivals, so the batch size grows with the number already drawn.
            arrivals = np.arange(
                num_drawn + 1, num_drawn + 2 + num_drawn // 4, dtype=np.uint64
            )
            bits = mix64(hashes + arrivals[:, None] * _STEP)
            intervals = -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40)
            times = (
                last_times
                + (np.cumsum(intervals, axis=0) if len(arrivals) > 1 else intervals)
                / weights
            )
            slot_indices = text_indices * num_slots + (
                (bits.view(np.int64) & 0xFFFFFF) * num_slots >> 24
            )
            np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[slot_indices])
            signatures[slot_indices.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            weights = weights[active]
            text_indices = text_indices[active]
            last_times = times[-1][active]
            num_drawn += len(arrivals)
        return signatures.reshape(-1, num_slots)

    def band_keys(self, num_bands: int, band_rows: int) -> np.ndarray:
        """Return ``num_bands`` LSH keys per text, each a hash of ``band_rows`` consecutive signature slots."""
        signatures = self.signatures(num_bands * band_rows).reshape(
            -1, num_bands, band_rows
        )
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(band_rows):
            keys = mix64(keys + signatures[:, :, row])
        return keys.view(np.int64)

    def similarity(self, first_idx: int, second_idx: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the given indices."""
        x_span = self.span(first_idx)
        y_span = self.span(second_idx)
        _, x_indices, y_indices = np.intersect1d(
            self.hashes[x_span], self.hashes[y_span], True, return_indices=True
        )
        x = self.weights[x_span][x_indices]
        y = self.weights[y_span][y_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # After sorting by x / y, max(x[j] / x[i], y[j] / y[i]) is the y ratio for j < i and the x ratio for j >= i.
        x_suffix = 1 - np.cumsum(x) + x
        y_prefix = 1 - np.cumsum(y[::-1])[::-1]
        return float(np.sum(1 / (x_suffix / x + y_prefix / y)))

    def links(
        self,
        left_mask: np.ndarray,
        right_mask: np.ndarray,
        components: np.ndarray,
        threshold: float,
    ) -> list[tuple]:
        """Return similar (left, right) text pairs that form a spanning forest over the existing ``components``.

        Candidate pairs are first pruned with an upper bound on their similarity, computed from each side's total
        weight on the shared shingles. The bound is tight when no shingle repeats.
        """
        _, codes, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        text_indices = offsets_to_parent_indices(self.bounds)
        is_shared = doc_freqs[codes] > 1
        can_match = meets_threshold(
            np.bincount(text_indices, self.weights * is_shared), threshold
        )
        right_entries = np.flatnonzero(
            (right_mask & can_match)[text_indices] & is_shared
        )
        if not len(right_entries):
            return []
        right_texts, starts = np.unique(text_indices[right_entries], return_index=True)
        right_codes = codes[right_entries]
        right_weights = self.weights[right_entries]

        edges = []
        components = components.copy()
        left_weights = np.zeros(len(doc_freqs))
        for text_idx in np.flatnonzero(left_mask & can_match):
            left_weights[codes[self.span(text_idx)]] = self.weights[self.span(text_idx)]
            overlap = left_weights[right_codes]
            left_weights[codes[self.span(text_idx)]] = 0
            left_mass = np.add.reduceat(overlap, starts)
            right_mass = np.add.reduceat(right_weights * (overlap > 0), starts)
            candidates = right_texts[
                meets_threshold(
                    left_mass
                    * right_mass
                    / np.maximum(
                        left_mass + right_mass - left_mass * right_mass,
                        _ROUNDING_TOLERANCE,
                    ),
                    threshold,
                )
            ]
            while len(
                candidates := candidates[components[candidates] != components[text_idx]]
            ):
                candidate = candidates[0]
                candidates = candidates[1:]
                if meets_threshold(self.similarity(text_idx, candidate), threshold):
                    edges.append((text_idx, candidate))
                    components[components == components[candidate]] = components[
                        text_idx
                    ]
        return edges


def meets_threshold(similarity, threshold: float):
    """Test whether a scalar, array or column is at least ``threshold``, allowing for floating-point rounding error."""
    return similarity >= threshold - _ROUNDING_TOLERANCE
