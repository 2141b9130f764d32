"""Vectorised word splitting for batches of texts, with no per-word Python loop."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def byte_class(members: bytes) -> bytes:
    """Build a 256-entry membership lookup table for ``byte_mask``."""
    return bytes(value in members for value in range(256))


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


_NON_ASCII = bytes(range(0x80, 0x100))
_LETTER_BYTES = byte_class(string.ascii_letters.encode() + _NON_ASCII)
_WORD_BYTES = byte_class((string.ascii_letters + string.digits).encode() + _NON_ASCII)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxh3_64_intdigest(value, seed) for value in values), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bit-mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded lowercase words of a batch: text i is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into runs of Unicode letters, marks and digits."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            ),
            _WORD_BYTES,
        )

    @classmethod
    def alphabetic(cls, texts: pa.Array) -> "Words":
        """Split texts into runs of Unicode letters and marks."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
            ),
            _LETTER_BYTES,
        )

    @classmethod
    def ascii_folded(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, control characters and punctuation, lowercasing only A to Z."""
        return cls._split(pc.ascii_lower(texts), _WORD_BYTES)

    @classmethod
    def _split(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        data, text_offsets = utf8_bytes(texts)
        is_word_byte = byte_mask(data, word_bytes)
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[text_offsets] = True
        word_starts = np.flatnonzero(is_word_byte & follows_boundary[:-1])
        word_data = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(follows_boundary[:-1][is_word_byte]), len(word_data)
        )
        words = utf8_strings(word_data, word_offsets).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_starts, text_offsets),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as (text index, word code, count) arrays, sorted by text index."""
        packed_keys, counts = np.unique(
            self.owners << 32 | self.codes, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
