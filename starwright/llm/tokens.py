"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.errors import ConfigurationError
from starwright.llm.words import (
    sizes_to_offsets,
    byte_class,
    byte_mask,
    offsets_to_parent_indices,
    utf8_bytes,
    utf8_strings,
)
from starwright.llm.workers import to_list_array, ship_library, slice_batch

TOKEN = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 4 * 2**20
_MAX_MEMO_BYTES = 64 * 2**20
_FRAGMENTS_PER_CALL = 512
_LETTERS = byte_class(string.ascii_letters.encode())
_STOPS = byte_class(b".,;:!?")
# Lead bytes of all UTF-8 sequences that may encode whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def tokenize_documents(
    docs: DataFrame,
    max_length: int,
    end_id: int,
    tokenizer_file: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_length`` tokens.

    Returns ``key``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (the token ids as little-endian uint32). A null or empty text produces only the end token. Every row is
    encoded regardless of its id, and other columns are ignored.

    ``tokenizer_file`` uses the ``tokenizers`` library format and only needs to exist on the driver. It defaults
    to ``byte_bpe_50k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file or _default_tokenizer_path()).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for keys, texts in slice_batch(batch.columns, _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                yield _split_into_pieces(
                    keys,
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("id", key)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, making it several times faster on a corpus.

    Byte-level tokenizers never merge across certain boundaries, such as the space before a word. Texts are split
    at those boundaries and only uncached fragments are tokenized. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added = [token["content"] for token in config["added_tokens"]]
        self._may_be_space = byte_class(
            _WHITESPACE_LEAD_BYTES + bytes(token.encode()[0] for token in added)
        )
        self._may_cut = _splits_at_words(config) and len(
            self._cut(pa.array(added, pa.string()))[0]
        ) == len(added)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. No special tokens are added."""
        if not self._may_cut:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            encoded = pa.array(
                [encoding.ids for encoding in encodings], self._known_ids.type
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        fragments, text_offsets = self._cut(texts)
        fragments = fragments.dictionary_encode()
        encoded = self._ids_of(fragments.dictionary).take(fragments.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        precedes_word = ~byte_mask(data, self._may_be_space)[1:] & ~is_boundary[1:-1]
        newline_before_word = (data[:-1] == ord("\n")) & precedes_word
        is_boundary[:-2] |= newline_before_word | (
            (data[:-1] == ord(" ")) & precedes_word
        )
        is_boundary[1:-1] |= newline_before_word | (
            byte_mask(data, _LETTERS)[:-1] & byte_mask(data, _STOPS)[1:]
        )
        fragment_offsets = np.flatnonzero(is_boundary)
        return utf8_strings(data, fragment_offsets), np.searchsorted(
            fragment_offsets, text_offsets
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _MAX_MEMO_BYTES:
            self._forget()
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[start : start + _FRAGMENTS_PER_CALL]
            for start in range(0, len(misses), _FRAGMENTS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._tokenize, batches)]
        )
        self._known = pa.concat_arrays([self._known, misses])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            fragments.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(encoding.word_ids, minlength=len(fragments))
        return to_list_array(
            sizes_to_offsets(token_counts), np.array(encoding.ids, np.uint32)
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so its cache is reused across tasks."""
    return CachingEncoder(definition)


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    strips_whitespace = any(
        token[flag] for token in config["added_tokens"] for flag in ("lstrip", "rstrip")
    )
    return is_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or strips_whitespace
    )


def _split_into_pieces(
    keys: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_tokens = doc_tokens.astype(np.int64)
    piece_offsets = sizes_to_offsets(-(-doc_tokens // max_length))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * max_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
    byte_offsets = (sizes_to_offsets(lengths) * TOKEN.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(TOKEN, copy=False)),
    ]
    columns = [keys.take(doc_indices), starts, lengths, doc_tokens[doc_indices]]
    columns.append(pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers))
    return pa.record_batch(columns, ["id", "start", "length", "doc_tokens", "ids"])


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of the default one."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
