"""Tests for tokenization against the reference tokenizer and for lossless sequence packing."""

import os
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm import tokens
from starwright.llm.jobs.sequences import pack_documents
from starwright.llm.packing import pack, assemble_sequences, shortest_pack_first
from starwright.llm.tables import DOCUMENTS
from starwright.llm.tokens import (
    DEFAULT_TOKENIZER,
    TOKEN,
    CachingEncoder,
    tokenize_documents,
)
from tests.compare import assert_rows_equal, collect_sorted
from tests.llm.texts import make_documents_df, generate_prose


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_encode(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_MEMO_BYTES", 100_000)
    rng = random.Random(1)
    encoder = CachingEncoder(read_tokenizer_definition(name))
    fragments = [
        *"   \n\n\r\t.,!'1é😀\0\x1c\x85\xa0 　<",
        "the",
        "'s",
        "'ll",
        "Ж",
        "...",
        "<|endoftext|>",
    ]
    for max_fragments in (0, 1, 12, 12, 12, 40):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
                for _ in range(1500)
            ),
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in pairwise(bounds)
        ] == reference_encode(texts, name)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_shortest_pack_first_matches_naive_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes = sorted(
            [pack_sizes[0] + length, *pack_sizes[1:]]
            if pack_sizes and pack_sizes[0] + length <= 32
            else [*pack_sizes, length]
        )
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert (
        sorted(pattern.tokens for pattern in patterns for _ in range(pattern.count))
        == pack_sizes
    )


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_prose(rng, rng.randint(1, 40))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, generate_prose(rng, 5000)),
        *[(203, "a hot length")] * 300,
    ]
    chunks_df = tokenize_documents(
        make_documents_df(spark, rows), 64, end_id=7
    ).withColumns({"rank": F.lit(1), "offset": F.lit("x")})
    packed_df = pack(chunks_df, 64, ["doc_id", "start"])
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=2**31).collect()
    }
    remaining_tokens = {
        sequence_id: np.frombuffer(row.ids, TOKEN).tolist()
        for sequence_id, row in sequences.items()
    }
    expected_tokens = {
        doc_id: [*ids, 7]
        for (doc_id, _), ids in zip(
            rows, reference_encode([text for _, text in rows]), strict=True
        )
    }

    for chunk in (packed_chunks := packed_df.collect()):
        span = slice(chunk.offset, chunk.offset + chunk.length)
        assert (
            remaining_tokens[chunk.sequence_id][span]
            == expected_tokens[chunk.doc_id][chunk.start : chunk.start + 64]
        )
        remaining_tokens[chunk.sequence_id][span] = [2**31] * chunk.length
    assert remaining_tokens == {
        sequence_id: [2**31] * 64 for sequence_id in range(len(sequences))
    }
    expected_starts = Counter(
        (doc_id, start)
        for doc_id, _ in rows
        for start in range(0, len(expected_tokens[doc_id]), 64)
    )
    assert (
        Counter((chunk.doc_id, chunk.start) for chunk in packed_chunks)
        == expected_starts
    )
    assert sum(sum(row.piece_lengths) for row in sequences.values()) > 0.97 * 64 * len(
        sequences
    )
    assert_rows_equal(
        pack(chunks_df.repartition(3), 64, ["doc_id", "start"]),
        collect_sorted(packed_df),
    )


def test_pack_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.range(10), 8, ["id"], length="id")


def test_packs_sample_with_minimal_padding(spark, small_sample):
    doc_ids, texts = zip(
        *collect_sorted(DOCUMENTS.read(spark, small_sample).select("doc_id", "text")),
        strict=True,
    )
    expected = [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + 1024]),
            zlib.crc32(np.array(chunk, TOKEN)),
            len(ids),
        )
        for doc_id, ids in zip(
            doc_ids, ([*ids, 0] for ids in reference_encode(texts)), strict=True
        )
        for start in range(0, len(ids), 1024)
    ]
    packed_df = pack_documents(spark, small_sample)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        packed_df.agg(F.sum("length") / F.count_distinct("sequence_id")).first()[0]
        > 0.98 * 1024
    )
