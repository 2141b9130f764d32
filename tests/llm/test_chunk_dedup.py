"""Tests for chunk-based deduplication: round trips, hash collisions and edge cases."""

import random

import pytest
from pyspark.sql import functions as F

from starwright.llm.chunk_dedup import (
    ChunkedTexts,
    content_defined_chunks,
    find_exact_duplicates,
)
from tests.compare import assert_rows_equal, collect_sorted
from tests.llm.texts import make_documents_df, generate_prose


def test_insertion_changes_only_nearby_chunks_and_chunk_size_is_bounded(spark):
    text = generate_prose(random.Random(1), 20_000)
    docs = make_documents_df(
        spark, enumerate([text, "A new start. " + text, "x" * 200_000])
    )
    [(_, original_chunks), (_, edited_chunks), (_, uniform_chunks)] = collect_sorted(
        docs.select("doc_id", content_defined_chunks(F.col("text")))
    )
    assert (
        "".join(original_chunks) == text
        and len(original_chunks) > 50
        and len(set(edited_chunks) - set(original_chunks)) <= 2
    )
    assert max(map(len, uniform_chunks)) <= 8 * 16 * 256


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_restores_texts_and_groups_duplicates_despite_hash_collisions(spark, hash_bits):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a.", "b.", "é\n", "😀!", "c"], k=rng.randint(0, 4)))
        for _ in range(300)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    assert_rows_equal(
        ChunkedTexts.of(docs, mean_phrases=2, hash_bits=hash_bits).restore(),
        enumerate(texts),
    )

    last_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (
            doc_id,
            last_id_by_text[text],
            texts.count(text),
            doc_id == last_id_by_text[text],
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        find_exact_duplicates(docs, mean_phrases=2, hash_bits=hash_bits).drop(
            "text_sha256"
        ),
        expected,
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    docs = make_documents_df(
        spark,
        [(1, None), (2, ""), (None, ""), (3, "a"), (3, "a"), (3, "b"), (None, "c")],
    )
    docs = docs.withColumns(
        dict.fromkeys(["id", "kept", "recipe", "hash", "_salt"], F.lit("other"))
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (3, 3, 1, True),
        (None, None, 1, True),
    ]
    assert_rows_equal(
        find_exact_duplicates(docs).drop("text_sha256"),
        expected + [(3, 3, 2, True)] * 2,
    )
