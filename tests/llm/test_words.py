"""Tests for vectorised word splitting against reference regexes and for the shared DataFrame helpers."""

from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.llm import frames
from starwright.llm.words import Words
from starwright.llm.workers import slice_batch
from starwright.session import configured
from tests.compare import assert_rows_equal

TEXTS = st.lists(
    st.none() | st.text("aZ9 _-\n\0éÉж—“٣字😀\N{NO-BREAK SPACE}\N{COMBINING TILDE}"),
    min_size=1,
)


@pytest.mark.parametrize(
    ("split", "pattern", "lower"),
    [
        (Words.alphanumeric, r"[\pL\pM\pN]+", str.lower),
        (Words.alphabetic, r"[\pL\pM]+", str.lower),
        (
            Words.ascii_folded,
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            lambda text: text.encode().lower().decode(),
        ),
    ],
)
@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_word_splitting_matches_regex(split, pattern, lower, texts):
    words = split(pa.array(["not part of the slice", *texts])[1:])
    actual = [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [regex.findall(pattern, lower(text or "")) for text in texts]


def test_slice_batch_keeps_texts_intact():
    texts = ["a" * 30, None, "b", "", "c" * 4, "d" * 4, "e" * 4]
    slices = [
        column.to_pylist() for [column] in slice_batch([pa.array(texts)], max_bytes=10)
    ]
    assert len(slices) > 2 and sum(slices, []) == texts


def test_global_rank_and_group_aggregates_span_partitions(spark):
    df = spark.range(999, -1, -1).withColumn(
        "key", F.when(F.col("id") >= 900, F.col("id") % 2)
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = frames.with_group_aggregates(
            frames.with_global_rank(df, ["id"], "rank"), "key", "id", size=F.count("*")
        )
        assert_rows_equal(
            ranked_df.select("id", "rank", "size"),
            [(n, n, 900 if n < 900 else 50) for n in range(1000)],
        )


def test_broadcasts_only_within_row_limit(spark, monkeypatch):
    df, keys_df = spark.range(10), spark.range(3)
    assert frames.prefilter_for_join(df, keys_df, "id").count() == 3
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 2)
    assert (
        frames.prefilter_for_join(df, keys_df, "id") is df
        and frames.broadcast_if_small(keys_df) is keys_df
    )
