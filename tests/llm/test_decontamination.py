"""Tests for suffix automaton decontamination against a brute-force n-gram lookup."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starwright.llm.decontamination import Decontaminator
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.texts import make_documents_df


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


@pytest.mark.parametrize(
    ("coverage", "automaton_bytes"), [(1.0, 2**20), (0.7, 2**20), (1.0, 300)]
)
def test_hits_match_brute_force_ngram_lookup(spark, coverage, automaton_bytes):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(4, 25)) for _ in range(25)]
    texts = [rng.choices("aaabbbcccz", k=rng.randint(0, 40)) for _ in range(300)]
    expected = []
    for doc_id, text in enumerate(texts):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            size = min(6, math.ceil(coverage * len(item)))
            for start in (
                start
                for start, ngram in enumerate(runs(text, size))
                if ngram in runs(item, size)
            ):
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
        expected.append(
            (doc_id, len(text), len(hit_positions), sorted(matched_item_ids))
        )

    decontaminator = Decontaminator(
        benchmark(spark, enumerate(map(" ".join, items))), 6, coverage, automaton_bytes
    )
    result = decontaminator.find(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(result.select("doc_id", "n_words", "n_hit", "items"), expected)


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    decontaminator = Decontaminator(
        benchmark(spark, [(1, "one two three four five"), (None, "Ünique")]), window=3
    )
    rows = [
        (1, "😀 stays here: ONE, two\nthree four! And this too, Ünique ünique"),
        (2, "two three four five six"),
        (3, "one two and three four"),
        (None, None),
        (4, ""),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["found", "row", "spans"], F.lit("x"))
    )
    assert_rows_equal(
        decontaminator.find(docs).select("doc_id", "longest_match"),
        [(1, 4), (2, 4), (3, 0), (4, 0), (None, 0)],
    )
    expected = [(1, "😀 stays here: ! And this too,  ünique"), *rows[2:]]
    assert_rows_equal(
        decontaminator.remove(docs), [(*row, "x", "x", "x") for row in expected]
    )
    assert_rows_equal(
        Decontaminator(benchmark(spark, [])).remove(make_documents_df(spark, rows)),
        rows,
    )


@pytest.mark.parametrize("automaton_bytes", [2**20, 8])
def test_span_removal_does_not_introduce_new_contamination(spark, automaton_bytes):
    decontaminator = Decontaminator(
        benchmark(spark, [(1, "a b c d"), (2, "w x y z")]),
        automaton_bytes=automaton_bytes,
    )
    docs = make_documents_df(
        spark,
        [(1, "k l m n a b w x y z c d"), (2, "k l m n a b w x y z d"), (3, "a b c")],
    )
    assert_rows_equal(
        decontaminator.remove(docs.withColumn("rest", F.lit("x"))),
        [(2, "k l m n a b  d", "x"), (3, "a b c", "x")],
    )
