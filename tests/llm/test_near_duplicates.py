"""Tests for ProbMinHash against exact similarity, and for near-duplicate classes against a brute-force comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.llm import frames
from starwright.llm.near_duplicates import NearDuplicateDetector
from starwright.llm.probminhash import Shingles
from tests.compare import assert_rows_equal
from tests.llm.texts import make_documents_df, generate_words


def weighted_shingles(text: str, size: int) -> Counter:
    words = text.split()
    counts = Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )
    return Counter(
        {shingle: 1 + math.log10(count) for shingle, count in counts.items()}
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    union = x.keys() | y.keys()
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() & y.keys())
    return sum(
        count / sum(max(x[j] / a, y[j] / b) for j in union)
        for (a, b), count in weight_pairs.items()
    )


def test_signature_match_rate_approximates_probability_jaccard():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghij", range(10), k=size))
        for size in (1, 3, 8, 20, 300)
    ]
    shingles = Shingles.of(pa.array(texts), 1)
    signatures = shingles.signatures(20_000)
    for i, j in combinations(range(len(texts)), 2):
        exact_similarity = probability_jaccard(
            weighted_shingles(texts[i], 1), weighted_shingles(texts[j], 1)
        )
        assert shingles.similarity(i, j) == pytest.approx(exact_similarity)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            exact_similarity, abs=0.015
        )
    assert (
        Shingles.of(pa.array(texts[2:3]), 1).signatures(20_000) == signatures[2]
    ).all()


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_rows"), [(2**21, 10**6), (40_000, 0)]
)
def test_classes_match_connected_components_of_similar_pairs(
    spark, monkeypatch, block_bytes, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)

    def replace_words(original: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), num_edits)
        return [
            generate_words(rng, 1)[0] if pos in positions else word
            for pos, word in enumerate(original)
        ]

    # Cover variants near the threshold, a chain of edits, texts that only share a passage, and texts that repeat one.
    base_words = generate_words(rng, 120)
    passage = generate_words(rng, 80)
    chain = [generate_words(rng, 120)]
    for _ in range(12):
        chain.append(replace_words(chain[-1], 2))
    texts = (
        [replace_words(base_words, rng.randint(1, 4)) for _ in range(90)]
        + chain
        + chain[:2] * 20
    )
    texts += [passage + generate_words(rng, rng.randint(5, 60)) for _ in range(60)]
    texts += [replace_words(passage[:30] * repeats, 1) for repeats in (1, 2, 3, 9)]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]

    shingles, classes = [weighted_shingles(text, 5) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            classes[i] != classes[j]
            and probability_jaccard(shingles[i], shingles[j]) > 0.8 - 1e-9
        ):
            low, high = sorted([classes[i], classes[j]])
            classes = [low if label == high else label for label in classes]
    expected = [
        (doc_id, label, classes.count(label), doc_id == label)
        for doc_id, label in enumerate(classes)
    ]
    assert_rows_equal(
        NearDuplicateDetector(block_bytes=block_bytes).classes(
            make_documents_df(spark, enumerate(texts))
        ),
        expected,
    )


def test_drop_retains_one_row_per_class_with_all_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS"),
        (6, "alone"),
        (6, "alone"),
    ]
    # The next two texts share four of five shingles, which puts them exactly at the threshold.
    rows += [
        (7, "a b c d e f g h"),
        (None, "a b c d e f g h i"),
        (7, "same id, other text"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["doc", "row", "node"], F.lit("x"))
    )
    retained_rows = [rows[i] for i in (0, 2, 3, 5, 8, 9)]
    assert_rows_equal(
        NearDuplicateDetector().drop(docs),
        [(*row, "x", "x", "x") for row in retained_rows],
    )
