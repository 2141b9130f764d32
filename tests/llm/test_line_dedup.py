"""Tests for line deduplication against a brute-force pairwise comparison. The misspelt lines are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from starwright.llm import frames
from starwright.llm.edit_distance import within_edit_distance
from starwright.llm.line_dedup import deduplicate_lines
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.texts import make_documents_df
from tests.test_similarity import edit_distance


def add_typos(rng: random.Random, text: str, max_edits: int) -> str:
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("aab😀", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(4000)
    ]
    pairs = create_literal_df(
        spark,
        [(text, add_typos(rng, text, 2 * limit + 2)) for text in texts],
        "a string, b string",
    )
    results = pairs.select(
        within_edit_distance(F.col("a"), F.col("b"), limit),
        F.levenshtein("a", "b") <= limit,
    )
    assert_rows_equal(results.distinct(), [(False, False), (True, True)])


@pytest.mark.parametrize(
    ("max_edits", "crowded_bucket", "broadcast_rows"),
    [(2, 1000, 10**6), (2, 3, 0), (3, 9, 0)],
)
def test_line_is_removed_iff_near_duplicate_of_earlier_line(
    spark, monkeypatch, max_edits, crowded_bucket, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(crowded_bucket)
    # These lengths are near the boundaries at which the segment width changes.
    originals = [
        "".join(rng.choices("abcde ", k=length))
        for length in (3, 6, 7, 12, 23, 24, 30, 32, 40, 47, 48)
    ]
    texts = [
        [add_typos(rng, rng.choice(originals), 5) for _ in range(5)] for _ in range(70)
    ]

    def is_near_duplicate(line: str, other: str) -> bool:
        is_comparable = (
            min(len(line), len(other)) >= 6 and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (
            is_comparable and edit_distance(line, other) <= max_edits
        )

    expected, seen = [], []
    for doc_id, lines in enumerate(texts):
        retained_lines = []
        for line in lines:
            retained_lines += (
                []
                if line.strip()
                and any(is_near_duplicate(line, other) for other in seen)
                else [line]
            )
            seen.append(line)
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    docs = make_documents_df(spark, enumerate(map("\n".join, texts)))
    deduplicated = deduplicate_lines(
        docs, max_edits=max_edits, min_length=6, crowded_bucket=crowded_bucket
    )
    assert_rows_equal(deduplicated.drop("n_lines"), expected)


@pytest.mark.parametrize(
    "template",
    ["This page was served to the visitor with token %s%s", "%s has written to %s"],
)
def test_distinguishes_lines_that_share_a_template(spark, template):
    hash_parts = (
        F.substring(F.md5(F.col("id").cast("string")), start, 8) for start in (1, 9)
    )
    line = F.format_string(template, *hash_parts)
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), line.alias("text"))
    near_duplicate = docs.where("doc_id = 7").select(
        F.lit(9000), F.concat(F.lit("> "), "text")
    )
    assert_rows_equal(
        deduplicate_lines(docs.union(near_duplicate))
        .where("n_removed > 0")
        .select("doc_id"),
        [(9000,)],
    )


def test_handles_nulls_blanks_duplicates_long_lines_and_column_name_collisions(spark):
    long_line = "".join(random.Random(3).choices("abcdef", k=50_000))
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "a\n \n\nb\nb"),
        (4, "c"),
        (4, "c"),
        (5, long_line),
        (6, f"x{long_line}x"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["N_REMOVED", "doc", "row", "lines"], F.lit("other"))
    )
    deduplicated = deduplicate_lines(docs)
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "n_removed",
        "doc",
        "row",
        "lines",
        "n_lines",
    ]
    expected = [
        (None, "a", 0, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, " \n\nb", 2, 3),
        (5, long_line, 0, 1),
        (6, "", 1, 1),
    ]
    assert_rows_equal(
        deduplicated.where("doc = 'other'").drop("doc", "row", "lines"),
        expected + [(4, "c", 0, 1)] * 2,
    )
