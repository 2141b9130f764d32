"""Test the edit-distance join against a brute-force pairwise comparison. All names are synthetic."""

import random
from functools import cache
from itertools import combinations

from starwright.operators.similarity import find_similar_record_pairs
from starwright.plans.dimensions.duplicates import near_duplicate_members
from starwright.sources.literals import create_literal_df
from starwright.sources.tables import ACCOUNTS
from tests.compare import (
    assert_rows_equal,
    collect_sorted,
    list_scratch_tables,
    count_stored_rows,
)


@cache
def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_similar_pairs(
    records: list[tuple[int, str]],
) -> list[tuple[int, int, int]]:
    pairs = (
        (left_id, right_id, edit_distance(left, right))
        for (left_id, left), (right_id, right) in combinations(sorted(records), 2)
    )
    return [pair for pair in pairs if pair[2] <= 2]


def test_finds_all_pairs_with_skewed_blocks_and_repeated_text(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abcé😀", k=rng.randint(2, 6))) + " trading co"
        for _ in range(300)
    ]
    for text in rng.choices(texts, k=150):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", "x", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    records = list(enumerate([*texts, *["ab trading co"] * 300, "", "a", "abc"]))
    pairs_df = find_similar_record_pairs(
        create_literal_df(spark, records, "id bigint, name string"),
        "id",
        "name",
        max_edits=2,
    )
    assert_rows_equal(pairs_df, reference_similar_pairs(records))


def test_common_prefix_does_not_increase_scratch_rows(spark):
    rng = random.Random(5)
    suffixes = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(400)]
    expected = reference_similar_pairs(list(enumerate(suffixes)))

    def count_scratch_rows(prefix: str) -> int:
        tables_before = list_scratch_tables(spark)
        records_df = create_literal_df(
            spark,
            enumerate(prefix + suffix for suffix in suffixes),
            "id bigint, name string",
        )
        assert_rows_equal(
            find_similar_record_pairs(records_df, "id", "name", max_edits=2), expected
        )
        return count_stored_rows(list_scratch_tables(spark) - tables_before)

    assert count_scratch_rows(
        "the amalgamated northern wholesale and trading company of "
    ) == count_scratch_rows("")


def test_account_name_matching_normalizes_case_and_whitespace(spark, awkward):
    accounts = collect_sorted(
        ACCOUNTS.read(spark, awkward).select("account_id", "name").dropna()
    )
    names = [
        (account_id, " ".join(name.lower().split())) for account_id, name in accounts
    ]
    assert_rows_equal(
        near_duplicate_members(spark, awkward),
        reference_similar_pairs([row for row in names if len(row[1]) >= 12]),
    )
