"""Column expressions that check whether two strings are within a given edit distance."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.frames import bind


def bigram_parities(text: Column) -> Column:
    """Return a bitmask with one bit per bigram hash bucket, set if the bucket's bigram count is odd.

    A substitution flips at most four bits, and an insertion or deletion at most three.
    """
    one = F.lit(1).cast("bigint")
    bigrams = F.regexp_extract_all(text, F.lit(r"(?s)(?=(..))."), 1)
    return F.aggregate(
        bigrams,
        one - 1,
        lambda bits, bigram: bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.hash(bigram))
        ),
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    The common prefix and suffix do not affect the distance, so they are stripped before alignment.
    """
    min_length = F.least(F.length(left), F.length(right))

    def distance_without_affixes(prefix_len: Column, suffix_len: Column) -> Column:
        def middle_chars(text: Column) -> Column:
            middle = F.substring(
                text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
            )
            return F.array_remove(F.split(middle, ""), "")

        return bind(
            middle_chars(left),
            lambda a: bind(
                middle_chars(right), lambda b: _banded_edit_distance(a, b, max_edits)
            ),
        )

    def distance_after_prefix(prefix_len: Column) -> Column:
        suffix_len = _binary_search_max(
            min_length - prefix_len, lambda n: F.right(left, n) == F.right(right, n)
        )
        return bind(suffix_len, lambda n: distance_without_affixes(prefix_len, n))

    distance = bind(
        _binary_search_max(min_length, lambda n: F.left(left, n) == F.left(right, n)),
        distance_after_prefix,
    )
    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & (
        distance <= max_edits
    )


def _binary_search_max(upper: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest integer up to ``upper`` that satisfies a monotonic predicate."""
    steps = F.array(*(F.lit(1 << power) for power in range(30, -1, -1)))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            (acc + step <= upper) & predicate(acc + step), acc + step
        ).otherwise(acc),
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Compute the edit distance of two character arrays. Results above ``max_edits`` are not exact.

    Uses the diagonal band algorithm from Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit
    Distances" (2003). Bit k represents the cell ``k - max_edits`` rows below the main diagonal, ``rises`` and
    ``falls`` are the +1 and -1 vertical delta vectors, and ``distance`` tracks the diagonal that ends in the
    last cell. The array lengths must differ by no more than ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_diagonal_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def make_state(
        vertical_pos: Column,
        vertical_neg: Column,
        distance: Column,
        column_index: Column,
    ) -> Column:
        fields = {
            "rises": vertical_pos,
            "falls": vertical_neg,
            "distance": distance,
            "column": column_index,
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def advance(state: Column, char: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def get_diagonal_zero(matches: Column) -> Column:
            """Return a bitmask of the cells that equal their upper-left neighbour."""
            return (
                (matches.bitwiseAND(vertical_pos) + vertical_pos)
                .bitwiseXOR(vertical_pos)
                .bitwiseOR(matches)
                .bitwiseOR(vertical_neg)
            )

        def get_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                diagonal_zero.bitwiseAND(vertical_pos)
                .bitwiseOR(F.bitwise_not(shifted.bitwiseOR(horizontal_pos)))
                .bitwiseAND(band_mask),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"]
                + 1
                - F.getbit(diagonal_zero, length_diff + max_edits),
                state["column"] + 1,
            )

        match_bits = (
            F.when(
                F.get(row_chars, (state["column"] + bit - max_edits).cast("int"))
                == char,
                1 << bit,
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        diagonal_zero = bind(
            reduce(lambda acc, x: acc + x, match_bits), get_diagonal_zero
        ).bitwiseAND(band_mask)
        return F.when(state["distance"] > max_edits, state).otherwise(
            bind(diagonal_zero, get_next_state)
        )

    initial_state = make_state(
        F.lit(band_mask ^ above_diagonal_mask),
        F.lit(above_diagonal_mask),
        F.abs(length_diff),
        F.lit(0),
    )
    return F.aggregate(column_chars, initial_state, advance)["distance"]
