"""Aggregate expressions. Each uses a fixed-size buffer, so it is partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.numbers import to_money_total, null_to_zero


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 if there are no values."""
    return to_money_total(F.sum(amount))


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by ``where``, returning 0 if there are none."""
    count = F.col(count) if isinstance(count, str) else count
    return null_to_zero(F.sum(count if where is None else F.when(where, count)))


def sum_quotients(amount: Column, count: Column) -> Column:
    """Sum ``amount / count`` as a double. Integer parts are summed exactly to avoid catastrophic cancellation."""
    remainder = amount % count
    return null_to_zero(
        F.sum((amount - remainder) / count).cast("double")
        + F.sum(remainder.cast("double") / count)
    )


def most_frequent(
    value_col: str, count_col: str, *, count_null: bool = False
) -> Column:
    """Return the value with the highest count, given one row per value.

    Ties resolve to the smallest value. Null is ignored unless ``count_null`` is set, and then ranks last in ties.
    """
    sort_key = F.struct(-F.col(count_col), F.isnull(value_col), F.col(value_col))
    return F.min_by(
        value_col, sort_key if count_null else F.when(F.isnotnull(value_col), sort_key)
    )
