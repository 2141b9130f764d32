"""Exact decimal types for money, and strict parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.text import full_match

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def to_money(value: Column) -> Column:
    """Round to the nearest cent, half away from zero; return null for NaN and out-of-range values."""
    return value.try_cast(MONEY)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money_total(value: Column | str) -> Column:
    """Cast an amount to the wider ``MONEY_TOTAL`` type, replacing null with 0."""
    return null_to_zero(value).cast(MONEY_TOTAL)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as an int (bigint if ``max_digits`` > 9); otherwise return null."""
    data_type = "int" if max_digits <= 9 else "bigint"
    return F.when(
        full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast(data_type)
    )


def parse_money(text: Column) -> Column:
    """Parse a plain amount such as ``-12.5``; return null if it has symbols, separators or fractional cents."""
    return F.when(
        full_match(text, r"-?[0-9]{1,16}(\.[0-9]{1,2})?"), text.try_cast(MONEY)
    )
