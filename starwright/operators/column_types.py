"""Column type inference from stored values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starwright.functions.text import full_match
from starwright.operators.relational import union_by_name

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_MAX_SCALE = 6
_MAX_PRECISION = 18
# The format a string must match to convert to each type family. Spark's own casts are more lenient.
_TYPE_PATTERNS = {
    **dict.fromkeys(_INTEGER_BITS, r"[+-]?[0-9]+"),
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
}


def count_conversion_losses(
    df: DataFrame, candidates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count failed and lossy casts for each pair of a string column and an integer, decimal or date type.

    ``rejected`` counts values that fail to convert. ``altered`` counts values that convert but do not
    round-trip to the same string, such as ``007``.
    """
    converted = [
        _convert(F.trim(name), data_type).cast("string")
        for name, data_type in candidates
    ]
    df = df.select(
        "*",
        *(value.alias(f"_converted_{index}") for index, value in enumerate(converted)),
    )
    losses = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("candidate"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.max(F.octet_length(name)).alias("max_bytes"),
            (F.count(name) - F.count(f"_converted_{index}")).alias("rejected"),
            F.count_if(F.col(name) != F.col(f"_converted_{index}")).alias("altered"),
        )
        for index, (name, data_type) in enumerate(candidates)
    ]
    return df.agg(F.array(*losses).alias("losses")).select(F.inline("losses"))


def infer_narrowest_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the narrowest lossless type (``best_type``) for each integer or double column."""
    profiles = []
    for name in columns:
        value = F.col(name)
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        scale = F.lit(0) if is_integral else _required_scale(value, F.col("_fraction"))
        is_fractional = (
            F.lit(False)
            if is_integral
            else _is_finite(value) & (F.rint(value) != value)
        )
        # Aggregate per column: Parquet reads columns separately anyway, and one aggregate would be too large to compile.
        profile = df.withColumn(
            "_fraction", _fractional_digits(value.cast("double"))
        ).agg(
            F.lit(name).alias("column_name"),
            _best_type(F.min(value), F.max(value), scale).alias("best_type"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(is_fractional).alias("fractional_count"),
        )
        profiles.append(profile)
    return union_by_name(profiles)


def _convert(text: Column, data_type: str) -> Column:
    is_valid_format = full_match(text, _TYPE_PATTERNS[data_type.partition("(")[0]])
    if data_type not in _INTEGER_BITS:
        return F.when(is_valid_format, text.try_cast(data_type))
    # Failed casts throw internally, which is slow, so use a range check for narrow types instead.
    number = text.try_cast("bigint")
    return F.when(is_valid_format & _fits_integer(number, data_type), number)


def _fits_integer(number: Column, data_type: str) -> Column:
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    return (number >= -limit) & (number <= limit - 1)


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < float("inf")


def _fractional_digits(value: Column) -> Column:
    """Return the fraction of a double's shortest decimal form times ``10**_MAX_SCALE``; null if its scale is larger."""
    multiplier = 10**_MAX_SCALE
    scaled = F.rint(value * multiplier)
    decimal_value = value.try_cast(f"decimal(30,{_MAX_SCALE})")
    return (
        # Below 1e9 the scaled value has at most 15 digits, so double arithmetic is exact and much faster.
        F.when(
            F.abs(value) < 1e9,
            F.when(scaled / multiplier == value, scaled.cast("bigint") % multiplier),
        )
        .when(_is_finite(value) & (F.rint(value) == value), 0)
        .when(
            decimal_value.cast("double") == value,
            (decimal_value % 1 * multiplier).cast("bigint"),
        )
    )


def _required_scale(value: Column, fraction: Column) -> Column:
    """Aggregate to the smallest scale that fits every value, or ``_MAX_SCALE + 1`` if no allowed scale does."""
    exceeds_scale = [
        F.bool_or(fraction % 10 ** (_MAX_SCALE - scale) != 0)
        for scale in range(_MAX_SCALE)
    ]
    min_scale = sum(flag.cast("int") for flag in exceeds_scale)
    return F.when(F.count(fraction) == F.count(value), min_scale).otherwise(
        _MAX_SCALE + 1
    )


def _best_type(min_value: Column, max_value: Column, scale: Column) -> Column:
    low, high = (
        bound.try_cast(f"decimal(38,{_MAX_SCALE})") for bound in (min_value, max_value)
    )
    integer_types = [
        F.when((scale < 1) & _fits_integer(low, name) & _fits_integer(high, name), name)
        for name in _INTEGER_BITS
    ]
    integer_part = F.floor(F.greatest(F.abs(low), F.abs(high)))
    precision = (
        F.when(integer_part > 0, F.length(integer_part.cast("string"))).otherwise(0)
        + scale
    )
    fits_decimal = (
        low.isNotNull()
        & high.isNotNull()
        & (scale <= _MAX_SCALE)
        & (precision <= _MAX_PRECISION)
    )
    decimal_type = F.when(
        fits_decimal, F.format_string("decimal(%d,%d)", precision, scale)
    )
    return F.when(
        min_value.isNotNull(), F.coalesce(*integer_types, decimal_type, F.lit("double"))
    )
