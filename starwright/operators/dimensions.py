"""Operators for building dimension and bridge tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.aggregates import most_frequent
from starwright.functions.dates import date_key
from starwright.functions.text import PLACEHOLDERS, normalize_spaces
from starwright.operators.integrity import require_unique
from starwright.operators.relational import lookup_join


class ParentDimension(NamedTuple):
    """A parent table in a snowflake schema, joined to the preceding tables on their ``foreign_key``."""

    rows: DataFrame
    primary_key: str
    foreign_key: str


def build_date_dimension(df: DataFrame, time_col: str) -> DataFrame:
    """Build a date dimension with one row per day from the earliest to the latest ``time_col`` value."""
    date_range = df.agg(
        F.sequence(F.to_date(F.min(time_col)), F.to_date(F.max(time_col))).alias("days")
    )
    day = F.col("calendar_date")
    return date_range.select(F.explode("days").alias("calendar_date")).select(
        day,
        date_key(day).alias("date_key"),
        F.year(day).alias("year_no"),
        F.quarter(day).alias("quarter_no"),
        F.month(day).alias("month_no"),
        (F.weekday(day) + 1).alias("weekday_no"),
        F.extract(F.lit("yearofweek"), day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        (day == F.last_day(day)).alias("is_month_end"),
    )


def flatten(base_df: DataFrame, parents: Sequence[ParentDimension]) -> DataFrame:
    """Denormalize a snowflaked dimension to one row per base row. Raise if a parent has duplicate keys."""
    for parent in parents:
        require_unique(
            parent.rows,
            [parent.primary_key],
            f"The table keyed by {parent.primary_key}",
        )
        parent_df = parent.rows.withColumnRenamed(
            parent.primary_key, parent.foreign_key
        )
        base_df = base_df.join(parent_df, parent.foreign_key, "left")
    return base_df


def resolve_attributes(
    variants: DataFrame, key: str, attributes: Sequence[str], weight: str
) -> DataFrame:
    """Return each string attribute's weighted mode per ``key``, ignoring nulls. Ties go to the smallest value."""
    value_weights = (
        variants.unpivot([key, weight], list(attributes), "_attribute", "_value")
        .groupBy(key, "_attribute", "_value")
        .agg(F.sum(weight).alias("_votes"))
    )
    return (
        value_weights.groupBy(key)
        .pivot("_attribute", list(attributes))
        .agg(most_frequent("_value", "_votes"))
    )


def conform_spellings(df: DataFrame, label_col: str) -> DataFrame:
    """Map each non-null label to the most frequent spelling among its case and whitespace variants.

    Returns the label, its ``conformed`` spelling (null for placeholders), its ``row_count`` and the
    number of ``spellings`` that share its normalized form.
    """
    spellings = (
        df.where(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("row_count"))
    )
    spellings = spellings.withColumn("_tidy", normalize_spaces(label_col)).withColumn(
        "_family", F.lower("_tidy")
    )
    canonical_spellings = (
        spellings.groupBy("_family", "_tidy")
        .agg(F.sum("row_count").alias("_votes"), F.count("*").alias("spellings"))
        .groupBy("_family")
        .agg(
            most_frequent("_tidy", "_votes").alias("_winner"),
            F.sum("spellings").alias("spellings"),
        )
    )
    conformed = F.when(~F.col("_family").isin(*PLACEHOLDERS), F.col("_winner"))
    return lookup_join(spellings, canonical_spellings, ["_family"]).select(
        label_col, conformed.alias("conformed"), "row_count", "spellings"
    )


def build_weighted_bridge(
    members: DataFrame, key: str, code_list_col: str, code_col: str
) -> DataFrame:
    """Explode a comma-separated list into one row per distinct uppercase code, with equal ``weight``.

    The weight is ``1 / code_count``. A member without codes keeps one row with a null code, count and weight.
    """
    codes = F.transform(F.split(code_list_col, ","), lambda code: F.upper(F.trim(code)))
    member_codes = members.select(
        key, F.array_distinct(F.array_remove(codes, "")).alias("_codes")
    )
    member_codes = member_codes.withColumn(
        "code_count", F.when(F.size("_codes") > 0, F.size("_codes"))
    )
    bridge = member_codes.select(
        key, F.explode_outer("_codes").alias(code_col), "code_count"
    )
    return bridge.withColumn("weight", 1 / F.col("code_count"))
