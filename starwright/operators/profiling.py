"""Column-level data profiling. Each profile covers all its columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.aggregates import most_frequent, sum_counts
from starwright.functions.dates import count_weekday
from starwright.functions.json_text import distinct_members, member_type, parse_object
from starwright.functions.text import is_placeholder, value_pattern
from starwright.operators.relational import union_by_name
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, placeholder and distinct counts, length range and most frequent value per text column."""
    counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count long",
    )
    return (
        union_by_name([counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_counts("count", where=F.isnull("value")).alias("null_count"),
            sum_counts("count", where=is_placeholder("value")).alias(
                "placeholder_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(F.isnotnull("value"), F.col("count"))).alias("top_count"),
        )
    )


def pattern_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``share`` and the smallest ``example`` per text column and value ``pattern``."""
    patterns = (
        _unpivot_columns(df, columns)
        .where(F.isnotnull("value"))
        .groupBy("column_name", value_pattern("value").alias("pattern"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
    )
    patterns = materialize(patterns, "patterns")
    totals = patterns.groupBy("column_name").agg(F.sum("row_count").alias("_total"))
    share = F.col("row_count") / F.col("_total")
    return patterns.join(totals, "column_name").select(
        "column_name", "pattern", "row_count", share.alias("share"), "example"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per value of each column. ``key_name`` names the column; the others are null."""
    key_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    return df.groupingSets([[name] for name in columns], *columns).agg(
        key_name.alias("key_name"), F.count("*").alias("row_count")
    )


def profile_frequent_values(
    df: DataFrame, columns: Sequence[str], places: int
) -> DataFrame:
    """Return each column's top ``places`` values by frequency, including null, with ``share`` and ``skew``.

    ``skew`` is a value's frequency relative to a uniform distribution. Ties go to the smaller value, nulls last.
    """
    counts = value_counts(df, columns)
    totals = counts.groupBy("key_name").agg(
        F.sum("row_count").alias("_total"), F.count("*").alias("distinct_values")
    )
    # Spark applies a limit on row_number before the shuffle, so each task shuffles only its local top N.
    rank_window = Window.partitionBy("key_name").orderBy(
        F.desc("row_count"), *map(F.asc_nulls_last, columns)
    )
    top_values = counts.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= places
    )
    share = F.col("row_count") / F.col("_total")
    return top_values.join(totals, "key_name").select(
        "key_name",
        "place",
        F.coalesce(*(F.col(name).cast("string") for name in columns)).alias(
            "key_value"
        ),
        "row_count",
        share.alias("share"),
        "distinct_values",
        (share * F.col("distinct_values")).alias("skew"),
    )


def profile_json_keys(df: DataFrame, json_col: str, period_col: str) -> DataFrame:
    """Count the JSON objects containing each top-level ``member_name`` and ``json_type``, per period.

    Adds their ``share`` of the period's objects, and whether the period ``is_first`` or ``is_last``
    for that name and type. Values that are not a single complete JSON object are excluded.
    """
    parsed = df.select(
        period_col, parse_object(F.col(json_col), "map<string,string>").alias("_object")
    )
    # Append a null member as a sentinel for the object itself, so that objects are counted in the same pass.
    members = F.concat(distinct_members(F.col("_object")), F.array(F.lit(None)))
    counts = (
        parsed.select(
            period_col, F.posexplode_outer(members).alias("_place", "_member")
        )
        .select(period_col, "_place", "_member.*")
        .groupBy(
            period_col,
            F.col("key").alias("member_name"),
            member_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("_place").alias("object_count"))
    )
    counts = materialize(counts, "members")
    totals = counts.where(F.isnull("member_name")).select(
        period_col, F.col("object_count").alias("_total")
    )
    member_window = Window.partitionBy("member_name", "json_type")
    return (
        counts.where(F.isnotnull("member_name"))
        .join(totals, period_col)
        .select(
            *counts.columns,
            (F.col("object_count") / F.col("_total")).alias("share"),
            (F.col(period_col) == F.min(period_col).over(member_window)).alias(
                "is_first"
            ),
            (F.col(period_col) == F.max(period_col).over(member_window)).alias(
                "is_last"
            ),
        )
    )


def find_date_gaps(df: DataFrame, source_col: str, date_col: str) -> DataFrame:
    """Find ranges of missing dates between each source's first and last date.

    Returns ``gap_start``, ``gap_end``, ``gap_days`` and ``expected_rows``, which sums the source's
    day-of-week mean row counts over the gap. Window partitions hold at most one row per calendar day.
    """
    daily_counts = df.groupBy(source_col, date_col).count()
    source_window = Window.partitionBy(source_col)
    first_date = F.min(date_col).over(source_window)
    last_date = F.max(date_col).over(source_window)
    weekday_means = [
        F.sum(F.when(F.weekday(date_col) == weekday, F.col("count")).otherwise(0)).over(
            source_window
        )
        / F.greatest(count_weekday(first_date, last_date, weekday), F.lit(1))
        for weekday in range(7)
    ]
    gaps = daily_counts.select(
        source_col,
        F.date_add(date_col, 1).alias("gap_start"),
        F.date_sub(F.lead(date_col).over(source_window.orderBy(date_col)), 1).alias(
            "gap_end"
        ),
        F.array(*weekday_means).alias("_usual"),
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    expected_rows = sum(
        F.col("_usual")[weekday] * count_weekday(start, end, weekday)
        for weekday in range(7)
    )
    return gaps.where(start <= end).select(
        source_col,
        start,
        end,
        (F.datediff(end, start) + 1).alias("gap_days"),
        expected_rows.alias("expected_rows"),
    )


def find_outlier_dates(
    df: DataFrame, group_col: str, date_col: str, min_distance_days: int
) -> DataFrame:
    """Find dates separated from their group's main date range by a long gap, with their ``row_count``.

    The main range, ``real_from`` to ``real_to``, is the cluster with the most distinct dates. Counting rows
    would fail when a placeholder is the most frequent value. Window partitions hold one row per calendar day.
    """
    daily = (
        df.where(F.isnotnull(date_col))
        .groupBy(group_col, date_col)
        .agg(F.count("*").alias("row_count"))
    )
    date_window = Window.partitionBy(group_col).orderBy(date_col)
    daily = daily.withColumn(
        "_after_gap",
        F.datediff(date_col, F.lag(date_col).over(date_window)) > min_distance_days,
    )
    daily = daily.withColumn("_stretch", F.count_if("_after_gap").over(date_window))

    cluster_window = Window.partitionBy(group_col, "_stretch")
    cluster = F.struct(
        -F.count("*").over(cluster_window),
        F.min(date_col).over(cluster_window).alias("real_from"),
        F.max(date_col).over(cluster_window).alias("real_to"),
    )
    daily = daily.withColumn("_own", cluster).withColumn(
        "_real", F.min("_own").over(Window.partitionBy(group_col))
    )
    outliers = daily.where(F.col("_own") != F.col("_real"))
    return outliers.select(
        group_col, date_col, "row_count", "_real.real_from", "_real.real_to"
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).unpivot([], list(columns), "column_name", "value")
