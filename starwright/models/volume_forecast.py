"""Daily volume forecasts with prediction intervals estimated from backtest errors.

A source's forecast is its recent level times a day-of-week weight. Backtesting over the source's full history
selects the moving-average window and estimates the forecast error. All past days contribute, with
exponentially decaying weights. Each window partition holds one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts
from starwright.functions.numbers import null_to_zero
from starwright.operators.relational import union_by_name

_HALF_LIFE_DAYS = 364
# Percentile weights must be integers; this is the weight of the most recent day.
_FULL_WEIGHT = 2**40
# Long windows smooth out noise in low-volume sources; short ones track seasonality in high-volume sources.
_LEVEL_WINDOW_DAYS = (56, 21, 7)
# Each shorter window must reduce the backtest error by this factor, since smaller differences are noise.
_MIN_IMPROVEMENT_RATIO = 1.05
# Shrinks the weights of weekdays with sparse data toward 1. The effect diminishes as volume grows.
_SMOOTHING_VOLUME = 20
# Backtest errors include the outages we want to detect, so their tails are unreliable. Use the central
# 80% of errors and scale it to a 95% interval, assuming a normal distribution.
_ERROR_QUANTILES = [0.1, 0.9]
_INTERVAL_SCALE_FACTOR = 1.96 / 1.28
# Minimum interval half-width: Poisson noise alone varies a count by about this multiple of its square root.
_MIN_SPREAD = 1.96


def forecast_volumes(daily_df: DataFrame, source_col: str, horizon: int) -> DataFrame:
    """Forecast the last ``horizon`` days of ``daily_df`` (``source_col``, ``day``, ``volume``) from earlier days.

    Returns one row per forecast day for each source with earlier history, with ``volume`` (0 if missing),
    ``expected``, and the ``low`` and ``high`` bounds of a 95% prediction interval for non-anomalous days.
    """
    df = _with_expected_volume(
        _with_weekday_weight(
            _fill_missing_days(daily_df, source_col, horizon), source_col
        ),
        source_col,
        horizon,
    )
    expected = F.col("expected")
    noise_scale = F.sqrt(F.col("expected") + 1)
    weight = F.ceil(F.col("recency") * _FULL_WEIGHT)
    error_quantiles = F.percentile(
        (F.col("past_volume") - expected) / noise_scale, _ERROR_QUANTILES, weight
    )
    lower_margin = F.greatest(
        -F.col("errors")[0] * _INTERVAL_SCALE_FACTOR, F.lit(_MIN_SPREAD)
    )
    upper_margin = F.greatest(
        F.col("errors")[1] * _INTERVAL_SCALE_FACTOR, F.lit(_MIN_SPREAD)
    )
    return (
        df.withColumn("errors", error_quantiles.over(Window.partitionBy(source_col)))
        .where(F.isnull("past_volume"))
        .select(
            source_col,
            "day",
            "volume",
            expected,
            F.greatest(expected - lower_margin * noise_scale, F.lit(0.0)).alias("low"),
            (expected + upper_margin * noise_scale).alias("high"),
        )
    )


def _fill_missing_days(daily_df: DataFrame, source_col: str, horizon: int) -> DataFrame:
    """Return a row per day from each source's first day to the overall last, with ``recency`` from 0 to 1.

    The model only reads volumes from ``past_volume``, which is null within the forecast horizon.
    """
    date_ranges = daily_df.groupBy(source_col).agg(F.min("day").alias("first"))
    date_ranges = date_ranges.withColumn(
        "last", daily_df.agg(F.max("day")).scalar()
    ).where(F.datediff("last", "first") >= horizon)
    date_spine = date_ranges.select(
        source_col, "last", F.explode(F.sequence("first", "last")).alias("day")
    )
    return (
        union_by_name([date_spine, daily_df])
        .groupBy(source_col, "day")
        .agg(
            sum_counts("volume").alias("volume"),
            F.datediff(F.max("last"), "day").alias("days_to_end"),
        )
        .where(F.isnotnull("days_to_end"))
        .withColumn(
            "past_volume", F.when(F.col("days_to_end") >= horizon, F.col("volume"))
        )
        .withColumn("recency", F.pow(0.5, F.col("days_to_end") / _HALF_LIFE_DAYS))
    )


def _with_weekday_weight(df: DataFrame, source_col: str) -> DataFrame:
    """Add ``weight``: the source's mean volume on this weekday, relative to its mean on all days."""
    weighted_volume = F.sum(F.col("past_volume") * F.col("recency"))
    weighted_days = F.sum(F.when(F.isnotnull("past_volume"), F.col("recency")))
    source_window = Window.partitionBy(source_col)
    weekday_window = Window.partitionBy(source_col, F.weekday("day"))
    df = df.withColumn(
        "mean", weighted_volume.over(source_window) / weighted_days.over(source_window)
    )
    weekday_volume = null_to_zero(weighted_volume.over(weekday_window))
    baseline_volume = null_to_zero(weighted_days.over(weekday_window)) * F.col("mean")
    return df.withColumn(
        "weight",
        (weekday_volume + _SMOOTHING_VOLUME) / (baseline_volume + _SMOOTHING_VOLUME),
    )


def _with_expected_volume(df: DataFrame, source_col: str, horizon: int) -> DataFrame:
    """Add ``expected``, using the longest moving average unless a shorter one has clearly lower backtest error."""
    source_window = Window.partitionBy(source_col)
    # Backtest with the average lead time of the forecast horizon.
    lead_days = horizon // 2
    forecasts = {}
    for window_days in _LEVEL_WINDOW_DAYS:
        current_level = _level(
            F.col("days_to_end") < horizon + window_days, source_window
        )
        backtest_level = _level(
            F.lit(True),
            source_window.orderBy("day").rowsBetween(
                -lead_days - window_days, -lead_days - 1
            ),
        )
        forecasts[f"from_{window_days}_days"] = F.when(
            F.isnull("past_volume"), current_level
        ).otherwise(backtest_level) * F.col("weight")
    errors = {
        name: F.sum(F.abs(F.col("past_volume") - F.col(name)) * F.col("recency"))
        for name in forecasts
    }
    candidates = [
        F.struct(
            (errors[name].over(source_window) * _MIN_IMPROVEMENT_RATIO**rank).alias(
                "error"
            ),
            F.lit(rank).alias("rank"),
            F.col(name).alias("expected"),
        )
        for rank, name in enumerate(forecasts)
    ]
    return df.withColumns(forecasts).withColumn(
        "expected", F.least(*candidates)["expected"]
    )


def _level(is_recent: Column, window: WindowSpec) -> Column:
    """Return the mean daily volume, adjusted for day of week, over the recent past days in ``window``."""
    is_included = is_recent & F.isnotnull("past_volume")
    volume, weight = (
        F.sum(F.when(is_included, F.col(name))).over(window)
        for name in ("past_volume", "weight")
    )
    return F.try_divide(volume, weight)
