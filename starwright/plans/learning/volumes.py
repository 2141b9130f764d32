"""Anomaly detection for daily load volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import all_not_null
from starwright.models.volume_forecast import forecast_volumes
from starwright.sources.scratch import materialize
from starwright.sources.staging import read_deduplicated_lines

MONITORING_WINDOW_DAYS = 28


def forecast_load_volume(spark: SparkSession, source: str) -> DataFrame:
    """Flag days in the last four weeks when a depot's line count is outside the range forecast from its history."""
    lines = read_deduplicated_lines(spark, source, "depot_code", "sold_at").where(
        all_not_null("depot_code", "sold_at")
    )
    daily_volumes = lines.groupBy("depot_code", F.to_date("sold_at").alias("day")).agg(
        F.count("*").alias("volume")
    )
    return forecast_volumes(
        materialize(daily_volumes, "daily-volumes"),
        "depot_code",
        MONITORING_WINDOW_DAYS,
    ).select(
        "depot_code",
        F.col("day").alias("sale_date"),
        F.col("volume").alias("actual_lines"),
        F.col("expected").alias("expected_lines"),
        F.col("low").alias("low_lines"),
        F.col("high").alias("high_lines"),
        (~F.col("volume").between(F.col("low"), F.col("high"))).alias("is_suspect"),
    )
