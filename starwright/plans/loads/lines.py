"""Load invoice lines into a persisted fact table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_money
from starwright.functions.conditions import any_of
from starwright.functions.dates import month_start
from starwright.functions.numbers import to_money_total
from starwright.operators.incremental import TouchedFolders
from starwright.operators.relational import union_by_name
from starwright.sources.scratch import materialize
from starwright.sources.store import Commit, Layout, Store
from starwright.sources.tables import INVOICE_LINES, PRODUCTS

FIRST_LOAD_END = "2024-12-01 00:00:00"
MAX_BAD_PERCENT = 5
MAX_DAILY_FOLDERS = 62


def backfill_late_partitions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_load_end: str = FIRST_LOAD_END,
) -> DataFrame:
    """Backfill lines loaded at or after ``first_load_end``, rewriting only the affected partitions.

    Writes ``fact_line`` partitioned by sale month, initializing it from the earlier lines if it does not exist.
    Returns each partition's line count and amount before and after the backfill, read from the stored table.
    """
    lines = INVOICE_LINES.read_checked(spark, source)
    in_first_load = F.col("loaded_at") < F.lit(first_load_end).cast("timestamp_ntz")
    store = Store(spark, output)
    if "fact_line" not in store.tables:
        with store.commit() as commit:
            commit.replace(
                "fact_line",
                lines.where(in_first_load).distinct(),
                Layout.by_month("sold_at"),
            )
    with store.commit() as commit:
        backfill(commit, lines.where(~in_first_load))

    lines_by_month = store.read("fact_line").groupBy(
        month_start("sold_at").alias("month_start")
    )
    return lines_by_month.agg(
        F.count_if(in_first_load).alias("lines_before"),
        F.count("*").alias("lines_after"),
        sum_money(F.when(in_first_load, F.col("amount"))).alias("amount_before"),
        sum_money("amount").alias("amount_after"),
        F.bool_or(~in_first_load).alias("restated"),
    )


def backfill(commit: Commit, lines: DataFrame) -> None:
    """Rewrite the monthly partitions for which ``lines`` contains new records."""
    candidate_partitions = TouchedFolders.by_month(commit, lines, "sold_at")
    new_lines = materialize(
        candidate_partitions.unseen(
            "fact_line", lines.distinct(), ["line_id"], "loaded_at"
        ),
        "new-lines",
    )
    partitions = TouchedFolders.by_month(commit, new_lines, "sold_at")
    partitions.restate(
        "fact_line",
        union_by_name([partitions.read("fact_line", like=new_lines), new_lines]),
    )


def publish_validated_loads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each daily load before publishing it, and return the load log.

    A load with more than 5% invalid lines is written entirely to ``held``. Otherwise, invalid lines go to
    ``quarantine`` with a rejection reason and valid lines go to ``fact_line``. A rerun detects new loads and
    loads with additional rows from ``loaded_at`` alone, and reads only those and the held ones, so a held load
    is released once its missing products arrive. Output is partitioned by load date, or by load month when
    the backlog exceeds two months of loads.
    """
    store = Store(spark, output)
    lines = INVOICE_LINES.check_columns(spark.read.parquet(INVOICE_LINES.path(source)))
    # Safe to hold on the driver: these collections have one entry per calendar day.
    row_counts = dict(
        lines.groupBy(F.to_date("loaded_at").cast("string")).count().collect()
    )
    published = store.progress.get("published", {})
    pending_days = {
        day
        for day, count in row_counts.items()
        if published.get(day, {}).get("source_rows") != count
    }
    stale_partitions = {
        published[day]["folder"] for day in pending_days & published.keys()
    }
    label_length = len(
        "yyyy-mm" if len(pending_days) > MAX_DAILY_FOLDERS else "yyyy-mm-dd"
    )

    lines = INVOICE_LINES.check(lines.where(_is_loaded_on(pending_days))).withColumn(
        "load_date", F.to_date("loaded_at")
    )
    with store.commit() as commit:
        checked = materialize(
            _with_rejection_reason(
                lines.distinct(), PRODUCTS.read_checked(spark, source)
            ),
            "judged-lines",
        )
        load_log = materialize(_evaluate_load_quality(checked), "load-log")
        passed = (
            load_log.where(F.col("outcome") == "published")
            .select(F.col("load_date").cast("string"))
            .collect()
        )
        passed = {
            day: {"source_rows": row_counts[day], "folder": day[:label_length]}
            for (day,) in passed
        }
        commit.progress["published"] = {
            day: load for day, load in published.items() if day not in pending_days
        } | passed

        accepted = checked.where(_is_loaded_on(passed)).withColumn(
            "folder", F.left("load_date", F.lit(label_length))
        )
        destinations = {
            "fact_line": accepted.where(F.isnull("reason")).drop("reason"),
            "quarantine": accepted.where(F.isnotnull("reason")),
        }
        for table, df in destinations.items():
            unchanged = store.read(table, stale_partitions, like=df).where(
                ~_is_loaded_on(pending_days)
            )
            commit.restate(
                table,
                union_by_name([unchanged, df]),
                Layout("load", "folder"),
                stale_partitions,
            )
        still_held = store.read("held", like=checked).where(
            ~_is_loaded_on(pending_days)
        )
        commit.replace(
            "held", union_by_name([still_held, checked.where(~_is_loaded_on(passed))])
        )
        previous_log = store.read("load_log", like=load_log).join(
            load_log, "load_date", "anti"
        )
        return commit.replace("load_log", union_by_name([previous_log, load_log]))


def _is_loaded_on(days: Collection[str | None]) -> Column:
    """Match lines loaded on any of ``days``. Spark can skip files with a few equality predicates, but not an IN list."""
    load_date = F.to_date("loaded_at")
    if len(days) <= MAX_DAILY_FOLDERS:
        return any_of(load_date.eqNullSafe(F.lit(day).cast("date")) for day in days)
    return F.coalesce(
        load_date.cast("string").isin(set(days) - {None}), F.lit(None in days)
    )


def _with_rejection_reason(lines: DataFrame, products: DataFrame) -> DataFrame:
    reason = (
        F.when(F.isnull("sold_at"), "no_time")
        .when(F.isnull("amount"), "no_amount")
        .when(F.isnull("product_id"), "no_product")
        .when(F.isnull("is_listed"), "unknown_product")
    )
    known_products = products.select("product_id", F.lit(True).alias("is_listed"))
    return lines.join(known_products, "product_id", "left").select(
        *lines.columns, reason.alias("reason")
    )


def _evaluate_load_quality(checked_lines: DataFrame) -> DataFrame:
    line_count = F.count("*")
    invalid_count = F.count("reason")
    within_threshold = invalid_count * 100 <= line_count * MAX_BAD_PERCENT
    valid_amount = F.sum(F.when(F.isnull("reason"), F.col("amount")))
    return checked_lines.groupBy("load_date").agg(
        line_count.alias("line_count"),
        invalid_count.alias("bad_lines"),
        F.when(within_threshold, "published").otherwise("held").alias("outcome"),
        F.when(within_threshold, line_count - invalid_count)
        .otherwise(0)
        .alias("published_lines"),
        to_money_total(F.when(within_threshold, valid_amount)).alias(
            "published_amount"
        ),
    )
