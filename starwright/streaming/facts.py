"""Streaming jobs that incrementally maintain fact and aggregate tables.

Rows are deduplicated against the stored tables rather than in Spark's state store, which would have to
either retain every id indefinitely or, with a watermark, drop late rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_money
from starwright.operators.incremental import TouchedFolders, TouchedKeys
from starwright.operators.keys import key_or_unknown
from starwright.operators.relational import lookup_join, union_by_name
from starwright.plans.history.lookups import (
    build_version_timeline,
    with_version_at_sale,
)
from starwright.sources.store import Commit, Store
from starwright.sources.tables import (
    ACCOUNT_VERSIONS,
    INVOICE_LINES,
    PRODUCTS,
    STOCK_COUNTS,
)
from starwright.streaming.feeds import process_available_batches, read_feed, replay

# Sales for day D are reported at the start of day D+3; lines that arrive from then on are late.
REPORTING_DELAY_DAYS = 3


def stream_load_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream invoice lines into a fact table with dimension keys and return each line's outcome; see ``follow_lines``."""
    timeline = build_version_timeline(ACCOUNT_VERSIONS.read(spark, source))
    run_stream = partial(
        follow_lines, timeline=timeline, products=PRODUCTS.read(spark, source)
    )
    store = replay(Store(spark, output), source, [INVOICE_LINES], run_stream)
    loaded = store.read("fact_line").withColumn("outcome", F.lit("loaded"))
    outcomes = union_by_name(
        [loaded, store.read("quarantine").withColumnRenamed("reason", "outcome")]
    )
    return outcomes.select("line_id", "outcome", "account_sk", "product_key", "amount")


def follow_lines(
    spark: SparkSession,
    inbox: str,
    output: str,
    timeline: DataFrame,
    products: DataFrame,
) -> None:
    """Append each new line once, to ``fact_line`` with its dimension keys or to ``quarantine`` with a rejection reason.

    ``timeline`` is the output of ``build_version_timeline``.
    """
    product_keys = products.select(
        "product_id", F.col("product_id").alias("product_key")
    )

    def with_dimension_keys(lines: DataFrame) -> DataFrame:
        joined = with_version_at_sale(lines, timeline).join(
            product_keys, "product_id", "left"
        )
        return joined.select(
            *lines.columns,
            key_or_unknown("version.account_sk").alias("account_sk"),
            key_or_unknown("product_key").alias("product_key"),
        )

    def load_batch(commit: Commit, batch: DataFrame) -> None:
        rejected_lines = batch.where(F.isnotnull("reason"))
        partitions = TouchedFolders.by_month(commit, rejected_lines, "loaded_at")
        partitions.append(
            "quarantine",
            partitions.unseen("quarantine", rejected_lines.distinct(), ["line_id"]),
        )

        valid_lines = batch.where(F.isnull("reason")).drop("reason")
        partitions = TouchedFolders.by_month(commit, valid_lines, "sold_at")
        partitions.append(
            "fact_line",
            partitions.unseen(
                "fact_line",
                with_dimension_keys(valid_lines.distinct()),
                ["line_id"],
                "loaded_at",
            ),
        )

    rejection_reason = F.when(F.isnull("sold_at"), "no_time").when(
        F.isnull("amount"), "no_amount"
    )
    process_available_batches(
        read_feed(spark, INVOICE_LINES, inbox).withColumn("reason", rejection_reason),
        output,
        load_batch,
    )


def stream_daily_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream invoice lines into on-time and late totals per depot and day; see ``follow_daily_totals``."""
    return replay(
        Store(spark, output), source, [INVOICE_LINES], follow_daily_totals
    ).read("daily_totals")


def follow_daily_totals(spark: SparkSession, inbox: str, output: str) -> None:
    """Aggregate new lines into ``daily_totals`` by sale date, regardless of how late they arrive.

    Every aggregated line is recorded in ``counted_lines``. Those that missed the reporting cutoff also go to ``late_lines``.
    """
    lines = read_feed(spark, INVOICE_LINES, inbox).where(F.isnotnull("sold_at"))
    lines = lines.select(
        "line_id",
        "depot_code",
        F.to_date("sold_at").alias("sale_date"),
        "amount",
        "loaded_at",
    )
    process_available_batches(lines, output, _update_daily_totals)


def _update_daily_totals(commit: Commit, batch: DataFrame) -> None:
    line_keys = TouchedKeys.of(commit, batch, "line_id")
    new_lines = line_keys.append(
        "counted_lines",
        line_keys.unseen("counted_lines", batch.distinct(), ["line_id"]),
    )
    is_late = F.datediff("loaded_at", "sale_date") >= REPORTING_DELAY_DAYS
    commit.append("late_lines", new_lines.where(is_late))

    deltas = new_lines.select(
        "depot_code",
        "sale_date",
        (~is_late).cast("bigint").alias("on_time_lines"),
        F.when(~is_late, F.col("amount")).alias("on_time_amount"),
        is_late.cast("bigint").alias("late_lines"),
        F.when(is_late, F.col("amount")).alias("late_amount"),
    )
    partitions = TouchedFolders.by_month(commit, new_lines, "sale_date")
    grouped = union_by_name(
        [partitions.read("daily_totals", like=deltas), deltas]
    ).groupBy("depot_code", "sale_date")
    totals = grouped.agg(
        F.sum("on_time_lines").alias("on_time_lines"),
        sum_money("on_time_amount").alias("on_time_amount"),
        F.sum("late_lines").alias("late_lines"),
        sum_money("late_amount").alias("late_amount"),
    )
    partitions.restate("daily_totals", totals)


def stream_stock_balance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream stock counts into current totals per depot and category; see ``follow_stock_counts``."""
    run_stream = partial(follow_stock_counts, products=PRODUCTS.read(spark, source))
    return replay(Store(spark, output), source, [STOCK_COUNTS], run_stream).read(
        "stock_totals"
    )


def follow_stock_counts(
    spark: SparkSession, inbox: str, output: str, products: DataFrame
) -> None:
    """Upsert the latest count per product and depot into ``levels`` and apply the deltas to ``stock_totals``."""
    categories = products.select("product_id", "category")

    def update_stock(commit: Commit, counts: DataFrame) -> None:
        product_keys = TouchedKeys.of(commit, counts, "product_id")
        counts = lookup_join(counts, categories, ["product_id"])
        added, retracted = product_keys.upsert(
            "levels", counts, ["product_id", "depot_code"], ["counted_at", "count_id"]
        )
        deltas = union_by_name(
            [_compute_stock_delta(added, +1), _compute_stock_delta(retracted, -1)]
        )
        grouped = union_by_name(
            [commit.store.read("stock_totals", like=deltas), deltas]
        ).groupBy("depot_code", "category")
        sums = [
            F.sum(name).alias(name)
            for name in ("units", "products_known", "out_of_stock")
        ]
        totals = grouped.agg(*sums, F.max("as_of").alias("as_of"))
        commit.replace("stock_totals", totals.where(F.col("products_known") > 0))

    process_available_batches(
        read_feed(spark, STOCK_COUNTS, inbox)
        .where(F.isnotnull("on_hand"))
        .drop("loaded_at"),
        output,
        update_stock,
    )


def _compute_stock_delta(levels: DataFrame, sign: int) -> DataFrame:
    return levels.select(
        "depot_code",
        "category",
        (F.col("on_hand").cast("bigint") * sign).alias("units"),
        F.lit(sign).alias("products_known"),
        F.when(F.col("on_hand") <= 0, sign).otherwise(0).alias("out_of_stock"),
        F.col("counted_at").alias("as_of"),
    )
