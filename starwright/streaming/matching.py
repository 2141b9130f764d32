"""Referential integrity checks between two streams.

Spark's stream-stream join would keep every row in its state store, send all rows of an invoice to one task, and
drop rows older than the watermark. Instead, each micro-batch is joined to the stored rows for the same invoices
and time range with a regular batch join, which Spark can split to handle skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import epoch_micros
from starwright.operators.incremental import TouchedKeys
from starwright.operators.relational import union_by_name
from starwright.sources.scratch import materialize
from starwright.sources.store import Commit, Store
from starwright.sources.tables import INVOICE_LINES, INVOICES
from starwright.streaming.feeds import process_available_batches, read_feed, replay

# Timestamps in this module are microseconds since the Unix epoch.
MAX_WAIT_MICROS = 3600 * 10**6
_MIN_TIMESTAMP_MICROS = -(2**62)
_IDENTITY_COLUMNS = ("invoice_id", "line_id", "revision")


def stream_match_headers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream lines and headers and join those that arrive within an hour of each other; see ``follow_lines_and_headers``."""
    store = replay(
        Store(spark, output),
        source,
        [INVOICE_LINES, INVOICES],
        follow_lines_and_headers,
    )
    return union_by_name([store.read("settled"), store.read("provisional")]).drop(
        "arrival"
    )


def follow_lines_and_headers(spark: SparkSession, inbox: str, output: str) -> None:
    """Join each line to every revision of its invoice loaded within an hour of it, or flag it as an orphan.

    Matches go to ``settled`` immediately. An orphan stays in ``provisional`` until the latest header is more than
    an hour newer than it. Rows may arrive out of order: ``arrivals`` retains every row, so a late line still joins
    to its headers, and a late header retracts the orphan records of the lines it matches.
    """
    arrival = epoch_micros(F.col("loaded_at")).alias("arrival")
    lines = read_feed(spark, INVOICE_LINES, inbox).select(
        "invoice_id", "line_id", arrival
    )
    headers = read_feed(spark, INVOICES, inbox).select(
        "invoice_id", "revision", arrival
    )
    process_available_batches(union_by_name([lines, headers]), output, _match_batch)


def _match_batch(commit: Commit, batch: DataFrame) -> None:
    arrival = F.col("arrival")
    is_header = F.isnotnull("revision")
    min_arrival, max_arrival, max_header_arrival = batch.agg(
        F.min(arrival), F.max(arrival), F.max(F.when(is_header, arrival))
    ).first()
    high_watermark = max(
        ts
        for ts in (
            _MIN_TIMESTAMP_MICROS,
            max_header_arrival,
            commit.progress.get("last_header"),
        )
        if ts is not None
    )
    commit.progress["last_header"] = high_watermark

    def is_near_batch(wait_intervals: int) -> Column:
        return arrival.between(
            F.lit(min_arrival) - wait_intervals * MAX_WAIT_MICROS,
            F.lit(max_arrival) + wait_intervals * MAX_WAIT_MICROS,
        )

    invoice_keys = TouchedKeys.of(commit, batch, "invoice_id")
    new_arrivals = invoice_keys.append(
        "arrivals", invoice_keys.unseen("arrivals", batch.distinct(), _IDENTITY_COLUMNS)
    )
    all_arrivals = union_by_name(
        [invoice_keys.read("arrivals", like=new_arrivals), new_arrivals]
    )
    lines = all_arrivals.where(~is_header & is_near_batch(1)).drop("revision")
    pending_lines = commit.store.read("provisional", like=lines).select(lines.columns)
    headers = all_arrivals.where(is_header & is_near_batch(2)).drop("line_id")
    outcomes = materialize(
        _match_lines_to_headers(
            union_by_name([lines, pending_lines]).distinct(), headers
        ),
        "outcomes",
    )

    is_settled = ~F.col("is_orphan") | (arrival < high_watermark - MAX_WAIT_MICROS)
    previous_outcomes = invoice_keys.read("settled", like=outcomes).where(
        is_near_batch(1)
    )
    invoice_keys.exchange(
        "settled", previous_outcomes, outcomes.where(is_settled), _IDENTITY_COLUMNS
    )
    commit.replace("provisional", outcomes.where(~is_settled))


def _match_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join on invoice and time bucket, so that a line is only compared with revisions that arrived near it."""

    def time_bucket(ts: Column) -> Column:
        return ts - F.pmod(ts, F.lit(2 * MAX_WAIT_MICROS))

    arrival = F.col("arrival")
    candidate_buckets = F.array(
        time_bucket(arrival - MAX_WAIT_MICROS), time_bucket(arrival + MAX_WAIT_MICROS)
    )
    lines = lines.withColumn("slot", time_bucket(arrival)).alias("line")
    headers = headers.withColumn("slot", F.explode(candidate_buckets)).alias("header")
    wait_micros = F.col("header.arrival") - F.col("line.arrival")
    key_conditions = [
        F.col(f"line.{name}") == F.col(f"header.{name}")
        for name in ("invoice_id", "slot")
    ]
    return lines.join(
        headers, [*key_conditions, F.abs(wait_micros) <= MAX_WAIT_MICROS], "left"
    ).select(
        "line_id",
        "revision",
        "line.invoice_id",
        F.call_function("div", wait_micros, F.lit(10**6)).alias("wait_seconds"),
        F.isnull("revision").alias("is_orphan"),
        "line.arrival",
    )
