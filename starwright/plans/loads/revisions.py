"""Incrementally maintain tables from invoice revisions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_money
from starwright.functions.dates import month_start
from starwright.operators.incremental import TouchedFolders, TouchedKeys
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.sources.batches import DEFAULT_BATCHES, load_in_batches
from starwright.sources.scratch import materialize
from starwright.sources.staging import is_void
from starwright.sources.store import Commit, Store
from starwright.sources.tables import INVOICES

SUMMARY_GRAIN = ("month_start", "depot_code")


def upsert_invoice_headers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the highest revision of each invoice, and return the non-void invoices.

    Writes ``headers``, where a void invoice remains as an ``is_deleted`` tombstone so that an older revision
    cannot restore it; ``revisions``, the revisions already processed; and ``batch_log``, the change counts per batch.
    """
    store = Store(spark, output)
    load_in_batches(store, INVOICES, source, upsert_headers, batches)
    active_invoices = store.read("headers").where(~F.col("is_deleted"))
    return active_invoices.select(
        "invoice_id",
        "revision",
        "account_id",
        "issued_at",
        "status",
        "total",
        "first_loaded_at",
        "revisions_seen",
    )


def upsert_headers(commit: Commit, batch: DataFrame) -> None:
    """Upsert one batch of revisions, and log how many invoices it inserted, updated and deleted."""
    invoice_keys = TouchedKeys.of(commit, batch, "invoice_id")
    incoming = materialize(
        invoice_keys.unseen("revisions", batch.distinct(), INVOICES.identity),
        "revisions",
    )
    invoice_keys.append("revisions", incoming.select(*INVOICES.identity))

    incoming = incoming.withColumns(
        {
            "is_deleted": is_void(),
            "first_loaded_at": F.col("loaded_at"),
            "revisions_seen": F.lit(1).cast("bigint"),
        }
    )
    is_active = ~F.col("is_deleted")
    was_active = F.isnotnull("live_revision")
    existing = invoice_keys.read("headers", like=incoming).withColumn(
        "live_revision", F.when(is_active, F.col("revision"))
    )
    merged = get_latest_records(
        union_by_name([incoming.withColumn("has_news", F.lit(True)), existing]),
        ["invoice_id"],
        ["revision"],
        first_loaded_at=F.min("first_loaded_at"),
        revisions_seen=F.sum("revisions_seen"),
        live_revision=F.max("live_revision"),
        has_news=F.bool_or("has_news"),
    )
    change_types = {
        "inserted": is_active & ~was_active,
        "updated": is_active & (F.col("revision") != F.col("live_revision")),
        "deleted": was_active & ~is_active,
    }
    change_type = F.coalesce(
        *(F.when(condition, name) for name, condition in change_types.items())
    ).alias("last_effect")
    upserted = invoice_keys.amend(
        "headers",
        merged.where("has_news").select(*incoming.columns, change_type),
        ["invoice_id"],
    )
    loaded_until = (
        F.lit(commit.progress.get("finished_until"))
        .cast("timestamp_ntz")
        .alias("loaded_until")
    )
    change_counts = (
        F.count_if(F.col("last_effect") == name).alias(name) for name in change_types
    )
    commit.append("batch_log", upserted.agg(loaded_until, *change_counts))


def refresh_monthly_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally refresh invoice totals per month and depot, applying corrections and cancellations.

    Writes ``summary``; ``contributions``, which records each invoice's contribution so that a new revision
    can retract it; and ``total_moves``, a changelog of the totals added to and retracted from each month.
    """
    store = Store(spark, output)
    load_in_batches(store, INVOICES, source, refresh_summary, batches)
    return store.read("summary")


def refresh_summary(commit: Commit, batch: DataFrame) -> None:
    """Apply one batch of revisions as deltas to the affected summary groups."""
    revisions = batch.withColumn("month_start", month_start("issued_at"))
    revisions = revisions.select(
        "invoice_id", "revision", "status", *SUMMARY_GRAIN, "total", "freight"
    )
    invoice_keys = TouchedKeys.of(commit, batch, "invoice_id")
    added, retracted = invoice_keys.upsert(
        "contributions", revisions, ["invoice_id"], ["revision"]
    )

    deltas = union_by_name(
        [
            _as_delta(added, +1, "largest_added"),
            _as_delta(retracted, -1, "largest_withdrawn"),
        ]
    )
    partitions = TouchedFolders.by_month(commit, deltas, "month_start")
    invoice_total = F.coalesce("largest_added", "largest_withdrawn").alias("total")
    partitions.append(
        "total_moves", deltas.select(*SUMMARY_GRAIN, "invoice_count", invoice_total)
    )
    existing = partitions.read("summary", like=_as_delta(added, +1, "largest_total"))
    groups = (
        union_by_name([existing, deltas])
        .groupBy(*SUMMARY_GRAIN)
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            sum_money("total").alias("total"),
            sum_money("freight").alias("freight"),
            *(
                F.max(name).alias(name)
                for name in ("largest_total", "largest_added", "largest_withdrawn")
            ),
        )
        .where(F.col("invoice_count") > 0)
    )
    partitions.restate(
        "summary", _with_max_total(materialize(groups, "groups"), partitions)
    )


def _as_delta(contributions: DataFrame, sign: int, max_column: str) -> DataFrame:
    return contributions.where(~is_void()).select(
        *SUMMARY_GRAIN,
        F.lit(sign).alias("invoice_count"),
        (F.col("total") * sign).alias("total"),
        (F.col("freight") * sign).alias("freight"),
        F.col("total").alias(max_column),
    )


def _with_max_total(groups: DataFrame, partitions: TouchedFolders) -> DataFrame:
    """Update each group's maximum total. Max is not invertible, so it is recomputed where the maximum was retracted."""
    max_total = F.greatest("largest_total", "largest_added")
    is_max_retracted = (F.col("largest_withdrawn") == max_total) & ~F.col(
        "largest_added"
    ).eqNullSafe(max_total)
    if stale_partitions := partitions.layout.folders_of(groups.where(is_max_retracted)):
        changelog = partitions.commit.read("total_moves", stale_partitions)
        counts_by_total = changelog.groupBy(*SUMMARY_GRAIN, "total").agg(
            F.sum("invoice_count").alias("invoices")
        )
        remaining = counts_by_total.where(F.col("invoices") > 0).groupBy(*SUMMARY_GRAIN)
        groups = lookup_join(
            groups,
            remaining.agg(F.max("total").alias("largest_left")),
            SUMMARY_GRAIN,
            nulls_match=True,
        )
        max_total = F.when(is_max_retracted, F.col("largest_left")).otherwise(max_total)
    return groups.select(
        *SUMMARY_GRAIN,
        "invoice_count",
        "total",
        "freight",
        max_total.alias("largest_total"),
    )
