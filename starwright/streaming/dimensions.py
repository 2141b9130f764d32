"""Streaming dimension updates. State is kept in the stored tables, so rows are never dropped for arriving late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import all_not_null
from starwright.operators.history import collapse_runs
from starwright.operators.incremental import TouchedKeys
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.sources.scratch import materialize
from starwright.sources.staging import is_delete
from starwright.sources.store import Commit, Store
from starwright.sources.tables import ACCOUNT_LOG, EVENTS
from starwright.streaming.feeds import process_available_batches, read_feed, replay


def stream_latest_version(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the account log into a current-state dimension; see ``follow_account_changes``."""
    store = replay(Store(spark, output), source, [ACCOUNT_LOG], follow_account_changes)
    return store.read("dim_account").drop("op")


def follow_account_changes(spark: SparkSession, inbox: str, output: str) -> None:
    """Apply CDC inserts, updates and deletes to ``dim_account``, handling out-of-order arrival.

    An account's latest delete is stored in ``tombstones`` so that older changes cannot reinsert the account.
    """
    process_available_batches(
        read_feed(spark, ACCOUNT_LOG, inbox).drop("risk_score"),
        output,
        _upsert_accounts,
    )


def _upsert_accounts(commit: Commit, changes: DataFrame) -> None:
    changes = changes.withColumnRenamed("loaded_at", "last_loaded_at")
    accounts = TouchedKeys.of(commit, changes, "account_id")
    all_versions = union_by_name(
        [
            changes,
            accounts.read("dim_account", like=changes),
            accounts.read("tombstones", like=changes),
        ]
    )
    latest_versions = get_latest_records(
        all_versions,
        ["account_id"],
        ["changed_at", "change_id"],
        last_loaded_at=F.max("last_loaded_at"),
    )
    latest_versions = materialize(latest_versions, "winners")
    accounts.amend("dim_account", latest_versions, ["account_id"], deleted=is_delete())
    accounts.amend("tombstones", latest_versions.where(is_delete()), ["account_id"])


def stream_build_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream events into an SCD Type 2 history of each user's event type; see ``follow_user_events``."""
    store = replay(
        Store(spark, output), source, [EVENTS], follow_user_events, arrival="event_id"
    )
    return store.read("history")


def follow_user_events(spark: SparkSession, inbox: str, output: str) -> None:
    """Maintain one ``history`` version per consecutive run of an event type; late events may split or merge runs.

    Events are stored in ``events``. Each micro-batch rebuilds a user's history only from the version preceding
    that user's earliest new event.
    """
    events = read_feed(spark, EVENTS, inbox).where(all_not_null("user_id", "ts"))
    process_available_batches(
        events.select("user_id", "ts", "event_id", "event_type"),
        output,
        _correct_history,
    )


def _correct_history(commit: Commit, batch: DataFrame) -> None:
    users = TouchedKeys.of(commit, batch, "user_id")
    new_events = users.append("events", batch.distinct())
    if "history" not in commit.store.tables:
        users.append("history", _build_event_runs(new_events))
        return

    history = users.read("history")
    min_event_times = new_events.groupBy("user_id").agg(F.min("ts").alias("earliest"))
    prior_versions = lookup_join(history, min_event_times, ["user_id"], "inner").where(
        F.col("valid_from") < F.col("earliest")
    )
    cutoff = F.coalesce(F.max("valid_from"), F.min("earliest")).alias("restart")
    rebuild_cutoffs = materialize(
        union_by_name([min_event_times, prior_versions]).groupBy("user_id").agg(cutoff),
        "restarts",
    )

    def filter_from_cutoff(df: DataFrame, time_column: str) -> DataFrame:
        return (
            lookup_join(df, rebuild_cutoffs, ["user_id"], "inner")
            .where(F.col(time_column) >= F.col("restart"))
            .drop("restart")
        )

    rebuilt_history = _build_event_runs(
        filter_from_cutoff(union_by_name([users.read("events"), new_events]), "ts")
    )
    users.exchange(
        "history",
        filter_from_cutoff(history, "valid_from"),
        rebuilt_history,
        ["user_id", "valid_from"],
    )


def _build_event_runs(events: DataFrame) -> DataFrame:
    deduplicated_events = get_latest_records(
        events, ["user_id", "ts"], ["event_id", "event_type"]
    )
    deduplicated_events = materialize(deduplicated_events, "counted-events")
    runs = collapse_runs(
        deduplicated_events,
        ["user_id"],
        "ts",
        ["event_type"],
        F.count("*").alias("event_count"),
    )
    return runs.select("user_id", "valid_from", "valid_to", "event_type", "event_count")
