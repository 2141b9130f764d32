"""Account dimensions derived from the billing system's change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.history import (
    attribute_churn,
    build_bitemporal,
    build_versions,
)
from starwright.operators.relational import get_latest_records
from starwright.sources.staging import is_delete
from starwright.sources.tables import ACCOUNT_LOG

ATTRIBUTES = ("name", "segment", "city", "credit_limit", "risk_score")
# SCD Type 2 attributes: a change to any of them starts a new version.
TRACKED_ATTRIBUTES = ("segment", "city")


def get_effective_changes(
    change_log: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate changes by account and timestamp, keeping the highest ``change_id``."""
    changes = change_log.select(
        "account_id", "changed_at", "change_id", "op", *attributes
    )
    return get_latest_records(changes, ["account_id", "changed_at"], ["change_id"])


def latest_version(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's latest record from the change feed, excluding deleted accounts (SCD Type 1)."""
    current = get_latest_records(
        ACCOUNT_LOG.read(spark, source).drop("loaded_at"),
        ["account_id"],
        ["changed_at", "change_id"],
    )
    return current.where(~is_delete()).drop("op")


def build_history(spark: SparkSession, source: str) -> DataFrame:
    """Build SCD Type 2 account history that tracks segment and city; a delete leaves a gap."""
    changes = get_effective_changes(ACCOUNT_LOG.read(spark, source), TRACKED_ATTRIBUTES)
    versions = build_versions(
        changes, ["account_id"], "changed_at", TRACKED_ATTRIBUTES, is_delete()
    )
    return versions.select(
        "account_id",
        "version_no",
        "valid_from",
        "valid_to",
        *TRACKED_ATTRIBUTES,
        "change_id"
    )


def bitemporal_history(spark: SparkSession, source: str) -> DataFrame:
    """Build bitemporal history with the valid time and system time of each account state.

    Filtering on ``known_from`` and ``known_to`` reproduces any past report, even after late-arriving changes.
    """
    change_log = ACCOUNT_LOG.read(spark, source).select(
        "account_id", "changed_at", "loaded_at", "change_id", "op", *TRACKED_ATTRIBUTES
    )
    history = build_bitemporal(
        change_log,
        ["account_id"],
        time="changed_at",
        known="loaded_at",
        rank="change_id",
    )
    return history.where(~is_delete()).select(
        "change_id",
        "account_id",
        *TRACKED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "known_from",
        "known_to"
    )


def audit_attribute_churn(spark: SparkSession, source: str) -> DataFrame:
    """Count changes per account attribute, to decide which to overwrite, version or move to a mini-dimension."""
    states = get_effective_changes(ACCOUNT_LOG.read(spark, source), ATTRIBUTES).where(
        ~is_delete()
    )
    churn = attribute_churn(states, ["account_id"], ["changed_at"], ATTRIBUTES)
    return churn.withColumnRenamed("members_changed", "accounts_changed")
