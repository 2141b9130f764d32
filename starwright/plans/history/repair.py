"""Audit and repair the legacy account dimension, which was maintained by a faulty job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.history import (
    collapse_runs,
    compare_timelines,
    find_validity_errors,
)
from starwright.operators.relational import get_latest_records
from starwright.operators.temporal import as_of_join, resolve_overlaps
from starwright.plans.history.versions import get_effective_changes
from starwright.sources.staging import is_delete
from starwright.sources.store import Store
from starwright.sources.tables import ACCOUNT_LOG, ACCOUNT_VERSIONS, VERSION_ATTRIBUTES

# The legacy job used end dates in or after this year as sentinels for open-ended versions.
OPEN_ENDED_YEAR = 2099


def audit_history(spark: SparkSession, source: str) -> DataFrame:
    """List the account versions that overlap an earlier one, follow a gap, or are empty or inverted."""
    versions = ACCOUNT_VERSIONS.read(spark, source).select(
        "account_sk", "account_id", "valid_from", "valid_to"
    )
    return find_validity_errors(versions, ["account_id"], tiebreak="account_sk")


def reconcile_history(spark: SparkSession, source: str) -> DataFrame:
    """List the periods in which an account's stored history differs from the change feed.

    The account is ``missing`` from the dimension, ``surplus`` in it, or has the ``wrong`` segment.
    """
    state = F.struct("segment")
    expected_timeline = get_effective_changes(
        ACCOUNT_LOG.read(spark, source), ["segment"]
    ).select(
        "account_id",
        F.col("changed_at").alias("valid_from"),
        F.when(~is_delete(), state).alias("state"),
    )
    versions = ACCOUNT_VERSIONS.read(spark, source).withColumn("state", state)
    stored_timeline = resolve_overlaps(
        versions, ["account_id"], "state", tiebreak="account_sk"
    )
    mismatch_type = (
        F.when(F.isnull("right"), "missing")
        .when(F.isnull("left"), "surplus")
        .otherwise("wrong")
    )
    return compare_timelines(
        expected_timeline, stored_timeline, ["account_id"], "valid_from", "state"
    ).select(
        "account_id",
        F.col("valid_from").alias("period_from"),
        F.col("valid_to").alias("period_to"),
        mismatch_type.alias("problem"),
        F.col("left.segment").alias("true_segment"),
        F.col("right.segment").alias("stored_segment"),
    )


def repair_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the stored dimension without overlaps, gaps, redundant versions or incorrect current flags.

    Start times are trusted and end times are not. Writes ``dim_account``, and ``key_map``, which maps
    every old surrogate key to the surviving one so that facts can be rekeyed.
    """
    versions = ACCOUNT_VERSIONS.read(spark, source)
    with Store(spark, output).commit() as commit:
        repaired = commit.replace("dim_account", merge_unchanged_versions(versions))
        commit.replace("key_map", build_surrogate_key_mapping(versions, repaired))
    return repaired


def build_surrogate_key_mapping(versions: DataFrame, repaired: DataFrame) -> DataFrame:
    """Map each ``old_sk`` to the ``account_sk`` of the repaired version that replaces it."""
    key_map = as_of_join(
        versions.select(
            "account_id", "valid_from", F.col("account_sk").alias("old_sk")
        ),
        repaired.select("account_id", "valid_from", "account_sk"),
        ["account_id"],
        time="valid_from",
        value="account_sk",
        tiebreaks=["old_sk"],
    )
    return key_map.select("old_sk", "account_sk")


def merge_unchanged_versions(versions: DataFrame) -> DataFrame:
    """Merge consecutive versions with identical attributes, keeping the first version's surrogate key."""
    has_valid_end = (F.col("valid_to") > F.col("valid_from")) & (
        F.year("valid_to") < OPEN_ENDED_YEAR
    )
    cleaned = versions.select(
        "account_id",
        "valid_from",
        "account_sk",
        F.when(has_valid_end, F.col("valid_to")).alias("stored_end"),
        *(F.trim(name).alias(name) for name in VERSION_ATTRIBUTES),
    )
    merged = collapse_runs(
        get_latest_records(cleaned, ["account_id", "valid_from"], ["account_sk"]),
        ["account_id"],
        "valid_from",
        VERSION_ATTRIBUTES,
        F.min_by("account_sk", "valid_from").alias("account_sk"),
        F.max_by("stored_end", "valid_from").alias("stored_end"),
        F.count("*").alias("merged_rows"),
    )
    valid_to = F.coalesce("valid_to", "stored_end")
    return merged.select(
        "account_sk",
        "account_id",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *VERSION_ATTRIBUTES,
        "merged_rows",
    )
