"""Maintain a stored SCD Type 2 account dimension from a change feed or from full extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import is_distinct_from
from starwright.operators.history import build_versions, find_validity_errors
from starwright.operators.incremental import TouchedKeys
from starwright.operators.integrity import require_no_violations, require_unique
from starwright.operators.keys import (
    assign_surrogate_keys,
    get_max_surrogate_key,
    generate_surrogate_keys,
    with_unknown_member,
)
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.plans.history.versions import TRACKED_ATTRIBUTES, get_effective_changes
from starwright.sources.batches import DEFAULT_BATCHES, load_in_batches
from starwright.sources.scratch import materialize, materialize_and_count
from starwright.sources.staging import is_delete
from starwright.sources.store import Commit, Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    VERSION_ATTRIBUTES,
)

EXTRACT_TIME = "2025-01-01 00:00:00"


def load_account_dimension(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally merge the change feed into a stored dimension with stable surrogate keys.

    Segment and city are versioned (Type 2), the previous segment is kept (Type 3), and the name is overwritten
    on all versions (Type 1). Writes ``dim_account`` and ``changes``. A late-arriving change can turn a discarded
    no-op update into a real change, so the accounts in a batch are rebuilt from their changes, not their versions.
    """
    store = Store(spark, output)
    load_in_batches(store, ACCOUNT_LOG, source, merge_account_changes, batches)
    return store.read("dim_account")


def merge_account_changes(commit: Commit, batch: DataFrame) -> None:
    """Merge one batch of the change feed, writing only the versions that it changes.

    A version keeps its surrogate key if its ``account_id`` and ``valid_from`` are unchanged.
    """
    batch = batch.select(
        "account_id", "change_id", "op", "changed_at", "name", *TRACKED_ATTRIBUTES
    )
    touched_accounts = TouchedKeys.of(commit, batch, "account_id")
    new_changes = touched_accounts.append(
        "changes", touched_accounts.unseen("changes", batch.distinct(), ["change_id"])
    )
    versions = _build_account_versions(
        union_by_name([touched_accounts.read("changes", like=new_changes), new_changes])
    )

    # Track the surrogate key high-water mark separately, because the version with that key may have been deleted.
    max_issued_key = commit.progress.get("highest_key", 0)
    natural_key = ["account_id", "valid_from"]
    stored_versions = touched_accounts.read(
        "dim_account", like=versions.withColumn("account_sk", F.lit(0).cast("bigint"))
    )
    keyed_versions = assign_surrogate_keys(
        versions, stored_versions, natural_key, "account_sk", after=max_issued_key
    )
    keyed_versions = materialize(
        keyed_versions.select("account_sk", *versions.columns), "versions"
    )
    require_no_violations(
        find_validity_errors(keyed_versions, ["account_id"], "account_sk").where(
            F.col("flaw") != "gap"
        ),
        "Versions overlap",
    )
    commit.progress["highest_key"] = max(
        max_issued_key, get_max_surrogate_key(keyed_versions, "account_sk")
    )
    if "dim_account" in commit.store.tables:
        touched_accounts.exchange(
            "dim_account", stored_versions, keyed_versions, natural_key
        )
    else:
        touched_accounts.append(
            "dim_account", with_unknown_member(keyed_versions, "account_sk")
        )


def _build_account_versions(change_log: DataFrame) -> DataFrame:
    changes = get_effective_changes(change_log, ["name", *TRACKED_ATTRIBUTES])
    latest_names = (
        changes.where(~is_delete())
        .groupBy("account_id")
        .agg(F.max_by("name", "changed_at").alias("name"))
    )
    versions = build_versions(
        changes, ["account_id"], "changed_at", TRACKED_ATTRIBUTES, is_delete()
    ).select(
        "account_id",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        *TRACKED_ATTRIBUTES,
        F.col("previous.segment").alias("previous_segment"),
    )
    return lookup_join(versions, latest_names, ["account_id"])


def merge_full_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    effective_at: str = EXTRACT_TIME,
) -> DataFrame:
    """Compare a full extract of the accounts with the stored dimension, and merge in the differences.

    Returns each account's ``merge_action``. Writes ``change_set`` and ``dim_account``, where updates and deletes
    close the open rows at ``effective_at``, and inserts and updates add a new version. The first run starts from
    the legacy dimension; later runs start from the previous result and write nothing if there are no changes.
    """
    extract = ACCOUNTS.read_checked(spark, source)
    require_unique(extract, ["account_id"], "The extract")
    store = Store(spark, output)
    is_first_run = "dim_account" not in store.tables
    dimension = (
        ACCOUNT_VERSIONS.read_checked(spark, source)
        if is_first_run
        else store.read("dim_account")
    )

    is_change = F.col("merge_action") != "unchanged"
    compared, change_count = materialize_and_count(
        _detect_changes(extract, dimension), "compared", is_change
    )
    if change_count or is_first_run:
        changes = compared.where(is_change).withColumn(
            "effective_at", F.lit(effective_at).cast("timestamp_ntz")
        )
        with store.commit() as commit:
            commit.replace("dim_account", _apply_changes(dimension, changes))
            commit.append("change_set", changes)
    return compared.select("account_id", "merge_action", "changed_columns", "old_sk")


def _detect_changes(extract: DataFrame, dimension: DataFrame) -> DataFrame:
    attributes = F.struct(*(F.trim(name).alias(name) for name in VERSION_ATTRIBUTES))
    open_rows = dimension.where(F.isnull("valid_to"))
    open_rows = open_rows.select(
        "account_id", "valid_from", "account_sk", attributes.alias("old")
    )
    current_versions = get_latest_records(
        open_rows, ["account_id"], ["valid_from", "account_sk"]
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(is_distinct_from(old[name], new[name]), name)
            for name in VERSION_ATTRIBUTES
        ),
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    return (
        extract.select("account_id", attributes.alias("new"))
        .join(current_versions, "account_id", "full")
        .select(
            "account_id",
            action.alias("merge_action"),
            F.when(action == "update", changed_columns).alias("changed_columns"),
            F.col("account_sk").alias("old_sk"),
            "new.*",
        )
    )


def _apply_changes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    expirations = changes.where(F.col("merge_action") != "insert").select(
        "account_id", "effective_at"
    )
    should_expire = F.isnull("valid_to") & F.isnotnull("effective_at")
    existing_versions = dimension.join(expirations, "account_id", "left").withColumns(
        {
            "valid_to": F.coalesce("valid_to", "effective_at"),
            "is_current": F.when(should_expire, False).otherwise(F.col("is_current")),
        }
    )
    new_versions = changes.where(F.col("merge_action") != "delete").select(
        "account_id",
        F.col("effective_at").alias("valid_from"),
        F.lit(True).alias("is_current"),
        *VERSION_ATTRIBUTES,
    )
    new_versions = generate_surrogate_keys(
        new_versions,
        ["account_id"],
        "account_sk",
        after=get_max_surrogate_key(dimension, "account_sk"),
    )
    return union_by_name([existing_versions.select(dimension.columns), new_versions])
