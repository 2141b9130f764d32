"""Audit, flatten and roll up the account ownership hierarchy, which is deep, ragged and may contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import to_money_total, null_to_zero
from starwright.operators.graphs import (
    transitive_closure,
    parent_links,
    paths_from_root,
    subtree_totals,
    trace_to_root,
)
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.relational import lookup_join
from starwright.sources.scratch import materialize
from starwright.sources.staging import aggregate_sales_by_account
from starwright.sources.tables import ACCOUNTS

REPORT_LEVELS = 4


def audit_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Trace each account to its root, flagging cycles and dangling parent references.

    The ``verdict`` is ``rooted``, ``dangling`` (the last referenced parent is missing), ``in_loop`` or
    ``under_loop``. ``top_id`` is the topmost account in the chain, or the smallest account ID in the cycle.
    """
    accounts = ACCOUNTS.read(spark, source)
    account_roots = trace_to_root(_get_ownership_edges(accounts))
    parent_flags = accounts.select(
        F.col("account_id").alias("top"), F.isnotnull("parent_id").alias("names_parent")
    )
    hierarchy_status = (
        F.when(F.col("looped") & (F.col("depth") == 0), "in_loop")
        .when(F.col("looped"), "under_loop")
        .when(F.col("names_parent"), "dangling")
        .otherwise("rooted")
    )
    return account_roots.join(parent_flags, "top").select(
        F.col("node").alias("account_id"),
        hierarchy_status.alias("verdict"),
        F.col("top").alias("top_id"),
        F.col("depth").cast("int"),
    )


def hierarchy_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Build a bridge table of all ancestor-descendant pairs so that reports can avoid recursive queries."""
    edges = _get_ownership_edges(ACCOUNTS.read(spark, source))
    ancestors = edges.select(
        F.col("node").alias("ancestor"), F.isnull("parent").alias("ancestor_is_top")
    )
    parents = edges.select(
        F.col("parent").alias("descendant"), F.lit(True).alias("has_child")
    ).distinct()
    return lookup_join(
        transitive_closure(edges).join(ancestors, "ancestor"), parents, ["descendant"]
    ).select(
        F.col("ancestor").alias("ancestor_id"),
        F.col("descendant").alias("descendant_id"),
        "distance",
        "ancestor_is_top",
        F.isnull("has_child").alias("descendant_is_leaf"),
    )


def flatten_ragged_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's fixed level columns, padded with its own ID, and its full path from the root.

    Accounts in or below a cycle have no path and map to the unknown member at every level.
    """
    edges = _get_ownership_edges(ACCOUNTS.read(spark, source))
    padding = F.when(F.isnull("path"), UNKNOWN_KEY).otherwise(F.col("node"))
    levels = [
        F.coalesce(F.get("path", index), padding).alias(f"level_{index + 1}")
        for index in range(REPORT_LEVELS)
    ]
    return edges.join(paths_from_root(edges), "node", "left").select(
        F.col("node").alias("account_id"),
        *levels,
        (F.array_size("path") - 1).alias("depth"),
        F.col("path").alias("id_path"),
    )


def hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales over each account and its descendants, counting every account once even in a cycle."""
    accounts = ACCOUNTS.read(spark, source)
    account_sales = accounts.join(
        aggregate_sales_by_account(spark, source), "account_id", "left"
    ).select(
        F.col("account_id").alias("node"),
        F.lit(1).cast("bigint").alias("family_size"),
        null_to_zero("lines").alias("family_lines"),
        to_money_total("amount").alias("family_amount"),
    )
    account_sales = materialize(account_sales, "own-sales")
    totals = subtree_totals(
        _get_ownership_edges(accounts),
        account_sales,
        ["family_size", "family_lines", "family_amount"],
    )
    account_amounts = account_sales.select(
        "node", F.col("family_amount").alias("own_amount")
    )
    return account_amounts.join(totals, "node").withColumnRenamed("node", "account_id")


def _get_ownership_edges(accounts: DataFrame) -> DataFrame:
    return parent_links(accounts, "account_id", "parent_id")
