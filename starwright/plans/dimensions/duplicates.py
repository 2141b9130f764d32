"""Detect and resolve duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import null_to_zero
from starwright.functions.text import (
    match_form,
    null_if_in,
    normalize_email,
    usable_phone,
)
from starwright.operators.graphs import (
    label_components,
    parent_links,
    shared_value_edges,
    trace_to_root,
)
from starwright.operators.relational import lookup_join
from starwright.operators.similarity import find_similar_record_pairs
from starwright.sources.staging import aggregate_sales_by_account
from starwright.sources.store import Store
from starwright.sources.tables import ACCOUNTS

MAX_EDIT_DISTANCE = 2
# Shorter names produce too many false positives when matched by edit distance.
MIN_NAME_LENGTH = 12


def durable_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve chains of confirmed merges to one durable key per account, and count invoice lines per key.

    Cyclic merges resolve to the smallest account ID in the cycle. Writes ``durable_key_map``.
    """
    account_roots = trace_to_root(
        parent_links(ACCOUNTS.read(spark, source), "account_id", "merged_into")
    )
    key_map = account_roots.select(
        F.col("node").alias("account_id"),
        F.col("top").alias("durable_id"),
        F.col("hops").cast("int"),
        F.col("looped").alias("hit_loop"),
    )
    key_map = (
        Store(spark, output).publish(durable_key_map=key_map).read("durable_key_map")
    )
    accounts = key_map.join(
        aggregate_sales_by_account(spark, source), "account_id", "left"
    )
    accounts = accounts.select(
        *key_map.columns, null_to_zero("lines").alias("own_lines")
    )
    totals = accounts.groupBy("durable_id").agg(
        F.sum("own_lines").alias("durable_lines")
    )
    return lookup_join(accounts, totals, ["durable_id"], nulls_match=True)


def duplicate_member_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into connected components by shared email or phone, and select a golden name per group."""
    accounts = ACCOUNTS.read(spark, source)
    contacts = accounts.select(
        "account_id",
        normalize_email("email").alias("email"),
        usable_phone("phone").alias("phone"),
    )
    edges = shared_value_edges(contacts, "account_id", ["email", "phone"])
    members = label_components(
        accounts.select("account_id", "name"), "account_id", edges, "group_id"
    )
    clean_name = null_if_in(F.trim("name"), "")
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.min_by(clean_name, F.when(clean_name.isNotNull(), F.col("account_id"))).alias(
            "golden_name"
        ),
    )
    return lookup_join(members.drop("name"), groups, ["group_id"])


def near_duplicate_members(spark: SparkSession, source: str) -> DataFrame:
    """Find all pairs of accounts whose names are within an edit distance of two, ignoring case and spacing."""
    names = ACCOUNTS.read(spark, source).select(
        "account_id", match_form("name").alias("name")
    )
    return find_similar_record_pairs(
        names.where(F.length("name") >= MIN_NAME_LENGTH),
        "account_id",
        "name",
        MAX_EDIT_DISTANCE,
    )
