"""Populate dimension members and assign surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import null_to_zero
from starwright.operators.dimensions import (
    ParentDimension,
    build_date_dimension,
    flatten,
)
from starwright.operators.integrity import require_unique
from starwright.operators.keys import fill_missing_surrogate_keys, get_max_surrogate_key
from starwright.operators.relational import union_by_name
from starwright.sources.staging import read_deduplicated
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    CUSTOMER,
    INVOICE_LINES,
    NATION,
    ORDERS,
    PRODUCTS,
    REGION,
    STOCK_COUNTS,
)


def date_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Build a date dimension covering every day from the first order date to the last."""
    return build_date_dimension(ORDERS.read(spark, source), "o_orderdate")


def flatten_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize nation and region into the customer dimension, after validating that their keys are unique."""
    parents = [
        ParentDimension(
            NATION.read(spark, source),
            primary_key="n_nationkey",
            foreign_key="c_nationkey",
        ),
        ParentDimension(
            REGION.read(spark, source),
            primary_key="r_regionkey",
            foreign_key="n_regionkey",
        ),
    ]
    return flatten(CUSTOMER.read(spark, source), parents).select(
        "c_custkey",
        "c_name",
        "c_mktsegment",
        "c_nationkey",
        "n_name",
        "n_regionkey",
        "r_name",
    )


def assign_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign a surrogate key to every known account, generating new keys above the current maximum.

    Accounts in the legacy dimension keep their lowest existing surrogate key. Writes ``key_map``; reruns
    against the same output preserve all assigned keys and generate keys only for new accounts.
    """
    store = Store(spark, output)
    versions = ACCOUNT_VERSIONS.read(spark, source).select(
        "account_id", F.col("account_sk").alias("existing_key")
    )
    assigned_keys = store.read(
        "key_map", like=versions.withColumnRenamed("existing_key", "member_key")
    )
    assigned_keys = assigned_keys.select("account_id", "member_key")
    account_id_dfs = [
        table.read(spark, source).select("account_id")
        for table in (ACCOUNTS, ACCOUNT_LOG)
    ]

    members = (
        union_by_name([assigned_keys, versions, *account_id_dfs])
        .groupBy("account_id")
        .agg(
            F.coalesce(F.min("member_key"), F.min("existing_key")).alias("member_key"),
            F.min("existing_key").alias("existing_key"),
        )
    )
    used_keys = union_by_name(
        [assigned_keys, versions.withColumnRenamed("existing_key", "member_key")]
    )
    keyed_members = fill_missing_surrogate_keys(
        members,
        ["account_id"],
        "member_key",
        after=get_max_surrogate_key(used_keys, "member_key"),
    )
    with store.commit() as commit:
        key_map = commit.replace(
            "key_map", keyed_members.withColumn("is_new", F.isnull("existing_key"))
        )
        require_unique(key_map, ["member_key"], "The key map")
    return key_map


def infer_members(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the product dimension, adding an inferred member for each product found only in fact tables.

    Overwrites ``dim_product`` on each run, so late-arriving products replace their inferred members.
    """
    facts = union_by_name(
        read_deduplicated(table, spark, source, "product_id", "loaded_at")
        for table in (INVOICE_LINES, STOCK_COUNTS)
    )
    referenced_products = (
        facts.where(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    products = PRODUCTS.read(spark, source).withColumn("is_listed", F.lit(True))
    members = products.join(referenced_products, "product_id", "full").select(
        "product_id",
        F.isnull("is_listed").alias("is_inferred"),
        "name",
        "category",
        null_to_zero("fact_count").alias("fact_count"),
        "first_loaded_at",
    )
    return Store(spark, output).publish(dim_product=members).read("dim_product")
