"""Exact single-column profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import month_start
from starwright.operators.column_types import (
    count_conversion_losses,
    infer_narrowest_types,
)
from starwright.operators.profiling import (
    profile_frequent_values,
    profile_json_keys,
    pattern_profile,
    text_profile,
)
from starwright.sources.staging import read_deduplicated
from starwright.sources.tables import (
    ACCOUNTS,
    INVOICE_LINES,
    LINEITEM,
    PAYMENT_EXTRACT,
    SHIPMENT_EVENTS,
)

PAYMENT_TYPE_CANDIDATES = (
    ("payment_no", "int"),
    ("payment_no", "bigint"),
    ("invoice_no", "bigint"),
    ("branch_no", "int"),
    ("amount", "decimal(18,2)"),
    ("paid_on", "date"),
)


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile the accounts' text columns for nulls, placeholders, cardinality, length and most frequent values."""
    columns = ["name", "email", "phone", "street", "city", "segment", "rep_codes"]
    return text_profile(ACCOUNTS.read(spark, source), columns)


def profile_value_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Profile the format patterns in the payment extract's numeric and date fields."""
    columns = ["payment_no", "invoice_no", "paid_on", "amount", "branch_no"]
    return pattern_profile(PAYMENT_EXTRACT.read(spark, source), columns)


def audit_types(spark: SparkSession, source: str) -> DataFrame:
    """Count the payment extract values that a cast to each candidate type would reject or alter."""
    return count_conversion_losses(
        PAYMENT_EXTRACT.read(spark, source), PAYMENT_TYPE_CANDIDATES
    )


def recommend_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the narrowest lossless type for each numeric column of the order lines."""
    keys = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]
    measures = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    return infer_narrowest_types(LINEITEM.read(spark, source), keys + measures)


def audit_key_skew(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most frequent values of each candidate partition key of the invoice lines."""
    lines = INVOICE_LINES.read(spark, source).withColumn(
        "sold_date", F.to_date("sold_at")
    )
    return profile_frequent_values(
        lines,
        ["invoice_id", "account_id", "product_id", "depot_code", "sold_date"],
        places=10,
    )


def audit_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile the JSON keys and value types in shipment event payloads by load month."""
    events = read_deduplicated(SHIPMENT_EVENTS, spark, source, "payload", "loaded_at")
    events = events.withColumn("month_start", month_start("loaded_at"))
    key_profile = profile_json_keys(events, "payload", "month_start")
    return key_profile.withColumnRenamed("object_count", "message_count")
