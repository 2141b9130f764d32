"""Facts derived from invoices. Each uses the latest revision of an invoice, even if it is voided."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import (
    date_key,
    elapsed_minutes,
    iana_zone_names,
    time_key,
)
from starwright.functions.numbers import MONEY_TOTAL
from starwright.functions.text import normalize_code
from starwright.operators.allocation import allocate
from starwright.operators.keys import key_or_unknown
from starwright.operators.relational import lookup_join
from starwright.operators.temporal import forward_fill_daily
from starwright.sources.scratch import scratch_scope
from starwright.sources.staging import read_current_invoices, read_deduplicated_lines
from starwright.sources.store import Store
from starwright.sources.tables import FX_RATES, INVOICE_LINES, SHIPMENT_EVENTS

MILESTONES = ("picked", "shipped", "delivered", "returned")
MAX_RATE_AGE_DAYS = 7


def allocate_freight(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Allocate each invoice's freight to its lines in proportion to their amounts, exact to the cent.

    Writes ``freight_shares``, and ``unallocated_freight`` for invoices that have freight but no lines.
    Together, the two tables reconcile to the total freight.
    """
    headers = read_current_invoices(spark, source, "freight")
    lines = read_deduplicated_lines(spark, source, "invoice_id", "amount")
    invoices_with_lines = (
        INVOICE_LINES.read(spark, source).select("invoice_id").distinct()
    )
    with scratch_scope():
        allocations = allocate(
            lines,
            headers,
            ["invoice_id"],
            charge="freight",
            weight="amount",
            detail_id="line_id",
        )
        store = Store(spark, output).publish(
            freight_shares=allocations.select(
                "line_id", "invoice_id", F.col("share").alias("freight_share")
            ),
            unallocated_freight=headers.where(F.col("freight") != 0).join(
                invoices_with_lines, "invoice_id", "anti"
            ),
        )
    return store.read("freight_shares")


def accumulating_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per invoice with the earliest timestamp of each shipping milestone and the lags between them."""
    milestone_aggs = [
        F.min(F.when(normalize_code("milestone") == name, F.col("occurred_at"))).alias(
            f"{name}_at"
        )
        for name in MILESTONES
    ]
    milestones = (
        SHIPMENT_EVENTS.read(spark, source).groupBy("invoice_id").agg(*milestone_aggs)
    )
    reached_stages = [
        F.when(F.isnotnull(f"{name}_at"), name) for name in reversed(MILESTONES)
    ]
    return (
        read_current_invoices(spark, source, "issued_at")
        .join(milestones, "invoice_id", "left")
        .withColumn("stage", F.coalesce(*reached_stages, F.lit("issued")))
        .withColumn(
            "minutes_to_ship", elapsed_minutes(F.col("issued_at"), F.col("shipped_at"))
        )
        .withColumn(
            "minutes_to_deliver",
            elapsed_minutes(F.col("shipped_at"), F.col("delivered_at")),
        )
    )


def convert_currency(spark: SparkSession, source: str) -> DataFrame:
    """Convert invoice totals to their billing currency at the latest valid FX rate in the week up to the issue date."""
    rates = FX_RATES.read(spark, source).where(F.col("rate") > 0)
    daily_rates = forward_fill_daily(
        rates, ["currency"], "rate_date", MAX_RATE_AGE_DAYS, day="issue_date"
    )
    invoices = read_current_invoices(
        spark, source, "currency", "issued_at", "total"
    ).withColumns(
        {"currency": F.upper(F.trim("currency")), "issue_date": F.to_date("issued_at")}
    )
    billed_total = (F.col("total") * F.col("rate")).cast(MONEY_TOTAL)
    return lookup_join(invoices, daily_rates, ["currency", "issue_date"]).select(
        "invoice_id",
        "currency",
        "rate_date",
        "rate",
        "total",
        billed_total.alias("billed_total"),
    )


def local_date_time_keys(spark: SparkSession, source: str) -> DataFrame:
    """Convert each invoice timestamp to a UTC date key, plus date and time-of-day keys in its depot's time zone.

    Invoices whose time zone is not an IANA region ID are flagged and default to UTC.
    """
    is_known_zone = F.coalesce(
        F.col("time_zone").isin(iana_zone_names(spark)), F.lit(False)
    )
    invoices = read_current_invoices(
        spark, source, "issued_at", "time_zone"
    ).withColumn("zone_known", is_known_zone)
    return invoices.withColumn("local_time", _local_issue_time()).select(
        "invoice_id",
        key_or_unknown(date_key("issued_at")).alias("utc_date_key"),
        key_or_unknown(date_key("local_time")).alias("local_date_key"),
        key_or_unknown(time_key("local_time")).alias("local_time_key"),
        "zone_known",
    )


def _local_issue_time() -> Column:
    time_zone = F.when(F.col("zone_known"), F.col("time_zone")).otherwise("UTC")
    return F.convert_timezone(F.lit("UTC"), time_zone, "issued_at")
