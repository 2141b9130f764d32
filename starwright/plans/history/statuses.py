"""Invoice status history, derived from revisions in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.conditions import is_distinct_from
from starwright.functions.dates import elapsed_seconds
from starwright.operators.ordered import (
    OrderedGroups,
    preceding_max,
    lead,
    lag,
    row_number,
)
from starwright.sources.staging import read_deduplicated
from starwright.sources.tables import INVOICES


def invoice_status_spans(spark: SparkSession, source: str) -> DataFrame:
    """Collapse invoice revisions into one row per status span, to measure how long invoices stay open.

    A span starts when the first revision with its status arrives and ends when the next span starts; the last
    one is open-ended. Null is treated as a separate status.
    """
    status = F.struct("status")
    spans = (
        get_effective_revisions(
            read_deduplicated(INVOICES, spark, source, "status", "loaded_at")
        )
        .scan(status_before=lag(status))
        .where(is_distinct_from(status, F.col("status_before")))
        .scan(span_no=row_number(), valid_to=lead("loaded_at"))
    )
    return spans.rows.select(
        "invoice_id",
        F.col("span_no").cast("int"),
        "status",
        F.col("revision").alias("first_revision"),
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        elapsed_seconds(F.col("loaded_at"), F.col("valid_to")).alias(
            "duration_seconds"
        ),
    )


def get_effective_revisions(
    revisions: DataFrame, arrival_order: Sequence[str] = ("loaded_at",)
) -> OrderedGroups:
    """Order already deduplicated revisions per invoice, dropping any that arrived with or after a higher one."""
    with_sort_key = revisions.withColumn(
        "_highest_first", -F.col("revision").cast("bigint")
    )
    ordered_revisions = OrderedGroups.of(
        with_sort_key, ["invoice_id"], [*arrival_order, "_highest_first"]
    )
    is_effective = F.isnull("_highest_known") | (
        F.col("revision") > F.col("_highest_known")
    )
    return ordered_revisions.scan(_highest_known=preceding_max("revision")).where(
        is_effective
    )
