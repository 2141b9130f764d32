"""Audits of late-arriving data and placeholder dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.profiling import find_outlier_dates
from starwright.operators.relational import (
    aggregate_by_label,
    explode_labelled_rows,
    union_by_name,
)
from starwright.sources.staging import read_deduplicated
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    INVOICE_LINES,
    INVOICES,
    SHIPMENT_EVENTS,
    STOCK_COUNTS,
)

# The event time column of each source table.
EVENT_TIMES = {
    INVOICE_LINES: "sold_at",
    INVOICES: "issued_at",
    ACCOUNT_LOG: "changed_at",
    STOCK_COUNTS: "counted_at",
    SHIPMENT_EVENTS: "occurred_at",
}
LOOKBACK_DAYS = (0, 1, 2, 7, 30)
# Date columns in which a source might use a sentinel date for "unknown" or "never".
OPEN_ENDED_DATES = {
    INVOICES: ("issued_at", "due_date"),
    ACCOUNT_VERSIONS: ("valid_from", "valid_to"),
    INVOICE_LINES: ("sold_at",),
    SHIPMENT_EVENTS: ("occurred_at",),
}
PLACEHOLDER_DISTANCE_DAYS = 3653


def audit_arrival_delay(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that a nightly incremental load would miss, per source table and lookback window.

    Loading by event date silently drops late-arriving rows; this shows how long the lookback must be. No lookback
    captures ``undated_rows``, which have a null event time, so they are always included in ``missed_rows``.
    """

    def count_missed_rows(df: DataFrame, time_column: str) -> DataFrame:
        delay_days = F.datediff("loaded_at", time_column)
        metrics = {
            days: {
                "row_count": F.count("*"),
                "missed_rows": F.count_if(F.isnull(time_column) | (delay_days > days)),
                "undated_rows": F.count_if(F.isnull(time_column)),
                "max_delay_days": F.max(delay_days),
            }
            for days in LOOKBACK_DAYS
        }
        return aggregate_by_label(df, "lookback_days", metrics)

    return union_by_name(
        count_missed_rows(
            read_deduplicated(table, spark, source, time_column, "loaded_at"),
            time_column,
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table, time_column in EVENT_TIMES.items()
    )


def audit_placeholder_dates(spark: SparkSession, source: str) -> DataFrame:
    """Find sentinel dates such as 1900-01-01 that are used instead of null and distort ages and averages.

    No predefined list is needed: they are detected as outliers over ten years from the column's real dates.
    """

    def unpivot_dates(
        df: DataFrame, table_name: str, columns: tuple[str, ...]
    ) -> DataFrame:
        dates_by_column = {
            f"{table_name}.{name}": {"stored_date": F.to_date(name)} for name in columns
        }
        return df.select(explode_labelled_rows("column_name", dates_by_column))

    dates_df = union_by_name(
        unpivot_dates(table.read(spark, source), table.name, columns)
        for table, columns in OPEN_ENDED_DATES.items()
    )
    return find_outlier_dates(
        dates_df, "column_name", "stored_date", PLACEHOLDER_DISTANCE_DAYS
    )
