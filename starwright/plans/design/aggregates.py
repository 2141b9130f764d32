"""Select and build summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts, sum_money
from starwright.functions.dates import month_start
from starwright.operators.grouping import aggregate_by
from starwright.operators.relational import union_by_name
from starwright.operators.summaries import (
    select_materialized_views,
    count_distinct_ids,
    powerset,
)
from starwright.sources.scratch import materialize
from starwright.sources.staging import read_deduplicated_lines
from starwright.sources.store import Store
from starwright.sources.tables import INVOICE_LINES

DIMENSIONS = ("account_id", "product_id", "depot_code", "month_start")
SUMMARY_TABLE_COUNT = 5


def choose_aggregates(spark: SparkSession, source: str) -> DataFrame:
    """Select the five invoice line summary tables that most reduce the rows scanned by reports.

    ``view_code`` is a bitmask of dimensions: 1 for account, 2 for product, 4 for depot and 8 for month.
    """
    lines = INVOICE_LINES.read(spark, source).withColumn(
        "month_start", month_start("sold_at")
    )
    return select_materialized_views(
        lines, DIMENSIONS, count_distinct_ids(lines, "line_id"), SUMMARY_TABLE_COUNT
    )


def build_aggregates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the summary tables selected by ``choose_aggregates``, rolling each up from its smallest parent.

    Writes one ``sales_by_<dimensions>`` table per selected view and replaces all previous ones, so reports
    never mix summaries from different runs. Returns each table's row count and totals.
    """
    view_sizes = {
        view["view_code"]: view["view_rows"]
        for view in choose_aggregates(spark, source).collect()
    }
    measures = [
        sum_counts("line_count").alias("line_count"),
        sum_money("amount").alias("amount"),
    ]

    built_views, table_stats = {}, []
    with Store(spark, output).commit() as commit:
        commit.withdraw(
            *(table for table in commit.store.tables if table.startswith("sales_by_"))
        )
        lines = read_deduplicated_lines(
            spark, source, "account_id", "product_id", "depot_code", "sold_at", "amount"
        )
        lines = lines.withColumns(
            {"month_start": month_start("sold_at"), "line_count": F.lit(1)}
        )
        lines = materialize(lines.select(*DIMENSIONS, "line_count", "amount"), "lines")
        # Build parents first: a view's code is higher than that of any view that can be derived from it.
        for view_code in sorted(view_sizes, reverse=True):
            parent_code = min(
                (code for code in built_views if code & view_code == view_code),
                key=view_sizes.get,
                default=None,
            )
            group_columns = powerset(DIMENSIONS)[view_code]
            table = "sales_by_" + (
                "_".join(name.partition("_")[0] for name in group_columns) or "nothing"
            )
            summary = aggregate_by(
                built_views.get(parent_code, lines),
                group_columns,
                *measures,
                groups=view_sizes[view_code]
            )
            built_views[view_code] = commit.replace(table, summary)
            name = F.lit(table).alias("table_name")
            table_stats.append(
                built_views[view_code].agg(
                    name, F.count("*").alias("row_count"), *measures
                )
            )
    return union_by_name(table_stats)
