"""Reports that compare facts of different grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts, sum_money, sum_quotients
from starwright.functions.dates import month_start
from starwright.functions.numbers import to_money_total
from starwright.operators.dimensions import build_weighted_bridge
from starwright.operators.integrity import require_no_violations
from starwright.operators.relational import (
    explode_labelled_rows,
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.operators.summaries import FactAggregation, side_by_side
from starwright.sources.literals import create_literal_df
from starwright.sources.staging import (
    read_current_invoices,
    read_deduplicated_lines,
    read_deduplicated,
    aggregate_sales_by_account,
)
from starwright.sources.store import Store
from starwright.sources.tables import (
    ACCOUNTS,
    BUDGET_MONTHS,
    BUDGET_SHEET,
    BUDGET_TOTAL_ROW,
    PRODUCTS,
    SHIPMENT_EVENTS,
)

WEIGHT_TOLERANCE = 1e-9


def drill_across(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate invoices, lines and shipment events per account and month without join fan-out."""
    headers = read_current_invoices(spark, source, "account_id", "issued_at", "freight")
    lines = read_deduplicated_lines(spark, source, "account_id", "sold_at", "amount")
    events = read_deduplicated(
        SHIPMENT_EVENTS, spark, source, "invoice_id", "occurred_at"
    )
    events = lookup_join(
        events, headers.select("invoice_id", "account_id"), ["invoice_id"]
    )
    facts = [
        FactAggregation(
            _with_month_start(headers, "issued_at"),
            {"invoice_count": F.count("*"), "freight": sum_money("freight")},
        ),
        FactAggregation(
            _with_month_start(lines, "sold_at"),
            {"line_count": F.count("*"), "amount": sum_money("amount")},
        ),
        FactAggregation(
            _with_month_start(events, "occurred_at"), {"message_count": F.count("*")}
        ),
    ]
    return side_by_side(facts, ["account_id", "month_start"])


def budget_versus_actual(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the budget sheet's month columns and compare each monthly budget with actual sales.

    Total rows are excluded, and resubmitted rows are deduplicated to the latest submission.
    """
    budget_keys = ["account_id", "budget_year", "department"]
    details = BUDGET_SHEET.read(spark, source).where(
        F.col("department") != BUDGET_TOTAL_ROW
    )
    months = {
        month_no: {"budget": F.col(name)}
        for month_no, name in enumerate(BUDGET_MONTHS, start=1)
    }
    budgets = get_latest_records(details, budget_keys, ["row_id"]).select(
        *budget_keys, explode_labelled_rows("month_no", months)
    )

    grain = ["account_id", "budget_year", "month_no", "department"]
    sales = (
        read_deduplicated_lines(
            spark, source, "account_id", "product_id", "sold_at", "amount"
        )
        .join(
            PRODUCTS.read(spark, source).select("product_id", "department"),
            "product_id",
        )
        .withColumns({"budget_year": F.year("sold_at"), "month_no": F.month("sold_at")})
        .groupBy(*grain)
        .agg(F.sum("amount").alias("actual"))
    )
    comparison = budgets.join(sales, grain, "left").withColumn(
        "actual", to_money_total("actual")
    )
    return comparison.withColumn("deviation", F.col("actual") - F.col("budget"))


def bridge_weighted_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate sales per representative through a weighted bridge table built from the accounts' code lists.

    ``impact_amount`` credits a shared account in full to each of its representatives. ``weighted_amount``
    allocates it among them, and sums to total sales because a null row holds unassigned sales. Writes ``bridge``.
    """
    account_reps = build_weighted_bridge(
        ACCOUNTS.read(spark, source), "account_id", "rep_codes", "rep_code"
    )
    with Store(spark, output).commit() as commit:
        bridge = commit.replace("bridge", account_reps.where(F.isnotnull("rep_code")))
        weights = bridge.groupBy("account_id").agg(F.sum("weight").alias("weight"))
        require_no_violations(
            weights.where(F.abs(F.col("weight") - 1) > WEIGHT_TOLERANCE),
            "Weights do not add up to 1",
        )

    assignments = union_by_name(
        [bridge, account_reps.where(F.isnull("rep_code"))]
    ).withColumn("accounts", F.lit(1))
    rep_sales = assignments.join(
        aggregate_sales_by_account(spark, source), "account_id", "full"
    )
    unassigned = create_literal_df(spark, [(None,)], "rep_code string")
    return (
        union_by_name([rep_sales, unassigned])
        .groupBy("rep_code")
        .agg(
            sum_counts("accounts").alias("account_count"),
            sum_money("amount").alias("impact_amount"),
            sum_quotients(F.col("amount"), F.coalesce("code_count", F.lit(1))).alias(
                "weighted_amount"
            ),
        )
    )


def _with_month_start(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("month_start", month_start(time_column))
