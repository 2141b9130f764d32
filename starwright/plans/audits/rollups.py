"""Audits of rollup errors caused by mixed grain and non-additive measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_quotients
from starwright.functions.dates import month_start
from starwright.functions.numbers import MONEY_TOTAL, null_to_zero
from starwright.operators.relational import lookup_join
from starwright.sources.staging import read_deduplicated_lines
from starwright.sources.tables import BUDGET_MONTHS, BUDGET_SHEET, BUDGET_TOTAL_ROW


def audit_mixed_grain(spark: SparkSession, source: str) -> DataFrame:
    """Measure how total rows and resubmissions inflate a naive sum of the budget sheet, per account and year."""
    annual_amount = sum(null_to_zero(month) for month in BUDGET_MONTHS)
    department_budgets = (
        BUDGET_SHEET.read(spark, source)
        .withColumn("yearly", annual_amount.cast("decimal(20,2)"))
        .groupBy("account_id", "budget_year", "department")
        .agg(
            F.max_by("yearly", "row_id").alias("in_force"),
            F.sum("yearly").alias("submitted"),
        )
    )
    is_total = F.col("department").eqNullSafe(BUDGET_TOTAL_ROW)
    account_budgets = department_budgets.groupBy("account_id", "budget_year").agg(
        F.sum(F.when(is_total, F.col("in_force")))
        .cast(MONEY_TOTAL)
        .alias("stated_total"),
        F.sum(F.when(~is_total, F.col("in_force")))
        .cast(MONEY_TOTAL)
        .alias("detail_total"),
        F.sum("submitted").cast(MONEY_TOTAL).alias("naive_total"),
    )
    stated_total = F.col("stated_total")
    detail_total = F.col("detail_total")
    naive_total = F.col("naive_total")
    grain = (
        F.when(detail_total.isNull(), "total_only")
        .when(stated_total.isNull(), "detail_only")
        .otherwise("mixed")
    )
    return account_budgets.select(
        "account_id",
        "budget_year",
        grain.alias("grain"),
        stated_total,
        detail_total,
        naive_total,
        (naive_total - F.coalesce(detail_total, stated_total)).alias("overcount"),
        (stated_total == detail_total).alias("totals_agree"),
    )


def audit_nonadditive_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compare each depot's true monthly average and distinct account count with rollups of the daily values."""
    lines = read_deduplicated_lines(
        spark, source, "depot_code", "account_id", "sold_at", "amount"
    )
    month_key = ["depot_code", "month_start"]
    daily_account_totals = (
        lines.where(F.isnotnull("sold_at") & F.isnotnull("amount"))
        .withColumns(
            {"month_start": month_start("sold_at"), "day": F.to_date("sold_at")}
        )
        .groupBy(*month_key, "day", "account_id")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))
    )
    daily_totals = daily_account_totals.groupBy(*month_key, "day").agg(
        F.sum("amount").alias("amount"),
        F.sum("lines").alias("lines"),
        F.count("account_id").alias("accounts"),
    )
    monthly_rollup = daily_totals.groupBy(*month_key).agg(
        F.count("*").alias("cell_count"),
        (F.sum("amount").cast("double") / F.sum("lines")).alias("true_average"),
        (sum_quotients(F.col("amount"), F.col("lines")) / F.count("*")).alias(
            "average_of_averages"
        ),
        F.sum("accounts").alias("summed_accounts"),
    )
    account_counts = daily_account_totals.groupBy(*month_key).agg(
        F.count_distinct("account_id").alias("true_accounts")
    )
    return lookup_join(
        monthly_rollup, account_counts, month_key, nulls_match=True
    ).select(
        *month_key,
        "cell_count",
        "true_average",
        "average_of_averages",
        "true_accounts",
        "summed_accounts"
    )
