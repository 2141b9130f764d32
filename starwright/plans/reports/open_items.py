"""Reports on unpaid invoices and unsold stock, which no single transaction table can show."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_counts, sum_money
from starwright.functions.conditions import all_not_null
from starwright.functions.dates import month_start
from starwright.functions.numbers import null_to_zero
from starwright.operators.relational import get_latest_records
from starwright.plans.facts.stock import periodic_snapshot
from starwright.plans.loads.extracts import parse_payments
from starwright.sources.staging import read_current_invoices
from starwright.sources.tables import INVOICE_LINES, PAYMENT_EXTRACT, PRODUCTS

AGING_DATE = "2024-12-31"
# Sentinel values that the billing system uses for an unknown due date.
UNKNOWN_DUE_DATES = ("1900-01-01", "9999-12-31")
# Maximum days overdue (inclusive) for each aging bucket.
AGING_BUCKETS = {"not_due": 0, "1_to_30": 30, "31_to_60": 60, "61_to_90": 90}


def receivables_aging(
    spark: SparkSession, source: str, as_of: str = AGING_DATE
) -> DataFrame:
    """Return each account's outstanding balance by aging bucket at the end of the ``as_of`` date.

    Only rows with ``item_kind`` ``open`` are receivables. The other kinds report discrepancies:

    * ``marked_paid``: the invoice is marked as paid, but payments for this amount are missing,
    * ``credit``: the invoice was overpaid, shown as a negative amount,
    * ``unknown_amount``: the invoice has no total,
    * ``unapplied_payment``: a payment with no parseable amount, or no issued, non-void invoice. Its amount
      is negated and it has no aging bucket. Its account is null unless its invoice is known.

    Payments are aggregated per invoice before the join, so instalments cause no fan-out. An invoice or
    payment with no parseable date is assumed to precede ``as_of``. Settled invoices are excluded.
    """
    as_of_date = F.lit(as_of).cast("date")
    payments = _deduplicate_payments(PAYMENT_EXTRACT.read(spark, source)).where(
        F.coalesce("paid_date", as_of_date) <= as_of_date
    )
    payment_totals = payments.groupBy("invoice_id").agg(
        F.sum("amount").alias("paid"),
        F.count("*").alias("payments"),
        F.count("amount").alias("readable"),
    )
    invoices = read_current_invoices(
        spark, source, "account_id", "issued_at", "due_date", "status", "total"
    )
    status = F.lower(F.trim("status"))
    is_billed = ~status.eqNullSafe("void") & (
        F.coalesce(F.to_date("issued_at"), as_of_date) <= as_of_date
    )
    items = invoices.withColumn("is_billed", is_billed).join(
        payment_totals, "invoice_id", "full"
    )

    is_billed = F.col("is_billed").eqNullSafe(True)
    balance = F.col("total") - null_to_zero("paid")
    invoice_kind = (
        F.when(F.isnull("total"), "unknown_amount")
        .when(balance < 0, "credit")
        .when(balance > 0, F.when(status == "paid", "marked_paid").otherwise("open"))
    )
    unapplied_count = F.col("payments") - F.when(
        is_billed, F.col("readable")
    ).otherwise(0)

    def build_item(
        item_kind: Column, aging_bucket: Column, count: Column, amount: Column
    ) -> Column:
        fields = {
            "item_kind": item_kind,
            "age_band": aging_bucket,
            "item_count": count,
            "amount": amount,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    item_structs = F.array(
        build_item(
            F.when(is_billed, invoice_kind),
            _assign_aging_bucket(as_of_date),
            F.lit(1),
            balance,
        ),
        build_item(
            F.when(unapplied_count > 0, "unapplied_payment"),
            F.lit(None),
            unapplied_count,
            F.when(~is_billed, -F.col("paid")),
        ),
    )
    return (
        items.select("account_id", F.inline(item_structs))
        .where(F.isnotnull("item_kind"))
        .groupBy("account_id", "item_kind", "age_band")
        .agg(
            F.sum("item_count").alias("item_count"), sum_money("amount").alias("amount")
        )
    )


def _deduplicate_payments(raw_payments: DataFrame) -> DataFrame:
    """Return the latest record per payment number, preferring records with a parseable invoice ID and amount.

    Unparseable payment numbers are compared as strings. Records whose number has no digits are not deduplicated.
    """
    records = parse_payments(raw_payments).select(
        "row_id", F.trim("payment_no").alias("written"), "typed.*"
    )
    raw_number = F.when(F.col("written").rlike(r"\p{Nd}"), F.col("written"))
    payment_number = F.coalesce(F.col("payment_id").cast("string"), raw_number)
    records = records.withColumns(
        {
            "number": payment_number,
            "lone_row": F.when(payment_number.isNull(), F.col("row_id")),
            "is_usable": all_not_null("invoice_id", "amount"),
        }
    )
    return get_latest_records(
        records.drop("written", "payment_id"),
        ["number", "lone_row"],
        ["is_usable", "row_id"],
    )


def _assign_aging_bucket(as_of_date: Column) -> Column:
    days_overdue = F.when(
        ~F.col("due_date").isin(*UNKNOWN_DUE_DATES), F.datediff(as_of_date, "due_date")
    )
    buckets = [
        F.when(days_overdue <= max_days, name)
        for name, max_days in AGING_BUCKETS.items()
    ]
    return F.coalesce(
        *buckets, F.when(days_overdue.isNull(), "unknown").otherwise("over_90")
    )


def unsold_stock(spark: SparkSession, source: str) -> DataFrame:
    """Count the products that were in stock but had no sales, per depot, month and category.

    These products have no sales fact rows, so the monthly stock snapshot serves as the coverage table. A
    product counts as stocked if both its opening and closing units for the month are positive.
    """
    grain = ["depot_code", "product_id", "month_start"]
    stocked = periodic_snapshot(spark, source).where(
        (F.col("opening_units") > 0) & (F.col("closing_units") > 0)
    )
    sales = INVOICE_LINES.read(spark, source).where(F.col("quantity") > 0)
    sales_counts = (
        sales.withColumn("month_start", month_start("sold_at")).groupBy(*grain).count()
    )
    is_unsold = F.isnull("count")
    return (
        stocked.join(sales_counts, grain, "left")
        .join(
            PRODUCTS.read(spark, source).select("product_id", "category"),
            "product_id",
            "left",
        )
        .groupBy("depot_code", "month_start", "category")
        .agg(
            F.count("*").alias("stocked_products"),
            F.count_if(is_unsold).alias("unsold_products"),
            sum_counts("closing_units", where=is_unsold).alias("unsold_units"),
        )
    )
