"""An append-only invoice ledger in which closed months are immutable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_money
from starwright.functions.dates import month_start
from starwright.functions.numbers import null_to_zero
from starwright.operators.incremental import TouchedKeys
from starwright.operators.ordered import lead, lag
from starwright.operators.relational import explode_labelled_rows, union_by_name
from starwright.plans.history.statuses import get_effective_revisions
from starwright.sources.batches import DEFAULT_BATCHES, load_in_batches
from starwright.sources.scratch import materialize
from starwright.sources.staging import is_void
from starwright.sources.store import Commit, Layout, Store
from starwright.sources.tables import INVOICES


def close_monthly_books(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Post invoice revisions to the ledger, recording corrections as a reversal and rebooking in an open month.

    A revision reverses the invoice's previous booking, and books its own total unless it is void. Each entry is
    posted to the later of the revision's arrival month and the entry's issue month. Writes ``ledger`` partitioned
    by month; ``monthly_totals``, with prior-period corrections shown separately; and ``standing``, with each
    invoice's latest posted revision.
    """
    store = Store(spark, output)
    load_in_batches(store, INVOICES, source, post_revisions, batches)
    return store.read("ledger")


def post_revisions(commit: Commit, batch: DataFrame) -> None:
    """Post one batch of revisions. Any whose arrival month is already closed are posted to the open month."""
    booking = F.struct(
        month_start("issued_at").alias("issue_month"),
        null_to_zero("total").alias("amount"),
    )
    batch = batch.select(
        "invoice_id",
        "revision",
        "loaded_at",
        F.when(~is_void(), booking).alias("booking"),
    )
    touched_invoices = TouchedKeys.of(commit, batch, "invoice_id")
    combined_revisions = union_by_name(
        [
            touched_invoices.read("standing", like=batch),
            batch.distinct().withColumn("is_new", F.lit(True)),
        ]
    )
    revisions = get_effective_revisions(combined_revisions, ["is_new", "loaded_at"])
    revisions = revisions.scan(reversal=lag("booking"), next_revision=lead("revision"))
    revisions = materialize(revisions.rows.where("is_new"), "postings")
    touched_invoices.amend(
        "standing",
        revisions.where(F.isnull("next_revision")).select(batch.columns),
        ["invoice_id"],
    )

    open_month = F.lit(commit.progress.get("open_month")).cast("date")
    posted_entries = commit.append(
        "ledger",
        _build_ledger_entries(revisions, open_month),
        Layout.by_month("posting_month"),
    )
    latest_month = batch.agg(
        F.greatest(open_month, month_start(F.max("loaded_at"))).cast("string")
    )
    commit.progress["open_month"] = latest_month.first()[0]

    prior_period_amount = F.when(
        F.col("issue_month") < F.col("posting_month"), F.col("amount")
    )
    deltas = posted_entries.select(
        "posting_month",
        F.col("amount").alias("posted"),
        prior_period_amount.alias("for_earlier_months"),
    )
    grouped_by_month = union_by_name(
        [commit.store.read("monthly_totals", like=deltas), deltas]
    ).groupBy("posting_month")
    commit.replace(
        "monthly_totals",
        grouped_by_month.agg(
            *(sum_money(name).alias(name) for name in deltas.columns[1:])
        ),
    )


def _build_ledger_entries(revisions: DataFrame, open_month: Column) -> DataFrame:
    signs = {"booking": 1, "reversal": -1}
    entry_columns = {
        entry_type: {"entry": F.col(entry_type), "sign": F.lit(sign)}
        for entry_type, sign in signs.items()
    }
    entries = revisions.select(
        "invoice_id",
        "revision",
        "loaded_at",
        explode_labelled_rows("entry_type", entry_columns),
    )
    return entries.where(F.isnotnull("entry")).select(
        "invoice_id",
        "revision",
        "entry_type",
        "entry.issue_month",
        F.greatest(month_start("loaded_at"), "entry.issue_month", open_month).alias(
            "posting_month"
        ),
        F.when(F.col("sign") > 0, F.col("entry.amount"))
        .otherwise(-F.col("entry.amount"))
        .alias("amount"),
    )
