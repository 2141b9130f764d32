"""Table maintenance: remap surrogate keys in facts, archive old facts and erase PII."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.functions.aggregates import sum_counts, sum_money
from starwright.functions.dates import month_start
from starwright.operators.incremental import TouchedFolders
from starwright.operators.relational import (
    get_latest_records,
    lookup_join,
    union_by_name,
)
from starwright.plans.history.repair import (
    merge_unchanged_versions,
    build_surrogate_key_mapping,
)
from starwright.session import run_concurrently
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize
from starwright.sources.staging import is_delete
from starwright.sources.store import Commit, Layout, Store
from starwright.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    INVOICE_LINES,
    INVOICES,
    SALES_FACTS,
    SHIPMENT_EVENTS,
    Table,
    read_and_validate_tables,
)

ARCHIVE_CUTOFFS = ("2023-07-01", "2024-01-01")
# For each table: the join key that links a row to its account, and the columns that may contain PII.
PII_COLUMNS = {
    ACCOUNT_LOG: ("account_id", ("name", "city")),
    ACCOUNT_VERSIONS: ("account_id", ("name", "city")),
    ACCOUNTS: ("account_id", ("name", "email", "phone", "street", "city")),
    INVOICES: ("invoice_id", ("note",)),
    SHIPMENT_EVENTS: ("invoice_id", ("payload",)),
}


def remap_fact_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remap sales facts to the surrogate keys retained by ``repair_history``, rewriting only affected partitions.

    Writes ``fact_sales`` partitioned by month, initializing it from the source if it does not exist. Null and
    orphaned keys are left unchanged. ``restated`` indicates whether any run has rewritten the fact's partition.
    """
    store = Store(spark, output)
    layout = Layout.by_month("sale_date")
    if "fact_sales" not in store.tables:
        with store.commit(restated=[]) as commit:
            commit.replace(
                "fact_sales", SALES_FACTS.read_checked(spark, source), layout
            )

    versions = ACCOUNT_VERSIONS.read_checked(spark, source)
    with store.commit() as commit:
        key_map = build_surrogate_key_mapping(
            versions, materialize(merge_unchanged_versions(versions), "repaired")
        )
        retired_keys = materialize(
            key_map.where(F.col("old_sk") != F.col("account_sk")).toDF(
                "account_sk", "heir"
            ),
            "retired",
        )
        affected_facts = lookup_join(
            store.read("fact_sales"), retired_keys, ["account_sk"], "semi"
        )
        partitions = TouchedFolders.by_month(commit, affected_facts, "sale_date")
        facts = lookup_join(partitions.read("fact_sales"), retired_keys, ["account_sk"])
        partitions.restate(
            "fact_sales",
            facts.withColumn("account_sk", F.coalesce("heir", "account_sk")).drop(
                "heir"
            ),
        )
        commit.progress["restated"] = sorted(
            {*commit.progress["restated"], *partitions.labels}
        )

    is_restated = layout.label().isin(store.progress["restated"]).alias("restated")
    month = month_start("sale_date").alias("month_start")
    return store.read("fact_sales").select(
        "fact_id", month, "account_sk", "amount", is_restated
    )


def archive_old_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = ARCHIVE_CUTOFFS,
) -> DataFrame:
    """Archive lines sold before each cutoff date, replace them with daily totals, and return a monthly report.

    Writes ``live`` (initialized from all lines if it does not exist), ``archive`` and ``summary``. The report
    reads only ``live`` and ``summary``, and archiving does not change its totals.
    """
    store = Store(spark, output)
    if "live" not in store.tables:
        with store.commit() as commit:
            commit.replace(
                "live",
                INVOICE_LINES.read_checked(spark, source).distinct(),
                Layout.by_month("sold_at"),
            )
    for cutoff in cutoffs:
        with store.commit() as commit:
            archive_before(commit, cutoff)

    live_totals = _daily_totals(store.read("live"))
    tiers = [
        live_totals.withColumns(
            {"tier": F.lit("live"), "stored_rows": F.col("line_count")}
        ),
        store.read("summary", like=live_totals).withColumns(
            {"tier": F.lit("summary"), "stored_rows": F.lit(1)}
        ),
    ]
    monthly_groups = union_by_name(tiers).groupBy(
        month_start("sale_date").alias("month_start"), "depot_code", "tier"
    )
    return monthly_groups.agg(
        *(
            sum_counts(name).alias(name)
            for name in ("stored_rows", "line_count", "quantity")
        ),
        sum_money("amount").alias("amount"),
        F.count("sale_date").alias("active_days"),
    )


def archive_before(commit: Commit, cutoff: str) -> None:
    """Archive live lines sold before ``cutoff``. Raise if the written line count and amount do not reconcile."""
    is_before_cutoff = F.coalesce(
        F.to_date("sold_at") < F.lit(cutoff).cast("date"), F.lit(False)
    )
    candidate_labels = [
        label for label in commit.store.folders("live") if label < cutoff
    ]
    partitions = TouchedFolders.by_month(
        commit,
        commit.store.read("live", candidate_labels).where(is_before_cutoff),
        "sold_at",
    )
    live_lines = partitions.read("live")
    summary = commit.append(
        "summary",
        _daily_totals(partitions.append("archive", live_lines.where(is_before_cutoff))),
    )
    retained_lines = partitions.restate("live", live_lines.where(~is_before_cutoff))

    expected = tuple(live_lines.agg(F.count("*"), sum_money("amount")).first())
    combined = union_by_name(
        [summary, retained_lines.select("amount", F.lit(1).alias("line_count"))]
    )
    if (
        actual := tuple(
            combined.agg(sum_counts("line_count"), sum_money("amount")).first()
        )
    ) != expected:
        raise IntegrityError(
            f"Archiving would turn count and amount {expected} into {actual}"
        )


def erase_deleted_accounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rewrite the account, invoice and shipment tables without the PII of deleted accounts; see ``erase_pii``."""
    tables = read_and_validate_tables(spark, source, *PII_COLUMNS)
    return erase_pii(
        Store(spark, output),
        {table.name: df for table, df in zip(PII_COLUMNS, tables, strict=True)},
    )


def erase_pii(store: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Publish the five tables with ``PII_COLUMNS`` set to null for accounts whose latest change is a delete.

    An invoice and its shipments are in scope if any revision references such an account. All rows, keys and
    amounts are preserved. The written tables are validated, then published atomically. Returns counts per column.
    """
    with store.commit() as commit:
        changes = tables[ACCOUNT_LOG.name].select(
            "account_id", "changed_at", "change_id", "op"
        )
        deleted = (
            get_latest_records(changes, ["account_id"], ["changed_at", "change_id"])
            .where(is_delete())
            .select("account_id")
        )
        erasure_keys = {"account_id": materialize(deleted, "deleted-accounts")}
        invoices = lookup_join(
            tables[INVOICES.name], erasure_keys["account_id"], ["account_id"], "semi"
        )
        erasure_keys["invoice_id"] = materialize(
            invoices.select("invoice_id").distinct(), "their-invoices"
        )

        def erase_table(table: Table) -> list[tuple]:
            join_key, columns = PII_COLUMNS[table]
            return _erase_table_pii(
                commit, table.name, tables[table.name], erasure_keys[join_key], columns
            )

        report = [
            row
            for rows in run_concurrently(store.spark, erase_table, PII_COLUMNS)
            for row in rows
        ]
    counts_schema = "row_count bigint, covered_rows bigint, erased_values bigint, remaining_values bigint"
    return create_literal_df(
        store.spark, report, f"table_name string, column_name string, {counts_schema}"
    )


def _erase_table_pii(
    commit: Commit, table: str, rows: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> list[tuple]:
    is_in_scope = F.isnotnull("_covered")

    def with_scope_flag(df: DataFrame) -> DataFrame:
        return lookup_join(df, keys.withColumn("_covered", F.lit(True)), keys.columns)

    def count_flagged(flag: Column) -> Column:
        return F.struct(
            F.count_if(flag).alias("all"),
            F.count_if(flag & is_in_scope).alias("covered"),
        )

    def collect_counts(df: DataFrame) -> Row:
        """Count rows and each column's non-nulls, overall (``all``) and in scope (``covered``), without shuffling text."""
        flags = {"_rows": F.lit(True), **{name: F.isnotnull(name) for name in columns}}
        flagged = with_scope_flag(
            df.select(
                *keys.columns, *(flag.alias(name) for name, flag in flags.items())
            )
        )
        return flagged.agg(
            *(count_flagged(F.col(name)).alias(name) for name in flags)
        ).first()

    erased = with_scope_flag(rows).withColumns(
        {name: F.when(~is_in_scope, F.col(name)) for name in columns}
    )
    before = collect_counts(rows)
    after = collect_counts(commit.replace(table, erased.select(rows.columns)))
    if before["_rows"] != after["_rows"] or any(
        after[name].covered for name in columns
    ):
        raise IntegrityError(
            f"Erasing {table} lost a row or left a value: {before} became {after}"
        )
    return [
        (table, name, *after["_rows"], before[name].covered, after[name].all)
        for name in columns
    ]


def _daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("sold_at").alias("sale_date"), "depot_code").agg(
        F.count("*").alias("line_count"),
        sum_counts("quantity").alias("quantity"),
        sum_money("amount").alias("amount"),
    )
