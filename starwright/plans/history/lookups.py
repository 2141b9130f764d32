"""Point-in-time lookups of account state for invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_money
from starwright.functions.conditions import is_distinct_from, all_not_null
from starwright.functions.numbers import to_money_total, null_to_zero
from starwright.operators.integrity import require_no_violations
from starwright.operators.keys import (
    key_or_unknown,
    generate_surrogate_keys,
    with_unknown_member,
)
from starwright.operators.relational import (
    explode_labelled_rows,
    get_latest_records,
    lookup_join,
)
from starwright.operators.temporal import bitemporal_join, as_of_join, resolve_overlaps
from starwright.sources.scratch import materialize
from starwright.sources.staging import read_deduplicated_lines, is_delete
from starwright.sources.store import Store
from starwright.sources.tables import ACCOUNT_LOG, ACCOUNT_VERSIONS

# Inclusive lower bounds of the "mid" and "high" bands for each attribute.
CREDIT_LIMIT_BANDS = (5000, 25000)
RISK_SCORE_BANDS = (30, 60)


def with_state_at_sale(
    lines: DataFrame, change_log: DataFrame, state: Column
) -> DataFrame:
    """Add ``state`` from the account's latest change at or before the sale, or null if there is none."""
    changes = change_log.select(
        "account_id",
        F.col("changed_at").alias("sold_at"),
        "change_id",
        state.alias("state"),
    )
    return as_of_join(
        lines,
        changes.distinct(),
        ["account_id"],
        "sold_at",
        "state",
        ["change_id", "line_id"],
    )


def build_version_timeline(versions: DataFrame, *attributes: str) -> DataFrame:
    """Resolve overlapping stored account versions into a timeline for ``with_version_at_sale``."""
    versions = versions.withColumn("version", F.struct("account_sk", *attributes))
    return resolve_overlaps(versions, ["account_id"], "version", tiebreak="account_sk")


def with_version_at_sale(lines: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add a ``version`` struct with the account version valid at the time of sale, or null if there is none."""
    changes = timeline.withColumnRenamed("valid_from", "sold_at")
    return as_of_join(lines, changes, ["account_id"], "sold_at", "version", ["line_id"])


def lookup_version(spark: SparkSession, source: str) -> DataFrame:
    """Look up the surrogate key and segment of the stored account version valid at each line's time of sale.

    If versions overlap, the one with the latest start is used. Unmatched lines get the unknown member.
    """
    lines = read_deduplicated_lines(spark, source, "account_id", "sold_at")
    joined = with_version_at_sale(
        lines, build_version_timeline(ACCOUNT_VERSIONS.read(spark, source), "segment")
    )
    return joined.select(
        *lines.columns,
        key_or_unknown("version.account_sk").alias("account_sk"),
        "version.segment",
    )


def as_was_as_is_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate yearly sales by the account's segment at the time of sale (as-was) and its current one (as-is).

    Rows where the two segments differ show the revenue that overwriting the dimension would reattribute.
    """
    change_log = ACCOUNT_LOG.read(spark, source).withColumn(
        "segment", F.when(~is_delete(), F.col("segment"))
    )
    lines = read_deduplicated_lines(
        spark, source, "account_id", "sold_at", "amount"
    ).where(F.isnotnull("sold_at"))
    account_totals = (
        with_state_at_sale(lines, change_log, F.col("segment"))
        .groupBy(
            "account_id",
            F.year("sold_at").alias("year_no"),
            F.col("state").alias("segment_then"),
        )
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    order_by = ["changed_at", "change_id"]
    current_segments = get_latest_records(
        change_log.select(
            "account_id", *order_by, F.col("segment").alias("segment_now")
        ),
        ["account_id"],
        order_by,
    )
    return (
        lookup_join(account_totals, current_segments, ["account_id"])
        .groupBy("year_no", "segment_then", "segment_now")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("account_id").alias("account_count"),
            sum_money("amount").alias("amount"),
        )
    )


def mini_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a banded mini-dimension from the rapidly changing credit limit and risk score.

    Writes ``dim_credit_profile``, and ``fact_line`` with the ``profile_key`` valid at the time of each sale.
    Returns the profiles with their line count and total amount.
    """
    bands = {
        "limit_band": _assign_band("credit_limit", *CREDIT_LIMIT_BANDS),
        "risk_band": _assign_band("risk_score", *RISK_SCORE_BANDS),
    }
    change_log = ACCOUNT_LOG.read(spark, source).withColumns(bands)
    profiles = generate_surrogate_keys(
        change_log.where(~is_delete()).select(*bands).distinct(),
        list(bands),
        "profile_key",
    )
    with Store(spark, output).commit() as commit:
        dimension = commit.replace(
            "dim_credit_profile", with_unknown_member(profiles, "profile_key")
        )
        # Safe to broadcast: two attributes with four bands each give at most 16 profiles.
        keyed_log = change_log.join(F.broadcast(dimension), list(bands), "left")
        lines = with_state_at_sale(
            read_deduplicated_lines(spark, source),
            keyed_log,
            F.when(~is_delete(), F.col("profile_key")),
        )
        facts = commit.replace(
            "fact_line",
            lines.withColumn("profile_key", key_or_unknown("state")).drop("state"),
        )
    sales = facts.groupBy("profile_key").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    return dimension.join(sales, "profile_key", "left").select(
        "profile_key",
        *bands,
        null_to_zero("lines").alias("line_count"),
        to_money_total("amount").alias("amount"),
    )


def rekey_late_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find lines booked under the wrong segment because of a late-arriving account change.

    Writes ``corrections``, with a reversal and a rebooking per line whose amounts net to zero.
    """
    lines = read_deduplicated_lines(
        spark, source, "account_id", "sold_at", "amount", "loaded_at"
    )
    misattributed = _find_misattributed_lines(
        lines.where(all_not_null("account_id", "sold_at")),
        ACCOUNT_LOG.read(spark, source),
    )
    misattributed = materialize(misattributed, "misbooked")
    entries = {
        entry_type: {
            "change_id": F.col(f"{prefix}_change_id"),
            "segment": F.col(f"{prefix}_segment"),
            "amount": amount,
        }
        for entry_type, prefix, amount in (
            ("reversal", "booked", -F.col("amount")),
            ("rebooking", "right", F.col("amount")),
        )
    }
    with Store(spark, output).commit() as commit:
        corrections = misattributed.select(
            "line_id", "account_id", explode_labelled_rows("entry", entries)
        )
        stored_corrections = commit.replace("corrections", corrections)
        balances = stored_corrections.groupBy("line_id").agg(
            F.sum("amount").alias("balance")
        )
        require_no_violations(
            balances.where(F.col("balance") != 0), "Corrections do not cancel"
        )
    return misattributed


def _find_misattributed_lines(lines: DataFrame, change_log: DataFrame) -> DataFrame:
    change = F.when(~is_delete(), F.struct("change_id", "segment"))
    with_correct_state = with_state_at_sale(
        lines, change_log, F.struct("loaded_at", change.alias("right"))
    )
    # A line can only be misattributed if the change effective at its time of sale was loaded after the line.
    candidates = with_correct_state.where(
        F.col("state.loaded_at") > F.col("loaded_at")
    ).select(*lines.columns, "state.right")
    known_changes = change_log.select(
        "account_id",
        F.col("changed_at").alias("sold_at"),
        "loaded_at",
        "change_id",
        change.alias("booked"),
    )
    compared = bitemporal_join(
        materialize(candidates, "overtaken"),
        known_changes.distinct(),
        ["account_id"],
        time="sold_at",
        known="loaded_at",
        value="booked",
        tiebreaks=["change_id", "line_id"],
    )
    booked, correct = F.col("booked"), F.col("right")
    return compared.where(
        (booked.isNull() != correct.isNull())
        | is_distinct_from(booked["segment"], correct["segment"])
    ).select(
        "line_id",
        "account_id",
        "amount",
        key_or_unknown(booked["change_id"]).alias("booked_change_id"),
        key_or_unknown(correct["change_id"]).alias("right_change_id"),
        booked["segment"].alias("booked_segment"),
        correct["segment"].alias("right_segment"),
    )


def _assign_band(column: str, mid_threshold: int, high_threshold: int) -> Column:
    value = F.col(column)
    return (
        F.when(value.isNull(), "none")
        .when(value < mid_threshold, "low")
        .when(value < high_threshold, "mid")
        .otherwise("high")
    )
