"""Parse raw extracts into typed tables and quarantine invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import parse_date
from starwright.functions.json_text import number_text, parse_object, string_value
from starwright.functions.numbers import parse_digits, parse_money
from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.csv_files import read_text_csv, write_csv
from starwright.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    temporary_folder,
)
from starwright.sources.store import Layout, Store
from starwright.sources.tables import PAYMENT_EXTRACT, SHIPMENT_EVENTS

# Maps each typed payment column to its raw source field, in validation order.
PAYMENT_FIELDS = {
    "payment_id": "payment_no",
    "invoice_id": "invoice_no",
    "paid_date": "paid_on",
    "amount": "amount",
}
# Covers the fields of both message formats: carriers used to send kilograms and now send grams.
PAYLOAD_SCHEMA = (
    "struct<carrier: string, parcels: string, weight_kg: string, weight_g: string>"
)
MAX_WEIGHT_KG = 1_000_000


def load_payment_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Land the bank records as CSV files and load those into a typed table; see ``load_payment_files``."""
    with temporary_folder(spark, "landing") as landing_path, scratch_scope():
        write_csv(PAYMENT_EXTRACT.read_checked(spark, source), landing_path)
        return load_payment_files(spark, landing_path, Store(spark, output).path)


def load_payment_files(
    spark: SparkSession, landing_path: str, output: str
) -> DataFrame:
    """Load bank records from CSV files, and return each record's ``outcome`` and typed values.

    Writes ``payments`` partitioned by month; ``quarantine`` with the raw values of rows that have an invalid field;
    ``superseded`` with payments replaced by a later resend; and ``load_counts`` per file and outcome.
    A rerun overwrites all four.
    """
    raw = read_text_csv(spark, landing_path, PAYMENT_EXTRACT.columns()).withColumn(
        "row_id", F.col("row_id").cast("bigint")
    )
    records = materialize(parse_payments(raw), "payments")
    valid_records = records.where(F.isnull("reason"))
    valid_records = valid_records.select(
        "row_id", "file_name", "typed.*", "branch_no", "pay_method", "memo"
    )
    occurrences = valid_records.groupBy("payment_id").agg(
        F.max("row_id").alias("replaced_by"), F.count("*").alias("times")
    )
    valid_records = lookup_join(
        valid_records,
        materialize(occurrences.where(F.col("times") > 1).drop("times"), "resent"),
        ["payment_id"],
    )
    is_superseded = F.coalesce(F.col("row_id") < F.col("replaced_by"), F.lit(False))

    with Store(spark, output).commit() as commit:
        payments = valid_records.where(~is_superseded).drop("replaced_by")
        loaded = commit.replace("payments", payments, Layout.by_month("paid_date"))
        superseded = commit.replace("superseded", valid_records.where(is_superseded))
        quarantined = commit.replace("quarantine", records.where(F.isnotnull("reason")))
        outcomes = union_by_name(
            [
                loaded.withColumn("outcome", F.lit("loaded")),
                superseded.withColumn("outcome", F.lit("superseded")),
                quarantined.select(
                    "row_id", "file_name", "typed.*", F.col("reason").alias("outcome")
                ),
            ]
        )
        commit.replace(
            "load_counts",
            outcomes.groupBy("file_name", "outcome").agg(
                F.count("*").alias("row_count")
            ),
        )
    return outcomes.select("row_id", "outcome", *PAYMENT_FIELDS)


def load_shipment_payloads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse carrier, parcels and weight from the carriers' JSON messages, in both the old and new formats.

    Writes ``shipments``, and ``quarantine`` with the raw payload of empty and malformed messages. An invalid
    field is set to null and does not cause its message to be quarantined. A rerun overwrites both tables.
    """
    messages = SHIPMENT_EVENTS.read_checked(spark, source).distinct()
    messages = materialize(_parse_payloads(messages), "messages")
    is_loaded = F.col("outcome") == "loaded"
    store = Store(spark, output).publish(
        shipments=messages.where(is_loaded).drop("outcome", "payload"),
        quarantine=messages.where(~is_loaded).drop("carrier", "parcels", "weight_g"),
    )
    release(messages)
    outcomes = union_by_name(
        [
            store.read("shipments").withColumn("outcome", F.lit("loaded")),
            store.read("quarantine"),
        ]
    )
    return outcomes.select(
        "message_id", "invoice_id", "outcome", "carrier", "parcels", "weight_g"
    )


def parse_payments(raw: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed values and a ``reason`` naming the first field that fails to parse, if any."""
    typed = F.struct(
        parse_digits(F.trim("payment_no"), max_digits=18).alias("payment_id"),
        parse_digits(F.trim("invoice_no"), max_digits=18).alias("invoice_id"),
        parse_date(F.trim("paid_on")).alias("paid_date"),
        parse_money(F.trim("amount")).alias("amount"),
    )
    reasons = [
        F.when(F.col("typed")[column].isNull(), f"bad_{field}")
        for column, field in PAYMENT_FIELDS.items()
    ]
    return raw.withColumn("typed", typed).withColumn("reason", F.coalesce(*reasons))


def _parse_payloads(messages: DataFrame) -> DataFrame:
    fields = F.col("members")
    is_empty = F.coalesce(F.trim("payload"), F.lit("")) == ""
    columns = {
        "outcome": F.when(is_empty, "empty")
        .when(fields.isNull(), "malformed")
        .otherwise("loaded"),
        "payload": F.when(fields.isNull(), F.col("payload")),
        "carrier": string_value(fields["carrier"]),
        "parcels": _parse_json_integer(fields["parcels"]),
        "weight_g": F.coalesce(
            _parse_json_integer(fields["weight_g"]),
            _kilograms_to_grams(fields["weight_kg"]),
        ),
    }
    parsed = messages.withColumn(
        "members", parse_object(F.col("payload"), PAYLOAD_SCHEMA)
    )
    return parsed.withColumns(columns).drop("members")


def _parse_json_integer(field: Column) -> Column:
    return parse_digits(
        F.coalesce(number_text(field), string_value(field)), max_digits=9
    )


def _kilograms_to_grams(field: Column) -> Column:
    """Convert kilograms to grams using decimals, since a double would incorrectly round 1.0005 kg down."""
    text = number_text(field)
    approximate_kg = text.try_cast("double")
    is_negative = text.rlike(r"\A-[0.]*[1-9]")
    grams = (text.try_cast("decimal(10,3)") * 1000).cast("bigint")
    # Range-check the double first to keep extreme exponents out of decimal arithmetic.
    return (
        F.when(is_negative | (approximate_kg > MAX_WEIGHT_KG), None)
        .when(approximate_kg < 0.0001, 0)
        .when(
            text.try_cast("decimal(38,31)")
            <= F.lit(MAX_WEIGHT_KG).cast("decimal(38,31)"),
            grams,
        )
    )
