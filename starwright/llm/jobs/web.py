"""Jobs that process raw web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.page_differencing import remove_boilerplate
from starwright.llm.tables import PAGES
from starwright.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from starwright.operators.integrity import require_no_violations
from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.scratch import materialize, new_scratch_path


def extract_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, with blocks separated by blank lines."""
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return remove_boilerplate(PAGES.read(spark, source)).select(
        "page_id", "url", "text", n_chars, "n_lines", "n_shared"
    )


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and list the records.

    Sizes and digests are computed from the payloads read back; a revisit record uses the response it refers to.
    Raises ``IntegrityError`` if any of the new archives is corrupt.
    """
    output = output or new_scratch_path(spark, "archives")
    write_warc(PAGES.read(spark, source), output)
    entries = read_warc(spark, output).withColumns(
        {
            "page_id": F.col("headers")[PAGE_ID_HEADER.lower()].cast("bigint"),
            "payload_bytes": F.length("payload").cast("bigint"),
            "payload_digest": F.sha1("payload"),
        }
    )
    entries = materialize(
        entries.drop("target_uri", "headers", "payload"), "archive-index"
    )
    require_no_violations(
        entries.where(F.isnotnull("damage")).select("path", "offset", "damage"),
        "An archive is damaged",
    )

    payload_cols = ["payload_bytes", "payload_digest"]
    responses = entries.where(F.col("record_type") == "response").drop("refers_to")
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    revisits = entries.where(F.col("record_type") == "revisit")
    revisits = revisits.select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")
    )
    records = union_by_name(
        [responses, lookup_join(revisits, originals, ["record_id"])]
    )
    return records.select("page_id", *payload_cols, "record_type", "refers_to")
