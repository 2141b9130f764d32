"""Jobs for document deduplication, line deduplication and benchmark contamination detection."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.chunk_dedup import find_exact_duplicates
from starwright.llm.decontamination import Decontaminator
from starwright.llm.line_dedup import deduplicate_lines
from starwright.llm.near_duplicates import NearDuplicateDetector
from starwright.llm.tables import BENCHMARK, DOCUMENTS


def group_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case. The largest id in each group is kept."""
    return find_exact_duplicates(
        DOCUMENTS.read(spark, source).withColumn("text", _ascii_lower(F.col("text")))
    )


def group_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return NearDuplicateDetector().classes(DOCUMENTS.read(spark, source))


def remove_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return deduplicate_lines(DOCUMENTS.read(spark, source).select("doc_id", "text"))


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a benchmark item's word 10-grams, or by an entire shorter item.

    ``items_sha256`` is the digest of the matched items' ids, sorted as strings and joined by commas.
    """
    matches = Decontaminator(BENCHMARK.read(spark, source)).find(
        DOCUMENTS.read(spark, source).select("doc_id", "text")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(
            F.concat_ws(",", F.sort_array(F.col("items").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. For ASCII text, ``lower`` gives the same result as ``translate`` and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
