"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the source directory. All but the last
return exactly the ``documents`` schema, with ``n_chars`` recomputed where the text changes. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.decontamination import Decontaminator
from starwright.llm.jobs.sequences import EOS_TOKEN_ID, SEQUENCE_LENGTH
from starwright.llm.language import LanguageMixtureModel
from starwright.llm.line_dedup import deduplicate_lines
from starwright.llm.near_duplicates import NearDuplicateDetector
from starwright.llm.packing import pack
from starwright.llm.tables import BENCHMARK, DOCUMENTS, is_held_out
from starwright.llm.tokens import tokenize_documents
from starwright.sources.scratch import scratch_scope

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which fewer than half of the words belong to languages learned from ``lang``.

    Null texts and texts with no letters are dropped too; mixtures of learned languages are kept. If there are
    no language labels to train on, only texts with no letters are dropped.
    """
    docs = docs.select(DOCUMENTS.columns())
    model = LanguageMixtureModel.fit(docs.where(~is_held_out()))
    if len(model.languages) == 1:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.identify("text")["known_share"] >= MIN_LANGUAGE_SHARE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that lose all their lines."""
    cleaned = deduplicate_lines(docs.select(DOCUMENTS.columns()))
    return _to_documents_schema(
        cleaned.where(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; null texts are treated as empty."""
    return NearDuplicateDetector().drop(docs.select(DOCUMENTS.columns()))


def cut_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated; null texts are kept."""
    return _to_documents_schema(
        Decontaminator(BENCHMARK.read(spark, sf_dir)).remove(
            docs.select(DOCUMENTS.columns())
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1,024-token sequence.

    A null or empty text produces only the EOS token.
    """
    return pack(
        tokenize_documents(docs, SEQUENCE_LENGTH, EOS_TOKEN_ID),
        SEQUENCE_LENGTH,
        ["doc_id", "start"],
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the materialized result of the first ``num_stages`` stages, releasing all intermediate results."""
    if not num_stages:
        return DOCUMENTS.read(spark, sf_dir)
    name, stage = STAGES[num_stages - 1]
    with scratch_scope() as scope:
        return scope.keep(
            stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir), name
        )


def _to_documents_schema(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENTS.columns()
    )
