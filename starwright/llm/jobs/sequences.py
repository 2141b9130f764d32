"""Job that packs documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.packing import pack
from starwright.llm.tables import DOCUMENTS
from starwright.llm.tokens import tokenize_documents

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0


def pack_documents(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Plan 1,024-token sequences, returning one row per document chunk with its position and token id checksum."""
    chunks = tokenize_documents(
        DOCUMENTS.read(spark, source), SEQUENCE_LENGTH, EOS_TOKEN_ID, tokenizer_file
    )
    chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(chunks, SEQUENCE_LENGTH, ["doc_id", "start"])
