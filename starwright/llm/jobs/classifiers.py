"""Jobs that train a classifier on 75% of the documents and run inference on all of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.language import LanguageMixtureModel
from starwright.llm.quality import QualityModel
from starwright.llm.tables import DOCUMENTS, LABELS, is_held_out
from starwright.llm.toxicity import OrdinalToxicityModel

QUALITY_THRESHOLD = 0.7


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's primary language, that language's share of the words, and the full language mixture."""
    docs = DOCUMENTS.read(spark, source)
    model = LanguageMixtureModel.fit(docs.where(~is_held_out()))
    return _classify_documents(docs, model.identify("text")).withColumnRenamed(
        "language", "lang_pred"
    )


def grade_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's expected severity on the ``labels.toxic`` scale; any grade above 0 is toxic."""
    docs = DOCUMENTS.read(spark, source)
    model = OrdinalToxicityModel.fit(
        docs, LABELS.read(spark, source).where(~is_held_out()), "toxic"
    )
    return _classify_documents(docs, model.grade("text")).withColumn(
        "toxic", F.col("grade") > 0
    )


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is high quality from its text and ``n_chars``; 0.7 or more passes."""
    docs = DOCUMENTS.read(spark, source)
    model = QualityModel.fit(
        docs,
        LABELS.read(spark, source).where(~is_held_out()),
        "quality",
        metadata=["n_chars"],
    )
    scored = _classify_documents(docs, F.struct(model.score("text").alias("score")))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _classify_documents(docs: DataFrame, prediction: Column) -> DataFrame:
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", is_held_out().alias("held_out"), "found.*"
    )
