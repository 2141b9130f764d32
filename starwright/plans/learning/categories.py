"""Impute and validate product categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.models.text_classifier import (
    TextClassifier,
    predict_out_of_fold,
    tokenize_columns,
)
from starwright.sources.store import Store
from starwright.sources.tables import PRODUCTS

FEATURE_COLUMNS = ("name", "brand", "description")


def predict_product_category(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each product's category from its text, to impute missing labels and identify incorrect ones.

    Labelled products get out-of-fold predictions. Writes ``predictions``, their held-out ``accuracy``,
    and the ``model`` trained on all labelled products, which ``load_category_model`` reads back.
    """
    products = PRODUCTS.read(spark, source).select(
        "product_id", "category", tokenize_columns(FEATURE_COLUMNS).alias("words")
    )
    scored_products, classifier = predict_out_of_fold(
        products, "product_id", "category"
    )
    scored_products = scored_products.select(
        "product_id",
        "category",
        F.col("predicted").alias("predicted_category"),
        "confidence",
        F.coalesce("category", "predicted").alias("filled_category"),
    )
    with Store(spark, output).commit() as commit:
        commit.replace("model", classifier.weights)
        predictions = commit.replace("predictions", scored_products)
        is_correct = (F.col("category") == F.col("predicted_category")).cast("int")
        accuracy = predictions.agg(
            F.count("category").alias("labelled"), F.avg(is_correct).alias("accuracy")
        )
        commit.replace("accuracy", accuracy)
    return predictions


def load_category_model(spark: SparkSession, output: str) -> TextClassifier:
    """Load the latest classifier published to ``output``; its input is ``tokenize_columns(FEATURE_COLUMNS)``."""
    return TextClassifier(Store(spark, output).read("model"))
