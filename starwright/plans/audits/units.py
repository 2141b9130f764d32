"""Audit of inconsistent units within a measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.relational import lookup_join, union_by_name
from starwright.operators.summaries import compute_lower_medians
from starwright.sources.scratch import materialize, scratch_scope
from starwright.sources.tables import INVOICE_LINES

OUTLIER_FACTOR = 10
MIN_PRODUCT_LINES = 3


def audit_mixed_units(spark: SparkSession, source: str) -> DataFrame:
    """List lines priced at least ten times, or at most a tenth of, their product's median price.

    Such outliers suggest mixed units, such as cents instead of whole currency units. Only positive prices and
    products with at least three lines are evaluated. Only products whose minimum or maximum price is an
    outlier are joined back to the lines.
    """
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    lines = INVOICE_LINES.read(spark, source).select(
        "line_id", "product_id", "unit_price"
    )
    lines = lines.where(F.isnotnull("product_id") & (price > 0))
    with scratch_scope() as scope:
        price_counts = materialize(
            lines.distinct().groupBy("product_id", "unit_price").count(), "prices"
        )
        product_stats = union_by_name(
            [
                price_counts,
                compute_lower_medians(price_counts, ["product_id"], "unit_price"),
            ]
        ).groupBy("product_id")
        product_stats = product_stats.agg(
            F.max("median").alias("usual_price"),
            F.sum("count").alias("product_lines"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
        has_outliers = (F.col("highest") >= median_price * OUTLIER_FACTOR) | (
            F.col("lowest") * OUTLIER_FACTOR <= median_price
        )
        flagged_products = product_stats.where(
            (F.col("product_lines") >= MIN_PRODUCT_LINES) & has_outliers
        )
        flagged_products = scope.keep(
            flagged_products.drop("lowest", "highest"), "suspect-products"
        )
    outlier_type = F.when(price >= median_price * OUTLIER_FACTOR, "too_high").when(
        price * OUTLIER_FACTOR <= median_price, "too_low"
    )
    outliers = (
        lookup_join(lines, flagged_products, ["product_id"], "inner")
        .withColumn("flaw", outlier_type)
        .where(F.isnotnull("flaw"))
    )
    return outliers.distinct().withColumn(
        "ratio", price.cast("double") / median_price.cast("double")
    )
