"""Corpus table schemas and the training/held-out document split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

_FOLDS, _HELD_OUT_FOLD = 4, 2


def is_held_out() -> Column:
    """Return whether a document is excluded from training: a deterministic quarter of the ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _FOLDS == _HELD_OUT_FOLD, F.lit(True)
    )
