"""Helpers for building test corpora. All words, pages and documents are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starwright.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from starwright.sources.literals import create_literal_df
from tests.warehouses import ARROW_TYPES

SYLLABLES = {
    "ka": "ka ki ko ta to na ni mu ra shi".split(),
    "ul": "ul om berg stra wen dlo ver schu ft ig".split(),
    "же": "же ло вы при ско да ну ть ба ми".split(),
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "ka"
) -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate random sentences with ``num_words`` words in total."""
    return " ".join(
        word + "." * (rng.random() < 0.1)
        for word in generate_words(rng, num_words, language)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def write_corpus(folder: Path, **rows: list[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted trailing columns are null, and omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in (DOCUMENTS, PAGES, BENCHMARK, LABELS):
        schema = pa.schema(
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, table.schema.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=False))
            for row in rows.get(table.name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table.path(str(folder)))
    return str(folder)


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(1)
    benchmark_item = generate_prose(rng, 30)
    duplicate_text = generate_prose(rng, 300)
    texts = [
        generate_prose(rng, 80, language) for language in ("ka", "ul") for _ in range(6)
    ]
    texts += [
        None,
        "",
        " \n\n",
        "12 34",
        "😀",
        "É",
        "é",
        "<|endoftext|>",
        duplicate_text,
        duplicate_text.upper(),
        f"{duplicate_text} tail",
    ]
    texts += [
        f"{generate_prose(rng, 90)} {benchmark_item}",
        generate_prose(rng, 60_000),
        "x" * 100_000,
    ]
    docs = [
        (
            doc_id,
            text,
            "ul" if 6 <= doc_id < 12 else "ka",
            "source",
            text and len(text) or 0,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        (None, duplicate_text),
        (None, None),
        (0, generate_prose(rng, 40)),
        docs[1],
        docs[1],
    ]
    page = f"<nav>Home</nav><p>{duplicate_text}</p>"
    pages = [
        (page_id, f"https://a.example/{page_id % 3}", html)
        for page_id, html in enumerate([*texts, page, page, "<"])
    ]
    pages += [
        (None, None, page),
        (None, None, None),
        (90, "no url\r\n at all", page),
        pages[0],
        pages[-2],
    ]
    labels = [(i, i % 2, i % 3) for i in range(20)] + [
        (None, 1, 1),
        (1, None, None),
        (3, 0, 0),
    ]
    benchmark = [
        (10, benchmark_item),
        (9, benchmark_item),
        (9, benchmark_item),
        (None, "É"),
        (3, None),
        (4, ""),
        (5, "12, 34"),
    ]
    return {"documents": docs, "pages": pages, "labels": labels, "benchmark": benchmark}
