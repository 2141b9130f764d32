"""Pipeline tests on a synthetic corpus with cases for every stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starwright.llm.tables import DOCUMENTS
from starwright.llm.tokens import TOKEN
from starwright.llm.workers import ship_library
from starwright.sources.scratch import materialize
from tests.compare import collect_sorted, list_scratch_tables
from tests.llm.test_packing import read_tokenizer_definition
from tests.llm.texts import SYLLABLES, generate_prose, write_corpus


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_prose(rng, 600 if doc_id else 150) for doc_id in range(8)
    }
    benchmark_item = generate_prose(rng, 20).rstrip(".")
    unique_line = generate_prose(rng, 50)
    clean_prefix = generate_prose(rng, 50)
    dirty_texts = {
        10: generate_prose(rng, 50, "же"),
        11: None,
        12: f"{unique_line}\n{clean_texts[0][:-1]}?",
        13: clean_texts[1],
        14: f"{clean_texts[2]} {generate_prose(rng, 5)}",
        15: f"{clean_prefix} {benchmark_item}",
        16: benchmark_item,
    }
    rows = (
        [(doc_id, text, "ka") for doc_id, text in clean_texts.items()]
        + list(dirty_texts.items())
        + [(3, clean_texts[3], "ka")]
    )
    source = write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_item)])

    docs_df, removed_ids = DOCUMENTS.read(spark, source), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(
            stage(spark, docs_df.withColumn("score", F.lit("x")), source), name
        )
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name], docs_df = [
            doc_id
            for (doc_id,) in collect_sorted(
                docs_df[["doc_id"]].exceptAll(filtered_df[["doc_id"]])
            )
        ], filtered_df
    assert removed_ids == {
        "language_id": [10, 11],
        "line_dedup": [13],
        "near_dedup": [3, 14],
        "decontamination": [16],
    }
    assert docs_df.where("n_chars IS DISTINCT FROM length(text)").isEmpty()

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for chunk in packing_stage(spark, docs_df, source).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN).tolist()
        )
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == clean_texts | {12: unique_line, 15: f"{clean_prefix} "}


def test_language_filter_keeps_mix_of_known_languages(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_prose(rng, 300, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 5)
    ]
    mixed_text = " ".join(generate_prose(rng, 60, language) for language in SYLLABLES)
    unknown_language_text = "λόγος και ψυχή " * 40
    source = write_corpus(
        tmp_path,
        documents=[
            *rows,
            (20, mixed_text),
            (21, f"{unknown_language_text} {generate_prose(rng, 30)}"),
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, DOCUMENTS.read(spark, source), source
    )
    assert {row.doc_id for row in filtered_df.collect()} == {*range(len(rows)), 20}


@pytest.mark.parametrize(
    ("corpus", "is_empty"), [("awkward_texts", False), ("no_texts", True)]
)
def test_run_handles_edge_cases_and_drops_intermediate_tables(
    spark, request, corpus, is_empty
):
    ship_library(spark)
    tables_before = list_scratch_tables(spark)
    assert (
        corpus_pipeline.run(spark, request.getfixturevalue(corpus)).isEmpty()
        == is_empty
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1
