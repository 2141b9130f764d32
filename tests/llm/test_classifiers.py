"""Tests for the language, toxicity and quality models on held-out texts. The languages and insults are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.jobs.classifiers import (
    grade_toxicity,
    identify_languages,
    score_quality,
)
from starwright.llm.language import LanguageMixtureModel
from starwright.llm.quality import FactorisationMachine, QualityModel
from starwright.llm.tables import DOCUMENTS, LABELS, is_held_out
from starwright.llm.toxicity import OrdinalToxicityModel
from starwright.llm.training import SparseMatrix, sample_labelled_rows
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal, collect_sorted
from tests.llm.texts import (
    make_documents_df,
    generate_prose,
    generate_words,
    write_corpus,
)


def test_recovers_language_mixtures_and_ignores_isolated_foreign_words(spark):
    rng = random.Random(1)
    examples = [
        (generate_prose(rng, 300, language), language)
        for language in ("ka", "ul")
        for _ in range(5)
    ]
    examples += [(None, "xx"), ("unlabelled", None)]
    model = LanguageMixtureModel.fit(
        create_literal_df(spark, examples, "text string, lang string")
    )
    texts = [
        f"{generate_prose(rng, 60)} {generate_prose(rng, 140, 'ul')}",
        f"{generate_prose(rng, 500)} {generate_prose(rng, 1, 'ul')}",
        f"{generate_prose(rng, 20)} {generate_prose(rng, 180, 'же')}",
        *[None, "", "12 + 3 😀"],
    ]
    predictions = (
        make_documents_df(spark, enumerate(texts))
        .select(model.identify("text"))
        .collect()
    )
    mixed, monolingual, unknown, *non_alphabetic = (row[0] for row in predictions)
    assert mixed.language == "ul" and dict(mixed.mixture) == pytest.approx(
        {"ul": 0.7, "ka": 0.3}, abs=0.02
    )
    assert (monolingual.language, monolingual.score, len(monolingual.mixture)) == (
        "ka",
        1,
        1,
    )
    assert unknown.language == "ka" and dict(unknown.mixture) == pytest.approx(
        {"und": 0.9, "ka": 0.1}, abs=0.02
    )
    assert [row.known_share for row in (mixed, monolingual, unknown)] == pytest.approx(
        [1, 1, 0.1], abs=0.02
    )
    assert non_alphabetic == [("und", 0, 0, [])] * 3


def test_expected_severity_tracks_four_ordinal_grades(spark):
    rng = random.Random(2)
    insults = {0: [], 1: ["dimwug"], 2: ["grobnak"], 5: ["zarfling"]}
    grades = rng.choices(list(insults), [6, 2, 1, 1], k=1200)
    texts = [
        generate_words(rng, rng.randint(10, 80)) + insults[grade] for grade in grades
    ]
    docs = make_documents_df(
        spark, enumerate(" ".join(rng.sample(text, len(text))) for text in texts)
    )
    labels = create_literal_df(
        spark, enumerate(grades[:900]), "doc_id bigint, severity int"
    )
    model = OrdinalToxicityModel.fit(
        docs.withColumn("label", F.lit("x")), labels, "severity", max_examples=800
    )
    assert list(model.grades) == list(insults) and (np.diff(model.thresholds) > 0).all()

    predictions = (
        docs.where("doc_id >= 900").select("doc_id", model.grade("text")).collect()
    )
    assert (
        np.mean(
            [prediction.grade == grades[doc_id] for doc_id, prediction in predictions]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                abs(prediction.expected_severity - grades[doc_id])
                for doc_id, prediction in predictions
            ]
        )
        < 0.1
    )
    assert all(
        sum(prediction.grade_probabilities) == pytest.approx(1)
        for _, prediction in predictions
    )


def test_factorisation_machine_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(5, 7)) * (rng.random((5, 7)) < 0.6)
    model = FactorisationMachine(
        np.ones(1), rng.normal(size=7), rng.normal(size=(3, 7))
    )
    interaction_weights = model.factors.T @ model.factors
    pairwise_sum = sum(
        interaction_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(7), 2)
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    assert model.logits(features) == pytest.approx(
        1 + dense @ model.weights + pairwise_sum
    )


def test_quality_model_learns_structure_and_metadata_interactions(spark):
    # Uppercase is good for one document type and bad for the other, which no linear model can express.
    rng = random.Random(4)
    cases = [(rng.choice(["telex", "essay"]), rng.random() < 0.5) for _ in range(600)]
    rows = [
        (
            doc_id,
            (str.upper if is_upper else str)(generate_prose(rng, 40)),
            doc_type,
            int(is_upper == (doc_type == "telex")),
        )
        for doc_id, (doc_type, is_upper) in enumerate(cases)
    ]
    docs = create_literal_df(
        spark, rows, "doc_id bigint, text string, slots string, good int"
    )
    model = QualityModel.fit(
        docs, docs.where("doc_id < 400"), "good", metadata=["slots"]
    )
    scored = docs.where("doc_id >= 400").select("good", model.score("text")).collect()
    assert np.mean([label == (score >= 0.7) for label, score in scored]) > 0.97


def test_models_return_defaults_without_training_examples(spark):
    docs = make_documents_df(spark, [(1, "some text")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    labels = create_literal_df(spark, [(2, 1)], "doc_id bigint, label int")
    predictions = docs.select(
        LanguageMixtureModel.fit(docs).identify("text")["language"],
        OrdinalToxicityModel.fit(docs, labels, "label").grade("text")[
            "expected_severity"
        ],
        QualityModel.fit(docs, labels, "label").score("text"),
    )
    assert_rows_equal(predictions, [("und", 0.0, 0.5)])


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    inputs = spark.range(100).union(spark.range(100))
    labels = spark.range(300).selectExpr("id % 150 AS key", "id AS y")
    sample = collect_sorted(sample_labelled_rows(inputs, labels, "key", "y", 10))
    assert len(sample) == 10 and all(label == key + 150 for key, label, _ in sample)
    assert_rows_equal(
        sample_labelled_rows(
            inputs.repartition(3), labels.repartition(5), "key", "y", 10
        ),
        sample,
    )


@pytest.mark.parametrize(
    ("job", "is_right", "least"),
    [
        (identify_languages, "lang_pred = lang", 0.995),
        (grade_toxicity, "grade = truth.toxic", 0.98),
        (score_quality, "predicted = quality", 0.99),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, large_sample, job, is_right, least):
    ground_truth = (
        DOCUMENTS.read(spark, large_sample)
        .join(LABELS.read(spark, large_sample), "doc_id")
        .alias("truth")
    )
    predictions = (
        job(spark, large_sample).where("held_out").join(ground_truth, "doc_id")
    )
    assert predictions.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("job", [identify_languages, grade_toxicity, score_quality])
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, small_sample, tmp_path, job
):
    def corrupt_held_out_rows(table, **overrides) -> list[tuple]:
        changes = {
            name: F.when(is_held_out(), value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
        return collect_sorted(table.read(spark, small_sample).withColumns(changes))

    docs = corrupt_held_out_rows(DOCUMENTS, lang="xx", source="xx")
    labels = corrupt_held_out_rows(LABELS, quality=0, toxic=1)
    assert_rows_equal(
        job(spark, write_corpus(tmp_path, documents=docs, labels=labels)),
        collect_sorted(job(spark, small_sample)),
    )
