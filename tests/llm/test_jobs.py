"""Tests for every corpus job on edge-case and empty tables, checked against its SQL specification if it has one."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starwright.llm.__main__ import main
from starwright.llm.jobs import classifiers, duplicates, sequences, web
from starwright.llm.tables import DOCUMENTS, PAGES
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted

JOBS_WITH_SQL_SPEC = [
    duplicates.group_exact_copies,
    duplicates.find_benchmark_leaks,
    web.archive_pages,
]
# Maps each remaining job to the output columns that must not be null.
JOBS_WITHOUT_SQL_SPEC = {
    web.extract_main_text: ["text", "n_chars"],
    sequences.pack_documents: ["length", "ids_crc32", "sequence_id", "offset"],
    classifiers.grade_toxicity: ["held_out", "expected_severity", "toxic"],
    classifiers.identify_languages: ["held_out", "lang_pred", "score"],
    classifiers.score_quality: ["held_out", "score", "predicted"],
    duplicates.group_near_copies: ["class_size", "kept"],
    duplicates.remove_repeated_lines: ["n_lines", "n_removed"],
}


def check(spark, job, source: str) -> None:
    result = job(spark, source)
    if job in JOBS_WITH_SQL_SPEC:
        assert_matches_sql(result, job, source)
        return
    key_column = result.columns[0]
    actual = result.where("start = 0") if job is sequences.pack_documents else result
    table = PAGES if key_column == "page_id" else DOCUMENTS
    assert_rows_equal(
        actual.dropna(subset=JOBS_WITHOUT_SQL_SPEC[job]).select(key_column),
        collect_sorted(table.read(spark, source).select(key_column)),
    )


@pytest.fixture(scope="module", params=["odd_sample", "awkward_texts", "no_texts"])
def outcomes(spark, request) -> dict[object, Future]:
    """Run the job checks concurrently, since small jobs leave cores idle."""
    source = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(check, spark, job, source)
            for job in [*JOBS_WITHOUT_SQL_SPEC, *JOBS_WITH_SQL_SPEC]
        }


@pytest.mark.parametrize("job", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL_SPEC)
def test_job_returns_one_complete_row_per_input_row(outcomes, job):
    outcomes[job].result()


def test_cli_writes_result(spark, awkward_texts, tmp_path, output):
    main(
        [
            "archive_pages",
            "--source",
            awkward_texts,
            "--result",
            output,
            "--output",
            str(tmp_path / "archives"),
        ]
    )
    assert_matches_sql(spark.read.parquet(output), web.archive_pages, awkward_texts)
    assert list((tmp_path / "archives").glob("*.warc.gz"))
