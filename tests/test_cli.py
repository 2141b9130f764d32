"""Tests for the command-line interface."""

import pytest

from starwright.catalog import JOBS
from starwright.cli import main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    job_lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert [words[0].rstrip("*") for words in job_lines] == list(JOBS)
    assert all(len(words) > 5 for words in job_lines)


def test_run_then_show(spark, awkward, tmp_path, output, capsys):
    main(
        [
            "run",
            "infer_members",
            "--source",
            awkward,
            "--output",
            output,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert "is_inferred" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() > 15

    main(["show", output])
    assert capsys.readouterr().out == "dim_product\n"
    with pytest.raises(SystemExit, match="1"):
        main(["show", output, "dim_customer"])
    assert "has no table dim_customer" in capsys.readouterr().err


def test_compact_is_idempotent(spark, awkward, output, capsys):
    main(["run", "upsert_invoice_headers", "--source", awkward, "--output", output])
    main(["compact", output])
    assert capsys.readouterr().out.endswith("Compacted batch_log, headers, revisions\n")
    main(["compact", output])
    assert capsys.readouterr().out == "Nothing to compact\n"


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "there is no job"),
        (["audit_warehouse"], "needs --output"),
        (["audit_grain", "--output", "unused"], "writes no tables"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--source", "unused"])
    assert message in capsys.readouterr().err
