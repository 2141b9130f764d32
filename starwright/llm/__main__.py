"""Command-line interface to run a corpus job and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from starwright.cli import summary
from starwright.llm.jobs import classifiers, duplicates, sequences, web
from starwright.session import get_or_create_session
from starwright.sources.scratch import scratch_scope

JOBS = (
    web.extract_main_text,
    web.archive_pages,
    classifiers.identify_languages,
    classifiers.score_quality,
    classifiers.grade_toxicity,
    duplicates.group_exact_copies,
    duplicates.group_near_copies,
    duplicates.remove_repeated_lines,
    duplicates.find_benchmark_leaks,
    sequences.pack_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="python -m starwright.llm", description="Prepare text for training."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = {
        job: commands.add_parser(job.__name__, help=summary(job)) for job in JOBS
    }
    for job, command in job_parsers.items():
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--result", required=True, help="new folder in which to save the result"
        )
        command.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
    job_parsers[web.archive_pages].add_argument(
        "--output", required=True, help="new folder for the archives"
    )
    job_parsers[sequences.pack_documents].add_argument(
        "--tokenizer-file", help="default: the one in $TOKENIZER_DIR"
    )

    arguments = vars(parser.parse_args(argv))
    job, result_path, master = (
        arguments.pop(name) for name in ("job", "result", "master")
    )
    with scratch_scope():
        job(get_or_create_session(master), **arguments).write.parquet(result_path)


if __name__ == "__main__":
    main()
