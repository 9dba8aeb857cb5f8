"""Command-line interface for the text jobs: apply one operator to a corpus and write its report."""

import argparse
import inspect
from collections.abc import Sequence

from claimtally.llm import jobs
from claimtally.session import build_session
from claimtally.sources.stored_table import StoredTable

JOBS = (
    jobs.token_counts,
    jobs.quality_report,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.personal_data_report,
    jobs.secret_report,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.source_mix,
    jobs.token_round_trip,
)

_OPTION_HELP = {
    "tokenizer_dir": "folder with the vocabulary files; TOKENIZER_DIR by default",
    "cache_dir": "folder that keeps the counts from one run to the next",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its output directory."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "input", "output")
    )
    spark = build_session()
    output_table = StoredTable(spark, f"{output_dir}/{job.__name__}")
    output_table.overwrite(job(spark, data_dir, **options))
    print(*output_table.paths())


def add_directory_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the ``--input`` and ``--output`` arguments shared by all text commands."""
    parser.add_argument(
        "--input", required=True, help="folder with the table documents.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the results")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m claimtally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        add_directory_arguments(job_parser)
        for name in inspect.signature(job).parameters:
            if name in _OPTION_HELP:
                job_parser.add_argument(
                    f"--{name.replace('_', '-')}", help=_OPTION_HELP[name]
                )
        job_parser.set_defaults(job=job)
    return parser
