"""The command line: build or test the two output tables, or list and run any other job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from claimtally.build import run_build
from claimtally.operators.data_tests import ALL_COLUMNS
from claimtally.operators.rollups import Selection
from claimtally.outputs import Outputs
from claimtally.plans import (
    builds,
    code_quality,
    cost,
    estimates,
    learning,
    linkage,
    membership,
    reconciliation,
    refresh,
    streams,
    views,
)
from claimtally.session import build_session
from claimtally.sources.catalog import OutputSchema
from claimtally.sources.csv_extract import write_extract
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse

JOB_MODULES = (
    builds,
    views,
    reconciliation,
    membership,
    cost,
    code_quality,
    refresh,
    streams,
    linkage,
    estimates,
    learning,
)

NULL_CHOICE = "(null)"
_PUBLISHED_HELP = "folder with the two output tables as Parquet or CSV, each in the subfolder of its name"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build(arguments: argparse.Namespace) -> int:
    spark = build_session()
    tables = {name: spark.table(table) for name, table in arguments.table}
    schema = OutputSchema(spark, arguments.schema_prefix, arguments.output)
    build_result = run_build(
        Warehouse(spark, arguments.input, tables), schema, arguments.last_run
    )
    print(f"published {schema.name} in {schema.location}")
    return _report_tests(build_result, arguments)


def _test(arguments: argparse.Namespace) -> int:
    return _report_tests(Outputs.open(build_session(), arguments.published), arguments)


def _report_tests(outputs: Outputs, arguments: argparse.Namespace) -> int:
    violation_tables = outputs.store_violations(f"{arguments.output}/violations")
    failed_tests = outputs.test_results().filter("not passed").collect()
    for table, test, column, violations, _ in failed_tests:
        (path,) = violation_tables[table].paths(
            [f"{test}-{column}".removesuffix(f"-{ALL_COLUMNS}")]
        )
        print(
            f"failed: {table} {test}({column}), {violations} violations, rows in {path}"
        )
    return 1 if failed_tests and arguments.strict else 0


def _list(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    spark = build_session()
    job = discover_jobs()[arguments.job]
    options = {
        "output_dir": arguments.output,
        "schema_prefix": arguments.schema_prefix,
        "last_run": arguments.last_run,
        "published": arguments.published,
        "selection": Selection(arguments.data_source, arguments.payer, arguments.plan),
    }
    job_parameters = inspect.signature(job).parameters
    if options["selection"] != Selection() and "selection" not in job_parameters:
        raise SystemExit(
            f"{arguments.job} cannot be narrowed to feeds, payers or plans"
        )
    if arguments.published and "published" not in job_parameters:
        raise SystemExit(f"{arguments.job} needs the input tables")
    result = job(
        spark,
        arguments.input,
        **{name: value for name, value in options.items() if name in job_parameters},
    )
    location = f"{arguments.output}/results/{arguments.job}"
    print(
        write_extract(result, f"{location}-csv")
        if arguments.csv
        else _write(result, location)
    )
    return 0


def _write(df: DataFrame, location: str) -> str:
    """Overwrite the table at ``location`` and return its data directory."""
    table = StoredTable(df.sparkSession, location)
    table.overwrite(df)
    return table.paths()[0]


def _choice(text: str) -> str | None:
    return None if text == NULL_CHOICE else text


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder for everything that is written"
    )
    output_options.add_argument(
        "--schema-prefix", help="publish to PREFIX_data_quality instead of data_quality"
    )
    output_options.add_argument(
        "--last-run", help="run stamp; the start of the run in UTC by default"
    )

    parser = argparse.ArgumentParser(prog="claimtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    test_options = argparse.ArgumentParser(add_help=False)
    test_options.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a data test fails"
    )

    build_parser = subparsers.add_parser(
        "build",
        parents=[output_options, test_options],
        help="build, publish and test the output tables",
    )
    build_parser.add_argument(
        "--input", help="folder with the input tables as NAME.parquet"
    )
    build_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TABLE"),
        help="read NAME from the catalog",
    )
    build_parser.set_defaults(command=_build)

    test_parser = subparsers.add_parser(
        "test",
        parents=[test_options],
        help="test published tables or extracts without a rebuild",
    )
    test_parser.add_argument("--published", required=True, help=_PUBLISHED_HELP)
    test_parser.add_argument(
        "--output", required=True, help="folder for the violating rows"
    )
    test_parser.set_defaults(command=_test)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_options],
        help="run a job and print the folder of its result",
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder with the input tables as NAME.parquet"
    )
    source_group.add_argument("--published", help=_PUBLISHED_HELP)
    run_parser.add_argument(
        "--csv",
        action="store_true",
        help="write CSV instead of Parquet; refuses identifier columns",
    )
    for column in ("data-source", "payer", "plan"):
        run_parser.add_argument(
            f"--{column}",
            nargs="+",
            type=_choice,
            help=f"values to select; {NULL_CHOICE} selects null",
        )
    run_parser.set_defaults(command=_run)
    return parser
