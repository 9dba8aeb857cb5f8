"""End-to-end tests for the full build through the Python API and the CLI."""

import re
from datetime import UTC, datetime
from functools import partial

import pytest

from claimtally import cli
from claimtally.build import run_build
from claimtally.plans import builds, builds_sql
from claimtally.plans.shared_sql import SUMMARY, VALIDITY
from claimtally.sources.catalog import OutputSchema
from claimtally.sources.schemas import SchemaError
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, query, rows_of
from tests.interruption import run_with_injected_failures


def test_interrupted_build_completes_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    started_at = datetime.now(UTC)
    build = partial(
        builds.full_build_run, spark, awkward_dir, str(tmp_path), schema_prefix="audit"
    )
    report = rows_of(run_with_injected_failures(build, monkeypatch))

    last_run = report[0][-1]
    assert started_at <= datetime.fromisoformat(last_run) <= datetime.now(UTC)
    expected = []
    for name, sql, line_count_col in (
        ("monthly_summary", SUMMARY, "claim_lines"),
        ("mapping_validity_monthly", VALIDITY, "claim_lines_total"),
    ):
        published_df = spark.table(f"audit_data_quality.{name}")
        assert_matches_sql(
            published_df,
            awkward_dir,
            f"select *, '{last_run}' as last_run from ({sql})",
        )
        stats_sql = f"select count(*), min(year_month_int), max(year_month_int), sum({line_count_col}) from ({sql})"
        test_results_sql = (
            f"({builds_sql.OUTPUT_DATA_TESTS}) where table_name = '{name}'"
        )
        test_counts_sql = (
            f"select count(*), count_if(not passed) from {test_results_sql}"
        )
        metrics = (
            query(awkward_dir, stats_sql)[0] + query(awkward_dir, test_counts_sql)[0]
        )
        expected.append(("audit_data_quality", name, *metrics, last_run))
    assert_same_rows(report, expected)


def test_invalid_input_schema_fails_before_any_write(spark, awkward_dir, tmp_path):
    pharmacy_df = Warehouse(spark, awkward_dir).input_pharmacy.drop("ndc_code")
    warehouse = Warehouse(spark, awkward_dir, {"input_pharmacy_claim": pharmacy_df})
    with pytest.raises(SchemaError, match="ndc_code is missing"):
        run_build(warehouse, OutputSchema(spark, "refused", str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_build_command_reads_catalog_tables_and_reports_failed_tests(
    spark, awkward_dir, tmp_path, capsys
):
    Warehouse(spark, awkward_dir).member_months.filter(
        "data_source = 'north_feed'"
    ).createOrReplaceTempView("north")
    args = [
        "--input",
        awkward_dir,
        "--table",
        "member_months",
        "north",
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main(
            [
                "build",
                *args,
                "--schema-prefix",
                "cli",
                "--last-run",
                "today",
                "--strict",
            ]
        )
        == 1
    )
    failure = re.search(
        r"mapping_validity_monthly not_null\(data_source\), (\d+) .* in (.*)",
        capsys.readouterr().out,
    )
    assert rows_of(spark.read.parquet(failure[2]).groupBy("data_source").count()) == [
        (None, int(failure[1]))
    ]
    published_df = (
        spark.table("cli_data_quality.monthly_summary")
        .select("data_source", "last_run")
        .distinct()
    )
    assert rows_of(published_df) == [("north_feed", "today")]


def test_run_command_writes_filtered_result(spark, awkward_dir, tmp_path, capsys):
    args = ["--input", awkward_dir, "--output", str(tmp_path), "--plan", "(null)"]
    assert cli.main(["run", "summary_filtered", *args]) == 0
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_matches_sql(
        result_df, awkward_dir, f"select * from ({SUMMARY}) where plan is null"
    )
    with pytest.raises(SystemExit, match="cannot be narrowed"):
        cli.main(["run", "split_claims", *args])


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.discover_jobs()
    )
