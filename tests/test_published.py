"""Test discovery, data tests, releases and views of published output tables, plus claim repairs."""

import json
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from claimtally import cli
from claimtally.build import load_claim_lines
from claimtally.operators.code_worklists import suggest_format_repairs
from claimtally.operators.rollups import Selection, compute_exact_ratios
from claimtally.outputs import Outputs
from claimtally.plans import (
    builds,
    builds_sql,
    code_quality,
    code_quality_sql,
    examples,
    shared_sql,
    views,
    views_sql,
)
from claimtally.sources.csv_extract import write_extract
from claimtally.sources.output_tables import SUMMARY_TABLE, VALIDITY_TABLE
from claimtally.sources.schemas import SchemaError
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, query, rows_of


@pytest.fixture(scope="module")
def destination(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    for run_timestamp in ("earlier", examples.LAST_RUN_TIMESTAMP):
        builds.output_catalog(
            spark, awkward_dir, str(output_dir), last_run=run_timestamp
        )
    return output_dir


@pytest.fixture
def published(destination, monkeypatch):
    """Return the directory of the two published tables, and fail the test if any input table is opened."""
    monkeypatch.setattr(
        Warehouse, "table", lambda _, spec: pytest.fail(f"{spec.name} was opened")
    )
    return str(destination / "data_quality")


def test_data_dictionary_points_external_readers_to_current_rows_only(destination):
    dictionary = pq.read_table(
        destination / "data_quality" / "data_dictionary"
    ).to_pylist()
    assert len(dictionary) == 34
    assert [
        sum(entry[flag] for entry in dictionary) for flag in ("in_grain", "is_required")
    ] == [9, 13]
    for entry in dictionary:
        table = pq.read_table(destination / entry["folder"])
        specs = {t.name: t for t in (SUMMARY_TABLE, VALIDITY_TABLE)}
        column = table.column_names[entry["column_position"] - 1]
        assert column == entry["column_name"]
        assert (len(table), table[column].null_count) == (
            entry["row_count"],
            entry["null_count"],
        )
        assert table["last_run"].unique().to_pylist() == [examples.LAST_RUN_TIMESTAMP]
        assert entry["table_description"] == specs[entry["table_name"]].description
        assert (entry["data_type"], entry["column_description"]) == specs[
            entry["table_name"]
        ].columns[column]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (views.summary_filtered, shared_sql.SUMMARY),
        (views.validity_filtered, shared_sql.VALIDITY),
        (views.summary_trend, views_sql.SUMMARY_TREND),
        (views.validity_trend, views_sql.VALIDITY_TREND),
        (views.summary_rollup, views_sql.SUMMARY_ROLLUP),
        (views.validity_rollup, views_sql.VALIDITY_ROLLUP),
        (builds.output_data_tests, builds_sql.OUTPUT_DATA_TESTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_published_tables_give_same_results_without_reading_inputs(
    spark, awkward_dir, published, job, sql
):
    assert_matches_sql(job(spark, None, published=published), awkward_dir, sql)


def test_cli_test_command_writes_violating_rows(published, tmp_path, capsys):
    assert (
        cli.main(
            ["test", "--published", published, "--output", str(tmp_path), "--strict"]
        )
        == 1
    )
    (line,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "monthly_summary unique(*)" in line
    ]
    duplicates = pq.read_table(line.split("rows in file:")[1]).select(
        ["data_source", "payer", "plan", "year_month"]
    )
    counts = Counter(map(json.dumps, duplicates.to_pylist()))
    assert f" {len(counts)} violations" in line and min(counts.values()) > 1


def test_release_includes_only_passing_feeds_and_overwrites_previous_release(
    spark, published, tmp_path
):
    outputs = Outputs.open(spark, published)

    def build_feed_df(template_df, *feeds):
        row = template_df.first().asDict()
        return spark.createDataFrame(
            [{**row, "data_source": feed} for feed in feeds], template_df.schema
        )

    def run_release(summary_feeds, validity_feeds):
        tables = Outputs(
            build_feed_df(outputs.summary, *summary_feeds),
            build_feed_df(outputs.validity, *validity_feeds),
        )
        report_df = tables.release(str(tmp_path)).filter(
            f"table_name = '{SUMMARY_TABLE.name}'"
        )
        released_feeds = [
            sorted(pq.read_table(tmp_path / t.name)["data_source"].to_pylist())
            for t in (SUMMARY_TABLE, VALIDITY_TABLE)
        ]
        return (
            dict(rows_of(report_df.select("data_source", "released_rows"))),
            released_feeds,
        )

    assert run_release(["a", "b", "", None], ["a", "b", "b"]) == (
        {"a": 1, "b": 0, "": 1, None: 0},
        [["", "a"], ["a"]],
    )
    assert run_release(["a", "a", "b"], ["a"]) == ({"a": 0, "b": 1}, [["b"], []])


def test_external_extract_is_read_by_header_and_rejected_if_column_is_missing(
    spark, published, tmp_path
):
    columns = ["remark", *reversed(SUMMARY_TABLE.columns)]
    (tmp_path / SUMMARY_TABLE.name).mkdir()
    (tmp_path / SUMMARY_TABLE.name / "edited.csv").write_text(
        f"{','.join(columns)}\n{'2,' * (len(columns) - 3)}\"\",,feed\n"
    )
    filtered_df = views.summary_filtered(
        spark, None, Selection(payers=[None], plans=[""]), str(tmp_path)
    )
    assert rows_of(filtered_df.select("data_source", "paid_amount")) == [
        ("feed", Decimal("2.00"))
    ]

    write_extract(
        SUMMARY_TABLE.read(spark, published).drop("claims"),
        str(tmp_path / "short" / SUMMARY_TABLE.name),
    )
    with pytest.raises(SchemaError, match="lacks the columns claims$"):
        views.summary_trend(spark, None, published=str(tmp_path / "short"))


def test_exact_ratios_round_halves_away_from_zero(spark):
    cases = {
        ("0.01", 20_000): "0.000001",
        ("-0.01", 20_000): "-0.000001",
        ("0.01", 20_001): "0",
        ("4999999999.99", 10**16): "0",
        ("9999999999999999.99", 3): "3333333333333333.33",
        ("1", 0): None,
    }
    rows = [
        (i, 202401, Decimal(numerator), denominator)
        for i, (numerator, denominator) in enumerate(cases)
    ]
    operands_df = spark.createDataFrame(
        rows, "number int, year_month_int int, above decimal(28,2), below long"
    )
    ratios_df = compute_exact_ratios(
        operands_df, ["number"], {"share": ("above", "below")}
    ).filter("year_month_int is null")
    assert [row.ratio for row in sorted(ratios_df.collect())] == [
        ratio and Decimal(ratio) for ratio in cases.values()
    ]


def test_repairs_are_persisted_and_logged_and_leave_no_repairable_codes(
    spark, awkward_dir, tmp_path
):
    lines_df = code_quality.claim_repair_run(spark, awkward_dir, str(tmp_path))
    (repaired_field_count,) = lines_df.groupBy().sum("repaired_fields").first()
    names = ("input_medical_claim", "input_pharmacy_claim", "changes")
    medical_df, pharmacy_df, change_log_df = (
        StoredTable(spark, str(tmp_path / "repaired" / name)).read() for name in names
    )
    inputs = Warehouse(spark, awkward_dir)
    assert (medical_df.dtypes, pharmacy_df.dtypes) == (
        inputs.input_medical.dtypes,
        inputs.input_pharmacy.dtypes,
    )

    repair_counts_sql = f"""select field_name, code, repaired_code, sum(claim_lines)
        from ({code_quality_sql.INVALID_CODE_REPAIRS}) group by all"""
    expected = sorted(query(awkward_dir, repair_counts_sql))
    assert (
        sorted(
            rows_of(change_log_df.groupBy("field_name", "old_code", "new_code").count())
        )
        == expected
    )
    assert repaired_field_count == sum(row[-1] for row in expected)

    repaired_inputs = Warehouse(
        spark, awkward_dir, dict(zip(names, (medical_df, pharmacy_df), strict=False))
    )
    assert suggest_format_repairs(
        load_claim_lines(repaired_inputs), repaired_inputs.code_lists
    ).isEmpty()
    ((invalid_before,),) = query(
        awkward_dir, f"select sum(invalid_claim_lines) from ({shared_sql.VALIDITY})"
    )
    assert (
        sum(
            pq.read_table(tmp_path / "repaired" / VALIDITY_TABLE.name)[
                "invalid_claim_lines"
            ].to_pylist()
        )
        < invalid_before
    )
