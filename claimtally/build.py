"""Build, publish and test both output tables with a shared schema and run timestamp."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimtally.concurrency import run_concurrently
from claimtally.functions.expressions import literal, alias_exprs
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.operators.data_tests import SUMMARY_TESTS, VALIDITY_TESTS, TableTests
from claimtally.operators.groups import GROUP_MONTH_KEY
from claimtally.operators.joins import union_by_name
from claimtally.operators.rollups import SELECT_ALL, Selection
from claimtally.operators.summary import monthly_summary
from claimtally.operators.validity import compute_monthly_validity
from claimtally.outputs import Outputs
from claimtally.sources.catalog import OutputSchema, get_column_metadata
from claimtally.sources.csv_extract import write_extract
from claimtally.sources.output_tables import SUMMARY_TABLE, VALIDITY_TABLE, OutputTable
from claimtally.sources.warehouse import Warehouse


def load_medical_lines(warehouse: Warehouse) -> DataFrame:
    """Load the input medical lines and prepare them for code validation."""
    return prepare_coded_lines(warehouse.input_medical)


def load_claim_lines(warehouse: Warehouse) -> DataFrame:
    """Load the input medical and pharmacy lines and prepare them for code validation."""
    return prepare_coded_lines(warehouse.input_medical, warehouse.input_pharmacy)


def compute_summary(
    warehouse: Warehouse, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the monthly summary for ``selection``, filtering the inputs to the rows it depends on."""
    input_selection = selection.with_both_blanks()
    member_months, medical, calendar = run_concurrently(
        warehouse.spark,
        lambda: warehouse.member_months,
        lambda: warehouse.core_medical,
        lambda: warehouse.calendar,
    )
    return selection.apply(
        monthly_summary(
            input_selection.apply(member_months),
            input_selection.apply(medical),
            calendar,
        )
    )


def compute_validity(
    warehouse: Warehouse,
    selection: Selection = SELECT_ALL,
    per_listing: bool = True,
    by: Sequence[str] = GROUP_MONTH_KEY,
) -> DataFrame:
    """Compute the code validity table for ``selection``. Pass ``by`` to aggregate to a coarser grain."""
    lines, code_lists, calendar = run_concurrently(
        warehouse.spark,
        lambda: load_claim_lines(warehouse),
        lambda: warehouse.code_lists,
        lambda: warehouse.calendar,
    )
    return compute_monthly_validity(
        selection.apply(lines), code_lists, calendar, per_listing, by
    )


def resolve_run_timestamp(last_run: str | None = None) -> str:
    """Return ``last_run``, defaulting to the current UTC time."""
    return last_run or str(datetime.now(UTC))


def with_run_timestamp(rows: DataFrame, run_timestamp: str) -> DataFrame:
    """Add the run timestamp as the ``last_run`` column."""
    return rows.withColumn("last_run", lit(run_timestamp))


def build_summary(
    warehouse: Warehouse, schema: OutputSchema, last_run: str | None = None
) -> DataFrame:
    """Publish only the monthly summary and return the published table."""
    run_timestamp = resolve_run_timestamp(last_run)
    return _publish(
        schema,
        SUMMARY_TABLE,
        with_run_timestamp(compute_summary(warehouse), run_timestamp),
    )


def build_validity(
    warehouse: Warehouse, schema: OutputSchema, last_run: str | None = None
) -> DataFrame:
    """Publish only the code validity table and return the published table."""
    run_timestamp = resolve_run_timestamp(last_run)
    return _publish(
        schema,
        VALIDITY_TABLE,
        with_run_timestamp(compute_validity(warehouse), run_timestamp),
    )


@dataclass(frozen=True)
class BuildResult(Outputs):
    """The two tables published by a completed build."""

    schema_name: str
    last_run: str

    def dictionary(self) -> DataFrame:
        """Return a data dictionary with each column's position, type, tests, null count and catalog descriptions."""
        return union_by_name(
            self._dictionary(SUMMARY_TESTS, self.summary),
            self._dictionary(VALIDITY_TESTS, self.validity),
        )

    def report(self) -> DataFrame:
        """Return one row per table with its row count, month range and number of failed tests."""
        table_dfs = [
            table.selectExpr(
                f"{literal(name)} as table_name",
                "year_month_int",
                f"{line_count_column} as claim_lines",
            )
            for name, table, line_count_column in (
                (SUMMARY_TABLE.name, self.summary, "claim_lines"),
                (VALIDITY_TABLE.name, self.validity, "claim_lines_total"),
            )
        ]
        aggregates = alias_exprs(
            row_count="count_if(passed is null)",
            first_month="min(year_month_int)",
            last_month="max(year_month_int)",
            claim_lines="coalesce(sum(claim_lines), 0)",
            tests_run="cast(count(passed) as int)",
            tests_failed="cast(count_if(not passed) as int)",
        )
        per_table = (
            union_by_name(*table_dfs, self.test_results())
            .groupBy("table_name")
            .agg(*aggregates)
        )
        return with_run_timestamp(
            per_table.selectExpr(f"{literal(self.schema_name)} as schema_name", "*"),
            self.last_run,
        )

    def _dictionary(self, tests: TableTests, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        full_name = f"{self.schema_name}.{tests.table_name}"
        required_columns = {
            test.column for test in tests.row_tests if test.name == "not_null"
        }
        table_description = spark.catalog.getTable(full_name).description
        entries = ", ".join(
            f"""struct({literal(name)} as column_name, {position} as column_position, {literal(data_type)} as data_type,
                {name in tests.grain} as in_grain, {name in required_columns} as is_required, count(*) as row_count,
                count_if({name} is null) as null_count, {literal(table_description)} as table_description,
                {literal(column_description)} as column_description)"""
            for position, (name, data_type, column_description) in enumerate(
                get_column_metadata(spark.table(full_name)), 1
            )
        )
        return rows.selectExpr(f"array({entries}) as entries").selectExpr(
            f"{literal(self.schema_name)} as schema_name",
            f"{literal(tests.table_name)} as table_name",
            "inline(entries)",
            f"{literal(f'{self.schema_name}/{tests.table_name}')} as folder",
        )


def run_build(
    warehouse: Warehouse, schema: OutputSchema, last_run: str | None = None
) -> BuildResult:
    """Build and publish both tables.

    All inputs are validated before anything is written. Each table is replaced atomically, so an interrupted
    build can safely be rerun.
    """
    run_timestamp = resolve_run_timestamp(last_run)
    steps = (
        partial(_publish, schema, table, df)
        for table, df in _compute_output_tables(warehouse, run_timestamp)
    )
    return BuildResult(
        *run_concurrently(warehouse.spark, *steps), schema.name, run_timestamp
    )


def export_extracts(
    warehouse: Warehouse, output_dir: str, last_run: str | None = None
) -> None:
    """Build both tables and write each as CSV to a subdirectory named after the table."""
    tables = _compute_output_tables(warehouse, resolve_run_timestamp(last_run))
    run_concurrently(
        warehouse.spark,
        *(
            partial(write_extract, df, f"{output_dir}/{table.name}")
            for table, df in tables
        ),
    )


def _compute_output_tables(
    warehouse: Warehouse, run_timestamp: str
) -> list[tuple[OutputTable, DataFrame]]:
    return [
        (SUMMARY_TABLE, with_run_timestamp(compute_summary(warehouse), run_timestamp)),
        (
            VALIDITY_TABLE,
            with_run_timestamp(compute_validity(warehouse), run_timestamp),
        ),
    ]


def _publish(schema: OutputSchema, table: OutputTable, rows: DataFrame) -> DataFrame:
    return schema.publish(
        table.name, rows, table.description, table.column_descriptions
    )
