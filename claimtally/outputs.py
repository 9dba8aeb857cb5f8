"""Test, release and review the two output tables after they are built. This module never reads an input table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimtally.concurrency import run_concurrently
from claimtally.functions.expressions import literal, alias_exprs
from claimtally.operators.data_tests import SUMMARY_TESTS, VALIDITY_TESTS, TableTests
from claimtally.operators.joins import lookup_join, union_by_name
from claimtally.operators.rollups import Selection, compute_exact_ratios
from claimtally.operators.summary import SUMMARY_FRACTIONS
from claimtally.operators.validity import VALIDITY_FRACTIONS
from claimtally.sources.output_tables import SUMMARY_TABLE, VALIDITY_TABLE
from claimtally.sources.report_folder import read_report, write_report
from claimtally.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Outputs:
    """The monthly summary and the code validity table."""

    summary: DataFrame
    validity: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Outputs":
        """Read both tables from a directory containing a published schema, a release or CSV extracts."""
        return cls(
            *run_concurrently(
                spark,
                *(
                    partial(table.read, spark, location)
                    for table in (SUMMARY_TABLE, VALIDITY_TABLE)
                ),
            )
        )

    def test_results(self) -> DataFrame:
        """Return the results of all 16 data tests."""
        return union_by_name(*(tests.results(df) for tests, df in self._tested))

    def test_failures(self) -> DataFrame:
        """Return the groups and months that fail a data test."""
        return union_by_name(
            *(tests.failures(df) for tests, df in reversed(self._tested))
        )

    def store_violations(self, location: str) -> dict[str, StoredTable]:
        """Write each table's violating rows, with one ``TEST-COLUMN`` or ``TEST`` partition per failed test."""

        def write_violations(
            tests: TableTests, df: DataFrame
        ) -> tuple[str, StoredTable]:
            partition_expr = "concat_ws('-', test_name, nullif(column_name, '*'))"
            violations_table = StoredTable(
                df.sparkSession, f"{location}/{tests.table_name}", partition_expr
            )
            violations_table.overwrite(tests.violations(df))
            return tests.table_name, violations_table

        return dict(
            run_concurrently(
                self.summary.sparkSession,
                *(partial(write_violations, *args) for args in self._tested),
            )
        )

    def release(self, location: str) -> DataFrame:
        """Copy the rows of feeds that pass every test in both tables, overwriting any previous release.

        Returns the failing and released row counts per table and feed.
        """
        per_feed = union_by_name(*(tests.per_feed(df) for tests, df in self._tested))
        passes_all_tests = "every(duplicate_rows + null_rows + bad_rate_rows = 0) over (partition by data_source)"
        release_status = per_feed.select("*", *alias_exprs(released=passes_all_tests))
        passing_feeds = release_status.filter("released").select("data_source")

        def release_table(tests: TableTests, df: DataFrame) -> DataFrame:
            path = write_report(
                lookup_join(df, passing_feeds, ["data_source"], "left_semi"),
                f"{location}/{tests.table_name}",
            )
            released_df = read_report(df.sparkSession, path)
            return released_df.groupBy(
                *alias_exprs(table_name=literal(tests.table_name)), "data_source"
            ).count()

        released_counts = union_by_name(
            *run_concurrently(
                self.summary.sparkSession,
                *(partial(release_table, *args) for args in self._tested),
            )
        )
        return lookup_join(
            release_status, released_counts, ["data_source", "table_name"]
        ).selectExpr(
            "* except (count, last_run)",
            "coalesce(count, 0) as released_rows",
            "last_run",
        )

    def review(self, selections: Mapping[str, Selection]) -> DataFrame:
        """Compute both tables' monthly and overall ratios per named selection, with exact numerators and denominators."""
        tables = (
            (
                SUMMARY_TABLE.name,
                self.summary.selectExpr("*", "string(null) as field_name"),
                SUMMARY_FRACTIONS,
            ),
            (VALIDITY_TABLE.name, self.validity, VALIDITY_FRACTIONS),
        )

        def compute_table_ratios(
            name: str, df: DataFrame, fractions: Mapping[str, tuple[str, str]]
        ) -> DataFrame:
            filtered_dfs = (
                selection.apply(df).select(
                    "*",
                    *alias_exprs(selection=literal(label), table_name=literal(name)),
                )
                for label, selection in selections.items()
            )
            return compute_exact_ratios(
                union_by_name(*filtered_dfs),
                ("selection", "table_name", "field_name"),
                fractions,
            )

        return union_by_name(*(compute_table_ratios(*table) for table in tables))

    @property
    def _tested(self) -> list[tuple[TableTests, DataFrame]]:
        return [(SUMMARY_TESTS, self.summary), (VALIDITY_TESTS, self.validity)]
