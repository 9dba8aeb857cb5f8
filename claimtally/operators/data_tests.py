"""Data quality tests for the two output tables: unique grain, not-null columns and rates between 0 and 1."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.operators.groups import GROUP_MONTH_KEY
from claimtally.operators.validity import VALIDITY_COUNTS, VALIDITY_RATES

ALL_COLUMNS = "*"


@dataclass(frozen=True)
class RowTest:
    """A row-level test; ``fails`` is the SQL predicate that matches failing rows."""

    name: str
    column: str
    fails: str


def not_null(*columns: str) -> tuple[RowTest, ...]:
    """Build a not-null test for each column."""
    return tuple(RowTest("not_null", column, f"{column} is null") for column in columns)


def rate_bounds(*rate_columns: str) -> RowTest:
    """Build a test that every rate is between 0 and 1, inclusive. Null rates pass."""
    return RowTest(
        "rate_bounds",
        ALL_COLUMNS,
        " or ".join(f"{column} not between 0 and 1" for column in rate_columns),
    )


@dataclass(frozen=True)
class TableTests:
    """A table's test suite: a uniqueness test on ``grain`` plus ``row_tests``, all evaluated in one pass."""

    table_name: str
    grain: tuple[str, ...]
    row_tests: tuple[RowTest, ...]

    def results(self, df: DataFrame) -> DataFrame:
        """Return one row per test with its ``violations`` count and ``passed`` flag."""
        count_exprs = [f"('unique', '{ALL_COLUMNS}', count_if(row_count > 1))"] + [
            f"({to_sql_literals([test.name, test.column])}, coalesce(sum(failed_{index}), 0))"
            for index, test in enumerate(self.row_tests)
        ]
        return (
            self._per_grain(df)
            .selectExpr(f"array({', '.join(count_exprs)}) as results")
            .selectExpr(
                self._name_column,
                "inline(results) as (test_name, column_name, violations)",
            )
            .selectExpr("*", "violations = 0 as passed")
        )

    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per test name and failing grain key, with the row count for that key."""
        failure_exprs = ["if(row_count > 1, 'unique', null)"] + [
            f"if(failed_{index} > 0, {literal(test.name)}, null)"
            for index, test in enumerate(self.row_tests)
        ]
        return self._per_grain(df).selectExpr(
            self._name_column,
            f"explode(array_distinct(array_compact(array({', '.join(failure_exprs)})))) as test_name",
            *self.grain,
            "row_count",
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each input row once per test it fails, with ``test_name`` and ``column_name`` added."""
        violations_sql = ", ".join(
            f"if({test.fails}, struct({literal(test.name)} as test_name, {literal(test.column)} as column_name), null)"
            for test in self._all_tests
        )
        return self._with_repeats(df).selectExpr(
            *df.columns, f"inline(array_compact(array({violations_sql})))"
        )

    def violating_rows(
        self, df: DataFrame, test_name: str, column: str = ALL_COLUMNS
    ) -> DataFrame:
        """Return the input rows that fail the given test."""
        for test in self._all_tests:
            if (test.name, test.column) == (test_name, column):
                return self._with_repeats(df).filter(test.fails).select(*df.columns)
        raise LookupError(f"{self.table_name} has no test {test_name} of {column}")

    def per_feed(self, df: DataFrame) -> DataFrame:
        """Return each source's row count, failing row count per test name and latest ``last_run``."""

        def build_failure_count(test_name: str) -> str:
            return f"count_if({' or '.join(test.fails for test in self._all_tests if test.name == test_name) or 'false'})"

        agg_exprs = alias_exprs(
            row_count="count(*)",
            duplicate_rows=build_failure_count("unique"),
            null_rows=build_failure_count("not_null"),
            bad_rate_rows=build_failure_count("rate_bounds"),
            last_run="max(last_run)",
        )
        return (
            self._with_repeats(df)
            .groupBy("data_source")
            .agg(*agg_exprs)
            .selectExpr(self._name_column, "*")
        )

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        # Window partitions stay small: even with every spelling variant, a grain key has at most a few dozen rows.
        return df.selectExpr(
            "*",
            f"count(*) over (partition by {', '.join(self.grain)}) > 1 as is_repeated",
        )

    @property
    def _all_tests(self) -> tuple[RowTest, ...]:
        return RowTest("unique", ALL_COLUMNS, "is_repeated"), *self.row_tests

    @property
    def _name_column(self) -> str:
        return f"{literal(self.table_name)} as table_name"

    def _per_grain(self, df: DataFrame) -> DataFrame:
        failure_counts = {
            f"failed_{index}": f"count_if({test.fails})"
            for index, test in enumerate(self.row_tests)
        }
        return df.groupBy(*self.grain).agg(
            *alias_exprs(row_count="count(*)", **failure_counts)
        )


_COMMON_REQUIRED_COLUMNS = ("data_source", "year_month_int", "year_month")

SUMMARY_TESTS = TableTests(
    "monthly_summary", GROUP_MONTH_KEY, not_null(*_COMMON_REQUIRED_COLUMNS)
)
VALIDITY_TESTS = TableTests(
    "mapping_validity_monthly",
    (*GROUP_MONTH_KEY, "field_name"),
    (
        *not_null(*_COMMON_REQUIRED_COLUMNS, "field_name", *VALIDITY_COUNTS),
        rate_bounds(*VALIDITY_RATES),
    ),
)
