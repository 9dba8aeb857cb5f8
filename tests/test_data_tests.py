"""Verify that the data quality tests detect and report violations."""

import pytest

from claimtally.operators.data_tests import TableTests, not_null, rate_bounds
from tests.comparison import assert_same_rows, rows_of

RULES = TableTests(
    "rates", ("feed",), (*not_null("feed", "label"), rate_bounds("low", "high"))
)
ROWS = [
    (None, "a", 0.0, 1.0),
    (None, "b", None, None),
    ("", None, -0.1, None),
    ("x", "c", 0.5, 1.5),
]


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(
        ROWS, "feed string, label string, low double, high double"
    )


def test_results_count_violations(rates):
    assert rows_of(RULES.results(rates).drop("table_name")) == [
        ("unique", "*", 1, False),
        ("not_null", "feed", 2, False),
        ("not_null", "label", 1, False),
        ("rate_bounds", "*", 2, False),
    ]


def test_empty_table_passes_all_tests(rates):
    assert (
        rows_of(RULES.results(rates.limit(0)).select("violations", "passed"))
        == [(0, True)] * 4
    )


def test_failures_are_grouped_by_test_type_and_grain(rates):
    expected = [("unique", None, 2), ("not_null", None, 2), ("not_null", "", 1)]
    expected += [("rate_bounds", "", 1), ("rate_bounds", "x", 1)]
    assert_same_rows(rows_of(RULES.failures(rates).drop("table_name")), expected)


def test_violating_rows_include_all_columns(rates):
    assert_same_rows(rows_of(RULES.violating_rows(rates, "unique")), ROWS[:2])
    assert_same_rows(
        rows_of(RULES.violating_rows(rates, "not_null", "label")), ROWS[2:3]
    )
    assert_same_rows(rows_of(RULES.violating_rows(rates, "rate_bounds")), ROWS[2:])
    with pytest.raises(LookupError):
        RULES.violating_rows(rates, "not_null", "low")
