"""Test filtering by data source, payer and plan."""

import pytest

from claimtally.build import compute_summary
from claimtally.operators.rollups import Selection
from claimtally.plans.shared_sql import SUMMARY
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, rows_of

PAYERS = [None, "", "Acme", "acme", "Acme "]


@pytest.mark.parametrize(
    ("payers", "expected"),
    [
        (None, PAYERS),
        ([], []),
        ([None], [None]),
        ([""], [""]),
        (["Acme", None], [None, "Acme"]),
    ],
)
def test_selection_filters_by_exact_match(spark, payers, expected):
    df = spark.createDataFrame([(payer,) for payer in PAYERS], "payer string")
    assert [
        payer for (payer,) in rows_of(Selection(payers=payers).apply(df))
    ] == expected


def test_filtering_on_null_or_empty_string_preserves_summary_metrics(
    spark, awkward_dir
):
    filtered_df = compute_summary(
        Warehouse(spark, awkward_dir), Selection(payers=[""], plans=[None])
    )
    assert (
        assert_matches_sql(
            filtered_df,
            awkward_dir,
            f"select * from ({SUMMARY}) where payer = '' and plan is null",
        )
        > 0
    )
