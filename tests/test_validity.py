"""Code validity tests: hand-calculated cases and the fallback for code lists too large to broadcast."""

from dataclasses import replace

import pytest

from claimtally.build import load_claim_lines, load_medical_lines
from claimtally.operators import code_worklists, scorecards, validity
from claimtally.operators.code_lookup import (
    prepare_coded_lines,
    get_invalid_code_occurrences,
)
from claimtally.plans import code_quality_sql, shared_sql, views_sql
from claimtally.sources.schemas import INPUT_MEDICAL, INPUT_PHARMACY
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.tables import CALENDAR, code_lists, table

STAY, VISIT = "institutional", "professional"

# Per data source: the field under test, input lines as (claim type, DRG type, code), and the expected
# total, applicable, valid, invalid, null and not-applicable line counts.
CASES = {
    "claim type and blanks": (
        "revenue_center_code",
        [(STAY, None, code) for code in ("0100", "0999", "", None, " ")]
        + [
            (claim_type, None, code)
            for claim_type in (VISIT, None)
            for code in ("0100", None)
        ],
        (9, 7, 2, 2, 3, 2),
    ),
    "the DRG type picks the list": (
        "drg_code",
        [(STAY, drg_type, "470") for drg_type in ("ms-drg", "apr-drg", None, "MS-DRG")]
        + [(STAY, "apr-drg", "302"), (STAY, "ms-drg", ""), (VISIT, "ms-drg", "470")],
        (7, 6, 2, 3, 1, 1),
    ),
    "a code listed twice counts twice": (
        "hcpcs_code",
        [(VISIT, None, code) for code in "ABZ"],
        (4, 4, 3, 1, 0, 0),
    ),
    "also where it does not apply": (
        "revenue_center_code",
        [(VISIT, None, "R")],
        (2, 0, 0, 0, 0, 2),
    ),
    "another casing is another type": (
        "place_of_service_code",
        [("Professional", None, "11")],
        (1, 0, 0, 0, 0, 1),
    ),
}


@pytest.fixture(scope="module")
def counts(spark):
    medical_rows = [
        {
            "data_source": data_source,
            "claim_type": claim_type,
            "drg_code_type": drg_type,
            field: code,
        }
        for data_source, (field, lines, _) in CASES.items()
        for claim_type, drg_type, code in lines
    ]
    pharmacy_rows = [
        {
            "data_source": "drugs",
            "ndc_code": "1",
            "dispensing_date": "2024-01-31 23:59",
        },
        {
            "data_source": "drugs",
            "ndc_code": "2",
            "dispensing_date": None,
            "paid_date": "2024-01-05",
        },
        {
            "data_source": "drugs",
            "ndc_code": "1",
            "dispensing_date": "1900-01-01",
            "paid_date": "2024-01-05",
        },
    ]
    lookups = code_lists(
        spark,
        revenue_center=["0100", "R", "R"],
        ms_drg=["470"],
        apr_drg=["302"],
        hcpcs_level_2=list("AAB"),
        ndc=["1"],
    )
    lines = prepare_coded_lines(
        table(spark, INPUT_MEDICAL, medical_rows),
        table(spark, INPUT_PHARMACY, pharmacy_rows),
    )
    validity_df = validity.compute_monthly_validity(lines, lookups, CALENDAR)
    return {
        row[:2]: row[2:]
        for row in rows_of(
            validity_df.select("data_source", "field_name", *validity.VALIDITY_COUNTS)
        )
    }


@pytest.mark.parametrize("feed", CASES)
def test_validity_matches_expected_counts(counts, feed):
    field, _, expected = CASES[feed]
    assert counts[feed, field] == expected


def test_pharmacy_lines_validate_only_ndc_code(counts):
    assert {key: value for key, value in counts.items() if key[0] == "drugs"} == {
        ("drugs", "ndc_code"): (2, 2, 1, 1, 0, 0)
    }


def test_only_code_lists_over_broadcast_limit_are_large(spark):
    lookups = code_lists(
        spark,
        provider=[str(number) for number in range(50)],
        ndc=["1"],
        bill_type=["x" * 2000],
    )
    assert lookups.large_systems == ()
    assert replace(lookups, broadcast_bytes=1000).large_systems == (
        "bill_type",
        "provider",
    )
    assert replace(lookups, broadcast_bytes=5000).large_systems == (
        "provider",
    ), "each fits, but not all together"


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1100], ids=["all lists large", "some lists large"]
)
def test_validity_with_large_code_lists_matches_sql(
    spark, awkward_dir, broadcast_bytes
):
    warehouse = Warehouse(spark, awkward_dir)
    lookups = replace(warehouse.code_lists, broadcast_bytes=broadcast_bytes)
    assert lookups.large_systems
    validity_df = validity.compute_monthly_validity(
        load_claim_lines(warehouse), lookups, warehouse.calendar
    )
    assert_matches_sql(validity_df, awkward_dir, shared_sql.VALIDITY)


def test_large_code_lists_preserve_line_claim_and_code_level_results(
    spark, awkward_dir
):
    warehouse = Warehouse(spark, awkward_dir)
    lines = load_medical_lines(warehouse)
    lookups = replace(warehouse.code_lists, broadcast_bytes=1100)
    for result_df, sql in (
        (
            validity.get_medical_line_statuses(lines, lookups),
            views_sql.CLAIM_LINE_FIELD_STATUS,
        ),
        (
            scorecards.compute_clean_claim_rate(lines, lookups, warehouse.calendar),
            code_quality_sql.CLEAN_CLAIM_RATE,
        ),
        (
            code_worklists.suggest_format_repairs(load_claim_lines(warehouse), lookups),
            code_quality_sql.INVALID_CODE_REPAIRS,
        ),
    ):
        assert_matches_sql(result_df, awkward_dir, sql)
    broadcast_df, fallback_df = (
        get_invalid_code_occurrences(lines, variant)["field_name", "code"]
        for variant in (warehouse.code_lists, lookups)
    )
    assert_same_rows(rows_of(fallback_df), rows_of(broadcast_df))


def test_large_code_list_lookup_finds_invalid_codes_in_one_shuffle_without_sorting(
    spark, saved_tables
):
    rows = [
        {"rendering_npi": "known", "billing_npi": "stray", "facility_npi": code}
        for code in ("stray", "", None)
    ]
    lookups = replace(
        code_lists(spark, provider=["known", "known", "idle"]), broadcast_bytes=0
    )
    invalid_df = get_invalid_code_occurrences(
        prepare_coded_lines(table(spark, INPUT_MEDICAL, rows)), lookups
    )
    assert sorted(rows_of(invalid_df["field_name", "code"])) == [
        ("billing_npi", "stray")
    ] * 3 + [("facility_npi", "stray")]
    (plan,) = (
        saved_df._jdf.queryExecution().executedPlan().toString()
        for saved_df in saved_tables
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "Join" not in plan
