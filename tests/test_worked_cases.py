"""Hand-calculated cases focused on boundary conditions. Each case is one data source in a synthetic warehouse."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from claimtally.operators import scorecards
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.operators.history import get_summary_as_of
from claimtally.plans import code_quality, cost, membership, reconciliation, views
from claimtally.sources.schemas import INPUT_MEDICAL, INPUT_TABLES
from tests.comparison import assert_same_rows, rows_of
from tests.tables import build_arrow_table, code_lists, table


def make_enrollment_rows(data_source, month, *persons, **columns):
    return [
        {
            "data_source": data_source,
            "year_month": month,
            "person_id": person,
            **columns,
        }
        for person in persons or ["p1"]
    ]


def line(data_source, month, paid=None, **columns):
    return {
        "data_source": data_source,
        "claim_line_start_date": f"{month}-15",
        "paid_amount": paid,
        **columns,
    }


def make_hcpcs_lines(data_source, month, **lines_per_code):
    return [
        line(data_source, month, hcpcs_code=code)
        for code, count in lines_per_code.items()
        for _ in range(count)
    ]


def make_pharmacy_line(data_source, line_number, paid, **columns):
    return {
        "data_source": data_source,
        "claim_line_number": line_number,
        "paid_amount": paid,
        **columns,
    }


YEAR_MONTHS = [f"2023-{month:02d}" for month in range(1, 13)]
PERSON_IDS = [f"p{number}" for number in range(11)]
LATE_ARRIVAL = {"ingest_datetime": "2024-07-01"}

ENROLLMENT = [
    *(
        row
        for month in YEAR_MONTHS[:7]
        for row in make_enrollment_rows("outliers", month)
    ),
    *(
        row
        for month in YEAR_MONTHS
        for row in make_enrollment_rows("forecast", month, "p1", "p2")
    ),
    *(
        row
        for month in YEAR_MONTHS[1:]
        for row in make_enrollment_rows("forecast too short", month)
    ),
    *(
        row
        for month in ("2023-01", "2023-12")
        for row in make_enrollment_rows("rolling", month)
    ),
    *make_enrollment_rows("rolling", "2023-01", "p2"),
    *make_enrollment_rows("rolling", "2024-01", "p3"),
    *make_enrollment_rows("moves", "2024-01", "stays", "pauses", "pauses"),
    *make_enrollment_rows("moves", "2024-02", "stays", "new"),
    *make_enrollment_rows("moves", "2024-04", "pauses", None),
    *make_enrollment_rows("restated", "2024-01", "early"),
    *make_enrollment_rows("restated", "2024-01", "backdated", **LATE_ARRIVAL),
    *make_enrollment_rows("restated", "2024-02", "early"),
    *make_enrollment_rows("small", "2024-01", *PERSON_IDS[:10], "p0"),
    *(
        row
        for month in ("2024-02", "2024-03", "2024-04")
        for row in make_enrollment_rows("small", month, *PERSON_IDS)
    ),
    *make_enrollment_rows("spelled", "2024-01", "p1", "p2", payer="Acme"),
    *make_enrollment_rows("spelled", "2024-01", payer="ACME "),
    *(
        row
        for blank in (None, "")
        for row in make_enrollment_rows("blanks", "2024-01", plan=blank)
    ),
    *(
        row
        for month in ("2023/04", "2023/04", "202313", "2023-04")
        for row in make_enrollment_rows("months", month)
    ),
    *make_enrollment_rows("drugs", "2024-01"),
]
CORE_LINES = [
    *(
        line("outliers", YEAR_MONTHS[index], paid)
        for index, paid in enumerate([95, 99, 100, 100, 101, 101, "105.01"])
    ),
    *(
        line("forecast", month, 20 * month_number)
        for month_number, month in enumerate(YEAR_MONTHS, 1)
    ),
    line("rolling", "2023-01", 30),
    line("rolling", "2023-12", 60),
    line("ladder", "2024-10", 100, paid_date="2024-10-20"),
    line("ladder", "2024-10", 50, paid_date="2024-11-20"),
    line("ladder", "2024-10", 30, paid_date="2024-12-31"),
    line("ladder", "2024-11", 200, paid_date="2024-11-20"),
    line("ladder", "2024-11", 250, paid_date="2024-12-20"),
    line("ladder", "2024-12", 10, paid_date="2024-12-20"),
    line("ladder", "2024-12", 999, paid_date="2025-01-01"),
    line(
        "restated",
        "2024-01",
        1,
        person_id="early",
        ingest_datetime="2024-06-30 23:59:59",
    ),
    line("restated", "2024-01", 20, person_id="early", **LATE_ARRIVAL),
    line("restated", "2024-01", 300, person_id="backdated", claim_id="c2"),
    *(line("small", "2024-02", 1, person_id=person) for person in PERSON_IDS[:10]),
    *(line("small", "2024-03", 1, person_id=person) for person in PERSON_IDS),
    line("spelled", "2024-01", 7, payer="acme"),
    line("blanks", "2024-01", 5, plan=None),
]
INPUT_MEDICAL_LINES = [
    *make_hcpcs_lines("drop of a tenth", "2024-01", A=30),
    *make_hcpcs_lines("drop of a tenth", "2024-02", A=27, X=3),
    *make_hcpcs_lines("drop of more", "2024-01", A=30),
    *make_hcpcs_lines("drop of more", "2024-04", A=26, X=4),
    *make_hcpcs_lines("drop on 29 lines", "2024-01", A=30),
    *make_hcpcs_lines("drop on 29 lines", "2024-02", X=29),
    *make_hcpcs_lines("drop from 29 lines", "2024-01", A=29),
    *make_hcpcs_lines("drop from 29 lines", "2024-02", X=30),
    *make_hcpcs_lines("drop after four months", "2024-01", A=30),
    *make_hcpcs_lines("drop after four months", "2024-05", X=30),
    *make_hcpcs_lines("drift", "2024-01", A=3, B=1),
    *make_hcpcs_lines("drift", "2024-02", A=1, C=1),
    *make_hcpcs_lines("drift", "2024-03", A=2, C=2),
    *make_hcpcs_lines("drift", "2024-05", B=1),
]
PHARMACY_LINES = [
    make_pharmacy_line("drugs", 1, 10, ndc_code="1"),
    make_pharmacy_line("drugs", 2, -10, ndc_code="1", plan="other"),
    make_pharmacy_line("drugs", 3, -10, ndc_code="1", dispensing_date="2024-02-10"),
    make_pharmacy_line("drugs", 4, -10, ndc_code="2", person_id="stranger"),
    make_pharmacy_line(
        "drugs", 5, -10, ndc_code="", claim_id=None, dispensing_date=None
    ),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job and collects the given columns, filtered by data source prefix."""
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "member_months": ENROLLMENT,
        "core_medical_claim": CORE_LINES,
        "input_medical_claim": INPUT_MEDICAL_LINES,
        "input_pharmacy_claim": PHARMACY_LINES,
        "code_sets": [{"code_system": "hcpcs_level_2", "code": "A"}],
        "ndc_codes": [{"ndc": "1"}],
        "ref_calendar": [
            {"full_date": date(2023, 1, 1) + timedelta(days)} for days in range(1096)
        ],
    }
    for spec in INPUT_TABLES:
        pq.write_table(
            build_arrow_table(spec, tables.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )

    def run_job(job, source_prefix, columns):
        rows = rows_of(
            job(spark, str(data_dir))
            .filter(f"startswith(data_source, '{source_prefix}')")
            .select(*columns.split())
        )
        return [
            [float(value) if isinstance(value, Decimal) else value for value in row]
            for row in rows
        ]

    return run_job


def test_chain_ladder_compounds_development_factors_from_prior_months(result):
    actual = result(
        cost.completed_paid_estimate,
        "ladder",
        "age_months paid_to_date development_factor estimated_paid",
    )
    # Cumulative paid grows from 300 to 600 between lags 0 and 1, and from 150 to 180 between lags 1 and 2.
    assert_same_rows(
        actual, [(2, 180.0, 1.0, 180.0), (1, 450.0, 1.2, 540.0), (0, 10.0, 2.4, 24.0)]
    )


def test_outlier_must_exceed_five_median_absolute_deviations(result):
    columns = "metric year_month_int metric_value median_value median_deviation"
    assert result(cost.monthly_metric_outliers, "outliers", columns) == [
        ["paid_amount", 202307, 105.01, 100.0, 1.0]
    ]


def test_forecast_extrapolates_linear_trend_and_requires_twelve_months(result):
    actual = result(
        cost.pmpm_trend_forecast,
        "forecast",
        "year_month_int months_fitted monthly_slope forecast_pmpm",
    )
    forecasts = {
        202401: 130.0,
        202402: 140.0,
        202403: 150.0,
        202404: 160.0,
        202405: 170.0,
        202406: 180.0,
    }
    assert_same_rows(
        actual, [(month, 12, 10.0, pmpm) for month, pmpm in forecasts.items()]
    )


def test_validity_alert_requires_drop_over_ten_points_and_thirty_lines_in_both_periods(
    result,
):
    columns = "data_source field_name applicable_lines valid_rate_applicable baseline_lines baseline_rate"
    actual = result(code_quality.validity_drop_alerts, "drop", columns)
    assert_same_rows(actual, [("drop of more", "hcpcs_code", 30, 26 / 30, 30, 1.0)])


def test_drift_compares_code_distribution_with_previous_month(result):
    actual = result(
        code_quality.code_mix_drift,
        "drift",
        "year_month_int coded_lines previous_lines new_codes drift",
    )
    assert_same_rows(actual, [(202402, 2, 4, 1, 0.5), (202403, 4, 2, 0, 0.0)])


@pytest.mark.parametrize(
    ("lines", "expected"),
    [(1000, [("diagnosis_code_1,hcpcs_code", 2, 1, 0.001, 125.0)]), (1001, [])],
)
def test_failure_patterns_report_lift_and_require_minimum_support(
    spark, lines, expected
):
    invalid_rows = [
        {"hcpcs_code": "?", "diagnosis_code_1": "?"},
        {"hcpcs_code": "?"},
        *[{"diagnosis_code_1": "?"}] * 3,
    ]
    medical_lines = prepare_coded_lines(
        table(spark, INPUT_MEDICAL, invalid_rows + [{}] * (lines - len(invalid_rows)))
    )
    assert_same_rows(
        rows_of(scorecards.find_failure_patterns(medical_lines, code_lists(spark))),
        expected,
    )


def test_rolling_window_spans_twelve_months_and_counts_distinct_claims(result):
    columns = "year_month_int months_covered member_months members claims members_with_claims paid_amount pmpm_paid"
    expected = [
        (202301, 1, 2, 2, 1, 1, 30.0, 15.0),
        (202312, 2, 3, 2, 1, 1, 90.0, 30.0),
        (202401, 2, 2, 2, 1, 1, 60.0, 30.0),
    ]
    assert_same_rows(
        result(cost.rolling_12_month_summary, "rolling", columns), expected
    )


def test_roll_forward_distinguishes_new_and_returning_members_across_gap_month(result):
    columns = "year_month_int opening_members joined returned departed closing_members"
    expected = [
        (202401, 0, 2, 0, 0, 2),
        (202402, 2, 1, 0, 1, 2),
        (202403, 2, 0, 0, 2, 0),
        (202404, 0, 0, 1, 0, 1),
    ]
    assert_same_rows(
        result(membership.enrollment_roll_forward, "moves", columns), expected
    )


def test_restatement_splits_late_claims_from_backdated_enrollment(result):
    columns = """year_month_int member_months_before member_months_after claim_lines_before claim_lines_after
        paid_before paid_after late_claim_paid late_enrollment_paid"""
    actual = result(reconciliation.summary_restatement, "restated", columns)
    assert actual == [[202401, 1, 2, 1, 3, 1.0, 321.0, 20.0, 300.0]]


def test_history_counts_line_only_after_line_and_enrollment_are_ingested(result):
    columns = (
        "year_month_int members claims claim_lines paid_amount members_with_claims"
    )
    expected = [
        (202402, 202406, 202401, 1, 0, 0, 0.0, 0),
        (202406, 202407, 202401, 1, 1, 1, 1.0, 1),
        (202407, None, 202401, 2, 2, 3, 321.0, 2),
        (202402, None, 202402, 1, 0, 0, 0.0, 0),
    ]
    assert_same_rows(
        result(views.summary_history, "restated", f"valid_from valid_to {columns}"),
        expected,
    )
    june_snapshot = result(
        lambda *args: get_summary_as_of(views.summary_history(*args), 202406),
        "restated",
        columns,
    )
    assert_same_rows(june_snapshot, [expected[1][2:], expected[3][2:]])


def test_small_cell_suppression_applies_below_eleven_members(result):
    actual = result(
        views.shareable_summary,
        "small",
        "year_month_int members members_with_claims paid_amount withheld",
    )
    expected = [
        (202401, None, None, None, "all"),
        (202402, 11, None, None, "claims"),
        (202403, 11, 11, 11.0, "none"),
        (202404, 11, 0, 0.0, "none"),
    ]
    assert_same_rows(actual, expected)


def test_suggests_payer_spelling_with_most_member_months(result):
    actual = result(
        reconciliation.group_spelling_variants,
        "spelled",
        "payer member_months claim_lines suggested_payer",
    )
    assert_same_rows(
        actual,
        [("Acme", 2, 0, "Acme"), ("ACME ", 1, 0, "Acme"), ("acme", 0, 1, "Acme")],
    )


def test_null_and_empty_plan_fan_out_to_eight_double_counted_rows(result):
    columns = "summary_rows reported_member_months excess_member_months true_claim_lines excess_claim_lines excess_paid"
    # Each plan variant (null and empty) joins to two enrollment totals and two claimant totals.
    assert result(reconciliation.summary_spelling_inflation, "blanks", columns) == [
        [8, 8, 6, 1, 15, 75.0]
    ]


def test_malformed_month_gets_suggestion_only_if_repairable(result):
    actual = result(
        reconciliation.enrollment_month_faults,
        "months",
        "year_month member_months suggested_month",
    )
    assert_same_rows(actual, [("2023/04", 2, 202304), ("202313", 1, None)])


def test_assigns_ndc_code_status_to_each_pharmacy_line(result):
    actual = result(
        views.pharmacy_line_status, "drugs", "claim_line_number ndc_code_status"
    )
    assert_same_rows(
        actual, [(1, "valid"), (2, "valid"), (3, "valid"), (4, "invalid"), (5, "null")]
    )


def test_each_pharmacy_line_is_counted_or_dropped_for_one_reason(result):
    actual = result(
        reconciliation.pharmacy_drop_waterfall,
        "drugs",
        "outcome claim_lines paid_amount",
    )
    expected_drops = [
        (reason, 1, -10.0)
        for reason in ("other_plan", "other_month", "never_enrolled", "no_date")
    ]
    assert_same_rows(actual, [("counted", 1, 10.0), *expected_drops])


def test_fill_matches_at_most_one_reversal_with_same_ndc(result):
    actual = result(
        reconciliation.pharmacy_reversal_matching,
        "drugs",
        "claim_line_number matched fill_line_number",
    )
    assert_same_rows(
        actual, [(2, True, 1), (3, False, None), (4, False, None), (5, False, None)]
    )
