"""Monthly summary tests with hand-calculated results. Each case uses its own data source."""

import pytest

from claimtally.operators.summary import monthly_summary
from claimtally.sources.schemas import CORE_MEDICAL, MEMBER_MONTHS
from tests.comparison import assert_same_rows, rows_of
from tests.tables import CALENDAR, table

EMPTY_MONTH = (0, 0, 0, 0, 0, 0, None, None, None, None)

# Per data source: enrollment, claim lines and expected rows (payer, month, six totals, four ratios).
CASES = {
    "gap month, unenrolled line, null and negative amounts": (
        [{}, {"person_id": "p2", "year_month": "202401"}, {"year_month": "2024-03"}],
        [
            {"paid_amount": 100},
            {"paid_amount": 50},
            {
                "claim_id": "c2",
                "person_id": "p2",
                "claim_line_start_date": None,
                "claim_start_date": "2024-01-20",
            },
            {
                "claim_id": "c3",
                "person_id": "p2",
                "claim_line_start_date": "2024-02-05",
                "paid_amount": 70,
            },
            {
                "claim_id": "c4",
                "claim_line_start_date": "2024-03-02",
                "paid_amount": -20,
            },
        ],
        [
            ("payer", 202401, 2, 2, 2, 3, 150, 2, 1.0, 1000.0, 75.0, 75.0),
            ("payer", 202402, *EMPTY_MONTH),
            ("payer", 202403, 1, 1, 1, 1, -20, 1, 1.0, 1000.0, -20.0, -20.0),
        ],
    ),
    "repeated enrollment does not repeat claims": (
        [{}, {}],
        [{"paid_amount": 30}],
        [("payer", 202401, 2, 1, 1, 1, 30, 1, 0.5, 500.0, 15.0, 30.0)],
    ),
    "null and empty payer match but are reported apart": (
        [{"payer": None}],
        [{"payer": "", "paid_amount": 40}],
        [
            (payer, 202401, 1, 1, 1, 1, 40, 1, 1.0, 1000.0, 40.0, 40.0)
            for payer in (None, "")
        ],
    ),
    "both spellings on one member multiply rows and claims": (
        [{"payer": None}, {"payer": ""}],
        [{"payer": None, "paid_amount": 100}],
        [
            (payer, 202401, 1, 1, 1, 2, 200, 1, 1.0, 1000.0, 200.0, 200.0)
            for payer in (None, "")
        ]
        * 4,
    ),
    "a null person is a member month but no member": (
        [{}, {"person_id": None}],
        [{"person_id": None, "paid_amount": 10}],
        [("payer", 202401, 2, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, None)],
    ),
    None: ([{}], [{"paid_amount": 10}], [("payer", 202401, *EMPTY_MONTH)]),
    "a claim counts in each of its months, across the new year": (
        [{"year_month": "202312"}, {"year_month": " 202401 "}],
        [{"claim_line_start_date": "2023-12-31", "paid_amount": 1}, {"paid_amount": 1}],
        [
            ("payer", month, 1, 1, 1, 1, 1, 1, 1.0, 1000.0, 1.0, 1.0)
            for month in (202312, 202401)
        ],
    ),
    "text that names no month drops": (
        [
            {"year_month": raw_month}
            for raw_month in (
                "2024-01-01",
                "2024/01",
                "202413",
                "unknown",
                "",
                None,
                "190001",
            )
        ],
        [{}],
        [],
    ),
}


@pytest.fixture(scope="module")
def summary(spark):
    def get_input_rows(index):
        return [
            {**row, "data_source": data_source}
            for data_source, case in CASES.items()
            for row in case[index]
        ]

    summary_df = monthly_summary(
        table(spark, MEMBER_MONTHS, get_input_rows(0)),
        table(spark, CORE_MEDICAL, get_input_rows(1)),
        CALENDAR,
    )
    return rows_of(summary_df.drop("plan", "year_month"))


@pytest.mark.parametrize("feed", CASES)
def test_monthly_summary_matches_expected_rows(summary, feed):
    assert_same_rows([row[1:] for row in summary if row[0] == feed], CASES[feed][2])
