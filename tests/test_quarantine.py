"""Test the accepted and quarantine tables written by input validation."""

from claimtally.plans.reconciliation import input_quarantine
from claimtally.sources.schemas import (
    CORE_MEDICAL,
    INPUT_MEDICAL,
    INPUT_PHARMACY,
    MEMBER_MONTHS,
)
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, rows_of


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    input_quarantine(spark, awkward_dir, str(tmp_path))
    for spec in (MEMBER_MONTHS, CORE_MEDICAL, INPUT_MEDICAL, INPUT_PHARMACY):
        accepted_rows, quarantined_rows = (
            rows_of(
                StoredTable(
                    spark, str(tmp_path / "screened" / subdir / spec.name)
                ).read()
            )
            for subdir in ("accepted", "quarantine")
        )
        assert {"no_source", "no_date", "bad_date"} <= {
            row[-1] for row in quarantined_rows
        }
        input_rows = rows_of(Warehouse(spark, awkward_dir).table(spec))
        assert_same_rows(
            accepted_rows + [row[:-1] for row in quarantined_rows], input_rows
        )
