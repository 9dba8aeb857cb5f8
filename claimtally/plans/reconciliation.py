"""Reconcile claim line counts and amounts across the input feeds, the core layer and the summary."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimtally.concurrency import run_concurrently
from claimtally.functions.dates import MEDICAL_SERVICE_DATE, PHARMACY_SERVICE_DATE
from claimtally.functions.expressions import literal, alias_exprs
from claimtally.operators import claim_integrity, intake, reconciliation, spellings
from claimtally.operators.groups import normalize_enrollment, normalize_lines
from claimtally.operators.joins import union_by_name
from claimtally.sources.schemas import (
    CORE_MEDICAL,
    INPUT_MEDICAL,
    INPUT_PHARMACY,
    MEMBER_MONTHS,
)
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir

RESTATEMENT_CUTOFF = datetime(2024, 7, 1)


def input_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the four input tables into ``accepted/NAME`` and ``quarantine/NAME``, and count rows by outcome."""
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.calendar
    validated = {
        MEMBER_MONTHS.name: intake.validate_enrollment(
            warehouse.member_months, calendar
        ),
        CORE_MEDICAL.name: intake.validate_lines(
            warehouse.core_medical, calendar, MEDICAL_SERVICE_DATE, needs_person=True
        ),
        INPUT_MEDICAL.name: intake.validate_lines(
            warehouse.input_medical, calendar, MEDICAL_SERVICE_DATE
        ),
        INPUT_PHARMACY.name: intake.validate_lines(
            warehouse.input_pharmacy, calendar, PHARMACY_SERVICE_DATE
        ),
    }
    location = resolve_job_dir(spark, output_dir, "screened")
    outcomes = run_concurrently(
        spark,
        *(
            partial(_write_accepted_and_quarantined, name, df, location)
            for name, df in validated.items()
        ),
    )
    return (
        union_by_name(*outcomes)
        .groupBy("table_name", "data_source", "outcome")
        .agg(*alias_exprs(row_count="count(*)"))
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of the input claims per feed to detect unmapped or malformed columns."""
    warehouse = Warehouse(spark, data_dir)
    specs = (INPUT_MEDICAL, INPUT_PHARMACY)
    return union_by_name(
        *(
            intake.profile_text_columns(spec.name, warehouse.table(spec))
            for spec in specs
        )
    )


def claim_drop_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each feed's core lines and amounts by inclusion in the summary or drop reason."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.build_drop_waterfall(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )


def pharmacy_drop_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each feed's pharmacy lines and amounts by inclusion in total cost per member or drop reason."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.build_drop_waterfall(
        warehouse.member_months,
        warehouse.input_pharmacy,
        warehouse.calendar,
        PHARMACY_SERVICE_DATE,
    )


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers and plans with multiple spellings in a feed, and suggest a canonical spelling."""
    warehouse = Warehouse(spark, data_dir)
    return spellings.find_spelling_variants(
        warehouse.member_months, warehouse.core_medical
    )


def summary_spelling_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member months, lines and amounts the summary overcounts when null and empty names are mixed."""
    warehouse = Warehouse(spark, data_dir)
    return spellings.compute_spelling_inflation(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )


def enrollment_month_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment dropped because of an invalid ``year_month``, and suggest the likely intended month."""
    warehouse = Warehouse(spark, data_dir)
    return spellings.find_invalid_months(warehouse.member_months, warehouse.calendar)


def unenrolled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person-months with claims but no enrollment, along with the nearest enrolled months."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.find_unenrolled_claims(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )


def input_core_monthly_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input and core medical claim totals per group and month."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.reconcile_monthly_totals(
        warehouse.input_medical, warehouse.core_medical, warehouse.calendar
    )


def input_core_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find medical lines dropped, added or changed in the core layer relative to their latest input version."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.diff_claim_lines(
        warehouse.input_medical, warehouse.core_medical
    )


def summary_restatement(
    spark: SparkSession, data_dir: str, earlier_run: datetime = RESTATEMENT_CUTOFF
) -> DataFrame:
    """Compute changes in monthly metrics since ``earlier_run`` due to late claims and retroactive enrollment."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.compute_restatement(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar, earlier_run
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a group is missing from enrollment, medical or pharmacy data."""
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.calendar
    return reconciliation.find_coverage_gaps(
        {
            MEMBER_MONTHS.name: normalize_enrollment(warehouse.member_months, calendar),
            CORE_MEDICAL.name: normalize_lines(warehouse.core_medical, calendar),
            INPUT_MEDICAL.name: normalize_lines(warehouse.input_medical, calendar),
            INPUT_PHARMACY.name: normalize_lines(
                warehouse.input_pharmacy, calendar, PHARMACY_SERVICE_DATE
            ),
        }
    )


def suspected_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services paid more than once under different claim IDs, and compute the overpayment."""
    return claim_integrity.find_suspected_duplicates(
        Warehouse(spark, data_dir).input_medical
    )


def split_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose lines span multiple months, people, groups or claim types."""
    warehouse = Warehouse(spark, data_dir)
    return claim_integrity.split_claims(warehouse.core_medical, warehouse.calendar)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative core line to the payment it reverses, if any."""
    return claim_integrity.match_reversals(Warehouse(spark, data_dir).core_medical)


def pharmacy_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative pharmacy line to the fill it reverses, if any."""
    return claim_integrity.match_pharmacy_reversals(
        Warehouse(spark, data_dir).input_pharmacy
    )


def _write_accepted_and_quarantined(
    table_name: str, screened: DataFrame, location: str
) -> DataFrame:
    """Write a table's accepted and quarantined rows, then read them back and return each row's outcome."""
    accepted_table, quarantine_table = (
        StoredTable(screened.sparkSession, f"{location}/{folder}/{table_name}")
        for folder in ("accepted", "quarantine")
    )
    accepted_table.overwrite(
        screened.filter(f"outcome = '{intake.ACCEPTED}'").drop("outcome")
    )
    quarantine_table.overwrite(screened.filter(f"outcome <> '{intake.ACCEPTED}'"))
    return union_by_name(accepted_table.read(), quarantine_table.read()).selectExpr(
        f"{literal(table_name)} as table_name",
        "data_source",
        f"coalesce(outcome, '{intake.ACCEPTED}') as outcome",
    )
