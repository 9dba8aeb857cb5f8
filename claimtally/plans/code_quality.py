"""Jobs that detect, diagnose and monitor invalid codes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimtally.build import (
    load_claim_lines,
    load_medical_lines,
    resolve_run_timestamp,
    with_run_timestamp,
)
from claimtally.concurrency import run_concurrently
from claimtally.functions.expressions import literal
from claimtally.functions.fields import ALL_FIELDS, MEDICAL_FIELDS, PHARMACY_FIELDS
from claimtally.operators import (
    code_monitoring,
    code_worklists,
    repairs,
    scorecards,
    validity,
)
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.operators.groups import CLAIM_LINE_KEY
from claimtally.operators.joins import union_by_name
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.output_tables import VALIDITY_TABLE
from claimtally.sources.report_folder import write_report
from claimtally.sources.schemas import INPUT_MEDICAL, INPUT_PHARMACY
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir, materialize

LATEST_RELEASE_DATE = date(2024, 10, 1)


def top_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 invalid codes by line count for each data source and field."""
    warehouse = Warehouse(spark, data_dir)
    return code_worklists.get_top_invalid_codes(
        load_claim_lines(warehouse), warehouse.code_lists
    )


def invalid_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map codes that are invalid only because of formatting to their reference codes."""
    warehouse = Warehouse(spark, data_dir)
    return code_worklists.suggest_format_repairs(
        load_claim_lines(warehouse), warehouse.code_lists
    )


def claim_repair_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Repair misformatted codes and write both claim tables, a change log and the recomputed validity report.

    All outputs are written under ``repaired``. Returns every claim line's codes after repair.
    """
    warehouse = Warehouse(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "repaired")
    code_repairs = materialize(
        repairs.build_code_repairs(load_claim_lines(warehouse), warehouse.code_lists)
    )
    pharmacy_lines = prepare_coded_lines(pharmacy=warehouse.input_pharmacy)
    repaired = {
        INPUT_MEDICAL.name: repairs.apply_code_repairs(
            load_medical_lines(warehouse), code_repairs, MEDICAL_FIELDS
        ),
        INPUT_PHARMACY.name: repairs.apply_code_repairs(
            pharmacy_lines, code_repairs, PHARMACY_FIELDS
        ),
    }

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        output_table = StoredTable(spark, f"{job_dir}/{name}")
        output_table.overwrite(df)
        return output_table.read()

    def select_with_table_name(name: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(f"{literal(name)} as table_name", *columns)

    specs = (INPUT_MEDICAL, INPUT_PHARMACY)
    tables = {
        spec.name: repaired[spec.name].select(warehouse.table(spec).columns)
        for spec in specs
    }
    tables["changes"] = union_by_name(
        *(
            select_with_table_name(name, repairs.build_change_log(lines), "*")
            for name, lines in repaired.items()
        )
    )
    medical, pharmacy, _ = run_concurrently(
        spark, *(partial(write_and_reload, *table) for table in tables.items())
    )
    monthly_validity = validity.compute_monthly_validity(
        prepare_coded_lines(medical, pharmacy), warehouse.code_lists, warehouse.calendar
    )
    write_report(
        with_run_timestamp(monthly_validity, resolve_run_timestamp(last_run)),
        f"{job_dir}/{VALIDITY_TABLE.name}",
    )

    output_columns = (
        *CLAIM_LINE_KEY,
        *(field.name for field in ALL_FIELDS),
        "repaired_fields",
        "invalid_fields",
    )
    return union_by_name(
        *(
            select_with_table_name(name, lines, *output_columns)
            for name, lines in repaired.items()
        )
    )


def invalid_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a reference code for each invalid service, diagnosis, procedure or drug code that is a likely typo."""
    warehouse = Warehouse(spark, data_dir)
    code_lists = CodeLists.of(
        warehouse.code_sets, ndc=warehouse.ndc_codes.select("ndc")
    )
    return code_worklists.suggest_typo_corrections(
        load_claim_lines(warehouse), code_lists
    )


def drg_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count DRG lines by declared type and matching code set to expose wrong, missing or misspelled code types."""
    warehouse = Warehouse(spark, data_dir)
    return code_worklists.count_drg_type_mismatches(
        warehouse.input_medical, warehouse.code_sets
    )


def npi_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NPIs on claims by outcome: registered, missing, malformed, bad check digit or unregistered."""
    warehouse = Warehouse(spark, data_dir)
    return code_worklists.count_npi_outcomes(
        load_medical_lines(warehouse), warehouse.providers
    )


def hidden_codes_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes that validation skips because the line's claim type is not applicable or is misspelled."""
    warehouse = Warehouse(spark, data_dir)
    return code_worklists.find_unvalidated_codes(
        load_medical_lines(warehouse), CodeLists.of(warehouse.code_sets)
    )


def repeated_code_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reference codes and the extra lines their join fan-out adds to the validity table."""
    warehouse = Warehouse(spark, data_dir)
    return code_monitoring.compute_duplicate_code_inflation(
        load_claim_lines(warehouse), warehouse.code_lists, warehouse.calendar
    )


def code_release_impact(
    spark: SparkSession, data_dir: str, released_on: date = LATEST_RELEASE_DATE
) -> DataFrame:
    """Compare validity before and after a code set release, including historical months."""
    warehouse = Warehouse(spark, data_dir)
    lines = load_medical_lines(warehouse)
    return code_monitoring.compute_release_impact(
        lines, warehouse.code_sets, warehouse.calendar, released_on
    )


def validity_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months where validity drops sharply from the prior three-month baseline, per data source and field."""
    warehouse = Warehouse(spark, data_dir)
    return code_monitoring.detect_validity_drops(
        load_claim_lines(warehouse), warehouse.code_lists, warehouse.calendar
    )


def code_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each field's code distribution."""
    warehouse = Warehouse(spark, data_dir)
    return code_monitoring.compute_code_mix_drift(
        load_claim_lines(warehouse), warehouse.calendar
    )


def paid_by_field_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid amounts by code status: valid, invalid, missing or not applicable."""
    warehouse = Warehouse(spark, data_dir)
    return validity.sum_paid_by_status(
        load_claim_lines(warehouse), warehouse.code_lists, warehouse.calendar
    )


def group_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment match and code validity rates per group and month."""
    warehouse = Warehouse(spark, data_dir)
    return scorecards.build_group_health_scorecard(
        warehouse.member_months,
        warehouse.core_medical,
        load_claim_lines(warehouse),
        warehouse.code_lists,
        warehouse.calendar,
    )


def clean_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of claims with no invalid code on any line, per data source and month."""
    warehouse = Warehouse(spark, data_dir)
    return scorecards.compute_clean_claim_rate(
        load_medical_lines(warehouse), warehouse.medical_code_lists, warehouse.calendar
    )


def billing_provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing provider's invalid line rate and most frequently invalid field."""
    warehouse = Warehouse(spark, data_dir)
    return scorecards.build_provider_scorecard(
        load_medical_lines(warehouse), warehouse.medical_code_lists, warehouse.providers
    )


def field_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of fields that often fail validation on the same line, suggesting a common root cause."""
    warehouse = Warehouse(spark, data_dir)
    return scorecards.find_failure_patterns(
        load_medical_lines(warehouse), warehouse.medical_code_lists
    )
