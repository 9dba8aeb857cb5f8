"""Derived views of the two output tables: filters, trends, rollups, variants and line-level detail.

When ``published`` is set, a job reads the tables or extracts in that directory and does not read any input table.
Otherwise, it computes its result from the inputs.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtally.build import export_extracts, compute_summary, compute_validity
from claimtally.operators import activity, history, rollups, summary, validity
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.operators.rollups import SELECT_ALL, Selection
from claimtally.outputs import Outputs
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.csv_extract import export_extract
from claimtally.sources.output_tables import SUMMARY_TABLE, VALIDITY_TABLE
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir


def summary_filtered(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
) -> DataFrame:
    """Return the monthly summary filtered to the selected data sources, payers and plans."""
    if published:
        return selection.apply(SUMMARY_TABLE.read(spark, published)).drop("last_run")
    return compute_summary(Warehouse(spark, data_dir), selection)


def validity_filtered(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
) -> DataFrame:
    """Return the code validity table filtered to the selected data sources, payers and plans."""
    if published:
        return selection.apply(VALIDITY_TABLE.read(spark, published)).drop("last_run")
    return compute_validity(Warehouse(spark, data_dir), selection)


def summary_trend(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
) -> DataFrame:
    """Aggregate enrollment, claims and cost by month across the selected groups."""
    return rollups.aggregate_summary_by_month(
        summary_filtered(spark, data_dir, selection, published)
    )


def validity_trend(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
) -> DataFrame:
    """Aggregate code validity by month and field across the selected groups."""
    if published:
        filtered_df = validity_filtered(spark, data_dir, selection, published)
        return rollups.aggregate_validity(
            filtered_df, (*rollups.MONTH_COLUMNS, "field_name")
        )
    return compute_validity(
        Warehouse(spark, data_dir), selection, by=["year_month_int"]
    )


def summary_rollup(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
) -> DataFrame:
    """Aggregate enrollment, claims and cost by group across all months."""
    return rollups.aggregate_summary_by_group(
        summary_filtered(spark, data_dir, selection, published)
    )


def validity_rollup(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
) -> DataFrame:
    """Aggregate code validity by field across the selected groups and all months."""
    if published:
        return rollups.aggregate_validity(
            validity_filtered(spark, data_dir, selection, published), ["field_name"]
        )
    return compute_validity(Warehouse(spark, data_dir), selection, by=[])


def extract_review(
    spark: SparkSession,
    data_dir: str | None,
    selection: Selection = SELECT_ALL,
    published: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute exact trends and totals of every ratio in the CSV extracts, for ``all`` rows and ``chosen`` rows."""
    if not published:
        published = resolve_job_dir(spark, output_dir, "extracts")
        export_extracts(Warehouse(spark, data_dir), published)
    return Outputs.open(spark, published).review(
        {"all": SELECT_ALL, "chosen": selection}
    )


def summary_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of the monthly metrics as of each month-end run."""
    warehouse = Warehouse(spark, data_dir)
    table = StoredTable(spark, resolve_job_dir(spark, output_dir, "summary-history"))
    table.overwrite(
        history.build_summary_versions(
            warehouse.member_months, warehouse.core_medical, warehouse.calendar
        )
    )
    return table.read()


def monthly_summary_merged_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary, merging null and empty payers and plans to avoid double counting."""
    warehouse = Warehouse(spark, data_dir)
    facts_df = summary.build_normalized_facts(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )
    return summary.build_summary_report(summary.compute_summary_counts(facts_df))


def mapping_validity_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the code validity table, counting each line once even if its code is duplicated in the code list."""
    return compute_validity(Warehouse(spark, data_dir), per_listing=False)


def shareable_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a monthly CSV extract for external sharing, with small-cell suppression applied."""
    warehouse = Warehouse(spark, data_dir)
    monthly_df = activity.aggregate_monthly_activity(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )
    return export_extract(
        activity.suppress_small_cells(monthly_df),
        resolve_job_dir(spark, output_dir, "shareable-csv"),
    )


def enrolled_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim lines included in the monthly summary, with the number of times each is counted."""
    warehouse = Warehouse(spark, data_dir)
    return summary.get_enrolled_lines(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )


def claim_line_field_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input medical claim line with the validation status of each of its 17 code fields."""
    warehouse = Warehouse(spark, data_dir)
    return validity.get_medical_line_statuses(
        prepare_coded_lines(warehouse.input_medical), warehouse.medical_code_lists
    )


def pharmacy_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input pharmacy claim line with the validation status of its NDC code."""
    warehouse = Warehouse(spark, data_dir)
    code_lists = CodeLists.of(ndc=warehouse.ndc_codes.select("ndc"))
    return validity.get_pharmacy_line_statuses(
        prepare_coded_lines(pharmacy=warehouse.input_pharmacy), code_lists
    )
