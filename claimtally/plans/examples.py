"""Example jobs with fixed parameters. They show how to schedule a job and produce deterministic output."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.operators.rollups import Selection
from claimtally.plans import builds, views

LAST_RUN_TIMESTAMP = "2025-02-01 00:00:00+00:00"


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary with a fixed run timestamp."""
    return builds.monthly_summary(spark, data_dir, last_run=LAST_RUN_TIMESTAMP)


def mapping_validity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validity table with a fixed run timestamp."""
    return builds.mapping_validity_monthly(spark, data_dir, last_run=LAST_RUN_TIMESTAMP)


def full_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build, writing to the ``audit_data_quality`` schema."""
    return builds.full_build_run(spark, data_dir, schema_prefix="audit")


def summary_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary to CSV with a fixed run timestamp."""
    return builds.summary_csv_export(spark, data_dir, last_run=LAST_RUN_TIMESTAMP)


def validity_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the validity table to CSV with a fixed run timestamp."""
    return builds.validity_csv_export(spark, data_dir, last_run=LAST_RUN_TIMESTAMP)


def tested_feed_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with a fixed run timestamp and publish the data sources that pass their tests."""
    return builds.tested_feed_release(spark, data_dir, last_run=LAST_RUN_TIMESTAMP)


def summary_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the summary by data source, plan and payer, including rows with a null payer."""
    plans = ("Gold HMO", "Silver PPO", "Indemnity")
    selection = Selection(
        ("north_feed", "legacy_export"), ("Quillmere Health", None), plans
    )
    return views.summary_filtered(spark, data_dir, selection)


def validity_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the validity table by data source and plan, including the empty-string plan, across all payers."""
    selection = Selection(
        ("harbor_edi", "state_extract", "legacy_export"),
        plans=("Premier", "Managed Care", ""),
    )
    return views.validity_filtered(spark, data_dir, selection)


def extract_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a filtered subset with the full extracts."""
    payers = ("Quillmere Health", "Thrumwick Assurance", None)
    selection = Selection(
        ("north_feed", "legacy_export"), payers, ("Gold HMO", "Indemnity", "")
    )
    return views.extract_review(spark, data_dir, selection)
