"""Jobs that build, test, release and export the two output tables.

When ``published`` is given, a job uses the tables or extracts in that directory and reads no input tables. Otherwise,
it builds the output tables first.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtally.build import (
    build_summary,
    build_validity,
    run_build,
    resolve_run_timestamp,
    with_run_timestamp,
    compute_summary,
    compute_validity,
)
from claimtally.outputs import Outputs
from claimtally.sources.catalog import OutputSchema
from claimtally.sources.csv_extract import export_extract
from claimtally.sources.output_tables import SUMMARY_TABLE, VALIDITY_TABLE
from claimtally.sources.report_folder import read_report, write_report
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir


def monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_prefix: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Publish enrollment, enrolled claims, paid amounts and ratios per feed, payer, plan and month."""
    return build_summary(
        Warehouse(spark, data_dir),
        OutputSchema(spark, schema_prefix, output_dir),
        last_run,
    )


def mapping_validity_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_prefix: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Publish valid, invalid, missing and not-applicable code counts per feed, payer, plan, month and field."""
    return build_validity(
        Warehouse(spark, data_dir),
        OutputSchema(spark, schema_prefix, output_dir),
        last_run,
    )


def full_build_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_prefix: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Publish and test both tables with the same run timestamp, and return a per-table report."""
    return run_build(
        Warehouse(spark, data_dir),
        OutputSchema(spark, schema_prefix, output_dir),
        last_run,
    ).report()


def output_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_prefix: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Publish both tables alongside a ``data_dictionary`` of their locations and column descriptions."""
    schema = OutputSchema(spark, schema_prefix, output_dir)
    data_dictionary = run_build(
        Warehouse(spark, data_dir), schema, last_run
    ).dictionary()
    return read_report(
        spark, write_report(data_dictionary, f"{schema.location}/data_dictionary")
    )


def output_data_tests(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Run the 16 data tests, write the violating rows under ``violations`` and return each test's result."""
    outputs = _get_or_build_outputs(spark, data_dir, output_dir, published)
    outputs.store_violations(resolve_job_dir(spark, output_dir, "violations"))
    return outputs.test_results()


def output_test_failures(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """List the groups and months that fail a data test."""
    return _get_or_build_outputs(spark, data_dir, output_dir, published).test_failures()


def tested_feed_release(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    published: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Copy the feeds that pass every data test to ``release``, and return the release status per table and feed."""
    outputs = _get_or_build_outputs(spark, data_dir, output_dir, published, last_run)
    outputs.store_violations(resolve_job_dir(spark, output_dir, "violations"))
    return outputs.release(resolve_job_dir(spark, output_dir, "release"))


def summary_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Write the monthly summary as CSV under ``extracts``, then read it back and return it."""
    summary = with_run_timestamp(
        compute_summary(Warehouse(spark, data_dir)), resolve_run_timestamp(last_run)
    )
    return export_extract(
        summary,
        f"{resolve_job_dir(spark, output_dir, 'extracts')}/{SUMMARY_TABLE.name}",
    )


def validity_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run: str | None = None,
) -> DataFrame:
    """Write the code validity table as CSV under ``extracts``, then read it back and return it."""
    validity = with_run_timestamp(
        compute_validity(Warehouse(spark, data_dir)), resolve_run_timestamp(last_run)
    )
    return export_extract(
        validity,
        f"{resolve_job_dir(spark, output_dir, 'extracts')}/{VALIDITY_TABLE.name}",
    )


def code_set_union(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_prefix: str | None = None,
) -> DataFrame:
    """Publish all code lists as one lookup table with an occurrence count for each code."""
    code_counts = Warehouse(spark, data_dir).code_lists.listings
    return OutputSchema(spark, schema_prefix, output_dir).publish(
        "code_set_union", code_counts
    )


def _get_or_build_outputs(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None,
    published: str | None,
    last_run: str | None = None,
) -> Outputs:
    if published:
        return Outputs.open(spark, published)
    return run_build(
        Warehouse(spark, data_dir), OutputSchema(spark, output_dir=output_dir), last_run
    )
