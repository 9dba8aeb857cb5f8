"""Jobs that compute fast approximations using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.build import load_claim_lines
from claimtally.operators import sampling, sketches
from claimtally.operators.summary import build_normalized_facts
from claimtally.sources.schemas import CORE_MEDICAL, INPUT_PHARMACY, MEMBER_MONTHS
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per group and merge them to estimate distinct members and claims per data source and year."""
    warehouse = Warehouse(spark, data_dir)
    facts = build_normalized_facts(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )
    sketch_table = StoredTable(
        spark, resolve_job_dir(spark, output_dir, "monthly-sketches")
    )
    sketch_table.overwrite(sketches.build_monthly_sketches(facts))
    return sketches.roll_up_sketches(sketch_table.read())


def approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid amount quantiles per data source, claim type and month to help detect unit errors and outliers."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_paid_quantiles(warehouse.core_medical, warehouse.calendar)


def approx_frequent_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's most frequent invalid codes (heavy hitters) without counting every distinct value."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.find_frequent_invalid_codes(
        load_claim_lines(warehouse), warehouse.code_lists
    )


def approx_population_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population overlap across the data sources' enrollment, medical and pharmacy data."""
    warehouse = Warehouse(spark, data_dir)
    specs = (MEMBER_MONTHS, CORE_MEDICAL, INPUT_PHARMACY)
    return sketches.estimate_population_overlap(
        {spec.name: warehouse.table(spec) for spec in specs}
    )


def sampled_validity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's validity rate from a 10% sample of claim lines."""
    warehouse = Warehouse(spark, data_dir)
    return sampling.estimate_validity(load_claim_lines(warehouse), warehouse.code_lists)


def invalid_line_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 invalid lines per data source and field for manual review."""
    warehouse = Warehouse(spark, data_dir)
    return sampling.sample_invalid_lines(
        load_claim_lines(warehouse), warehouse.code_lists
    )
