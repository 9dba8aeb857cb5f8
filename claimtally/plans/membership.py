"""Enrollment jobs: coverage spans, monthly roll-forward and conflicts."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.operators import enrollment
from claimtally.sources.warehouse import Warehouse


def enrollment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous coverage spans and the gap preceding each span."""
    warehouse = Warehouse(spark, data_dir)
    return enrollment.build_coverage_spans(warehouse.member_months, warehouse.calendar)


def enrollment_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's opening and closing membership through new, re-enrolled and disenrolled members."""
    warehouse = Warehouse(spark, data_dir)
    return enrollment.build_roll_forward(warehouse.member_months, warehouse.calendar)


def enrollment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple enrollment records in a month and classify each conflict."""
    warehouse = Warehouse(spark, data_dir)
    return enrollment.find_enrollment_conflicts(
        warehouse.member_months, warehouse.calendar
    )
