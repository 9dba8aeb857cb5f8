"""Multi-period cost and utilization jobs: totals, trends, claims completion and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtally.operators import cost, distinct_counts, trends
from claimtally.operators.activity import aggregate_monthly_activity
from claimtally.operators.summary import (
    Facts,
    build_normalized_facts,
    compute_summary_counts,
)
from claimtally.sources.warehouse import Warehouse

PAID_THROUGH = date(2024, 12, 31)


def yearly_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of cost and exact distinct member and claim counts over data source, payer, plan and year."""
    warehouse = Warehouse(spark, data_dir)
    return distinct_counts.build_yearly_cube(_facts(warehouse), warehouse.calendar)


def rolling_12_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrollment, cost and exact distinct member and claim counts per group over a rolling 12-month window."""
    warehouse = Warehouse(spark, data_dir)
    return distinct_counts.build_rolling_summary(
        _facts(warehouse), warehouse.calendar, length=12
    )


def summary_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's PMPM with the prior month and year, splitting the yearly change into utilization and price."""
    return trends.compute_period_changes(
        compute_summary_counts(_facts(Warehouse(spark, data_dir)))
    )


def monthly_metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each group's outlier months for enrollment, claim lines or paid amount by median absolute deviation."""
    return trends.detect_metric_outliers(
        _load_monthly_activity(Warehouse(spark, data_dir))
    )


def pmpm_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each group's cost per member per month (PMPM) six months ahead from its linear trend."""
    return trends.forecast_pmpm(_load_monthly_activity(Warehouse(spark, data_dir)))


def total_cost_pmpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined medical and pharmacy PMPM, with paid amounts broken down by claim type."""
    warehouse = Warehouse(spark, data_dir)
    medical = warehouse.core_medical
    pharmacy = warehouse.input_pharmacy
    return cost.compute_total_cost(
        warehouse.member_months, medical, pharmacy, warehouse.calendar
    )


def member_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each data source's annual cost incurred by its highest-cost members."""
    warehouse = Warehouse(spark, data_dir)
    return cost.compute_cost_concentration(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid amounts by service month and payment lag in months."""
    warehouse = Warehouse(spark, data_dir)
    return cost.build_lag_triangle(warehouse.core_medical, warehouse.calendar)


def completed_paid_estimate(
    spark: SparkSession, data_dir: str, paid_through: date = PAID_THROUGH
) -> DataFrame:
    """Estimate each service month's ultimate paid amount after claims runout."""
    warehouse = Warehouse(spark, data_dir)
    return cost.estimate_completed_paid(
        warehouse.core_medical, warehouse.calendar, paid_through
    )


def _facts(warehouse: Warehouse) -> Facts:
    return build_normalized_facts(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )


def _load_monthly_activity(warehouse: Warehouse) -> DataFrame:
    return aggregate_monthly_activity(
        warehouse.member_months, warehouse.core_medical, warehouse.calendar
    )
