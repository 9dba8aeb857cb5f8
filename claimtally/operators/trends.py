"""Time series analysis of each group's monthly metrics: period-over-period changes, outliers and forecasts.

The inputs have one row per group and month, so window and array sizes are bounded by the calendar length.
"""

from pyspark.sql import DataFrame

from claimtally.functions.dates import add_months, month_index
from claimtally.functions.expressions import to_money, alias_exprs, ratio, sorted_median
from claimtally.operators.groups import (
    PARTITION_BY_GROUP,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    fill_missing_months,
)

OUTLIER_METRICS = ("member_months", "claim_lines", "paid_amount")


def compute_period_changes(summary_counts: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year PMPM ratios, splitting the latter into utilization and price."""
    measures = summary_counts.select(
        *GROUP_MONTH_KEY,
        *alias_exprs(
            month_number=month_index(),
            pmpm_paid=ratio("paid_amount", "member_months"),
            claim_use=ratio("coalesce(claims, 0)", "member_months"),
            claim_price=ratio("paid_amount", "claims"),
        ),
    )

    def build_lag_ratio(measure: str, lag_months: int) -> str:
        frame = f"range between {lag_months} preceding and {lag_months} preceding"
        return ratio(
            measure,
            f"max({measure}) over ({PARTITION_BY_GROUP} order by month_number {frame})",
        )

    changes = alias_exprs(
        pmpm_month_ratio=build_lag_ratio("pmpm_paid", 1),
        pmpm_year_ratio=build_lag_ratio("pmpm_paid", 12),
        use_year_ratio=build_lag_ratio("claim_use", 12),
        price_year_ratio=build_lag_ratio("claim_price", 12),
    )
    return measures.select(*GROUP_MONTH_KEY, "pmpm_paid", *changes)


def detect_metric_outliers(activity: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find months where a metric is more than ``mad_threshold`` median absolute deviations from its group's median.

    Months without enrollment count as 0. The comparison uses decimal arithmetic, so it is exact.
    """
    series = (
        fill_missing_months(
            activity.select(
                *GROUP_MONTH_KEY,
                *alias_exprs(
                    **{metric: to_money(metric) for metric in OUTLIER_METRICS}
                ),
            )
        )
        .unpivot(list(GROUP_MONTH_KEY), list(OUTLIER_METRICS), "metric", "value")
        .groupBy(*GROUP_KEY, "metric")
        .agg(
            *alias_exprs(
                points="collect_list((year_month_int, value))",
                ordered="sort_array(collect_list(value))",
            )
        )
        .selectExpr("*", f"{sorted_median('ordered')} as median")
        .selectExpr(
            "*",
            "sort_array(transform(ordered, value -> abs(value - median))) as distances",
        )
        .selectExpr(
            *GROUP_KEY,
            "metric",
            "points",
            "median",
            f"{sorted_median('distances')} as deviation",
        )
    )
    return (
        series.selectExpr("*", "inline(points)")
        .filter(f"abs(value - median) > {mad_threshold} * deviation")
        .selectExpr(
            *GROUP_KEY,
            "metric",
            "year_month_int",
            "double(value) as metric_value",
            "double(median) as median_value",
            "double(deviation) as median_deviation",
        )
    )


def forecast_pmpm(
    activity: DataFrame, months_ahead: int = 6, min_months: int = 12
) -> DataFrame:
    """Forecast each group's cost per member per month (PMPM) using linear regression weighted by member months."""
    points = activity.selectExpr(
        "*", f"{month_index()} as x", "double(member_months) as weight"
    ).selectExpr(
        "*",
        f"sum(weight * x) over ({PARTITION_BY_GROUP}) / sum(weight) over ({PARTITION_BY_GROUP}) as mean_x",
        f"sum(paid_amount) over ({PARTITION_BY_GROUP}) / sum(weight) over ({PARTITION_BY_GROUP}) as mean_y",
    )
    regression_aggs = alias_exprs(
        months_fitted="cast(count(*) as int)",
        last_month="max(year_month_int)",
        monthly_slope=ratio(
            "sum((x - mean_x) * (paid_amount - weight * mean_y))",
            "sum(weight * pow(x - mean_x, 2))",
        ),
    )
    return (
        points.groupBy(*GROUP_KEY, "mean_x", "mean_y")
        .agg(*regression_aggs)
        .filter(f"months_fitted >= {min_months}")
        .selectExpr("*", f"explode(sequence(1, {months_ahead})) as step")
        .selectExpr(
            *GROUP_KEY,
            f"{add_months('last_month', 'step')} as year_month_int",
            "months_fitted",
            "monthly_slope",
            f"mean_y + monthly_slope * ({month_index('last_month')} + step - mean_x) as forecast_pmpm",
        )
    )
