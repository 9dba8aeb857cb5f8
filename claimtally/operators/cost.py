"""Member cost metrics: totals by claim type, cost concentration and payment lag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimtally.functions.dates import (
    PHARMACY_SERVICE_DATE,
    month_index,
    month_of,
    year_of,
)
from claimtally.functions.expressions import (
    to_sql_literals,
    to_money,
    alias_exprs,
    ratio,
)
from claimtally.functions.fields import INSTITUTIONAL, PROFESSIONAL
from claimtally.operators.activity import (
    IS_ENROLLED,
    enrolled_sum,
    sum_by_person_month,
    aggregate_person_activity,
)
from claimtally.operators.groups import (
    GROUP_MONTH_KEY,
    PERSON_MONTH_KEY,
    filter_lines_to_calendar,
    normalize_enrollment,
    normalize_lines,
)
from claimtally.operators.joins import lookup_join
from claimtally.operators.ranking import with_preceding_total
from claimtally.sources.calendar import Calendar

TOP_PERCENTS = (1, 5, 10, 50)
MONTHS_UNTIL_COMPLETE = 12

_FEED_MONTH_KEY = ("data_source", "year_month_int")
_PAID_DATE_SQL = "cast(paid_date as date)"


def compute_total_cost(
    member_months: DataFrame,
    medical: DataFrame,
    pharmacy: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute enrolled members' medical and pharmacy cost per group and month, by claim type and as total PMPM."""
    medical_paid_exprs = {
        "institutional_paid": f"if(claim_type = '{INSTITUTIONAL}', paid_amount, 0)",
        "professional_paid": f"if(claim_type = '{PROFESSIONAL}', paid_amount, 0)",
        "other_medical_paid": f"if(claim_type in ({to_sql_literals([INSTITUTIONAL, PROFESSIONAL])}), 0, paid_amount)",
    }
    pharmacy_lines = normalize_lines(pharmacy, calendar, PHARMACY_SERVICE_DATE)
    person_months = sum_by_person_month(
        normalize_enrollment(member_months, calendar).selectExpr(
            *PERSON_MONTH_KEY, "1 as member_months"
        ),
        normalize_lines(medical, calendar).select(
            *PERSON_MONTH_KEY, *alias_exprs(**medical_paid_exprs)
        ),
        pharmacy_lines.selectExpr(*PERSON_MONTH_KEY, "paid_amount as pharmacy_paid"),
    )
    amount_exprs = {
        column: to_money(enrolled_sum(column))
        for column in (*medical_paid_exprs, "pharmacy_paid")
    }
    return (
        person_months.filter("member_months > 0")
        .groupBy(*GROUP_MONTH_KEY)
        .agg(*alias_exprs(member_months="sum(member_months)", **amount_exprs))
        .select("*", *alias_exprs(total_paid=to_money(" + ".join(amount_exprs))))
        .select("*", *alias_exprs(pmpm_total=ratio("total_paid", "member_months")))
    )


def compute_cost_concentration(
    member_months: DataFrame,
    medical: DataFrame,
    calendar: Calendar,
    top_percents: Sequence[int] = TOP_PERCENTS,
) -> DataFrame:
    """Compute the exact cost of the highest-cost members per source and year, for each of ``top_percents``."""
    source_year_key = ("data_source", "service_year")
    histogram = (
        aggregate_person_activity(member_months, medical, calendar)
        .filter(IS_ENROLLED)
        .groupBy("person_id", "data_source", *alias_exprs(service_year=year_of()))
        .agg(*alias_exprs(cost=to_money("sum(paid_amount)")))
        .groupBy(*source_year_key, "cost")
        .agg(*alias_exprs(persons="count(*)", falling_cost="-cost"))
    )
    ranked = with_preceding_total(
        histogram, source_year_key, ["falling_cost"], "persons"
    )
    totals = ranked.groupBy(*source_year_key).agg(
        *alias_exprs(population="sum(persons)", total_cost="sum(cost * persons)")
    )
    return (
        lookup_join(ranked, totals, source_year_key)
        .selectExpr(
            "*", f"explode(array({to_sql_literals(top_percents)})) as top_percent"
        )
        .selectExpr(
            "*",
            "least(persons, (population * top_percent + 99) div 100 - preceding) as taken",
        )
        .filter("taken > 0")
        .groupBy(*source_year_key, "top_percent")
        .agg(
            *alias_exprs(
                members="sum(taken)",
                paid_amount=to_money("sum(cost * taken)"),
                lowest_cost="min(cost)",
                paid_share=ratio("sum(cost * taken)", "max(total_cost)"),
            )
        )
    )


def build_lag_triangle(medical: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate lines and paid amounts by source, service month and payment lag, with cumulative paid by lag."""
    cumulative_expr = f"sum(paid_amount) over (partition by {', '.join(_FEED_MONTH_KEY)} order by lag_months)"
    triangle = _aggregate_paid_by_lag(
        medical.filter(calendar.has_day(_PAID_DATE_SQL)), calendar
    )
    return triangle.select("*", *alias_exprs(cumulative_paid=to_money(cumulative_expr)))


def estimate_completed_paid(
    medical: DataFrame, calendar: Calendar, paid_through: date
) -> DataFrame:
    """Estimate each service month's ultimate paid amount using the chain-ladder method.

    The link ratio from lag k to k + 1 is estimated per source from the months that have reached lag k + 1. Each
    month's paid-to-date amount is multiplied by the link ratios of all its remaining lags.
    """
    lags = range(MONTHS_UNTIL_COMPLETE + 1)
    cumulative_exprs = {
        f"paid_by_{lag}": to_money(
            f"sum(paid_amount) filter (where lag_months <= {lag})"
        )
        for lag in lags
    }
    cutoff = f"date'{paid_through}'"
    monthly = (
        _aggregate_paid_by_lag(
            medical.filter(f"{_PAID_DATE_SQL} <= {cutoff}"), calendar
        )
        .groupBy(*_FEED_MONTH_KEY)
        .agg(
            *alias_exprs(paid_to_date=to_money("sum(paid_amount)"), **cumulative_exprs)
        )
        .selectExpr(
            "*", f"{month_index(month_of(cutoff))} - {month_index()} as age_months"
        )
    )

    def build_link_ratio(lag: int) -> str:
        current_paid, next_paid = (
            f"sum(if(age_months > {lag}, paid_by_{paid_lag}, 0)) over (partition by data_source)"
            for paid_lag in (lag, lag + 1)
        )
        return f"if(age_months <= {lag} and {current_paid} > 0 and {next_paid} > 0, {ratio(next_paid, current_paid)}, 1)"

    factor_expr = " * ".join(build_link_ratio(lag) for lag in lags[:-1])
    return monthly.selectExpr(
        *_FEED_MONTH_KEY,
        "age_months",
        "paid_to_date",
        f"{factor_expr} as development_factor",
    ).selectExpr("*", "paid_to_date * development_factor as estimated_paid")


def _aggregate_paid_by_lag(medical: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        filter_lines_to_calendar(medical, calendar)
        .selectExpr(
            "*",
            f"{month_index(month_of(_PAID_DATE_SQL))} - {month_index()} as lag_months",
        )
        .filter("lag_months >= 0")
        .groupBy(*_FEED_MONTH_KEY, "lag_months")
        .agg(
            *alias_exprs(
                claim_lines="count(*)", paid_amount=to_money("sum(paid_amount)")
            )
        )
    )
