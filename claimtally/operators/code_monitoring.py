"""Monitor codes and code lists over time: validity drops, distribution drift and code list quality issues."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from claimtally.functions.dates import month_from_index, month_index
from claimtally.functions.expressions import alias_exprs, ratio, sum_columns
from claimtally.functions.fields import MEDICAL_FIELDS
from claimtally.operators.code_lookup import (
    CODE_KEYS,
    LINE_COUNT,
    unpivot_codes,
    aggregate_measures,
    with_match_counts,
)
from claimtally.operators.groups import filter_lines_to_calendar
from claimtally.operators.joins import lookup_join, union_by_name
from claimtally.operators.validity import aggregate_by_status
from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists

_FIELD_KEY = ("data_source", "field_name")
_FIELD_MONTH_KEY = (*_FIELD_KEY, "year_month_int")
_PARTITION_BY_FIELD = f"partition by {', '.join(_FIELD_KEY)}"


def detect_validity_drops(
    lines: DataFrame,
    code_lists: CodeLists,
    calendar: Calendar,
    baseline_months: int = 3,
    min_lines: int = 30,
    drop_threshold: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Find months where a field's valid rate is over ``drop_threshold`` below its trailing baseline, per data source."""
    totals = aggregate_by_status(
        filter_lines_to_calendar(lines, calendar, "service_date"),
        code_lists,
        ("data_source", "year_month_int"),
    )
    baseline_window = f"over ({_PARTITION_BY_FIELD} order by month range between {baseline_months} preceding and 1 preceding)"
    monthly = totals.selectExpr("*", f"{month_index()} as month").selectExpr(
        *_FIELD_MONTH_KEY,
        "applicable_claim_lines as applicable_lines",
        "valid_claim_lines as valid_lines",
        f"sum(applicable_claim_lines) {baseline_window} as baseline_lines",
        f"sum(valid_claim_lines) {baseline_window} as baseline_valid",
    )
    drop_numerator = f"{_exact_product_sql('baseline_valid', 'applicable_lines')} - {_exact_product_sql('valid_lines', 'baseline_lines')}"
    drop_denominator = _exact_product_sql("applicable_lines", "baseline_lines")
    return (
        monthly.filter(
            f"applicable_lines >= {min_lines} and baseline_lines >= {min_lines}"
        )
        .filter(
            f"({drop_numerator}) * {drop_threshold.denominator} > {drop_denominator} * {drop_threshold.numerator}"
        )
        .selectExpr(
            *_FIELD_MONTH_KEY,
            "applicable_lines",
            f"{ratio('valid_lines', 'applicable_lines')} as valid_rate_applicable",
            "baseline_lines",
            f"{ratio('baseline_valid', 'baseline_lines')} as baseline_rate",
        )
    )


def compute_code_mix_drift(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the month-over-month total variation distance of each field's code distribution, per data source.

    The distance is one minus the overlap of the two distributions, so codes absent from the current month need no row.
    """
    field_month_key = (*_FIELD_KEY, "month")
    calendar_lines = filter_lines_to_calendar(
        lines, calendar, "service_date"
    ).selectExpr("*", f"{month_index()} as month")
    codes = unpivot_codes(
        calendar_lines, ["data_source", "month", "claim_lines"]
    ).filter("code <> ''")
    counts = aggregate_measures(codes, ["code", *field_month_key], LINE_COUNT)

    def lag_one_month(column: str, partition_clause: str) -> str:
        window = f"over ({partition_clause} order by month)"
        return f"if(lag(month) {window} = month - 1, lag({column}) {window}, 0)"

    totals = (
        counts.groupBy(*field_month_key)
        .agg(*alias_exprs(coded_lines="sum(claim_lines)"))
        .selectExpr(
            "*",
            f"{lag_one_month('coded_lines', _PARTITION_BY_FIELD)} as previous_lines",
        )
    )
    partition_by_code = f"partition by code, {', '.join(_FIELD_KEY)}"
    counts_with_lag = counts.selectExpr(
        "*", f"{lag_one_month('claim_lines', partition_by_code)} as lines_before"
    )
    overlap = f"sum(least({_exact_product_sql('claim_lines', 'previous_lines')}, {_exact_product_sql('lines_before', 'coded_lines')}))"
    denominator = _exact_product_sql("coded_lines", "previous_lines")
    return (
        lookup_join(
            counts_with_lag,
            totals.filter("previous_lines > 0"),
            field_month_key,
            "inner",
        )
        .groupBy(
            *_FIELD_KEY,
            *alias_exprs(year_month_int=month_from_index("month")),
            "coded_lines",
            "previous_lines",
        )
        .agg(
            *alias_exprs(
                new_codes="count_if(lines_before = 0)",
                drift=ratio(f"{denominator} - {overlap}", denominator),
            )
        )
    )


def compute_release_impact(
    lines: DataFrame, code_sets: DataFrame, calendar: Calendar, release_date: date
) -> DataFrame:
    """Find each data source, field and month that gains valid lines from codes added on or after ``release_date``."""
    fields = [field for field in MEDICAL_FIELDS if field.system != "provider"]
    previous_code_sets = code_sets.filter(
        f"added_on is null or added_on < date'{release_date}'"
    )
    # In the union of the deduplicated releases, an existing code appears twice and a new code once.
    releases = [
        release.select(*CODE_KEYS).filter("code <> ''").distinct()
        for release in (previous_code_sets, code_sets)
    ]
    calendar_lines = filter_lines_to_calendar(lines, calendar, "service_date")
    codes = unpivot_codes(
        calendar_lines, ["data_source", "year_month_int", "claim_lines"], fields
    ).filter("applies")
    aggregations = alias_exprs(
        applicable_lines="sum(claim_lines)",
        valid_before="sum(if(listings = 2, claim_lines, 0))",
        valid_after="sum(if(listings > 0, claim_lines, 0))",
        new_codes_used="count(new_code)",
    )
    return (
        with_match_counts(
            codes, CodeLists(union_by_name(*releases)), measures=LINE_COUNT
        )
        .groupBy(
            *_FIELD_MONTH_KEY,
            "listings",
            *alias_exprs(new_code="if(listings = 1, code, null)"),
        )
        .agg(*sum_columns("claim_lines"))
        .groupBy(*_FIELD_MONTH_KEY)
        .agg(*aggregations)
        .filter("valid_after <> valid_before")
    )


def compute_duplicate_code_inflation(
    lines: DataFrame, code_lists: CodeLists, calendar: Calendar
) -> DataFrame:
    """Find used codes with duplicate code list entries and count the extra lines they add to the validity table."""
    codes = unpivot_codes(
        filter_lines_to_calendar(lines, calendar, "service_date"), ["claim_lines"]
    ).filter("code is not null")
    duplicate_codes = with_match_counts(codes, code_lists, "listings > 1", LINE_COUNT)
    counts = aggregate_measures(
        duplicate_codes, ["field_name", "code_system", "code", "listings"], LINE_COUNT
    )
    return counts.selectExpr("*", "claim_lines * (listings - 1) as extra_lines")


def _exact_product_sql(left: str, right: str) -> str:
    """Return SQL for the exact decimal product of two line counts, which could overflow a bigint."""
    return f"(cast({left} as decimal(16,0)) * cast({right} as decimal(16,0)))"
