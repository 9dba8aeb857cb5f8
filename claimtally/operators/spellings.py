"""Data quality checks for values that distort the summary: inconsistent payer or plan names and malformed months."""

from pyspark.sql import DataFrame

from claimtally.functions.dates import parse_month
from claimtally.functions.expressions import to_money, alias_exprs
from claimtally.operators.activity import aggregate_monthly_activity
from claimtally.operators.groups import GROUP_KEY, GROUP_MONTH_KEY, normalize_blanks
from claimtally.operators.joins import union_by_name
from claimtally.operators.summary import monthly_summary
from claimtally.sources.calendar import Calendar

# Matches a year and month, with an optional separator and an optional trailing day.
_YEAR_MONTH_PATTERN = "^([0-9]{4})[-/.]?([0-9]{1,2})([-/.]?[0-9]{2})?$"


def find_spelling_variants(member_months: DataFrame, medical: DataFrame) -> DataFrame:
    """Find payer and plan names within a feed that differ only by case, leading or trailing spaces, or null vs. empty.

    Claims with one variant either fail to join to enrollment with another, or are duplicated by the join. Returns each
    variant with its totals and a suggested canonical spelling: the one with the most enrollment, then the most claim lines.
    """
    variants = (
        union_by_name(
            member_months.selectExpr(*GROUP_KEY, "true as is_enrollment"),
            medical.select(*GROUP_KEY, "paid_amount"),
        )
        .filter("data_source is not null")
        .groupBy(*GROUP_KEY)
        .agg(
            *alias_exprs(
                member_months="count(is_enrollment)",
                claim_lines="count_if(is_enrollment is null)",
                paid_amount=to_money("sum(paid_amount)"),
            )
        )
    )
    partition_clause = "partition by data_source, lower(trim(coalesce(payer, ''))), lower(trim(coalesce(plan, '')))"
    frequency_window = f"over ({partition_clause} order by member_months desc, claim_lines desc, payer, plan)"
    return variants.selectExpr(
        "*",
        f"count(*) over ({partition_clause}) as spellings",
        f"first(payer) {frequency_window} as suggested_payer",
        f"first(plan) {frequency_window} as suggested_plan",
    ).filter("spellings > 1")


def compute_spelling_inflation(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the groups and months whose summary totals are inflated by a mix of null and empty names."""
    # Only groups with a missing payer or plan can mix nulls and empty strings.
    has_blank = "data_source is not null and (payer is null or payer = '' or plan is null or plan = '')"
    inputs = (member_months.filter(has_blank), medical.filter(has_blank), calendar)
    reported = normalize_blanks(monthly_summary(*inputs)).selectExpr(
        "*", "true as is_reported"
    )
    agg_exprs = {"summary_rows": "count(is_reported)"}
    for name, column in (
        ("member_months", "member_months"),
        ("claim_lines", "claim_lines"),
        ("paid", "paid_amount"),
    ):
        for prefix, weights in (
            ("reported", "1, 0"),
            ("true", "0, 1"),
            ("excess", "1, -1"),
        ):
            total = f"sum({column} * if(is_reported, {weights}))"
            agg_exprs[f"{prefix}_{name}"] = to_money(total) if name == "paid" else total
    totals = (
        union_by_name(reported, aggregate_monthly_activity(*inputs))
        .groupBy(*GROUP_MONTH_KEY)
        .agg(*alias_exprs(**agg_exprs))
    )
    return totals.filter(
        "excess_member_months <> 0 or excess_claim_lines <> 0 or excess_paid <> 0"
    )


def find_invalid_months(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Find each feed's invalid ``year_month`` values and suggest a correction where one can be inferred."""
    year, month = (
        f"try_cast(regexp_extract(trim(year_month), '{_YEAR_MONTH_PATTERN}', {group_index}) as int)"
        for group_index in (1, 2)
    )
    return (
        member_months.groupBy(
            "data_source", *alias_exprs(year_month="string(year_month)")
        )
        .agg(*alias_exprs(member_months="count(*)"))
        .filter(f"{calendar.has_month(parse_month('year_month'))} is not true")
        .selectExpr("*", f"{year} * 100 + {month} as meant")
        .selectExpr(
            "*", f"if({calendar.has_month('meant')}, meant, null) as suggested_month"
        )
        .drop("meant")
    )
