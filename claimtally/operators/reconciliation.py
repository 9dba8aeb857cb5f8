"""Reconcile claim lines and paid amounts across the input feeds, the core layer and the summary."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimtally.functions.dates import (
    MEDICAL_SERVICE_DATE,
    month_from_index,
    month_index,
)
from claimtally.functions.expressions import (
    literal,
    to_sql_literals,
    to_money,
    alias_exprs,
    sum_columns,
)
from claimtally.operators.activity import enrolled_sum, sum_by_person_month
from claimtally.operators.enrollment import collect_enrolled_months
from claimtally.operators.groups import (
    CLAIM_LINE_KEY,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    PERSON_MONTH_KEY,
    all_not_null,
    normalize_enrollment,
    normalize_lines,
    normalize_blanks,
)
from claimtally.operators.joins import lookup_join, union_by_name
from claimtally.operators.summary import build_claim_facts
from claimtally.sources.calendar import Calendar

_SIDES = ("input", "core")


def build_drop_waterfall(
    member_months: DataFrame,
    lines: DataFrame,
    calendar: Calendar,
    date_expr: str = MEDICAL_SERVICE_DATE,
) -> DataFrame:
    """Aggregate all claim lines and paid amounts by data source and outcome: ``counted`` if enrolled, else the drop reason."""
    drop_reason_expr = f"""case
        when {date_expr} is null then 'no_date'
        when year_month_int is null then 'outside_calendar'
        when data_source is null then 'no_source'
        when person_id is null then 'no_person' end as unusable"""
    lines_with_month = _with_nullable_month(lines, calendar, date_expr)
    claim_lines = lines_with_month.selectExpr(
        *PERSON_MONTH_KEY, drop_reason_expr, "1 as claim_lines", "paid_amount"
    )
    enrollment = normalize_enrollment(member_months, calendar).selectExpr(
        *PERSON_MONTH_KEY, "1 as member_months"
    )
    # The windows run on one row per person, group and month, regardless of line count. Rows with a null person_id
    # don't need the windows and are salted to avoid skew.
    person_window = "partition by person_id, data_source, if(person_id is null, hash(payer, plan, year_month_int), 0)"
    outcome_expr = f"""case
        when unusable is not null then unusable
        when member_months > 0 then 'counted'
        when count(member_months) over ({person_window} order by year_month_int
                                        range between current row and current row) > 0 then 'other_plan'
        when count(member_months) over ({person_window}) > 0 then 'other_month'
        else 'never_enrolled' end as outcome"""
    return (
        union_by_name(claim_lines, enrollment)
        .groupBy(*PERSON_MONTH_KEY, "unusable")
        .agg(*sum_columns("member_months", "claim_lines", "paid_amount"))
        .selectExpr("*", outcome_expr)
        .filter("claim_lines > 0")
        .groupBy("data_source", "outcome")
        .agg(
            *alias_exprs(
                claim_lines="sum(claim_lines)", paid_amount=to_money("sum(paid_amount)")
            )
        )
    )


def find_unenrolled_claims(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return person-months with claims but no enrollment in the group, with the previous and next enrolled months."""
    agg_exprs = {
        "claims": "count(claim_id)",
        "claim_lines": "sum(claim_lines)",
        "paid_amount": to_money("sum(paid_amount)"),
    }
    claim_totals = (
        build_claim_facts(normalize_lines(medical, calendar))
        .groupBy(*PERSON_MONTH_KEY)
        .agg(*alias_exprs(**agg_exprs))
    )
    return (
        lookup_join(
            claim_totals,
            collect_enrolled_months(member_months, calendar),
            ("person_id", *GROUP_KEY),
        )
        .filter(f"months is null or not array_contains(months, {month_index()})")
        .selectExpr(
            "*",
            f"array_max(filter(months, month -> month < {month_index()})) as earlier",
            f"array_min(filter(months, month -> month > {month_index()})) as later",
        )
        .selectExpr(
            *GROUP_KEY,
            "person_id",
            "year_month_int",
            *agg_exprs,
            f"{month_from_index('earlier')} as last_enrolled_month",
            f"{month_from_index('later')} as next_enrolled_month",
        )
    )


def reconcile_monthly_totals(
    input_lines: DataFrame, core_lines: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compare input and core line counts, claim counts and paid amounts per group and month.

    No rows are dropped: lines without a month in the calendar are reported under a null month.
    """
    sides = [
        _with_nullable_month(lines, calendar).selectExpr(
            "claim_id",
            *GROUP_MONTH_KEY,
            f"1 as {side}_lines",
            f"paid_amount as {side}_paid",
        )
        for side, lines in zip(_SIDES, (input_lines, core_lines), strict=True)
    ]
    per_claim = union_by_name(*sides).groupBy("claim_id", *GROUP_MONTH_KEY)
    agg_exprs = {
        **{f"{side}_lines": f"coalesce(sum({side}_lines), 0)" for side in _SIDES},
        **{
            f"{side}_claims": f"count(claim_id) filter (where {side}_lines > 0)"
            for side in _SIDES
        },
        **{f"{side}_paid": to_money(f"sum({side}_paid)") for side in _SIDES},
    }
    return (
        per_claim.agg(
            *sum_columns("input_lines", "core_lines", "input_paid", "core_paid")
        )
        .groupBy(*GROUP_MONTH_KEY)
        .agg(*alias_exprs(**agg_exprs))
        .selectExpr("*", "core_lines - input_lines as line_difference")
        .selectExpr("*", f"{to_money('core_paid - input_paid')} as paid_difference")
    )


def diff_claim_lines(input_lines: DataFrame, core_lines: DataFrame) -> DataFrame:
    """Return claim lines that are missing on one side or whose latest versions differ in amount, person or service date."""
    compared_fields = ("paid", "person_id", "service_date")
    version_struct = f"struct(ingest_datetime, paid_amount as paid, person_id, {MEDICAL_SERVICE_DATE} as service_date)"
    sides = [
        lines.filter(all_not_null(CLAIM_LINE_KEY)).selectExpr(
            *CLAIM_LINE_KEY, f"{version_struct} as {side}"
        )
        for side, lines in zip(_SIDES, (input_lines, core_lines), strict=True)
    ]
    per_line = union_by_name(*sides).groupBy(
        "claim_id", "data_source", "claim_line_number"
    )
    difference_expr = f"""case
        when core is null then 'missing_in_core'
        when input is null then 'missing_in_input'
        when not ({" and ".join(f"input.{field} <=> core.{field}" for field in compared_fields)}) then 'changed'
        end as difference"""
    value_exprs = (
        f"{side}.{field} as {side}_{field}"
        for field in compared_fields
        for side in _SIDES
    )
    return (
        per_line.agg(*alias_exprs(input="max(input)", core="max(core)"))
        .selectExpr(*CLAIM_LINE_KEY, difference_expr, *value_exprs)
        .filter("difference is not null")
    )


def compute_restatement(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar, cutoff: datetime
) -> DataFrame:
    """Compute changes per group and month from late-arriving claims or enrollment, ingested at or after ``cutoff``."""
    before_cutoff = f"ingest_datetime < timestamp_ntz'{cutoff}'"
    person_months = sum_by_person_month(
        normalize_enrollment(member_months, calendar).selectExpr(
            *PERSON_MONTH_KEY,
            "1 as member_months",
            f"int({before_cutoff}) as early_member_months",
        ),
        normalize_lines(medical, calendar).selectExpr(
            *PERSON_MONTH_KEY,
            "1 as claim_lines",
            f"int({before_cutoff}) as early_lines",
            f"if({before_cutoff}, paid_amount, 0) as early_paid",
            f"if({before_cutoff}, 0, paid_amount) as late_paid",
        ),
    )
    agg_exprs = {
        "member_months_before": "sum(early_member_months)",
        "member_months_after": "sum(member_months)",
        "claim_lines_before": enrolled_sum(
            "if(early_member_months > 0, early_lines, 0)"
        ),
        "claim_lines_after": enrolled_sum("claim_lines"),
        "paid_before": to_money(
            enrolled_sum("if(early_member_months > 0, early_paid, 0)")
        ),
        "paid_after": to_money(
            f"{enrolled_sum('early_paid')} + {enrolled_sum('late_paid')}"
        ),
        "late_claim_paid": to_money(enrolled_sum("late_paid")),
        "late_enrollment_paid": to_money(
            enrolled_sum("if(early_member_months > 0, 0, early_paid)")
        ),
    }
    return (
        person_months.filter("member_months > 0")
        .groupBy(*GROUP_MONTH_KEY)
        .agg(*alias_exprs(**agg_exprs))
        .filter(
            "member_months_before <> member_months_after or claim_lines_before <> claim_lines_after"
        )
    )


def find_coverage_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing months per table and group, within the group's date range across all ``tables``.

    ``tables`` maps table names to DataFrames that must already have normalized group and month columns.
    """
    tagged = [
        df.selectExpr(*GROUP_MONTH_KEY, f"{literal(name)} as source_table")
        for name, df in tables.items()
    ]
    per_group = (
        union_by_name(*tagged)
        .distinct()
        .groupBy(*GROUP_KEY)
        .agg(
            *alias_exprs(
                seen=f"sort_array(collect_list(struct({month_index()} as month, source_table)))"
            )
        )
    )
    # Add a sentinel month just outside each end of the range so that every gap lies between two adjacent elements.
    padded_months_expr = """concat(
        array(array_min(seen.month) - 1),
        filter(seen, entry -> entry.source_table = table_name).month,
        array(array_max(seen.month) + 1)) as posts"""
    return (
        per_group.selectExpr(
            "*", f"explode(array({to_sql_literals(tables)})) as table_name"
        )
        .selectExpr(*GROUP_KEY, "table_name", padded_months_expr)
        .selectExpr(
            "*",
            "inline(arrays_zip(posts, slice(posts, 2, size(posts)))) as (post, next_post)",
        )
        .filter("next_post > post + 1")
        .selectExpr(
            *GROUP_KEY,
            "table_name",
            f"{month_from_index('post + 1')} as first_month",
            f"{month_from_index('next_post - 1')} as last_month",
            "next_post - post - 1 as missing_months",
        )
    )


def _with_nullable_month(
    lines: DataFrame, calendar: Calendar, date_expr: str = MEDICAL_SERVICE_DATE
) -> DataFrame:
    return normalize_blanks(lines).withColumn(
        "year_month_int", expr(calendar.month_of(date_expr))
    )
