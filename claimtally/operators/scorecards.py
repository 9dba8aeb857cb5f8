"""Code validity scorecards by group, claim and provider, and co-occurrence analysis of invalid fields."""

from fractions import Fraction

from pyspark.sql import DataFrame

from claimtally.functions.expressions import (
    literal,
    to_money,
    alias_exprs,
    ratio,
    sum_columns,
)
from claimtally.functions.fields import MEDICAL_FIELDS
from claimtally.operators.activity import enrolled_sum, aggregate_person_activity
from claimtally.operators.code_lookup import with_invalid_fields
from claimtally.operators.groups import (
    CLAIM_KEY,
    GROUP_MONTH_KEY,
    all_not_null,
    filter_lines_to_calendar,
    normalize_lines,
)
from claimtally.operators.joins import union_by_name
from claimtally.operators.validity import aggregate_by_status
from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize

_SORTED_FIELDS = sorted(MEDICAL_FIELDS, key=lambda field: field.name)
_FIELDS_PER_SUBSET_STEP = 9


def build_group_health_scorecard(
    member_months: DataFrame,
    core_lines: DataFrame,
    lines: DataFrame,
    code_lists: CodeLists,
    calendar: Calendar,
) -> DataFrame:
    """Compute the enrolled share of core lines and the valid share of applicable codes per group and month."""
    code_counts = aggregate_by_status(
        normalize_lines(lines, calendar, "service_date"), code_lists, GROUP_MONTH_KEY
    )
    agg_exprs = alias_exprs(
        member_months="coalesce(sum(member_months), 0)",
        core_lines="coalesce(sum(claim_lines), 0)",
        enrolled_share=ratio(enrolled_sum("claim_lines"), "sum(claim_lines)"),
        applicable_codes="coalesce(sum(applicable_claim_lines), 0)",
        valid_share=ratio("sum(valid_claim_lines)", "sum(applicable_claim_lines)"),
    )
    return (
        union_by_name(
            aggregate_person_activity(member_months, core_lines, calendar), code_counts
        )
        .groupBy(*GROUP_MONTH_KEY)
        .agg(*agg_exprs)
    )


def compute_clean_claim_rate(
    lines: DataFrame, code_lists: CodeLists, calendar: Calendar
) -> DataFrame:
    """Compute the share of claims with no invalid code on any line, per data source and first service month."""
    dated_lines = filter_lines_to_calendar(
        lines.filter(all_not_null(CLAIM_KEY)), calendar, "service_date"
    )
    flagged_lines = with_invalid_fields(dated_lines, code_lists)
    claim_agg_exprs = alias_exprs(
        year_month_int="min(year_month_int)",
        is_clean="every(invalid_fields = 0)",
        paid_amount="sum(paid_amount)",
    )
    month_agg_exprs = alias_exprs(
        claims="count(*)",
        clean_claims="count_if(is_clean)",
        clean_rate=ratio("count_if(is_clean)", "count(*)"),
        unclean_paid=to_money("sum(paid_amount) filter (where not is_clean)"),
    )
    return (
        flagged_lines.groupBy(*CLAIM_KEY)
        .agg(*claim_agg_exprs)
        .groupBy("data_source", "year_month_int")
        .agg(*month_agg_exprs)
    )


def build_provider_scorecard(
    lines: DataFrame, code_lists: CodeLists, providers: DataFrame
) -> DataFrame:
    """Return each billing provider's volume, invalid line rate and most frequently invalid field."""
    billed_lines = lines.filter("billing_npi <> ''")
    per_person = billed_lines.groupBy("billing_npi", "person_id").agg(
        *sum_columns("paid_amount")
    )
    pattern_counts = (
        with_invalid_fields(billed_lines, code_lists)
        .groupBy("billing_npi", "invalid_fields")
        .agg(*sum_columns("claim_lines"))
    )
    invalid_lines_expr = "sum(if(invalid_fields <> 0, claim_lines, 0))"
    rank_structs = ", ".join(
        f"struct(-sum(if({field.is_in('invalid_fields')}, claim_lines, 0)) as rank, {literal(field.name)} as name)"
        for field in MEDICAL_FIELDS
    )
    agg_exprs = {
        "claim_lines": "sum(claim_lines)",
        "persons": "count(person_id)",
        "paid_amount": to_money("sum(paid_amount)"),
        "invalid_lines": invalid_lines_expr,
        "invalid_line_rate": ratio(invalid_lines_expr, "sum(claim_lines)"),
        "worst_field": f"if({invalid_lines_expr} > 0, least({rank_structs}).name, null)",
    }
    scores = (
        union_by_name(per_person, pattern_counts)
        .groupBy("billing_npi")
        .agg(*alias_exprs(**agg_exprs))
    )
    registry = providers.selectExpr(
        "npi as billing_npi", "true as registered", "specialty"
    )
    return scores.join(registry, "billing_npi", "left").selectExpr(
        "billing_npi", "registered is not null as registered", "specialty", *agg_exprs
    )


def find_failure_patterns(
    lines: DataFrame, code_lists: CodeLists, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent itemsets of invalid medical fields that occur on at least ``min_support`` of the lines, with their lift.

    Lines are first aggregated by their exact set of invalid fields, which leaves at most 2^17 rows
    regardless of input size.
    """
    pattern_counts = materialize(
        with_invalid_fields(lines, code_lists)
        .groupBy("invalid_fields")
        .agg(*sum_columns("claim_lines"))
    )
    field_count_exprs = ", ".join(
        f"sum(if({field.is_in('invalid_fields')}, claim_lines, 0))"
        for field in MEDICAL_FIELDS
    )
    frequent_itemsets = (
        _count_subsets(pattern_counts)
        .withColumn("all_lines", pattern_counts.selectExpr("sum(claim_lines)").scalar())
        .filter("bit_count(invalid_fields) > 1")
        .filter(
            f"claim_lines * {min_support.denominator} >= all_lines * {min_support.numerator}"
        )
        .withColumn(
            "own_lines",
            pattern_counts.selectExpr(f"array({field_count_exprs})").scalar(),
        )
    )
    field_name_exprs = ", ".join(
        f"if({field.is_in('invalid_fields')}, {literal(field.name)}, null)"
        for field in _SORTED_FIELDS
    )
    expected_support = " * ".join(
        f"if({field.is_in('invalid_fields')}, own_lines[{index}] / all_lines, 1)"
        for index, field in enumerate(MEDICAL_FIELDS)
    )
    return frequent_itemsets.selectExpr(
        f"concat_ws(',', {field_name_exprs}) as field_names",
        "bit_count(invalid_fields) as set_size",
        "claim_lines",
        "claim_lines / all_lines as support",
        f"claim_lines / all_lines / ({expected_support}) as lift",
    )


def _count_subsets(counts: DataFrame) -> DataFrame:
    """Add each field set's line count to all of its subsets, processing fields in batches to limit fan-out."""
    for bit_offset in range(0, len(MEDICAL_FIELDS), _FIELDS_PER_SUBSET_STEP):
        batch_mask = (
            f"shiftright(invalid_fields, {bit_offset}) % {1 << _FIELDS_PER_SUBSET_STEP}"
        )
        counts = (
            counts.selectExpr("*", f"explode(sequence(0, {batch_mask})) as dropped")
            .filter(f"(dropped & {batch_mask}) = dropped")
            .groupBy(
                *alias_exprs(
                    invalid_fields=f"invalid_fields - shiftleft(dropped, {bit_offset})"
                )
            )
            .agg(*sum_columns("claim_lines"))
        )
    return counts
