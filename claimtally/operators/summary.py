"""The monthly summary: enrollment, enrolled claims and cost per group and month.

A claim line counts only if its person is enrolled in the same group and month. A missing payer or plan
may be null or ``''``. The two variants match in joins but are reported separately, so a group that
mixes them produces duplicate rows and inflated claim counts. This is intentional: the grain test then
identifies the feed to fix. Inputs passed through ``normalize_blanks`` produce one row per group and month.

The summary is built in three stages, which the incremental refresh and the distinct counts reuse:
*facts* (rows aggregated per person and claim), *counts* (totals per unnormalized group and month) and the
*report* (gap filling and ratios).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimtally.functions.dates import month_label, year_of
from claimtally.functions.expressions import (
    MONEY,
    to_money,
    alias_exprs,
    ratio,
    sum_columns,
)
from claimtally.operators.groups import (
    GROUP_KEY,
    GROUP_MONTH_KEY,
    PERSON_MONTH_KEY,
    all_not_null,
    filter_enrollment_to_calendar,
    filter_lines_to_calendar,
    fill_missing_months,
    normalize_enrollment,
    normalize_lines,
)
from claimtally.operators.joins import find_hot_keys, salted_join, union_by_name
from claimtally.sources.calendar import Calendar

SUMMARY_COUNTS = (
    "member_months",
    "members",
    "claims",
    "claim_lines",
    "paid_amount",
    "members_with_claims",
)
SUMMARY_FRACTIONS = {
    "pct_members_with_claims": ("members_with_claims", "member_months"),
    "claims_per_1000": ("1000 * claims", "member_months"),
    "pmpm_paid": ("paid_amount", "member_months"),
    "avg_paid_per_claim": ("paid_amount", "claims"),
}
SUMMARY_RATIOS = {
    name: ratio(*fraction) for name, fraction in SUMMARY_FRACTIONS.items()
}

ENTITY_KEY = ("entity_id", "kind", *GROUP_MONTH_KEY)

# Join keys that treat a null and an empty payer or plan as equal.
GROUP_JOIN_KEY = ("data_source", "payer_key", "plan_key")
MONTH_JOIN_KEY = (*GROUP_JOIN_KEY, "year_month_int")
_PERSON_JOIN_KEY = ("person_id", *GROUP_JOIN_KEY, "service_year")
_SERVICE_YEAR = f"{year_of()} as service_year"
_HAS_JOIN_KEYS = all_not_null(("data_source", "person_id"))


@dataclass(frozen=True)
class Facts:
    """The outputs of :func:`build_member_facts` and :func:`build_claim_facts`, plus salt factors for skewed person IDs."""

    members: DataFrame
    claims: DataFrame
    person_spread: str

    @classmethod
    def from_rows(cls, enrollment: DataFrame, lines: DataFrame) -> "Facts":
        """Aggregate calendar-filtered enrollment and claim lines into facts."""
        return cls(
            build_member_facts(enrollment),
            build_claim_facts(lines),
            find_hot_keys(lines, ["person_id"]),
        )

    @classmethod
    def from_stored(cls, members: DataFrame, claims: DataFrame) -> "Facts":
        """Wrap pre-aggregated facts that are cheap to read."""
        return cls(members, claims, find_hot_keys(claims, ["person_id"]))


def monthly_summary(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute members, enrolled claims, paid amount and four ratios per group and month."""
    facts = Facts.from_rows(
        filter_enrollment_to_calendar(member_months, calendar),
        filter_lines_to_calendar(medical, calendar),
    )
    return build_summary_report(compute_summary_counts(facts))


def get_enrolled_lines(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the claim lines counted in the summary; ``times_counted`` is the number of matching enrollment variants."""
    # The bitmask has four bits per month, one per null/empty variant of a missing payer and plan.
    month_offset = "4 * (year_month_int % 100)"
    variant_offset = "if(payer is null, 2, 0) + if(plan is null, 1, 0)"
    enrolled = (
        with_join_keys(
            filter_enrollment_to_calendar(member_months, calendar).selectExpr(
                "*", _SERVICE_YEAR
            )
        )
        .groupBy(*_PERSON_JOIN_KEY)
        .agg(
            *alias_exprs(
                spellings=f"bit_or(shiftleft(1L, {month_offset} + {variant_offset}))"
            )
        )
    )
    lines = with_join_keys(
        filter_lines_to_calendar(medical, calendar)
        .filter(_HAS_JOIN_KEYS)
        .selectExpr("*", _SERVICE_YEAR)
    )
    matched = salted_join(lines, enrolled, _PERSON_JOIN_KEY, "inner").selectExpr(
        *GROUP_MONTH_KEY,
        "person_id",
        "claim_id",
        "claim_line_number",
        "coalesce(paid_amount, 0) as paid_amount",
        f"bit_count(shiftright(spellings, {month_offset}) & 15) as times_counted",
    )
    return matched.filter("times_counted > 0")


def with_join_keys(rows: DataFrame) -> DataFrame:
    """Add the join keys ``payer_key`` and ``plan_key``, coalescing nulls to empty strings."""
    return rows.selectExpr(
        "*", "coalesce(payer, '') as payer_key", "coalesce(plan, '') as plan_key"
    )


def build_member_facts(enrollment: DataFrame, rows: str = "1") -> DataFrame:
    """Aggregate calendar-filtered enrollment to one row per person, group and year to shrink the join with claims.

    ``monthly_rows`` holds the twelve monthly enrollment row counts; ``rows`` is a SQL expression for each input row's weight.
    """
    counts = ", ".join(
        f"sum(if(year_month_int % 100 = {month}, {rows}, 0))" for month in range(1, 13)
    )
    per_year = enrollment.selectExpr("*", _SERVICE_YEAR).groupBy(
        "person_id", *GROUP_KEY, "service_year"
    )
    return per_year.agg(*alias_exprs(monthly_rows=f"array({counts})"))


def build_claim_facts(lines: DataFrame) -> DataFrame:
    """Aggregate calendar-filtered lines that have a feed and a person ID to one row per claim, person, group and month."""
    return (
        lines.filter(_HAS_JOIN_KEYS)
        .groupBy("claim_id", *PERSON_MONTH_KEY)
        .agg(
            *alias_exprs(
                claim_lines="count(*)", paid_amount=to_money("sum(paid_amount)")
            )
        )
    )


def build_normalized_facts(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> Facts:
    """Build member and claim facts for known feeds, with blank payers and plans normalized."""
    return Facts.from_rows(
        normalize_enrollment(member_months, calendar),
        normalize_lines(medical, calendar),
    )


def build_entities(facts: Facts) -> DataFrame:
    """Return the entities used for distinct counts per group and month; an entity may appear in multiple rows.

    ``kind`` is ``member``, ``claim`` or ``claimant`` (a member with an enrolled claim) and ``entity_id`` is its
    identifier. ``row_count`` counts a member's enrollment rows or a claim's lines; ``paid_amount`` is a claim's cost.
    """
    return union_by_name(
        build_member_entities(facts.members), build_claim_entities(facts)
    )


def build_member_entities(members: DataFrame) -> DataFrame:
    """Return the member rows of :func:`build_entities`, one per member, group and month."""
    months = members.selectExpr(
        "*", "posexplode(monthly_rows) as (slot, row_count)"
    ).filter("row_count > 0")
    return months.selectExpr(
        *GROUP_KEY,
        "service_year * 100 + slot + 1 as year_month_int",
        "'member' as kind",
        "person_id as entity_id",
        "row_count",
    )


def aggregate_member_totals(members: DataFrame) -> DataFrame:
    """Like :func:`build_member_entities`, but aggregated per group and month, with the member count in ``pooled``."""
    totals = ", ".join(
        f"(sum(monthly_rows[{index}]), count(person_id) filter (where monthly_rows[{index}] > 0), {index + 1})"
        for index in range(12)
    )
    return (
        members.groupBy(*GROUP_KEY, "service_year")
        .agg(*alias_exprs(totals=f"array({totals})"))
        .selectExpr("*", "inline(totals) as (row_count, pooled, month)")
        .filter("row_count > 0")
        .selectExpr(
            *GROUP_KEY,
            "service_year * 100 + month as year_month_int",
            "'member' as kind",
            "row_count",
            "pooled",
        )
    )


def build_claim_entities(facts: Facts) -> DataFrame:
    """Return the claim and claimant rows of :func:`build_entities`, using a single join of claims to enrollment.

    Claim rows keep their own payer and plan values; claimant rows take them from the enrollment.
    """
    enrolled = with_join_keys(facts.members).withColumnsRenamed(
        {"payer": "enrolled_payer", "plan": "enrolled_plan"}
    )
    claims = with_join_keys(facts.claims).selectExpr("*", _SERVICE_YEAR)
    matched = salted_join(
        claims, enrolled, _PERSON_JOIN_KEY, "inner", facts.person_spread
    )
    return matched.filter(
        "element_at(monthly_rows, year_month_int % 100) > 0"
    ).selectExpr(
        "data_source",
        "year_month_int",
        f"""stack(2,
            'claim', payer, plan, claim_id, claim_lines, cast(paid_amount as {MONEY}),
            'claimant', enrolled_payer, enrolled_plan, person_id, null, null
        ) as (kind, payer, plan, entity_id, row_count, paid_amount)""",
    )


def build_distinct_claim_entities(facts: Facts) -> DataFrame:
    """Aggregate :func:`build_claim_entities` to one row per entity, group and month."""
    return (
        build_claim_entities(facts)
        .groupBy(*ENTITY_KEY)
        .agg(*sum_columns("row_count", "paid_amount"))
    )


def build_entity_aggregates(entity_count: str) -> dict[str, str]:
    """Return the aggregate expressions that compute summary counts from entities; a kind with no rows yields null.

    ``entity_count`` is a SQL expression for the number of distinct entities a row represents.
    """
    return {
        "member_months": "sum(row_count) filter (where kind = 'member')",
        "members": f"sum({entity_count}) filter (where kind = 'member')",
        "claims": f"sum({entity_count}) filter (where kind = 'claim')",
        "claim_lines": "sum(row_count) filter (where kind = 'claim')",
        "paid_amount": to_money("sum(paid_amount)"),
        "members_with_claims": f"sum({entity_count}) filter (where kind = 'claimant')",
    }


def compute_summary_counts(facts: Facts) -> DataFrame:
    """Compute the counts for each unnormalized group and month that has enrollment or enrolled claims."""
    claim_entities = build_distinct_claim_entities(facts).selectExpr(
        "*", "if(entity_id is null, 0, 1) as pooled"
    )
    return (
        union_by_name(aggregate_member_totals(facts.members), claim_entities)
        .groupBy(*GROUP_MONTH_KEY)
        .agg(*alias_exprs(**build_entity_aggregates("pooled")))
    )


def build_summary_report(summary_counts: DataFrame) -> DataFrame:
    """Fill missing months, fan out metrics across all null/empty variants of each group, and add ratios."""
    metric_groups = {
        "enrollment": ("member_months", "members"),
        "spending": ("claim_lines", "claims", "paid_amount"),
        "claimants": ("members_with_claims",),
    }
    # A group has at most four variants. A group with a null feed matches nothing, not even itself.
    collect_exprs = {
        name: f"""collect_list(if({all_not_null(("data_source", columns[0]))}, struct({", ".join(columns)}), null))
                  over (partition by {", ".join(MONTH_JOIN_KEY)})"""
        for name, columns in metric_groups.items()
    }
    report = with_join_keys(fill_missing_months(summary_counts, fill="null")).select(
        *GROUP_MONTH_KEY, *alias_exprs(**collect_exprs)
    )
    # Explode into the cross product of the three metric arrays; an empty array yields nulls.
    for name in metric_groups:
        report = report.selectExpr("*", f"inline_outer({name})")
    counts = report.selectExpr(
        *GROUP_MONTH_KEY,
        f"{month_label()} as year_month",
        *(f"coalesce({column}, 0) as {column}" for column in SUMMARY_COUNTS),
    )
    return counts.select("*", *alias_exprs(**SUMMARY_RATIOS))
