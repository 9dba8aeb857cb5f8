"""Exact distinct member and claim counts across months, since monthly distinct counts are not additive.

Each member, claimant and claim is reduced to the set of months in which it appears in a group. Many entities share
the same set, so they are pre-aggregated before rows are exploded per rollup or period.
"""

from pyspark.sql import DataFrame

from claimtally.functions.dates import month_from_index
from claimtally.functions.expressions import alias_exprs, ratio, sum_columns
from claimtally.operators.groups import GROUP_KEY, GROUP_MONTH_KEY
from claimtally.operators.summary import Facts, build_entities, build_entity_aggregates
from claimtally.sources.calendar import Calendar

_ADDITIVE_COLUMNS = ("row_count", "paid_amount")
_PMPM = {"pmpm_paid": ratio("paid_amount", "member_months")}


def build_yearly_cube(facts: Facts, calendar: Calendar) -> DataFrame:
    """Build a cube of totals over source, payer, plan and year.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: source = 8, payer = 4, plan = 2 and year = 1.
    Only the few entities that appear in multiple groups are tracked individually through the rollups.
    """
    pre_aggregated = (
        _collect_entity_months(facts, calendar)
        # Claim IDs are unique only within a source, while person IDs are global.
        .selectExpr("*", "if(kind = 'claim', data_source, null) as entity_feed")
        # Monthly totals have a null entity ID. Salt them by group to avoid a hot key in the window.
        .selectExpr(
            "*", f"if(entity_id is null, hash({', '.join(GROUP_KEY)}), 0) as spread"
        )
        .selectExpr(
            "*",
            "count(*) over (partition by entity_id, entity_feed, kind, spread) as group_count",
        )
        .groupBy(
            *alias_exprs(shared_id="if(group_count > 1, entity_id, null)"),
            "entity_feed",
            "kind",
            *GROUP_KEY,
            *alias_exprs(
                years="array_distinct(transform(months, month -> int(month div 12)))"
            ),
        )
        .agg(*alias_exprs(pooled="count(entity_id)"), *sum_columns(*_ADDITIVE_COLUMNS))
    )
    grouping_bits = dict(zip(GROUP_KEY, (8, 4, 2), strict=True))
    grouping_exprs = alias_exprs(
        rolled_up="left_out + if(service_year is null, 1, 0)",
        **{
            column: f"if((left_out & {bit}) = 0, {column}, null)"
            for column, bit in grouping_bits.items()
        },
    )
    return (
        pre_aggregated.selectExpr(
            "*",
            f"explode(sequence(0, {sum(grouping_bits.values())}, 2)) as left_out",
            "explode(array_append(years, null)) as service_year",
        )
        .groupBy("shared_id", "entity_feed", "kind", *grouping_exprs, "service_year")
        .agg(*sum_columns("pooled", *_ADDITIVE_COLUMNS))
        .groupBy("rolled_up", *GROUP_KEY, "service_year")
        .agg(
            *alias_exprs(
                **_coalesce_to_zero(
                    build_entity_aggregates("if(shared_id is null, pooled, 1)")
                )
            )
        )
        .select("*", *alias_exprs(**_PMPM))
    )


def build_rolling_summary(
    facts: Facts, calendar: Calendar, length: int = 12
) -> DataFrame:
    """Compute totals per group over a trailing ``length``-month window ending in each month with enrollment."""
    period_ends_expr = f"array_distinct(flatten(transform(months, month -> sequence(month, month + {length - 1}))))"
    enrolled_months_expr = (
        "collect_set(if(kind = 'member' and row_count > 0, months[0], null))"
    )
    period_totals = (
        _collect_entity_months(facts, calendar)
        .groupBy(*GROUP_KEY, "kind", "months")
        .agg(*alias_exprs(pooled="count(entity_id)"), *sum_columns(*_ADDITIVE_COLUMNS))
        .selectExpr("*", f"explode({period_ends_expr}) as period_end")
        .groupBy(*GROUP_KEY, "period_end")
        .agg(
            *alias_exprs(
                enrolled_months=enrolled_months_expr,
                **_coalesce_to_zero(build_entity_aggregates("pooled")),
            )
        )
        .filter("array_contains(enrolled_months, period_end)")
        .select(
            "*",
            *alias_exprs(
                year_month_int=month_from_index("period_end"),
                months_covered="size(enrolled_months)",
            ),
        )
    )
    measures = (
        "months_covered",
        "member_months",
        "members",
        "claims",
        "members_with_claims",
        "paid_amount",
    )
    return period_totals.select(*GROUP_MONTH_KEY, *measures, *alias_exprs(**_PMPM))


def _collect_entity_months(facts: Facts, calendar: Calendar) -> DataFrame:
    """Collect each entity's ``months`` per group, plus null-entity rows holding each month's additive totals."""
    entity_key = ("entity_id", "kind", *GROUP_KEY)
    month_key = ("kind", *GROUP_KEY, "single_month")
    total_exprs = {
        column: f"if(single_month is null, null, sum({column}))"
        for column in _ADDITIVE_COLUMNS
    }
    return (
        build_entities(facts)
        .selectExpr("*", "year_month_int as single_month")
        .groupingSets([entity_key, month_key], *entity_key, "single_month")
        .agg(*alias_exprs(months=calendar.distinct_months(), **total_exprs))
    )


def _coalesce_to_zero(agg_exprs: dict[str, str]) -> dict[str, str]:
    return {name: f"coalesce({expr}, 0)" for name, expr in agg_exprs.items()}
