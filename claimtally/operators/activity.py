"""Aggregate enrollment and enrolled cost per person and month, for metrics that need no distinct claim count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimtally.functions.expressions import to_money, alias_exprs, sum_columns
from claimtally.operators.groups import (
    GROUP_MONTH_KEY,
    PERSON_MONTH_KEY,
    normalize_enrollment,
    normalize_lines,
)
from claimtally.operators.joins import union_by_name
from claimtally.sources.calendar import Calendar

IS_ENROLLED = "(member_months > 0 and person_id is not null)"

MIN_REPORTABLE_CELL_SIZE = 11


def sum_by_person_month(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum all non-key columns per person, group and month. Missing measures are null.

    This combines claims with enrollment in one shuffle and without a join.
    """
    combined = union_by_name(*dfs)
    return combined.groupBy(*PERSON_MONTH_KEY).agg(
        *sum_columns(
            *(column for column in combined.columns if column not in PERSON_MONTH_KEY)
        )
    )


def aggregate_person_activity(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum ``member_months``, ``claim_lines`` and ``paid_amount`` per person, group and month, enrolled or not."""
    return sum_by_person_month(
        normalize_enrollment(member_months, calendar).selectExpr(
            *PERSON_MONTH_KEY, "1 as member_months"
        ),
        normalize_lines(medical, calendar).selectExpr(
            *PERSON_MONTH_KEY, "1 as claim_lines", "paid_amount"
        ),
    )


def enrolled_sum(column: str) -> str:
    """Return SQL that sums a column over enrolled person-months, defaulting to 0 if there are none."""
    return f"coalesce(sum({column}) filter (where {IS_ENROLLED}), 0)"


def aggregate_monthly_activity(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate enrolled members and their claim lines and cost for each group and month with enrollment."""
    aggregations = alias_exprs(
        member_months="sum(member_months)",
        members="count(person_id)",
        members_with_claims=f"count_if({IS_ENROLLED} and claim_lines > 0)",
        claim_lines=enrolled_sum("claim_lines"),
        paid_amount=to_money(enrolled_sum("paid_amount")),
    )
    enrolled = aggregate_person_activity(member_months, medical, calendar).filter(
        "member_months > 0"
    )
    return enrolled.groupBy(*GROUP_MONTH_KEY).agg(*aggregations)


def suppress_small_cells(
    activity: DataFrame, min_cell_size: int = MIN_REPORTABLE_CELL_SIZE
) -> DataFrame:
    """Null out the :func:`aggregate_monthly_activity` metrics that are based on fewer than ``min_cell_size`` people.

    ``withheld`` records which metrics were suppressed: ``all``, ``claims`` or ``none``.
    """
    withheld = f"""case
        when members < {min_cell_size} then 'all'
        when members_with_claims between 1 and {min_cell_size - 1} then 'claims'
        else 'none' end as withheld"""

    def suppress_unless(condition: str, metrics: Sequence[str]) -> list[str]:
        return [f"if({condition}, {metric}, null) as {metric}" for metric in metrics]

    return activity.selectExpr("*", withheld).selectExpr(
        *GROUP_MONTH_KEY,
        *suppress_unless("withheld <> 'all'", ("member_months", "members")),
        *suppress_unless(
            "withheld = 'none'", ("members_with_claims", "claim_lines", "paid_amount")
        ),
        "withheld",
    )
