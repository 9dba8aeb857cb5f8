"""Enrollment over time: coverage spans, membership roll-forward and overlapping enrollment."""

from pyspark.sql import DataFrame

from claimtally.functions.dates import month_from_index
from claimtally.functions.expressions import alias_exprs, sum_columns
from claimtally.operators.groups import (
    PARTITION_BY_GROUP,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    all_not_null,
    filter_enrollment_to_calendar,
    fill_missing_months,
    normalize_enrollment,
    count_person_months,
)
from claimtally.operators.summary import GROUP_JOIN_KEY, with_join_keys
from claimtally.sources.calendar import Calendar


def collect_enrolled_months(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per person and group with ``months``, a sorted array of enrolled month indexes.

    The array size is bounded by the calendar length, regardless of how many rows a person has.
    """
    enrollment = normalize_enrollment(member_months, calendar).filter(
        "person_id is not null"
    )
    return enrollment.groupBy("person_id", *GROUP_KEY).agg(
        *alias_exprs(months=calendar.distinct_months())
    )


def build_coverage_spans(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Build continuous coverage spans per person and group, with the gap in months before each span."""
    return _spans(member_months, calendar).selectExpr(
        *GROUP_KEY,
        "person_id",
        f"{month_from_index('span_start')} as first_month",
        f"{month_from_index('span_end')} as last_month",
        "span_end - span_start + 1 as span_months",
        "span_start - previous_end - 1 as gap_before",
    )


def build_roll_forward(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Count opening, new, returning, departed and closing members per group and month."""
    events = _spans(member_months, calendar).selectExpr(
        *GROUP_KEY,
        f"""stack(2,
            if(previous_end is null, 'joined', 'returned'), {month_from_index("span_start")},
            'departed', {month_from_index("span_end + 1")}
        ) as (event, year_month_int)""",
    )
    event_counts = {
        event: f"count_if(event = '{event}')"
        for event in ("joined", "returned", "departed")
    }
    monthly = fill_missing_months(
        events.groupBy(*GROUP_MONTH_KEY).agg(*alias_exprs(**event_counts))
    )
    window = f"over ({PARTITION_BY_GROUP} order by year_month_int)"
    return (
        monthly.selectExpr(
            "*",
            f"sum(joined + returned - departed) {window} as closing_members",
            f"lead(year_month_int) {window} as next_month",
        )
        # Drop each group's last row, which only records all members departing the month after enrollment ends.
        .filter("next_month is not null").selectExpr(
            *GROUP_MONTH_KEY,
            "closing_members - joined - returned + departed as opening_members",
            *event_counts,
            "closing_members",
        )
    )


def find_enrollment_conflicts(
    member_months: DataFrame, calendar: Calendar
) -> DataFrame:
    """Find person-months with multiple enrollment rows and label the cause: sources, plans, spelling or duplicates."""
    conflict_key = ("person_id", "year_month_int")
    enrollment = filter_enrollment_to_calendar(member_months, calendar).filter(
        all_not_null(("person_id", "data_source"))
    )
    # Aggregate duplicates first so each window partition has at most one row per group.
    conflicts = (
        count_person_months(enrollment)
        .selectExpr(
            "*",
            f"sum(member_months) over (partition by {', '.join(conflict_key)}) as enrollment_rows",
        )
        .filter("enrollment_rows > 1")
    )
    per_group = with_join_keys(conflicts).groupBy(
        *conflict_key, "enrollment_rows", *GROUP_JOIN_KEY
    )
    counts = (
        per_group.agg(*alias_exprs(spelling_count="count(*)"))
        .groupBy(*conflict_key, "enrollment_rows")
        .agg(
            *alias_exprs(
                source_count="count(distinct data_source)", group_count="count(*)"
            ),
            *sum_columns("spelling_count"),
        )
    )
    return counts.selectExpr(
        "*",
        """case
            when source_count > 1 then 'several_sources'
            when group_count > 1 then 'several_plans'
            when spelling_count > 1 then 'mixed_spelling'
            else 'repeated' end as conflict""",
    )


def _spans(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Return coverage spans as month indexes: ``span_start``, ``span_end`` and the prior span's ``previous_end``."""
    boundaries = collect_enrolled_months(member_months, calendar).selectExpr(
        *GROUP_KEY,
        "person_id",
        "filter(months, (month, i) -> not (get(months, i - 1) <=> month - 1)) as starts",
        "filter(months, (month, i) -> not (get(months, i + 1) <=> month + 1)) as ends",
    )
    spans_expr = "transform(starts, (start, i) -> (start, ends[i], get(ends, i - 1)))"
    return boundaries.selectExpr(
        *GROUP_KEY,
        "person_id",
        f"inline({spans_expr}) as (span_start, span_end, previous_end)",
    )
