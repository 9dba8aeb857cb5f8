"""Row validation and string column profiling for input tables."""

from pyspark.sql import DataFrame

from claimtally.functions.dates import parse_month
from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.sources.calendar import Calendar

ACCEPTED = "accepted"


def validate_enrollment(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Add an ``outcome`` column: ``accepted``, or the reason a build would drop or misreport the row."""
    return _with_validation_outcome(
        member_months,
        "year_month",
        calendar.has_month(parse_month("year_month")),
        needs_person=True,
    )


def validate_lines(
    lines: DataFrame, calendar: Calendar, date_expr: str, needs_person: bool = False
) -> DataFrame:
    """Add an ``outcome`` column to claim lines dated by ``date_expr``. See :func:`validate_enrollment`."""
    return _with_validation_outcome(
        lines, date_expr, calendar.has_day(date_expr), needs_person
    )


def profile_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Profile string columns per source: null, empty, padded, non-ASCII and distinct counts, and min/max length.

    Rows are pre-aggregated by value, so each distinct value is inspected once.
    """
    columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name != "data_source"
    ]
    value_counts = (
        df.selectExpr(
            "data_source",
            f"posexplode(array({', '.join(f'`{c}`' for c in columns)})) as (slot, value)",
        )
        .groupBy("data_source", "slot", "value")
        .agg(*alias_exprs(occurrences="count(*)"))
    )

    def build_conditional_count(condition: str) -> str:
        return f"sum(if({condition}, occurrences, 0))"

    agg_exprs = {
        "row_count": "sum(occurrences)",
        "null_count": build_conditional_count("value is null"),
        "empty_count": build_conditional_count("value = ''"),
        "padded_count": build_conditional_count(
            "startswith(value, ' ') or endswith(value, ' ')"
        ),
        "non_ascii_count": build_conditional_count(
            "octet_length(value) > length(value)"
        ),
        "distinct_count": "count(value)",
        "min_length": "min(nullif(length(value), 0))",
        "max_length": "max(nullif(length(value), 0))",
    }
    return (
        value_counts.groupBy("data_source", "slot")
        .agg(*alias_exprs(**agg_exprs))
        .selectExpr(
            f"{literal(table_name)} as table_name",
            "data_source",
            f"array({to_sql_literals(columns)})[slot] as column_name",
            *agg_exprs,
        )
    )


def _with_validation_outcome(
    df: DataFrame, date_expr: str, in_calendar_expr: str, needs_person: bool
) -> DataFrame:
    outcome_expr = f"""case
        when data_source is null then 'no_source'
        when {date_expr} is null then 'no_date'
        when {in_calendar_expr} is not true then 'bad_date'
        when {"person_id is null" if needs_person else "false"} then 'no_person'
        else '{ACCEPTED}' end as outcome"""
    return df.selectExpr("*", outcome_expr)
