"""Keys and helpers for assigning rows to a reporting group (source, payer and plan) and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from claimtally.functions.dates import (
    MEDICAL_SERVICE_DATE,
    add_months,
    month_index,
    month_of,
    parse_month,
)
from claimtally.sources.calendar import Calendar

GROUP_KEY = ("data_source", "payer", "plan")
GROUP_MONTH_KEY = (*GROUP_KEY, "year_month_int")
PERSON_MONTH_KEY = ("person_id", *GROUP_MONTH_KEY)
CLAIM_KEY = ("data_source", "claim_id")
CLAIM_LINE_KEY = (*CLAIM_KEY, "claim_line_number")

PARTITION_BY_GROUP = f"partition by {', '.join(GROUP_KEY)}"


def filter_enrollment_to_calendar(
    member_months: DataFrame, calendar: Calendar
) -> DataFrame:
    """Parse the enrollment month into ``year_month_int`` and keep rows within the calendar."""
    with_month = member_months.withColumn(
        "year_month_int", expr(parse_month("year_month"))
    )
    return with_month.filter(calendar.has_month("year_month_int"))


def filter_lines_to_calendar(
    lines: DataFrame, calendar: Calendar, date_expr: str = MEDICAL_SERVICE_DATE
) -> DataFrame:
    """Keep claim lines whose service date is within the calendar and add its month as ``year_month_int``."""
    return lines.filter(calendar.has_day(date_expr)).withColumn(
        "year_month_int", expr(month_of(date_expr))
    )


def normalize_blanks(df: DataFrame) -> DataFrame:
    """Convert empty strings in ``payer`` and ``plan`` to null."""
    return df.withColumns(
        {column: expr(f"nullif({column}, '')") for column in ("payer", "plan")}
    )


def normalize_enrollment(member_months: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep enrollment within the calendar that has a source, converting empty payer and plan values to null."""
    return normalize_blanks(
        filter_enrollment_to_calendar(member_months, calendar)
    ).filter("data_source is not null")


def normalize_lines(
    lines: DataFrame, calendar: Calendar, date_expr: str = MEDICAL_SERVICE_DATE
) -> DataFrame:
    """Keep claim lines within the calendar that have a source, converting empty payer and plan values to null."""
    return normalize_blanks(
        filter_lines_to_calendar(lines, calendar, date_expr)
    ).filter("data_source is not null")


def count_person_months(enrollment: DataFrame) -> DataFrame:
    """Count enrollment rows per person, group and ``year_month_int`` as ``member_months``."""
    return enrollment.groupBy(*PERSON_MONTH_KEY).agg(count("*").alias("member_months"))


def all_not_null(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return "(" + " and ".join(f"{column} is not null" for column in columns) + ")"


def fill_missing_months(monthly: DataFrame, fill: str = "0") -> DataFrame:
    """Add rows for missing months between each group's first and last, setting non-key columns to ``fill``.

    ``monthly`` must have one row per group and month. Each row is exploded to cover the gap that follows it,
    which avoids a range join. Window partitions are bounded by the calendar length.
    """
    measures = [column for column in monthly.columns if column not in GROUP_MONTH_KEY]
    next_month_expr = (
        f"lead({month_index()}) over ({PARTITION_BY_GROUP} order by year_month_int)"
    )
    return (
        monthly.selectExpr(
            "*", f"coalesce({next_month_expr} - {month_index()} - 1, 0) as gap"
        )
        .selectExpr("*", "explode(sequence(0, gap)) as step")
        .selectExpr(
            *GROUP_KEY,
            f"{add_months('year_month_int', 'step')} as year_month_int",
            *(f"if(step = 0, {measure}, {fill}) as {measure}" for measure in measures),
        )
    )
