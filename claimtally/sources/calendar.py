"""The reporting calendar, which defines the valid date and month range for results."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from claimtally.functions.dates import month_index, month_of


@dataclass(frozen=True)
class Calendar:
    """A contiguous date range.

    Because there are no gaps, rows can be matched to the calendar with a range predicate instead of a join.
    """

    first_day: date
    last_day: date

    @classmethod
    def from_table(cls, calendar_df: DataFrame) -> "Calendar":
        """Build a calendar from a table with one ``full_date`` per day, rejecting gaps and duplicates."""
        # A calendar has only a few thousand rows, so coalesce to one partition to avoid a shuffle.
        dates_df = calendar_df.selectExpr("cast(full_date as date) as day").coalesce(1)
        stats_df = dates_df.selectExpr(
            "min(day)", "max(day)", "count(*)", "size(collect_set(day))"
        )
        first_day, last_day, row_count, day_count = stats_df.collect()[0]
        if (
            first_day is None
            or not row_count == day_count == (last_day - first_day).days + 1
        ):
            raise ValueError(
                "the calendar must hold each day from its first to its last exactly once"
            )
        return cls(first_day, last_day)

    def has_day(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether a date is in the calendar (null for null input)."""
        return f"({date_expr} between date'{self.first_day}' and date'{self.last_day}')"

    def has_month(self, month_expr: str) -> str:
        """Return a SQL predicate that checks whether a YYYYMM integer is in the calendar (null for null input)."""
        first_month, last_month = (
            day.year * 100 + day.month for day in (self.first_day, self.last_day)
        )
        return f"({month_expr} between {first_month} and {last_month} and {month_expr} % 100 between 1 and 12)"

    def month_of(self, date_expr: str) -> str:
        """Return a SQL expression for the month of a date (null outside the calendar)."""
        return f"if({self.has_day(date_expr)}, {month_of(date_expr)}, null)"

    def distinct_months(self) -> str:
        """Return a SQL aggregate for the sorted, distinct month indexes of ``year_month_int``.

        All months must be within the calendar. They are collected in a bitmap of a few integers. Unlike
        ``collect_set``, this supports Spark's fast hash aggregation, which needs no sort regardless of group count.
        """
        first_index, last_index = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        bitmap_words = ", ".join(
            f"bit_or(if({month_index()} div 64 = {word_index}, shiftleft(1L, {month_index()} % 64), 0))"
            for word_index in range(first_index // 64, last_index // 64 + 1)
        )
        month_range = f"sequence(min({month_index()}), max({month_index()}))"
        return f"filter({month_range}, month -> bit_get(array({bitmap_words})[month div 64 - {first_index // 64}], month % 64) = 1)"
