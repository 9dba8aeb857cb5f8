"""Match claim lines to enrollment records that may arrive late."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import quarter_label
from claimtally.functions.expressions import alias_exprs
from claimtally.operators.groups import (
    PERSON_MONTH_KEY,
    normalize_enrollment,
    normalize_lines,
)
from claimtally.operators.joins import lookup_join, salted_join, union_by_name
from claimtally.sources.calendar import Calendar
from claimtally.sources.stored_table import LoadId, StoredTable
from claimtally.sources.workspace import scratch_space

GRACE_PERIOD_DAYS = 90

_LINE_COLUMNS = (*PERSON_MONTH_KEY, "claim_id", "claim_line_number", "ingest_datetime")


def build_match_events(
    member_months_df: DataFrame, medical_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Union enrollment rows and claim lines into one stream; ``known_since`` is set only on enrollment rows."""
    enrollment_df = normalize_enrollment(member_months_df, calendar).filter(
        "person_id is not null"
    )
    lines_df = normalize_lines(medical_df, calendar)
    return union_by_name(
        lines_df.select(*_LINE_COLUMNS),
        enrollment_df.selectExpr(*PERSON_MONTH_KEY, "ingest_datetime as known_since"),
    )


class EnrollmentMatchStore:
    """A store of every claim line and its enrollment match ``outcome``.

    A line is matched ``on_arrival``, ``released`` by enrollment ingested within ``grace_period_days``, or ``unmatched``.
    Pending and matched lines are partitioned separately, so new enrollment re-evaluates only the pending lines in its
    quarters. Matched lines are reprocessed only when an out-of-order file gives an enrollment an earlier ``known_since``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        grace_period_days: int = GRACE_PERIOD_DAYS,
    ):
        self._spark = spark
        self._wait_days = grace_period_days
        self._enrollment = StoredTable(spark, f"{location}/enrollment", quarter_label())
        status_suffix_expr = "if(enrolled_at is null, '-waiting', '-settled')"
        self._lines = StoredTable(
            spark,
            f"{location}/lines",
            f"concat({quarter_label()}, {status_suffix_expr})",
        )

    def apply(self, load_id: LoadId, events_df: DataFrame) -> None:
        """Process a batch of events from :func:`build_match_events`."""
        if self._enrollment.holds(load_id):
            return
        with scratch_space(self._spark) as save:
            events_df = save(events_df)
            new_enrollment_df, lines_df = _get_earliest_enrollment(
                events_df.filter("known_since is not null")
            ), events_df.filter("known_since is null")
            enrollment_df, affected_partitions = new_enrollment_df, []
            if self._enrollment.exists:
                history_df = self._enrollment.read(
                    self._enrollment.partitions_of(events_df)
                )
                enrollment_df, affected_partitions = _get_earliest_enrollment(
                    union_by_name(new_enrollment_df, history_df)
                ), self._partitions_to_reopen(new_enrollment_df, history_df)
                lines_df = union_by_name(
                    lines_df, self._lines.read(affected_partitions)
                )
            # Commit the lines first: after a failure between the writes, the retry must still treat the enrollment as new.
            self._lines.replace(
                self._judged(lines_df, enrollment_df), affected_partitions, load_id
            )
            self._enrollment.append(new_enrollment_df, load_id)

    def read(self) -> DataFrame:
        """Return all lines processed so far; pending lines are ``unmatched``."""
        return self._lines.read()

    def _partitions_to_reopen(
        self, new_enrollment_df: DataFrame, history_df: DataFrame
    ) -> list[str]:
        joined_df = lookup_join(
            new_enrollment_df,
            history_df.withColumnRenamed("known_since", "enrolled_at"),
            PERSON_MONTH_KEY,
            "inner",
        )
        return self._lines.partitions_of(
            union_by_name(
                new_enrollment_df, joined_df.filter("known_since < enrolled_at")
            )
        )

    def _judged(self, lines_df: DataFrame, enrollment_df: DataFrame) -> DataFrame:
        within_grace_period = (
            f"known_since <= ingest_datetime + interval {self._wait_days * 24} hours"
        )
        outcome_expr = f"""case
            when known_since <= ingest_datetime then 'on_arrival'
            when {within_grace_period} then 'released'
            else 'unmatched' end as outcome"""
        joined_df = salted_join(
            lines_df.select(*_LINE_COLUMNS), enrollment_df, PERSON_MONTH_KEY
        )
        return joined_df.selectExpr(
            *_LINE_COLUMNS,
            f"if({within_grace_period}, known_since, null) as enrolled_at",
            outcome_expr,
        )


def _get_earliest_enrollment(enrollment_df: DataFrame) -> DataFrame:
    return enrollment_df.groupBy(*PERSON_MONTH_KEY).agg(
        *alias_exprs(known_since="min(known_since)")
    )
