"""Incrementally update the code validity table."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import quarter_label
from claimtally.incremental.loads import merge_into
from claimtally.operators.rollups import aggregate_validity
from claimtally.operators.validity import VALIDITY_KEY, compute_monthly_validity
from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.stored_table import LoadId, StoredTable


class ValidityStore:
    """Stores code validity counts. They are additive, so loads are merged without rereading earlier claim lines."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        code_lists: CodeLists,
        calendar: Calendar,
    ):
        self._table = StoredTable(spark, f"{location}/validity", quarter_label())
        self._lists = code_lists
        self._calendar = calendar

    def apply(self, load_id: LoadId, lines: DataFrame) -> None:
        """Merge a load of coded lines into the counts for their service months."""
        counts = compute_monthly_validity(lines, self._lists, self._calendar)
        merge_into(
            self._table,
            counts,
            lambda df: aggregate_validity(df, VALIDITY_KEY),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the validity table across all applied loads."""
        return self._table.read()
