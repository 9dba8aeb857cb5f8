"""Track the invalid codes received from each data source."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.incremental.loads import merge_into
from claimtally.operators.code_lookup import count_invalid_codes, aggregate_measures
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.stored_table import LoadId, StoredTable

_KEY_COLUMNS = ("data_source", "field_name", "code")
_AGGREGATIONS = {"first_seen": "min", "last_seen": "max", "claim_lines": "sum"}


class InvalidCodeStore:
    """First and last ingestion times and line counts per data source, field and invalid code."""

    def __init__(self, spark: SparkSession, location: str, code_lists: CodeLists):
        self._register = StoredTable(spark, f"{location}/register", "field_name")
        self._lists = code_lists

    def apply(self, load_id: LoadId, lines_df: DataFrame) -> None:
        """Upsert the invalid code statistics for a batch of coded claim lines."""
        timestamped_df = lines_df.selectExpr(
            "*", "ingest_datetime as first_seen", "ingest_datetime as last_seen"
        )
        invalid_codes_df = count_invalid_codes(
            timestamped_df, self._lists, _KEY_COLUMNS, measures=_AGGREGATIONS
        )
        merge_into(
            self._register,
            invalid_codes_df,
            lambda df: aggregate_measures(df, _KEY_COLUMNS, _AGGREGATIONS),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the cumulative invalid code statistics."""
        return self._register.read()
