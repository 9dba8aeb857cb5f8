"""Sessionize incoming claim lines into deliveries and compute their control totals."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import MEDICAL_SERVICE_DATE
from claimtally.functions.expressions import to_money, alias_exprs, sum_columns
from claimtally.operators.joins import union_by_name
from claimtally.sources.stored_table import LoadId, StoredTable

SESSION_GAP_MINUTES = 120
STALE_AFTER_DAYS = 90


class DeliveryStore:
    """Control totals per delivery: a session of one data source's lines with no ingestion gap over ``gap_minutes``.

    Lines are pre-aggregated into time buckets as wide as the gap, so no bucket can span two deliveries. Only the buckets
    and the stored deliveries are then sorted: about a dozen rows per data source and day, regardless of line count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap_minutes: int = SESSION_GAP_MINUTES,
        stale_after_days: int = STALE_AFTER_DAYS,
    ):
        self._deliveries = StoredTable(spark, f"{location}/deliveries")
        self._pause = f"interval {gap_minutes} minutes"
        self._stale_after_days = stale_after_days

    def apply(self, load_id: LoadId, medical_df: DataFrame) -> None:
        """Add a batch of raw claim lines. A late-arriving line can extend a delivery or merge two deliveries."""
        partial_sessions_df = self._slots(medical_df)
        if self._deliveries.exists:
            partial_sessions_df = union_by_name(
                partial_sessions_df, self._deliveries.read()
            )
        self._deliveries.overwrite(self._united(partial_sessions_df), load_id)

    def read(self) -> DataFrame:
        """Return all deliveries processed so far."""
        return self._deliveries.read()

    def _slots(self, medical_df: DataFrame) -> DataFrame:
        bucket_expr = (
            f"(ingest_datetime - timestamp_ntz'0001-01-01 00:00:00') div {self._pause}"
        )
        agg_exprs = alias_exprs(
            first_ingested="min(ingest_datetime)",
            last_ingested="max(ingest_datetime)",
            claim_lines="count(*)",
            paid_amount=to_money("sum(paid_amount)"),
            undated_lines=f"count_if({MEDICAL_SERVICE_DATE} is null)",
            stale_lines=f"count_if(datediff(date(ingest_datetime), {MEDICAL_SERVICE_DATE}) > {self._stale_after_days})",
        )
        return (
            medical_df.groupBy("data_source", *alias_exprs(slot=bucket_expr))
            .agg(*agg_exprs)
            .drop("slot")
        )

    def _united(self, partial_sessions_df: DataFrame) -> DataFrame:
        window_spec = "partition by data_source order by first_ingested, last_ingested"
        previous_end_expr = f"max(last_ingested) over ({window_spec} rows between unbounded preceding and 1 preceding)"
        return (
            partial_sessions_df.selectExpr(
                "*",
                f"first_ingested > {previous_end_expr} + {self._pause} as follows_pause",
            )
            .selectExpr(
                "*", f"count_if(follows_pause) over ({window_spec}) as delivery"
            )
            .groupBy("data_source", "delivery")
            .agg(
                *alias_exprs(
                    first_ingested="min(first_ingested)",
                    last_ingested="max(last_ingested)",
                ),
                *alias_exprs(
                    claim_lines="sum(claim_lines)",
                    paid_amount=to_money("sum(paid_amount)"),
                ),
                *sum_columns("undated_lines", "stale_lines"),
            )
            .drop("delivery")
        )
