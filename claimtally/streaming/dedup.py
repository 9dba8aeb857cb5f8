"""Deduplicate claim lines within and across micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import MEDICAL_SERVICE_DATE, month_of, quarter_label
from claimtally.functions.expressions import alias_exprs
from claimtally.operators.groups import CLAIM_LINE_KEY
from claimtally.operators.joins import union_by_name
from claimtally.operators.key_filter import key_filter, split_by_filter
from claimtally.sources.stored_table import LoadId, StoredTable
from claimtally.sources.workspace import SaveFn, scratch_space

_KEY_HASH = f"xxhash64({', '.join(CLAIM_LINE_KEY)})"


class DistinctLineStore:
    """An append-only table of distinct medical lines; rows that differ only in ``ingest_datetime`` are duplicates.

    Duplicates share a service date, so a batch is checked only against the fingerprints in its own quarter partitions.
    """

    def __init__(self, spark: SparkSession, location: str):
        quarter_expr = quarter_label(month_of(MEDICAL_SERVICE_DATE))
        self._lines = StoredTable(
            spark, f"{location}/lines", quarter_expr, rebalance=False
        )

    def apply(self, load_id: LoadId, medical_df: DataFrame) -> None:
        """Deduplicate the batch and append the lines that are not already stored."""
        if self._lines.holds(load_id):
            return
        with scratch_space(self._lines.spark) as save:
            deduped_df = _deduplicate_lines(medical_df, save)
            if not self._lines.exists:
                self._lines.append(deduped_df, load_id)
                return
            deduped_df = save(deduped_df)
            history_df = self._lines.read(self._lines.partitions_of(deduped_df)).select(
                "fingerprint"
            )
            # Semi-joining the history first lets Spark broadcast a small batch and avoid shuffling the history.
            seen_df = history_df.join(
                deduped_df.select("fingerprint"), "fingerprint", "left_semi"
            )
            self._lines.append(
                deduped_df.join(seen_df, "fingerprint", "left_anti").select(
                    *deduped_df.columns
                ),
                load_id,
            )

    def read(self) -> DataFrame:
        """Return the deduplicated lines with their original columns."""
        return self._lines.read().drop("fingerprint")


def _deduplicate_lines(medical_df: DataFrame, save: SaveFn) -> DataFrame:
    """Keep the earliest copy of each line and add a content hash as ``fingerprint``.

    Duplicates share a data source, claim ID and line number, so only rows whose key may repeat are shuffled and compared.
    """
    content_cols = [
        column for column in medical_df.columns if column != "ingest_datetime"
    ]
    duplicate_keys_df = (
        medical_df.groupBy(*alias_exprs(key_hash=_KEY_HASH)).count().filter("count > 1")
    )
    candidates_df, unique_df = split_by_filter(
        medical_df, save(key_filter(duplicate_keys_df, "key_hash")), [_KEY_HASH]
    )
    deduped_df = candidates_df.groupBy(*content_cols).agg(
        *alias_exprs(ingest_datetime="min(ingest_datetime)")
    )
    # A JSON array preserves column boundaries and distinguishes nulls from empty strings.
    fingerprint_expr = f"unhex(sha2(to_json(array({', '.join(f'string(`{name}`)' for name in content_cols)})), 256))"
    return union_by_name(deduped_df, unique_df).select(
        "*", *alias_exprs(fingerprint=fingerprint_expr)
    )
