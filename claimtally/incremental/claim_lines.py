"""Maintain the latest version of each medical claim line as feeds resend and correct lines."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import month_of, quarter_label
from claimtally.functions.expressions import alias_exprs
from claimtally.operators.groups import CLAIM_KEY, all_not_null
from claimtally.operators.joins import (
    has_hot_key,
    broadcast_or_salted_join,
    union_by_name,
)
from claimtally.operators.key_filter import key_filter, split_by_filter
from claimtally.sources.stored_table import LoadId, StoredTable
from claimtally.sources.workspace import SaveFn, save_with_metrics, scratch_space

# Inputs up to this row count are shuffled in full, which compacts them into a few files.
FEW_ROWS = 100_000

_KEY_COLUMNS = ["claim_id", "claim_line_number", "data_source"]
_HAS_KEY = all_not_null(_KEY_COLUMNS)
_NULL_KEY_HASH = 0
_KEY_HASH = f"if({_HAS_KEY}, xxhash64({', '.join(_KEY_COLUMNS)}), {_NULL_KEY_HASH})"
_DEDUP_ORDER_COLUMNS = ("ingest_datetime", "paid_amount")
_HISTORY_AGGREGATES = {
    "first_ingested": "min(first_ingested)",
    "deliveries": "sum(deliveries)",
}


class ClaimLineStore:
    """Stores the latest ingested row per data source, claim and line number, breaking ties by highest paid amount.

    ``first_ingested`` and ``deliveries`` track when and how often a line was received. Loads may arrive out of order.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        quarter = quarter_label(month_of("ingest_datetime"))
        self._lines = StoredTable(spark, f"{location}/lines", quarter, rebalance=False)
        self._quarantine = StoredTable(spark, f"{location}/quarantine")

    def apply(self, load_id: LoadId, medical: DataFrame) -> None:
        """Upsert a load of input lines and quarantine those with a null key column."""
        if self._lines.holds(load_id):
            return
        versions = medical.selectExpr(
            "*", "ingest_datetime as first_ingested", "1L as deliveries"
        )
        with scratch_space(self._spark) as save:
            keys, affected_files = versions, []
            if self._lines.exists:
                # Materialize incremental loads to scan the input once. The initial full load is cheaper to reread.
                incoming_lines = save(versions)
                # Rewrite only the files that contain an existing version of an incoming line.
                affected_files, existing_keys = self._files_with(
                    incoming_lines.filter(_HAS_KEY).select(*_KEY_COLUMNS), save
                )
                keys, versions = union_by_name(
                    incoming_lines, existing_keys
                ), union_by_name(incoming_lines, self._lines.read_files(affected_files))
            latest_lines, null_key_lines = _deduplicate_lines(versions, keys, save)
            self._quarantine.append(
                null_key_lines.select(*(f"`{column}`" for column in medical.columns)),
                load_id,
            )
            self._lines.replace(latest_lines, (), load_id, affected_files)

    def read(self) -> DataFrame:
        """Return the latest version of each line, with all columns."""
        return self._lines.read()

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null key column."""
        return self._quarantine.read()

    def _files_with(self, keys: DataFrame, save: SaveFn) -> tuple[list[str], DataFrame]:
        """Return the files containing any of the materialized ``keys``, and the matched keys. Scans only key columns."""
        stored_keys = self._lines.with_files().select(*_KEY_COLUMNS, "file")
        candidates, _ = split_by_filter(
            stored_keys, save(key_filter(keys, _KEY_HASH)), [_KEY_HASH]
        )
        matched_keys = broadcast_or_salted_join(
            save(candidates), keys, _KEY_COLUMNS, "left_semi"
        )
        matched_keys, metrics = save_with_metrics(
            matched_keys, save, files="collect_set(file)"
        )
        return list(metrics["files"]), matched_keys


def _deduplicate_lines(
    versions: DataFrame, keys: DataFrame, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated lines and the rows with a null key column.

    Most lines have a single version and skip the shuffle. ``keys`` is used to detect duplicates: it must contain the
    key of every version, but may omit stored lines that were not resent.
    """
    # Unlike a count, this stops scanning as soon as the threshold is exceeded.
    if not versions.select().offset(FEW_ROWS).take(1):
        duplicate_candidates = versions
        unique_lines = versions.limit(0)
    else:
        key_counts = keys.groupBy(*alias_exprs(key_hash=_KEY_HASH)).count()
        # Include null-key rows in the filter to avoid a separate scan for them.
        bitmap = save(
            key_filter(
                key_counts.filter(f"count > 1 or key_hash = {_NULL_KEY_HASH}"),
                "key_hash",
            )
        )
        duplicate_candidates, unique_lines = split_by_filter(
            versions, bitmap, [_KEY_HASH]
        )
        duplicate_candidates = save(duplicate_candidates)
    return union_by_name(
        _gathered(duplicate_candidates.filter(_HAS_KEY)), unique_lines
    ), duplicate_candidates.filter(f"not {_HAS_KEY}")


def _gathered(versions: DataFrame) -> DataFrame:
    """Deduplicate claim lines with a single shuffle of the wide rows.

    Repartitioning by claim colocates its lines without sorting, so they compress well and do not spill during the
    shuffle. Only skewed claims are pre-aggregated before the shuffle and partitioned by line.
    """
    is_hot_key = has_hot_key(versions, CLAIM_KEY)
    return union_by_name(
        _merge_versions(versions.filter(f"not {is_hot_key}").repartition(*CLAIM_KEY)),
        _merge_versions(versions.filter(is_hot_key)),
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Keep each line's latest version. Unlike a window, an aggregate combines duplicates map-side before the shuffle."""
    payload_columns = [
        f"`{column}`"
        for column in versions.columns
        if column not in (*_KEY_COLUMNS, *_DEDUP_ORDER_COLUMNS, *_HISTORY_AGGREGATES)
    ]
    latest_expr = f"max(struct({', '.join([*_DEDUP_ORDER_COLUMNS, *payload_columns])}))"
    return (
        versions.groupBy(*_KEY_COLUMNS)
        .agg(*alias_exprs(latest=latest_expr, **_HISTORY_AGGREGATES))
        .select(*_KEY_COLUMNS, "latest.*", *_HISTORY_AGGREGATES)
    )
