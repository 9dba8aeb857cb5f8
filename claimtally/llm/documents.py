"""Read documents and join operator results back to them.

Operators work on narrow rows to avoid shuffling the text. Results are joined back on ``doc_id`` and the hash of
the text, so ids may be null or duplicated.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from claimtally.llm.text_sql import let
from claimtally.operators.joins import NO_HOT_KEYS, fits_broadcast, sample_hot_keys

TEXT_HASH = "xxhash64(text)"
ROW_KEY = {"doc_id": "doc_id", "text_hash": TEXT_HASH}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@dataclass(frozen=True)
class Annotated:
    """Documents with an extra struct ``column`` holding the matching row of ``notes``, or null if unmatched."""

    rows: DataFrame
    column: str
    notes: DataFrame

    @classmethod
    def join(
        cls,
        docs: DataFrame,
        annotations: DataFrame,
        on: Mapping[str, str],
        how: str = "left",
    ) -> "Annotated":
        """Join documents to a materialized annotation table with at most one row per key.

        ``on`` maps the table's key columns to SQL expressions over the documents. Annotations are broadcast if small
        enough. Otherwise a shuffle hash join shuffles the text once without sorting it, and hot keys are salted.
        """
        column, salt = (
            "_" * max(map(len, docs.columns)) + name for name in ("notes", "salt")
        )
        lookup = annotations.selectExpr(f"struct(*) as {column}")
        join_condition = F.expr(
            " and ".join(f"{expr} <=> {column}.{key}" for key, expr in on.items())
        )
        if fits_broadcast(annotations):
            return cls(
                docs.join(broadcast(lookup), join_condition, how), column, annotations
            )

        if (salt_count := _salt_count_expr(docs, on)) != NO_HOT_KEYS:
            lookup_salt_count = let(
                salt_count, key=_key_hash(f"{column}.{key}" for key in on)
            )
            lookup = lookup.selectExpr(
                "*", f"explode(sequence(0, {lookup_salt_count} - 1)) as {salt}"
            )
            docs = docs.selectExpr(
                "*",
                f"spark_partition_id() % {let(salt_count, key=_key_hash(on.values()))} as {salt}",
            )
            join_condition &= docs[salt] == lookup[salt]
        return cls(
            docs.join(lookup.hint("shuffle_hash"), join_condition, how).drop(salt),
            column,
            annotations,
        )

    def field(self, name: str) -> str:
        """Return the SQL expression for an annotation field."""
        return f"{self.column}.{name}"

    def without_repeats(self) -> "Annotated":
        """Deduplicate rows that share an annotation. Its ``copies`` field must hold the number of such rows."""
        if self.notes.filter("copies > 1").isEmpty():
            return self
        is_duplicate = F.expr(f"coalesce({self.field('copies')} > 1, false)")
        deduplicated = self.rows.filter(is_duplicate).dropDuplicates([self.column])
        return replace(self, rows=self.rows.filter(~is_duplicate).union(deduplicated))


def _salt_count_expr(docs: DataFrame, on: Mapping[str, str]) -> str:
    """Return SQL for the number of salts per ``key``. A hot key implies a hot id, so the text is rarely read."""
    if sample_hot_keys(docs, ["doc_id"]) == NO_HOT_KEYS:
        return NO_HOT_KEYS
    return sample_hot_keys(docs.selectExpr(f"{_key_hash(on.values())} as key"), ["key"])


def _key_hash(exprs: Iterable[str]) -> str:
    """Return SQL that hashes the expressions as strings, so equal int and long values get the same hash."""
    return f"xxhash64({', '.join(f'string({expr})' for expr in exprs)})"
