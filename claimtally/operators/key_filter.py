"""Bloom-style filter for prefiltering rows against a large key set without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimtally.functions.expressions import alias_exprs

# Maximum filter size in 64-bit words. The false positive rate is about 3% per million keys.
FILTER_WORDS = 1 << 19


def key_filter(keys: DataFrame, key_hash: str) -> DataFrame:
    """Build a bounded-size bitmap with a bit set for each value of the SQL expression ``key_hash``."""
    return keys.groupBy(*alias_exprs(filter_word=_word_index_sql(key_hash))).agg(
        *alias_exprs(filter_bits=f"bit_or({_bit_mask_sql(key_hash)})")
    )


def split_by_filter(
    df: DataFrame, bitmap: DataFrame, key_hashes: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Probe a materialized :func:`key_filter`; return (possible matches on any of ``key_hashes``, definite non-matches)."""
    flagged = df.selectExpr("*", "false as filter_passed")
    for key_hash in key_hashes:
        passed_expr = f"filter_passed or (coalesce(filter_bits, 0) & {_bit_mask_sql(key_hash)}) <> 0"
        flagged = (
            flagged.select("*", *alias_exprs(filter_word=_word_index_sql(key_hash)))
            .join(bitmap.hint("broadcast"), "filter_word", "left")
            .withColumn("filter_passed", *alias_exprs(filter_passed=passed_expr))
            .drop(*bitmap.columns)
        )
    return tuple(
        flagged.filter(predicate).drop("filter_passed")
        for predicate in ("filter_passed", "not filter_passed")
    )


def _word_index_sql(key_hash: str) -> str:
    return f"pmod(shiftright({key_hash}, 6), {FILTER_WORDS})"


def _bit_mask_sql(key_hash: str) -> str:
    return f"shiftleft(1L, int({key_hash} & 63))"
