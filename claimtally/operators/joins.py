"""Skew-tolerant join and union helpers."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from claimtally.functions.expressions import to_sql_literals

# Rows sampled per shuffle partition for hot key detection, regardless of input size.
SAMPLED_ROWS_PER_TASK = 200
# Keys with fewer rows than this cause no meaningful skew.
MIN_HOT_KEY_ROWS = 1000
NO_HOT_KEYS = "1"

BROADCAST_BYTES = 64 << 20
# Per-row overhead in a broadcast hash table, excluding the column values.
ROW_OVERHEAD_BYTES = 96
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")

# Longer join chains run slowly because codegen emits a single method too large for the JVM to JIT-compile.
JOINS_PER_STEP = 4
_MAX_PARTITIONS = 2**31 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces an outer join between aggregates with a single shuffle, and
    partial aggregation reduces hot keys before that shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits skewed partitions of ``df`` only if both sides are shuffled for the
    join itself. A plain equi-join would prevent that by reusing the partitioning of an aggregated ``lookup_df``;
    a null-safe join never does. List the most selective join key first to speed up sort comparisons.
    """
    key_aliases = {key: f"_{key}" for key in on}
    condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def split_join_chain(df: DataFrame, join_count: int) -> DataFrame:
    """Insert a codegen boundary every ``JOINS_PER_STEP`` joins. Call between joins; rows and partitions are unchanged."""
    return (
        df.coalesce(_MAX_PARTITIONS)
        if join_count and join_count % JOINS_PER_STEP == 0
        else df
    )


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> str:
    """Return a SQL expression for each key's salt bucket count, or ``NO_HOT_KEYS`` if no key needs salting."""
    # Input that fits in one partition is small enough to join in one task.
    return (
        sample_hot_keys(df, key_cols)
        if df.selectExpr(*key_cols).rdd.getNumPartitions() > 1
        else NO_HOT_KEYS
    )


def sample_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> str:
    """Detect hot keys like :func:`find_hot_keys`, without skipping single-partition input.

    A key is hot if it has at least half the rows of an average shuffle partition. There are therefore at most
    twice as many hot keys as partitions, and only their hashes are collected to the driver.
    """
    key_hash = f"xxhash64({', '.join(key_cols)})"
    hashes = df.selectExpr(f"{key_hash} as key_hash")
    if (row_count := hashes.count()) <= MIN_HOT_KEY_ROWS:
        return NO_HOT_KEYS
    rows_per_task = row_count / get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    hot_threshold = fraction * max(rows_per_task / 2, MIN_HOT_KEY_ROWS)
    hot_keys = (
        hashes.sample(fraction, seed=1)
        .groupBy("key_hash")
        .count()
        .filter(col("count") >= hot_threshold)
    )

    hashes_by_bucket_count = defaultdict(list)
    for hash_value, count in hot_keys.collect():
        hashes_by_bucket_count[2 << int(count / hot_threshold).bit_length()].append(
            hash_value
        )
    cases = " ".join(
        f"when {key_hash} in ({to_sql_literals(hash_values)}) then {bucket_count}"
        for bucket_count, hash_values in hashes_by_bucket_count.items()
    )
    return f"case {cases} else 1 end" if cases else NO_HOT_KEYS


def has_hot_key(df: DataFrame, key_cols: Sequence[str]) -> str:
    """Return a SQL predicate that matches keys with too many rows for a single task."""
    return f"(({find_hot_keys(df, key_cols)}) > 1)"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread: str | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` with hot keys salted, at the cost of counting and sampling the keys first.

    AQE measures skew by compressed size, so it underestimates partitions with many similar rows. Salting
    distributes each hot key across several tasks and replicates its ``lookup_df`` rows to each. If ``df`` is
    expensive to compute, run :func:`find_hot_keys` on its input and pass the result as ``spread``.
    """
    spread = spread or find_hot_keys(df, on)
    if spread == NO_HOT_KEYS:
        return lookup_join(df, lookup_df, on, how)
    salted = df.selectExpr("*", f"spark_partition_id() % ({spread}) as salt")
    replicated_lookup = lookup_df.selectExpr(
        "*", f"explode(sequence(0, ({spread}) - 1)) as salt"
    )
    return lookup_join(salted, replicated_lookup, [*on, "salt"], how).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    The size of a nested value is approximated by the length of its string representation.
    """
    size_exprs = (
        (
            f"coalesce(octet_length(string(`{name}`)), 0)"
            if data_type.startswith(_VARIABLE_LENGTH_TYPES)
            else "8"
        )
        for name, data_type in df.dtypes
    )
    (estimated_bytes,) = df.selectExpr(
        f"coalesce(sum({ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}), 0)"
    ).first()
    return estimated_bytes <= BROADCAST_BYTES


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` against a materialized ``lookup_df``: broadcast if it fits, salted otherwise.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same join keys as ``keys``.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, broadcast(lookup_df), on, how)
    return salted_join(
        df, lookup_df, on, how, find_hot_keys(df if keys is None else keys, on)
    )
