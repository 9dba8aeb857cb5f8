"""Skew-tolerant ranking and running totals for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from claimtally.functions.expressions import sum_columns
from claimtally.operators.joins import lookup_join
from claimtally.sources.workspace import SaveFn, materialize

POSITIONS_PER_BLOCK = 4096


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by`` clause, numbered from 1 in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so a skewed group is never sent whole to one
    task. This only holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number_expr = f"row_number() over (partition by {', '.join(group_cols)} order by {order_by}) as {rank_col}"
    return df.selectExpr("*", row_number_expr).filter(f"{rank_col} <= {limit}")


def with_preceding_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    save: SaveFn = materialize,
) -> DataFrame:
    """Add ``preceding``, the exclusive running total of ``weight_col`` per group, ascending by ``order_cols``.

    A window per group would sort a skewed group in one task. Instead, the rows are range-partitioned evenly, and
    each range's running total is computed separately and then offset by the totals of the preceding ranges.
    """
    # Range boundaries are sampled, so materialize the result to keep them consistent across both uses.
    partitioned = save(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_id", spark_partition_id()
        )
    )
    range_key = [*group_cols, "range_id"]

    def preceding_total_sql(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> str:
        window = f"partition by {', '.join(partition_cols)} order by {', '.join(sort_cols)} rows unbounded preceding"
        return f"sum({weight_col}) over ({window}) - {weight_col}"

    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*sum_columns(weight_col))
        .selectExpr(
            *range_key, f"{preceding_total_sql(group_cols, ['range_id'])} as shift"
        )
        .filter("shift <> 0")
    )
    return lookup_join(partitioned, offsets, range_key).selectExpr(
        *df.columns,
        f"coalesce(shift, 0) + {preceding_total_sql(range_key, order_cols)} as preceding",
    )


def explode_with_positions(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Explode each row from :func:`with_preceding_total` into ``count_col`` rows with a zero-based ``position``.

    Positions are partitioned in blocks, so a row with a very large count is exploded across many tasks.
    The result is partitioned by ``group_cols`` and the ``block`` column.
    """
    block_size = POSITIONS_PER_BLOCK
    last_position = f"(preceding + {count_col} - 1)"
    positions = f"sequence(greatest(preceding, block * {block_size}), least({last_position}, (block + 1) * {block_size} - 1))"
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(preceding div {block_size}, {last_position} div {block_size})) as block",
        )
        .repartition(*group_cols, "block")
        .selectExpr("*", f"explode({positions}) as position")
        .drop("preceding", count_col)
    )
