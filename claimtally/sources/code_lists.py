"""Combine all code lists into a single lookup table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.functions.fields import CODE_SYSTEMS

BROADCAST_BYTES = 64 << 20
# Per-entry overhead in a broadcast hash table, excluding the code string itself.
ENTRY_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class CodeLists:
    """The union of all code lists as ``code_system`` and ``code`` rows, including duplicates.

    Lists are broadcast smallest first, as long as their cumulative measured size is within ``broadcast_bytes``.
    """

    entries: DataFrame
    broadcast_bytes: int = BROADCAST_BYTES

    @classmethod
    def of(
        cls, code_sets: DataFrame | None = None, **codes_by_system: DataFrame
    ) -> "CodeLists":
        """Union an optional multi-system code table with single-column DataFrames keyed by code system."""
        dfs = [] if code_sets is None else [code_sets.select("code_system", "code")]
        return cls(
            reduce(DataFrame.unionByName, dfs + _tag_with_code_system(codes_by_system))
        )

    @cached_property
    def listings(self) -> DataFrame:
        """One row per ``code_system`` and ``code``, with its occurrence count in ``listings``."""
        return self.entries.groupBy("code_system", "code").agg(
            *alias_exprs(listings="count(*)")
        )

    @cached_property
    def large_systems(self) -> tuple[str, ...]:
        """The code systems used in validation that are too large to broadcast; in practice, the provider registry."""
        sizes_df = (
            self.entries.filter(f"code_system in ({to_sql_literals(CODE_SYSTEMS)})")
            .groupBy("code_system")
            .agg(
                *alias_exprs(
                    size=f"sum(coalesce(octet_length(code), 0) + {ENTRY_OVERHEAD_BYTES})"
                )
            )
        )
        systems_by_size = sorted((size, system) for system, size in sizes_df.collect())
        cumulative_sizes = accumulate(size for size, _ in systems_by_size)
        broadcast_count = sum(
            total <= self.broadcast_bytes for total in cumulative_sizes
        )
        return tuple(sorted(system for _, system in systems_by_size[broadcast_count:]))


def _tag_with_code_system(codes_by_system: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        df.toDF("code").selectExpr(f"{literal(system)} as code_system", "code")
        for system, df in codes_by_system.items()
    ]
