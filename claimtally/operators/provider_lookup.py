"""Enrich claim lines with provider registry attributes, without shuffling the lines where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimtally.functions.codes import NPI_LENGTH
from claimtally.functions.expressions import alias_exprs
from claimtally.operators import joins
from claimtally.sources.workspace import SaveFn

# Number of hash buckets. Prime, so that NPIs with a common suffix are still distributed across all buckets.
SHELVES = 32749
_INT_BYTES, _ARRAY_OVERHEAD_BYTES = 4, 32


def with_provider_attributes(
    lines: DataFrame, registry: DataFrame, npi_cols: Sequence[str], save: SaveFn
) -> DataFrame:
    """Join the lines to the registry on each of ``npi_cols``, adding ``{npi_col}_{attribute}`` columns.

    ``registry`` must be a materialized table of ``npi`` and integer attributes. If too large to broadcast as is, it
    is packed into integer arrays at a tenth of the size. The lines are shuffled only if that is still too large.
    """
    attributes = [name for name in registry.columns if name != "npi"]
    buckets, unpacked = (
        (None, registry)
        if joins.fits_broadcast(registry)
        else _packed(registry, attributes, save)
    )
    enriched = lines
    for npi_col in npi_cols:
        lookup_df = unpacked.selectExpr(
            f"npi as {npi_col}", *(f"{attr} as {npi_col}_{attr}" for attr in attributes)
        )
        enriched = joins.broadcast_or_salted_join(
            enriched, lookup_df, [npi_col], keys=lines
        )
    if buckets is None:
        return enriched
    for join_count, npi_col in enumerate(npi_cols, joins.JOINS_PER_STEP):
        attribute_exprs = {
            f"{npi_col}_{attr}": expr(f"coalesce({npi_col}_{attr}, get({attr}, place))")
            for attr in attributes
        }
        enriched = (
            joins.split_join_chain(enriched, join_count)
            .selectExpr("*", f"{_npi_to_bigint(npi_col)} as npi_number")
            .selectExpr("*", f"npi_number % {SHELVES} as shelf")
            .join(buckets.hint("broadcast"), "shelf", "left")
            .selectExpr(
                "*",
                f"int(array_position(labels, int(npi_number div {SHELVES}))) - 1 as place",
            )
            .withColumns(attribute_exprs)
            .drop("npi_number", "place", *buckets.columns)
        )
    return enriched


def _packed(
    registry: DataFrame, attributes: Sequence[str], save: SaveFn
) -> tuple[DataFrame | None, DataFrame]:
    """Pack the registry into hash buckets; return the buckets and the unpacked rows (malformed or duplicate NPIs).

    Each NPI is divided by the bucket count: the remainder is its bucket (``shelf``) and the quotient is its key
    within that bucket (``labels``). Returns ``(None, registry)`` if the buckets would be too large to broadcast.
    """
    packed_bytes = (1 + len(attributes)) * (
        registry.count() * _INT_BYTES + SHELVES * _ARRAY_OVERHEAD_BYTES
    )
    if packed_bytes + SHELVES * joins.ROW_OVERHEAD_BYTES > joins.BROADCAST_BYTES:
        return None, registry
    npi_number_expr = (
        f"if(count(*) over (partition by npi) = 1, {_npi_to_bigint('npi')}, null)"
    )
    parsed_registry = save(registry.selectExpr("*", f"{npi_number_expr} as npi_number"))
    struct_fields = ", ".join(
        [
            f"int(npi_number div {SHELVES}) as labels",
            *(f"int({attr}) as {attr}" for attr in attributes),
        ]
    )
    buckets = (
        parsed_registry.filter("npi_number is not null")
        .groupBy(*alias_exprs(shelf=f"npi_number % {SHELVES}"))
        .agg(*alias_exprs(entries=f"collect_list(struct({struct_fields}))"))
        .selectExpr(
            "shelf", *(f"entries.{name} as {name}" for name in ("labels", *attributes))
        )
    )
    return save(buckets), save(
        parsed_registry.filter("npi_number is null").drop("npi_number")
    )


def _npi_to_bigint(npi_col: str) -> str:
    return f"if(length({npi_col}) = {NPI_LENGTH} and {npi_col} not rlike '[^0-9]', bigint({npi_col}), null)"
