"""Sample sources to match target mixture weights.

Each source gets a word budget. It contributes all its documents for as many full epochs as fit, followed by a random
sample truncated at the exact word that exhausts the budget. Documents are ordered by hash, so sampling is
deterministic. A null source is treated like any other, and the number of sources is unbounded.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimtally.functions.expressions import (
    literal,
    to_sql_literals,
    alias_exprs,
    sum_columns,
)
from claimtally.llm.documents import ROW_KEY, TEXT_HASH, Annotated
from claimtally.llm.text_sql import (
    TEXT_OR_EMPTY,
    WORD_PATTERN,
    count_matches,
    extract_matches,
    named_struct,
    with_text,
)
from claimtally.operators.joins import lookup_join, get_shuffle_partitions
from claimtally.operators.ranking import with_preceding_total
from claimtally.sources.workspace import SaveFn, materialize, scratch_space

WORD_COUNT = count_matches(TEXT_OR_EMPTY, WORD_PATTERN)
# Maximum number of copies of a text to explode from a single row.
FAN_OUT = 32

_WORD_WITH_LEADING_SPACE = rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"
_RANGE_KEYS = ("key_range", "source")


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of sources.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0, or a tuple of
    weights assigned round-robin to the sources sorted by name, nulls last. The total budget is ``scale`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs, and any excess budget is redistributed to the
    other sources in proportion to their weights.
    """

    weights: DataFrame | tuple[float, ...] = (1,)
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def plan(self, docs: DataFrame, size: str = WORD_COUNT) -> DataFrame:
        """Return one row per document with its ``size`` and sampled word count (``taken``), including repeats.

        Also returns ``doc_id``, ``source``, ``text_hash``, ``source_size`` and the source's ``target``. Per source,
        ``taken`` sums to ``target`` rounded to the nearest word. Documents without words are never sampled. To count
        in another unit, such as tokens, pass a SQL expression as ``size``.
        """
        with scratch_space(docs.sparkSession) as save:
            doc_sizes = save(self._sized(docs, size))
            range_sizes = save(
                doc_sizes.groupBy(*_RANGE_KEYS).agg(*sum_columns("size"))
            )
            source_targets = self._with_targets(
                range_sizes.groupBy("source").agg(
                    *alias_exprs(source_size="sum(size)")
                ),
                save,
            )
            range_offsets = range_sizes.selectExpr(
                *_RANGE_KEYS,
                f"{_preceding_size_expr('source', 'key_range')} as range_start",
            )
            # Join source targets to documents through the key ranges so a large source does not become a hot key.
            doc_offsets = lookup_join(
                doc_sizes,
                lookup_join(range_offsets, source_targets, ["source"]),
                _RANGE_KEYS,
            ).select(
                "*",
                *alias_exprs(
                    before=f"range_start + {_preceding_size_expr(', '.join(_RANGE_KEYS), 'random_key, doc_id, text_hash')}",
                    budget="bigint(round(target))",
                    epoch="greatest(source_size, 1)",
                ),
            )
            taken_expr = "budget div epoch * size + least(size, greatest(budget % epoch - before, 0)) as taken"
            return materialize(
                doc_offsets.selectExpr(
                    "doc_id",
                    "source",
                    "text_hash",
                    "size",
                    "source_size",
                    "target",
                    taken_expr,
                )
            )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with the columns of ``docs`` and one row per sampled copy of a document.

        The last document sampled from each source is truncated at a word boundary to fit the budget. Rows with the
        same ``doc_id``, ``source`` and ``text`` are deduplicated, and all their copies come from the remaining row.
        """
        grouped_plan = (
            self.plan(docs).filter("taken > 0").groupBy("doc_id", "source", "text_hash")
        )
        allocations = materialize(
            grouped_plan.agg(
                *alias_exprs(size="max(size)", taken="sum(taken)", copies="count(*)")
            )
        )
        sampled = Annotated.join(
            docs, allocations, {**ROW_KEY, "source": "source"}, "inner"
        ).without_repeats()
        size = sampled.field("size")
        taken = sampled.field("taken")
        prefix_expr = f"array_join(slice({extract_matches('text', _WORD_WITH_LEADING_SPACE)}, 1, {taken} % {size}), '')"
        full_copies_expr = f"array_repeat(text, int({taken} div {size}))"
        text_expr = f"explode(if({taken} % {size} = 0, {full_copies_expr}, array_append({full_copies_expr}, {prefix_expr})))"
        return with_text(_split_oversampled_rows(sampled), text_expr).drop(
            sampled.column
        )

    def _sized(self, docs: DataFrame, size: str) -> DataFrame:
        """Compute document sizes and random sort keys. The keys are uniform, so equal-width ranges are roughly balanced."""
        range_width = 2**62 // get_shuffle_partitions(docs.sparkSession) + 1
        return (
            docs.selectExpr(
                "doc_id",
                "source",
                f"{TEXT_HASH} as text_hash",
                f"coalesce(bigint({size}), 0) as size",
            )
            .selectExpr(
                "*",
                f"shiftrightunsigned(xxhash64({self.seed}, doc_id, text_hash), 2) as random_key",
            )
            .selectExpr("*", f"random_key div {range_width} as key_range")
        )

    def _with_targets(self, sources: DataFrame, save: SaveFn) -> DataFrame:
        """Set targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
        sources = save(
            self._weighted(sources, save).withColumn(
                "cap", col("source_size") * float(self.max_epochs)
            )
        )
        words_per_weight, prev_num_capped = 0.0, None
        while True:
            is_capped = f"cap <= weight * {literal(words_per_weight)}"
            remaining_budget, uncapped_weight, num_capped = sources.selectExpr(
                f"sum(source_size) * {literal(float(self.scale))} - sum(if({is_capped}, cap, 0))",
                f"sum(if({is_capped}, 0, weight))",
                f"count_if({is_capped})",
            ).first()
            if not uncapped_weight or num_capped == prev_num_capped:
                return sources.selectExpr(
                    "source",
                    "source_size",
                    f"least(cap, weight * {literal(words_per_weight)}) as target",
                )
            words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
            prev_num_capped = num_capped

    def _weighted(self, sources: DataFrame, save: SaveFn) -> DataFrame:
        if isinstance(self.weights, DataFrame):
            weights = self.weights.groupBy("source").agg(
                *alias_exprs(weight="double(greatest(sum(weight), 0))")
            )
            return lookup_join(sources, weights, ["source"]).fillna({"weight": 0.0})
        ranking_input = sources.selectExpr(
            "*", "source is null as unnamed", "1L as one", "0 as corpus"
        )
        ranked_sources = with_preceding_total(
            ranking_input, ["corpus"], ["unnamed", "source"], "one", save
        )
        weight_expr = f"double(array({to_sql_literals(self.weights)})[int(preceding % {len(self.weights)})]) as weight"
        return ranked_sources.selectExpr(*sources.columns, weight_expr)


def _split_oversampled_rows(sampled: Annotated) -> DataFrame:
    """Return the sampled rows, iteratively splitting and repartitioning heavily oversampled ones to avoid skew."""
    (max_copies,) = sampled.notes.selectExpr("coalesce(max(taken div size), 0)").first()
    if max_copies <= FAN_OUT:
        return sampled.rows
    size = sampled.field("size")
    taken = sampled.field("taken")
    sampled_df = sampled.rows.withColumn(
        sampled.column, expr(named_struct(size=size, taken=taken))
    )
    needs_split = expr(f"{taken} div {size} > {FAN_OUT}")
    oversampled_df = sampled_df.filter(needs_split)
    while max_copies > FAN_OUT:
        max_copies = ceil(max_copies / FAN_OUT)
        chunk_expr = named_struct(
            size=size, taken=f"least({size} * {max_copies}, {taken} - before)"
        )
        explode_expr = f"explode(transform(sequence(0, {taken} - 1, {size} * {max_copies}), before -> {chunk_expr}))"
        oversampled_df = oversampled_df.withColumn(
            sampled.column, expr(explode_expr)
        ).repartition(get_shuffle_partitions(sampled_df.sparkSession))
    return sampled_df.filter(~needs_split).union(oversampled_df)


def _preceding_size_expr(partition_by: str, order_by: str) -> str:
    return f"sum(size) over (partition by {partition_by} order by {order_by} rows unbounded preceding) - size"
