"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Words are ASCII-lowercased. A text with fewer words than the shingle size is treated as a single shingle, and a text
without words matches nothing, not even another such text. Shingles are compared by 64-bit hash.

Documents with identical shingle sets collapse into one *node*. Nodes that share a prefix signature form a *bucket*,
and comparisons happen only within buckets. Grouping does not need every edge, so nodes that are already in the same
connected component are not compared again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from claimtally.functions.expressions import alias_exprs
from claimtally.llm.documents import ROW_KEY, Annotated
from claimtally.llm.prefix_signatures import CLASS_LIMITS
from claimtally.llm.shingle_sets import (
    PARITY_COLUMNS,
    build_postings,
    build_shingle_sets,
)
from claimtally.operators.graphs import find_connected_components
from claimtally.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    broadcast_or_salted_join,
    union_by_name,
)
from claimtally.sources.workspace import (
    SaveFn,
    materialize,
    save_with_metrics,
    scratch_space,
)

_MEMBER_COLUMNS = ("unshared", "node", "label", "size", "reach", *PARITY_COLUMNS)
_IS_HOT_BUCKET = "outsiders > 16"
# Orders documents by id, nulls last.
_RANK_KEY = "struct(doc_id is null as unnumbered, doc_id, text_hash, row_number)"


@dataclass(frozen=True)
class SimilarPairs:
    """All matching pairs in a corpus, with identical shingle sets grouped into classes rather than listed pairwise.

    ``members`` has ``doc_id``, ``n_shingles``, ``class_id`` (the minimum id with the same set) and ``n_links`` (the
    number of other documents it matches). ``pairs`` has ``class_id``, ``other_class_id`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    The other settings only affect performance. Large buckets are split into tiles of about ``tile_size`` nodes a side.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: Sequence[int] = CLASS_LIMITS
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for each document."""
        with scratch_space(docs.sparkSession) as save:
            grouped = self._with_leaders(docs, save)
            return materialize(
                grouped.selectExpr(
                    "doc_id", "size as n_shingles", "leader.doc_id as component_id"
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-id document of each group, unchanged. Duplicate rows that contain words are kept once."""
        with scratch_space(docs.sparkSession) as save:
            grouped = (
                self._with_leaders(docs, save)
                .filter("digest is not null")
                .groupBy("doc_id", "text_hash")
            )
            decisions = grouped.agg(
                *alias_exprs(
                    stays="bool_or(row_number = leader.row_number)", copies="count(*)"
                )
            )
            duplicates = materialize(decisions.filter("not stays or copies > 1"))
        annotated = Annotated.join(docs, duplicates, ROW_KEY).without_repeats()
        return annotated.rows.filter(f"{annotated.field('stays')} is not false").drop(
            annotated.column
        )

    def pairs(self, docs: DataFrame) -> SimilarPairs:
        """Find all matching pairs. Output size and cost are quadratic in the size of a near-duplicate group."""
        with scratch_space(docs.sparkSession) as save:
            sets, nodes, index = self._indexed(docs, save)
            members = index.selectExpr("*", "node as label")
            bucketed = save(
                broadcast_or_salted_join(
                    members,
                    save(_get_unresolved_buckets(members, "0")),
                    ["signature"],
                    "inner",
                )
            )
            candidates = save(self._candidates(self._tiled_pairs(bucketed)))
            edges = save(
                self._verified(candidates, sets).select("a", "b", "similarity")
            )

            node_classes = nodes.selectExpr(
                "node", "struct(first.doc_id as class_id, copies)"
            )
            for side in "ab":
                edges = broadcast_or_salted_join(
                    edges, node_classes.toDF(side, f"{side}_class"), [side]
                )
            degrees = edges.selectExpr(
                "stack(2, a, b_class.copies, b, a_class.copies) as (node, others)"
            )
            nodes = save(
                lookup_join(
                    nodes,
                    degrees.groupBy("node").agg(*alias_exprs(others="sum(others)")),
                    ["node"],
                )
            )
            members = _join_to_documents(sets, nodes).selectExpr(
                "doc_id",
                "size as n_shingles",
                "coalesce(first.doc_id, doc_id) as class_id",
                "coalesce(copies - 1, 0) + coalesce(others, 0) as n_links",
            )
            ids = "a_class.class_id, b_class.class_id"
            pairs = edges.selectExpr(
                f"least({ids}) as class_id",
                f"greatest({ids}) as other_class_id",
                "similarity",
            )
            return SimilarPairs(materialize(members), materialize(pairs))

    def _indexed(
        self, docs: DataFrame, save: SaveFn
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the shingle sets of all documents, the nodes, and an inverted index over the nodes."""
        sets = build_shingle_sets(docs, self.shingle_words, self._exact_threshold, save)
        sets_by_digest = sets.filter("digest is not null").groupBy("digest")
        representatives = sets_by_digest.agg(
            *alias_exprs(first=f"min({_RANK_KEY})", copies="count(*)")
        )
        nodes = save(representatives.selectExpr("*", "first.row_number as node"))
        matchable = sets.filter("digest is not null").withColumnRenamed(
            "row_number", "node"
        )
        distinct_sets = broadcast_or_salted_join(
            matchable, nodes.select("node", "copies"), ["node"], "inner"
        )
        index = save(
            build_postings(distinct_sets, self._exact_threshold, self.class_limits)
        )
        return sets, nodes, save(self._with_possible_partner(index))

    def _with_possible_partner(self, index: DataFrame) -> DataFrame:
        """Prune singleton buckets, and postings whose overlap bound is too low even for their bucket's smallest set."""
        buckets = index.groupBy("signature").agg(
            *alias_exprs(smallest="min(size)", members="count(*)")
        )
        postings = salted_join(
            index, buckets.filter("members > 1"), ["signature"], "inner"
        )
        return postings.filter(self._is_enough("reach", "size + smallest")).select(
            *index.columns
        )

    def _with_leaders(self, docs: DataFrame, save: SaveFn) -> DataFrame:
        """Return each document with its group's representative in the ``leader`` column."""
        sets, nodes, index = self._indexed(docs, save)
        labels = self._connect(
            sets, nodes.selectExpr("*", "node as label"), index, save
        )
        leaders = save(labels.groupBy("label").agg(*alias_exprs(leader="min(first)")))
        digest_leaders = save(
            broadcast_or_salted_join(labels, leaders, ["label"]).select(
                "digest", "leader"
            )
        )
        return _join_to_documents(sets, digest_leaders).withColumn(
            "leader", expr(f"coalesce(leader, {_RANK_KEY})")
        )

    def _connect(
        self, sets: DataFrame, labels: DataFrame, index: DataFrame, save: SaveFn
    ) -> DataFrame:
        """Assign the same ``label`` to all nodes in a connected component.

        A bucket with few members outside its majority label is compared exhaustively in one pass. A hot bucket compares
        its members with a single pivot, which connects a cluster of near-duplicates at linear cost, and carries over
        to the next pass. Once pivots stop halving the work, a final pass compares all remaining unconnected pairs, so
        no match is missed.
        """
        members = index.selectExpr("*", "node as label")
        previous_pairs = float("inf")
        for step in count():
            # The first pivot is the member with the fewest rarer shingles; later pivots are random.
            unresolved = _get_unresolved_buckets(
                members, f"xxhash64(node, {step})" if step else "size - reach"
            )
            buckets, metrics = save_with_metrics(
                unresolved,
                save,
                buckets="count(*)",
                pairs=f"sum(if({_IS_HOT_BUCKET}, double(outsiders) * members, 0))",
            )
            if not metrics["buckets"]:
                return labels
            is_last_pass = not 0 < 2 * metrics["pairs"] <= previous_pairs
            use_pivot = expr("false" if is_last_pass else _IS_HOT_BUCKET)
            bucketed = save(
                broadcast_or_salted_join(members, buckets, ["signature"], "inner")
            )
            pivot_pairs = bucketed.filter(use_pivot).selectExpr(
                *_alias_member_columns("x"), *_alias_member_columns("y", "pivot.")
            )
            candidates = self._candidates(
                union_by_name(
                    pivot_pairs, self._tiled_pairs(bucketed.filter(~use_pivot))
                )
            )

            edges = self._verified(save(candidates), sets).select("a_label", "b_label")
            components = find_connected_components(edges, keep=save).toDF(
                "label", "merged_label"
            )
            relabeled = broadcast_or_salted_join(
                labels, components, ["label"]
            ).withColumn("label", coalesce("merged_label", "label"))
            labels = save(relabeled.drop("merged_label"))
            previous_pairs = metrics["pairs"]
            if is_last_pass:
                return labels
            remaining = bucketed.filter(use_pivot).select(*index.columns)
            members = broadcast_or_salted_join(
                remaining, labels.select("node", "label"), ["node"], "inner"
            )

    def _tiled_pairs(self, bucketed: DataFrame) -> DataFrame:
        """Pair each bucket's non-majority members with all its members, tiled to distribute the work across tasks."""
        bucketed = bucketed.selectExpr(
            "*",
            f"ceil(outsiders / {self.tile_size}) as tile_rows",
            f"ceil(members / {self.tile_size}) as tile_columns",
        )

        def build_side_exprs(side: str, axis: str, other_axis: str) -> list[str]:
            tiles = [
                f"pmod(hash(node), {axis}s) as {axis}",
                f"explode(sequence(0, {other_axis}s - 1)) as {other_axis}",
            ]
            return ["signature", "majority", *_alias_member_columns(side), *tiles]

        non_majority = bucketed.filter("label <> majority").selectExpr(
            *build_side_exprs("x", "tile_row", "tile_column")
        )
        all_members = bucketed.selectExpr(
            *build_side_exprs("y", "tile_column", "tile_row")
        )
        pairs = non_majority.join(
            all_members.hint("merge"),
            ["signature", "tile_row", "tile_column", "majority"],
        )
        return pairs.filter("y_label = majority or x_node < y_node")

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``x``, ``y`` pairs with different labels whose overlap upper bound meets the threshold.

        Two sets differ by at least their unshared shingles, plus one for each parity bit that differs.
        """
        parity_diff = " + ".join(
            f"bit_count(x_{column} ^ y_{column})" for column in PARITY_COLUMNS
        )
        max_overlap = f"least(x_reach, y_reach, (x_size + y_size - x_unshared - y_unshared - ({parity_diff})) div 2)"
        candidates = pairs.filter(
            f"x_label <> y_label and {self._is_enough(max_overlap, 'x_size + y_size')}"
        )
        return candidates.selectExpr(
            "x_node as a", "y_node as b", "x_label as a_label", "y_label as b_label"
        ).distinct()

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``similarity``."""
        shingles = sets.filter("digest is not null").select(
            "row_number", "size", "shingles"
        )
        joined = candidates
        for side in "ab":
            side_shingles = shingles.toDF(side, f"{side}_size", f"{side}_shingles")
            joined = salted_join(
                joined,
                side_shingles,
                [side],
                "inner",
                find_hot_keys(candidates, [side]),
            )
        overlaps = joined.selectExpr(
            *candidates.columns,
            "a_size + b_size as sizes",
            "explode(array(bigint(size(array_intersect(a_shingles, b_shingles))))) as overlap",
        )
        edges = overlaps.filter(self._is_enough("overlap", "sizes"))
        return edges.selectExpr(
            *candidates.columns, "overlap / (sizes - overlap) as similarity"
        )

    def _is_enough(self, overlap: str, total_size: str) -> str:
        threshold = self._exact_threshold
        return f"{overlap} * {threshold.denominator + threshold.numerator} >= ({total_size}) * {threshold.numerator}"

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _alias_member_columns(side: str, struct_prefix: str = "") -> list[str]:
    return [f"{struct_prefix}{column} as {side}_{column}" for column in _MEMBER_COLUMNS]


def _get_unresolved_buckets(members: DataFrame, pivot_order: str) -> DataFrame:
    """Return the buckets that contain more than one label.

    Each row has the bucket size (``members``), ``majority`` label, non-majority count (``outsiders``) and ``pivot``.
    """
    pivot = f"min(struct({pivot_order} as priority, {', '.join(_MEMBER_COLUMNS)}))"
    label_stats = members.groupBy("signature", "label").agg(
        *alias_exprs(members="count(*)", pivot=pivot)
    )
    bucket_aggs = alias_exprs(
        members="sum(members)",
        majority="max(struct(members, label)).label",
        outsiders="sum(members) - max(members)",
        pivot="min(pivot)",
    )
    buckets = label_stats.groupBy("signature").agg(*bucket_aggs).filter("outsiders > 0")
    return buckets.withColumn("pivot", expr(f"if({_IS_HOT_BUCKET}, pivot, null)"))


def _join_to_documents(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join nodes to the documents on ``digest``. Documents with a null digest bypass the join and get nulls."""
    documents = sets.drop("shingles", "frequencies")
    joined = broadcast_or_salted_join(
        documents.filter("digest is not null"), nodes, ["digest"]
    )
    return union_by_name(joined, documents.filter("digest is null"))
