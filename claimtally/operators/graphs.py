"""Iterative graph algorithms: connected components and root lookup for parent chains of any depth.

Both converge in a logarithmic number of iterations. Each iteration is checkpointed to shared storage, so
losing an executor causes a task retry without recomputing earlier iterations.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from claimtally.functions.expressions import alias_exprs
from claimtally.operators.joins import salted_join, union_by_name
from claimtally.sources.workspace import (
    SaveFn,
    materialize,
    save_with_metrics,
    scratch_space,
)

EDGES_PER_CHUNK = 500_000

_Batches = Iterator[pa.RecordBatch]


def find_connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK, keep: SaveFn = materialize
) -> DataFrame:
    """Find the connected components of an undirected graph, given as two non-null string or integer columns.

    Returns ``node`` and ``component`` (an arbitrary representative node) for each node with an edge. The
    result is persisted with ``keep``.

    Each iteration applies star contraction to chunks of edges, using randomly chosen centres. Centres that share
    a node are connected to form the next, much smaller graph. A high-degree node's edges may span many chunks,
    but this adds only one edge per chunk.
    """
    node_type = edges.dtypes[0][1]
    with scratch_space(edges.sparkSession) as save:
        levels: list[DataFrame] = []
        has_edges = True
        while has_edges:
            stars = (
                edges.toDF("a", "b")
                .selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
                .hint("rebalance", "node")
                .sortWithinPartitions("node")
                .mapInArrow(
                    _make_star_finder(len(levels), edges_per_chunk),
                    f"node {node_type}, centre {node_type}",
                )
            )
            centres_by_node = stars.groupBy("node").agg(
                *alias_exprs(centres="sort_array(collect_set(centre))")
            )
            centres, has_edges = _save_and_count(
                centres_by_node, "size(centres) > 1", save
            )
            levels.append(centres.selectExpr("node", "centres[0] as component"))
            edges = centres.selectExpr(
                "centres[0]", "explode(slice(centres, 2, size(centres)))"
            ).distinct()

        labels = levels.pop()
        for level in reversed(levels):
            merged = salted_join(
                level, labels.toDF("component", "merged_into"), ["component"]
            )
            labels = merged.selectExpr(
                "node", "coalesce(merged_into, component) as component"
            )
        return keep(labels)


def find_chain_roots(
    edges: DataFrame, scope_columns: Sequence[str] = (), keep: SaveFn = materialize
) -> DataFrame:
    """Resolve each ``node`` to its root, given one ``parent`` per node within ``scope_columns``.

    Returns the scope columns, ``node``, ``root`` and ``depth`` for each edge; the last two are null if the chain
    enters a cycle. Uses pointer jumping: each iteration advances unresolved nodes to their ancestor's ancestor,
    doubling the distance covered.
    """
    with scratch_space(edges.sparkSession) as save:
        initial = edges.selectExpr(
            *scope_columns, "node", "parent as root", "1L as depth", "false as done"
        )
        pending, pending_count = _save_and_count(initial, "not done", save)
        resolved: list[DataFrame] = []
        # If an iteration resolves no nodes, all remaining nodes lead into cycles.
        previous_count = None
        while pending_count not in (0, previous_count):
            previous_count = pending_count
            all_nodes = union_by_name(pending, *resolved)
            ancestors = all_nodes.selectExpr(
                *scope_columns, "node as root", "struct(root, depth, done) as next"
            )
            updated = salted_join(
                pending, ancestors, ["root", *scope_columns]
            ).selectExpr(
                *scope_columns,
                "node",
                "coalesce(next.root, root) as root",
                "depth + coalesce(next.depth, 0) as depth",
                "coalesce(next.done, true) as done",
            )
            updated, pending_count = _save_and_count(updated, "not done", save)
            pending = updated.where("not done")
            resolved.append(updated.where("done"))
        roots = union_by_name(pending, *resolved)
        return keep(
            roots.selectExpr(
                *scope_columns,
                "node",
                "if(done, root, null) root",
                "if(done, depth, null) depth",
            )
        )


def _save_and_count(
    df: DataFrame, condition: str, save: SaveFn
) -> tuple[DataFrame, int]:
    """Save the DataFrame and count the rows matching ``condition`` in the same job."""
    saved_df, metrics = save_with_metrics(df, save, matches=f"count_if({condition})")
    return saved_df, metrics["matches"]


def _make_star_finder(
    seed: int, edges_per_chunk: int
) -> Callable[[_Batches], _Batches]:
    """Build one iteration's ``mapInArrow`` function. It is self-contained, so executors do not need this package."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in (0, 1) for batch in chunk]
        ).dictionary_encode()
        priority = pd.util.hash_array(
            pd.util.hash_array(np.asarray(endpoints.dictionary), categorize=False)
            + seed
        )
        priority_order = np.argsort(priority)
        nodes = endpoints.dictionary.take(priority_order)
        src, dst = np.split(np.argsort(priority_order)[endpoints.indices], 2)
        centre = np.arange(len(nodes))
        while len(src):
            np.minimum.at(centre, np.maximum(src, dst), np.minimum(src, dst))
            while (centre[centre] != centre).any():
                centre = centre[centre]
            unmerged_mask = centre[src] != centre[dst]
            src = centre[src[unmerged_mask]]
            dst = centre[dst[unmerged_mask]]
        return pa.record_batch({"node": nodes, "centre": nodes.take(centre)})

    def find_stars(batches: _Batches) -> _Batches:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return find_stars
