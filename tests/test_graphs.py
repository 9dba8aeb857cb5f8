"""Compare connected components and chain roots with pure Python reference results."""

import random
from collections import defaultdict

import pytest

from claimtally.operators.graphs import find_chain_roots, find_connected_components
from tests.comparison import assert_same_rows, rows_of


def components_by_merging(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


@pytest.mark.parametrize(
    "edges_per_chunk", [50, 100_000], ids=["many chunks", "one chunk"]
)
def test_connected_components_of_path_star_and_random_graphs(
    spark, configure, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(3)
    edges = [(f"path{i}", f"path{i + 1}") for i in range(600)]
    edges += [("hub", f"spoke{i}") for i in range(400)]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(160)]
    edges += [("self", "self"), ("", "😀"), ("", "😀"), ("a\0b", "x"), ("a\0c", "y")]

    nodes_by_component = defaultdict(set)
    labels = rows_of(
        find_connected_components(
            spark.createDataFrame(edges, "a string, b string"), edges_per_chunk
        )
    )
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components_by_merging(
        edges
    )
    assert len(labels) == len({node for edge in edges for node in edge})


def test_graphs_without_edges(spark):
    empty_df = spark.createDataFrame([], "node string, parent string")
    assert find_connected_components(empty_df).isEmpty()
    assert find_chain_roots(empty_df.limit(0)).isEmpty()


def test_chain_roots_of_long_chains_and_cycles(spark):
    chain = [("a", f"n{i + 1}", f"n{i}") for i in range(70)]
    cycles = [
        ("a", "self", "self"),
        ("b", "n1", "n2"),
        ("b", "n2", "n3"),
        ("b", "n3", "n1"),
        ("b", "tail", "n1"),
    ]
    edges_df = spark.createDataFrame(
        chain + cycles, "feed string, node string, parent string"
    )
    expected = [("a", f"n{depth}", "n0", depth) for depth in range(1, 71)]
    expected += [(feed, node, None, None) for feed, node, _ in cycles]
    assert_same_rows(rows_of(find_chain_roots(edges_df, ["feed"])), expected)
