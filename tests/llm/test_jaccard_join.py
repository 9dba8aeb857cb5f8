"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from claimtally.llm import jobs, jobs_sql
from claimtally.llm.documents import read_documents
from claimtally.llm.jaccard_join import JaccardJoin
from claimtally.llm.prefix_signatures import prefix_signatures
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, shingle_set


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            ["red", "green", "blue"], k=rng.randrange(2)
        )
    return " ".join(words)


def generate_overlapping_texts():
    """Generate a large near-duplicate cluster, a chain of small edits, texts sharing a passage, and short texts."""
    rng = random.Random(1)
    chain = [generate_text(2, 90)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        apply_random_edits(generate_text(1, 100), rng, rng.randrange(6))
        for _ in range(150)
    ] + chain
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 140)
    ]
    texts += [None, "", " ", "a b", "A\tB", "a b c", "b a", "É", "é"]
    rng.shuffle(texts)
    return texts


def find_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    ]


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
@pytest.mark.parametrize("class_limits", [(), (0,), (0, 0), (5, 25)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    threshold, class_limits
):
    rng, sets = random.Random(1), []
    for size in (1, 3, 9, 17, 33, 66):
        pool = [rng.getrandbits(64) - 2**63 for _ in range(size)]
        sets += [
            {item for item in pool if rng.random() < sample_rate}
            for sample_rate in (0.6, 0.85, 0.95, 1) * 8
        ]
    sets = [items for items in sets if items]
    frequency = Counter(item for items in sets for item in items)
    bounds = []
    for items in sets:
        shared = sorted(
            (frequency[item], item) for item in items if frequency[item] > 1
        )
        frequencies, shingles = zip(*shared, strict=True)
        bounds.append(
            prefix_signatures(
                shingles, frequencies, len(items), threshold, class_limits
            )
        )
    for a, b in find_similar_pairs(sets, threshold):
        max_overlap = max(
            min(bounds[a][signature], bounds[b][signature])
            for signature in bounds[a].keys() & bounds[b]
        )
        assert max_overlap >= len(sets[a] & sets[b])


def test_signature_count_is_linear_for_frequent_shingles():
    shingles = sorted(random.Random(1).sample(range(2**62), 20_000))
    assert (
        len(
            prefix_signatures(
                shingles, [10**6] * 20_000, 20_000, Fraction(4, 5), (16, 512)
            )
        )
        < 2 * 20_000
    )


@pytest.mark.parametrize(
    ("join", "threshold", "broadcast_bytes"),
    [
        (JaccardJoin(4, 0.85), Fraction(17, 20), 10**8),
        (JaccardJoin(class_limits=(3, 40), tile_size=8), Fraction(4, 5), 0),
    ],
    ids=["usual", "small tiles, nothing broadcast"],
)
def test_groups_match_connected_components(
    spark, monkeypatch, join, threshold, broadcast_bytes
):
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    texts = generate_overlapping_texts()
    sets = [shingle_set(text, join.shingle_words) for text in texts]
    labels = label_connected_components(len(texts), find_similar_pairs(sets, threshold))
    assert 20 < len(set(labels)) < 150
    expected = list(zip(range(len(texts)), map(len, sets), labels, strict=True))
    assert sorted(rows_of(join.groups(documents(spark, texts)))) == expected


def test_pairs_contain_each_edge_once(spark):
    texts = generate_overlapping_texts()
    sets = [shingle_set(text, 5) for text in texts]
    edges = find_similar_pairs(sets, Fraction(4, 5))
    classes = [
        sets.index(items) if items else doc_id for doc_id, items in enumerate(sets)
    ]
    degrees = Counter(node for edge in edges for node in edge)

    result = JaccardJoin(tile_size=16).pairs(documents(spark, texts))
    assert sorted(rows_of(result.members)) == [
        (i, len(sets[i]), classes[i], degrees[i]) for i in range(len(texts))
    ]
    class_edges = [(a, b) for a, b in edges if classes[a] == a and classes[b] == b]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in class_edges
    ]
    assert_same_rows(rows_of(result.pairs), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    docs = documents(
        spark,
        [
            make_text("a", 23),
            make_text("a", 20),
            make_text("b", 22),
            make_text("b", 19),
        ],
    )
    assert sorted(rows_of(JaccardJoin(4, 0.85).groups(docs))) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 19, 2),
        (3, 16, 3),
    ]


def test_groups_on_edge_case_rows(spark, odd_dir):
    expected = [
        (doc_id, len(shingle_set(text, 4)), 20 if doc_id == 40 else doc_id)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(rows_of(jobs.near_duplicate_groups(spark, odd_dir)), expected)


def test_deduplicate_keeps_one_row_per_group(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    assert_same_rows(
        rows_of(JaccardJoin().deduplicate(docs)),
        {row for row in rows_of(docs) if row[0] != 40},
    )


def test_groups_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"create view documents as select * from '{sample_dir}/documents.parquet'"
    )
    expected = connection.execute(jobs_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(rows_of(jobs.near_duplicate_groups(spark, sample_dir)), expected)
