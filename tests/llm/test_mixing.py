"""Tests for source mixing: per-source targets, exact word budgets and the mixed output."""

from collections import Counter

import pytest

from claimtally.llm import jobs
from claimtally.llm.documents import read_documents
from claimtally.llm.mixing import Mixture
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)
    }, {}
    while True:
        remaining, uncapped = 1.5 * sum(sizes.values()) - sum(targets.values()), [
            name for name in names if name not in targets
        ]
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def count_words_per_source(pairs):
    sizes = Counter()
    for text, source in pairs:
        sizes[source] += len(split_words(text))
    return sizes


def test_word_budgets_are_exact_regardless_of_partitioning(spark, configure):
    sources = ["hot"] * 5 + ["Zed", "é", "b", None, "", "c"]
    rows = [(i, generate_text(i, 5 + i % 37), sources[i % 11]) for i in range(330)] + [
        (900, None, "void")
    ]
    docs = documents(spark, rows)
    sizes = count_words_per_source(row[1:] for row in rows)
    plan = jobs.TRAINING_MIX.plan(docs).collect()
    assert sorted(row.doc_id for row in plan) == [row[0] for row in rows]
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= 2
            and max(epochs) - min(epochs) <= 1
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )

    configure({"spark.sql.shuffle.partitions": "13"})
    assert_same_rows(jobs.TRAINING_MIX.plan(docs.repartition(5)).collect(), plan)


def test_custom_weight_table_with_many_epochs(spark):
    docs = documents(
        spark, [(1, "a b c d", "x"), (2, "e f", None), (3, "g h i j", "unwanted")]
    )
    weights = spark.createDataFrame(
        [("x", 1.0), (None, 3.0)], "source string, weight double"
    )
    mixed_df = (
        Mixture(weights, scale=1.2, max_epochs=10).mix(docs).select("text", "n_chars")
    )
    assert sorted(rows_of(mixed_df)) == [("a b c", 5), ("e", 1), *[("e f", 3)] * 4]
    char_plan = Mixture(weights, scale=4, max_epochs=20).plan(docs, size="n_chars")
    assert dict(rows_of(char_plan.select("doc_id", "taken"))) == {1: 17, 2: 51, 3: 0}


def test_heavily_duplicated_rows_are_spread_across_partitions(spark):
    docs = documents(
        spark, [(1, "a b c", "x")] * 2001 + [(2, "d e f", "y")], clashing=True
    )
    mixed_df = Mixture(scale=1.5, max_epochs=2).mix(
        docs.selectExpr("*", "map('k', 1) as before")
    )
    rows = rows_of(mixed_df.selectExpr("text", "spark_partition_id()"))
    assert Counter(text for text, _ in rows) == {"a b c": 3001, "d e f": 2}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 3001 / 3

    downsampled_df = Mixture(scale=0.5).mix(docs.filter("source = 'x'"))
    assert dict(rows_of(downsampled_df.groupBy("text").count())) == {
        "a b c": 1000,
        "a b": 1,
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_mix_meets_budgets_on_edge_case_rows(
    spark, odd_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    docs = read_documents(spark, odd_dir)
    mixed_df = jobs.TRAINING_MIX.mix(docs)
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    targets = compute_redistributed_targets(
        count_words_per_source(row[1:] for row in EDGE_CASE_ROWS)
    )
    assert dict(
        count_words_per_source((row.text, row.source) for row in rows)
    ) == pytest.approx(targets, abs=0.5)
    assert all(
        row.taken == row.size == "mine" and row.n_chars == len(row.text) for row in rows
    )
    for row in rows:
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in EDGE_CASE_ROWS
        )
