"""Tests for the label model on votes with known accuracies and the quality classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from claimtally.llm import jobs
from claimtally.llm.documents import read_documents
from claimtally.llm.quality_classifier import QualityClassifier
from claimtally.llm.weak_labels import ABSTAIN, LabelModel
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.random((8000, 1)) < 0.7
    votes = np.where(
        rng.random((8000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = LabelModel.fit(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    majority_correct = (
        (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    ) == true_labels.ravel()
    assert (
        (model.posterior(votes) > 0.5) == true_labels.ravel()
    ).mean() > majority_correct.mean() + 0.03


def test_predictions_match_labels_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    classifier = QualityClassifier.fit(
        docs.join(labels, "doc_id", "left_anti"), training_documents=500
    )
    predictions = (
        classifier.score(docs)
        .join(labels, "doc_id")
        .selectExpr("quality", "int(kept) as kept")
    )
    pass_rates = dict(rows_of(predictions.groupBy("quality").avg("kept")))
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1


def test_edge_case_scores_are_probabilities_and_blank_texts_score_zero(spark, odd_dir):
    scores = rows_of(jobs.quality_scores(spark, odd_dir))
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        0 <= score <= 1 and passed == (score >= 0.5) for _, score, passed in scores
    )
    assert [score for doc_id, score, _ in scores if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert all(passed for doc_id, _, passed in scores if doc_id in range(20, 43))


def test_json_round_trip_preserves_scores(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    classifier = QualityClassifier.fit(docs, training_documents=100)
    restored = QualityClassifier.from_json(classifier.to_json())
    assert (
        restored.label_model.accuracies.tolist()
        == classifier.label_model.accuracies.tolist()
    )
    assert rows_of(restored.score(docs)) == rows_of(classifier.score(docs))
