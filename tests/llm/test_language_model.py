"""Tests for corpus counts and the interpolated language model against a pure-Python reference."""

import random
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from claimtally.llm import jobs
from claimtally.llm.corpus_counts import packed_corpus
from claimtally.llm.language_model import InterpolatedModel
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def trigrams(text):
    tokens = [" start", " start", *split_words(text, lower=True), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def count_ngrams(texts):
    ngrams = [
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def build_interpolation_event(ngram, counts, contexts, uniform_prob):
    suffixes = [ngram[start:] for start in (2, 1, 0) if contexts[ngram[start:-1]]]
    freq_bin = contexts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
    return (len(suffixes), freq_bin), np.array(
        [uniform_prob, *(counts[s] / contexts[s[:-1]] for s in suffixes)]
    )


def fit_interpolation_weights(events, tolerance):
    expected_counts, log_likelihoods = {}, []

    def get_weights(bucket):
        smoothed_counts = expected_counts.get(bucket, 0) + np.ones(bucket[0] + 1)
        return smoothed_counts / smoothed_counts.sum()

    while (
        len(log_likelihoods) < 2
        or log_likelihoods[-1] - log_likelihoods[-2] >= tolerance
    ):
        weighted_probs = [
            (bucket, get_weights(bucket) * estimates) for bucket, estimates in events
        ]
        log_likelihoods.append(
            np.mean([log10(probs.sum()) for _, probs in weighted_probs])
        )
        expected_counts = defaultdict(int)
        for bucket, probs in weighted_probs:
            expected_counts[bucket] += probs / probs.sum()
    return get_weights


@pytest.mark.parametrize("fan_out", [3, 1000], ids=["relayed", "direct"])
def test_totals_give_corpus_wide_count_for_each_key(spark, fan_out):
    texts = [
        None,
        "hot " * 700,
        *(generate_text(seed, 60) + " hot" for seed in range(30)),
    ]

    def count_words(block):
        return np.unique(block.words, return_counts=True)

    def build_report(block, totals):
        counts = totals[0][np.unique(block.words, return_inverse=True)[1]]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "counts": pa.ListArray.from_arrays(block.offsets, counts),
            }
        )

    expected = Counter(word for text in texts for word in split_words(text))
    with packed_corpus(
        documents(spark, texts), "0", block_bytes=1000, fan_out=fan_out
    ) as corpus:
        assert corpus.block_count > 9
        totals = corpus.totals(count_words)
        actual = dict(
            rows_of(
                corpus.with_totals(
                    [totals], build_report, "doc_id long, counts array<long>"
                )
            )
        )
        assert rows_of(totals.groupBy().sum("seen")) == [(len(expected),)]
    assert actual == {
        doc_id: [expected[word] for word in split_words(text)]
        for doc_id, text in enumerate(texts)
    }


def test_scores_match_reference_implementation(spark):
    rng = random.Random(1)
    phrases = ["the cat sat", "on the Mat", "a dog", "sat on", "rare", "é"]
    texts = [
        "",
        *(" ".join(rng.choices(phrases, k=i % 9)) + f" w{i % 17}" for i in range(40)),
        None,
        "new",
    ]
    train_texts = texts[:30]
    counts, contexts = count_ngrams(train_texts)
    uniform_prob = 1 / (1 + sum(len(ngram) == 1 for ngram in counts))
    events = []
    for i, text in enumerate(train_texts):
        leave_one_out_counts = count_ngrams(train_texts[:i] + train_texts[i + 1 :])
        events += [
            build_interpolation_event(ngram, *leave_one_out_counts, uniform_prob)
            for ngram in trigrams(text)
        ]
    get_weights = fit_interpolation_weights(events, 0.001)

    def score(text):
        text_events = (
            build_interpolation_event(ngram, counts, contexts, uniform_prob)
            for ngram in trigrams(text)
        )
        return sum(
            log10(get_weights(bucket) @ estimates) for bucket, estimates in text_events
        )

    scores = InterpolatedModel(folds=1, block_bytes=500).score(
        documents(spark, texts), held_out="doc_id >= 30"
    )
    assert_same_rows(
        rows_of(scores.select("doc_id", "score")), list(enumerate(map(score, texts)))
    )


def test_counts_and_baseline_on_edge_case_rows(spark, odd_dir):
    def is_held_out(doc_id):
        return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(
        ngram[-1]
        for doc_id, text, _ in EDGE_CASE_ROWS
        if not is_held_out(doc_id)
        for ngram in trigrams(text)
    )
    expected, total = [], counts.total()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        freqs = [counts[ngram[-1]] for ngram in trigrams(text)]
        baseline = sum(
            log10((count + 0.5) / (total + 0.5 * (len(counts) + 1))) for count in freqs
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(freqs),
                np.count_nonzero(freqs).item(),
                total,
                baseline,
            )
        )
    scores = rows_of(jobs.language_model_scores(spark, odd_dir))
    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(-np.inf < row[-1] < 0 for row in scores)


def test_scores_are_zero_without_training_documents(spark):
    scores = InterpolatedModel().score(documents(spark, ["a b"]), held_out="true")
    assert rows_of(scores) == [(0, True, 3, 0, 0, 0.0, 0.0)]


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).filter("held_out")
    ((score, baseline),) = rows_of(scores.groupBy().sum("score", "base_score"))
    assert score > baseline
