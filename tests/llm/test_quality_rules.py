"""Tests for the quality rules against a pure-Python reference, at threshold boundaries and on labelled documents."""

import random
import re
from collections import Counter

import pytest

from claimtally.llm import jobs
from claimtally.llm.documents import read_documents
from claimtally.llm.quality_rules import QualityRules, ThresholdRule
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    split_words,
)


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_on_edge_case_rows(spark, odd_dir):
    report = rows_of(jobs.quality_report(spark, odd_dir))
    expected = [
        (doc_id, *(n := compute_quality_counts(text)), n[0] < 50 or 2 * n[4] > n[0])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:7] for row in report], expected)
    assert all(passed != base_failed for *_, base_failed, passed, _ in report)


def test_counts_on_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "é#\r\n", "\n", "<\t"], k=size))
        for size in range(150)
    ]
    evaluated_df = QualityRules().judge(documents(spark, texts))
    counts = evaluated_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        rows_of(counts),
        [(doc_id, *compute_quality_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_flags_violating_text(spark):
    valid_text = generate_text(1)
    invalid_texts = {
        "words": generate_text(1, 49),
        "mean_word_length": " ".join(word * 3 for word in valid_text.split()),
        "symbols_per_word": valid_text.replace(" ", "## "),
        "stop_word_share": " ".join(
            word for word in valid_text.split() if len(word) > 4
        ),
        "blocked_word_share": valid_text + " you stupid Idiot",
        "repeated_word_share": valid_text + " " + valid_text,
        "repeated_line_share": valid_text + "\nHome page" * 9,
        "bullet_line_share": "• " + valid_text.replace("\n", "\n - "),
        "ellipsis_line_share": valid_text.replace(".", "..."),
        "words_per_line": "\n".join(valid_text.split()),
    }
    evaluated_df = QualityRules().judge(
        documents(spark, [valid_text, generate_text(1, 50), *invalid_texts.values()])
    )
    violations = [
        rules
        for _, rules in sorted(rows_of(evaluated_df.select("doc_id", "broken_rules")))
    ]
    assert violations[:2] == [[], []]
    assert all(
        rule in rules for rule, rules in zip(invalid_texts, violations[2:], strict=True)
    )


def test_custom_threshold_rules_and_boundaries(spark):
    docs = documents(spark, ["a b c #", "a b #", "", None])
    filtered_df = QualityRules([ThresholdRule("symbols_per_word", at_most=0.25)]).keep(
        docs
    )
    assert rows_of(filtered_df.select("doc_id")) == [(0,), (2,), (3,)]
    assert QualityRules([], [], []).keep(docs).count() == 4
    with pytest.raises(ValueError, match="unknown measure"):
        ThresholdRule("beauty")


def test_filter_preserves_passing_rows_without_shuffles_or_udfs(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    filtered_df = QualityRules().keep(docs)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(filtered_df))
    assert_same_rows(
        rows_of(filtered_df),
        [row for row in rows_of(docs) if row[1] and " the " in row[1]],
    )


def test_rule_results_match_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    evaluated_df = (
        jobs.quality_report(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    pass_rates_df = (
        evaluated_df.selectExpr("*", "int(kept) as one")
        .groupBy("quality", "toxic")
        .avg("one")
    )
    pass_rates = {
        (quality, toxic): rate for quality, toxic, rate in rows_of(pass_rates_df)
    }
    assert (
        pass_rates[1, 0] >= 0.99
        and pass_rates[0, 0] <= 0.02
        and pass_rates[1, 1] <= 0.35
    )
