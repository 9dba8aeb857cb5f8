"""Tests for the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtally.llm import jobs
from claimtally.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    build_trigram_index,
    find_secrets,
    redact_secrets,
)
from claimtally.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Maps each kind to (pattern, capture group to length-check, minimum length).
GENERIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FAKE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "AUTHORIZATION: Bearer " + "x" * 16,
    "url_password": "https://nobody:madeup@example.org",
}


def compute_expected_scan_row(doc_id, text):
    rules = GENERIC_RULES | {rule.kind: (rule.pattern, 0, 0) for rule in FORMAT_RULES}
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]
    generic_spans = ",".join(
        span for span in serialized_spans if span.startswith(tuple(GENERIC_RULES))
    )
    counts = [sum(span[0] == kind for span in spans) for kind in GENERIC_RULES]
    return (
        doc_id,
        *counts,
        sha256(generic_spans.encode()).hexdigest(),
        ",".join(serialized_spans),
    )


def matches_query(query, text):
    matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(matches) if query.operator == "and" else any(matches)


def test_indexed_scan_has_no_false_negatives(spark, tmp_path):
    fragments = [
        *"=: \"'İ😀",
        "ToKen",
        "secret",
        "API_KEY",
        "passwd",
        "abc",
        "0123456789ab",
        "AKIA",
        "Z" * 8,
    ]
    rng = random.Random(1)
    texts = [
        "secret=token: abcdefgh",
        *FAKE_SECRETS.values(),
        *("".join(rng.choices(fragments, k=14)) for _ in range(1500)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((7 * i - 500, text, "code") for i, text in enumerate(texts)),
        (None, "token=madeup", None),
    ]
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = rows_of(jobs.secret_report(spark, str(tmp_path)))
    assert_same_rows(
        report, [compute_expected_scan_row(doc_id, text) for doc_id, text, _ in rows]
    )
    assert all(any(f"{rule.kind}:" in row[-1] for row in report) for rule in RULES)


def test_full_index_supports_new_rules_and_limits_scan_to_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", 0)
    docs = documents(spark, ["PIN 1234", "pin 5678", "PIN 9999"])
    index = build_trigram_index(docs.filter("doc_id < 2"))
    secrets_df = find_secrets(
        docs, [SecretRule("pin", "PIN [0-9]+"), SecretRule("digits", "[0-9]{4}")], index
    )
    kinds = dict(rows_of(secrets_df.select("doc_id", "spans.kind")))
    assert kinds == {0: ["pin", "digits"], 1: ["digits"], 2: ["digits"]}


def test_redaction_replaces_only_secrets(spark):
    redactions = {
        f"😀 use {FAKE_SECRETS['github']} or token = madeup now": "😀 use [GITHUB] or [ASSIGN] now",
        "secret=" + "0123456789ab" * 3: "[ASSIGN]",
    }
    docs, expected = (
        documents(
            spark,
            [*EDGE_CASE_ROWS, *((None, text, "code") for text in texts)],
            clashing=True,
        )
        for texts in (redactions, redactions.values())
    )
    assert_same_rows(rows_of(redact_secrets(docs)), rows_of(expected))
    unindexed_df = redact_secrets(
        documents(spark, ["pin 1234"]), [SecretRule("digits", "[0-9]{4}")]
    )
    assert rows_of(unindexed_df) == rows_of(documents(spark, ["pin [DIGITS]"]))


def test_partial_index_matches_filtered_full_index(spark):
    docs = documents(
        spark, ["Token", "it's\\ 😀é\n", "to", "", None, "OKEN tok"], clashing=True
    )
    trigrams = {"tok", "ken", "t's", "s\\ ", "😀é\n", "zzz"}
    expected = [row for row in rows_of(build_trigram_index(docs)) if row[0] in trigrams]
    assert len(expected) == 5
    assert_same_rows(rows_of(build_trigram_index(docs, trigrams)), expected)
    assert build_trigram_index(docs, set()).isEmpty()


def test_rows_with_null_ids_get_distinct_index_keys(spark, monkeypatch):
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", 0)
    docs = documents(spark, [(None, f"token=madeup{i}", "code") for i in range(50)])
    assert build_trigram_index(docs, {"tok"}).count() == 50
    assert (
        rows_of(find_secrets(docs).select("doc_id", "spans.kind"))
        == [(None, ["assign"])] * 50
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("Abcd", "(abc & bcd)"),
        ("abc|xyz", "((abc) | (xyz))"),
        ("ab[cd]", "((abc) | (abd))"),
        ("abc.*xyz", "(abc & xyz)"),
        ("ab_?c", "((ab_ & b_c) | (abc))"),
        ("(?:ab){2,}", "(aba & bab)"),
    ],
)
def test_trigram_queries_for_simple_patterns(pattern, expected):
    assert build_trigram_query(pattern).sql(str) == expected


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|x", "(?:abc)*", "[0-9a-f]{24,}", "ééé", r"\p{L}abc", "[^a][^b][^c]"],
)
def test_patterns_without_required_trigrams_yield_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


REGEX_TEMPLATES = [
    "{}{}",
    "(?:{}|{})",
    "(?:{})?{}",
    "{}(?:{})+",
    "(?:{}){{2,4}}{}",
    "{}(?:{}){{2}}",
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "bca", "[ab]", "[^a]", ".", r"\b", "(?=ab)", "(?i:cab)"]
    ),
    lambda inner: st.builds(str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner),
    max_leaves=5,
)
TEXTS = [
    "".join(random.Random(seed).choices(["a", "b", "c", "B", " ", "ab", "abc"], k=12))
    for seed in range(60)
]


@given(PATTERNS)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_every_regex_match_satisfies_trigram_query(pattern):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for text in TEXTS
        for match in re.finditer(pattern, text)
    )
