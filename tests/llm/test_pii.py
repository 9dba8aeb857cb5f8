"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from claimtally.llm import jobs, pii
from claimtally.llm.documents import read_documents
from claimtally.llm.pii_examples import generate_synthetic_examples
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def find_valid_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_model(spark)


def redact_texts(model, spark, texts):
    return [
        text
        for _, text in sorted(
            rows_of(model.redact(documents(spark, texts)).select("doc_id", "text"))
        )
    ]


def test_finds_exact_spans_of_well_formed_pii_in_fuzzed_text(spark, tmp_path):
    fragments = [
        *"a@_😀 -.\n",
        "b.c",
        "+1",
        "(555)",
        "0255",
        "256",
        "1.2",
        "4111 1111",
        "11111111",
    ]
    rng = random.Random(1)
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(rows_of(jobs.personal_data_report(spark, str(tmp_path))))
    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        expected = find_valid_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PII_FORMATS
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert all(sum(column) > 0 for column in list(zip(*report, strict=True))[1:5])


def test_classifies_ambiguous_candidates_by_format_and_context(spark, model):
    pii_cases = {
        "Call 555-0142 tonight": "Call [PHONE] tonight",
        "we met (202) 555-0187 there": "we met [PHONE] there",
        "jane [at] example [dot] org wrote": "[EMAIL] wrote",
        "ask zoë.k@example.org now": "ask [EMAIL] now",
        "SSN: 123456789.": "SSN: [SSN].",
        "seen at 192[.]0[.]2[.]17 and 2001:db8::8a2e:7334": "seen at [IP] and [IP]",
        "10.0.0.173 4111111111111111": "[IP] [CARD]",
        "+1 (202) 555-0113 4111111111111111": "[PHONE] [CARD]",
    }
    non_pii_texts = [
        "Your order 5550142123 has shipped",
        "born on 2019-03-14 at 12:30:45",
        "it weighs 123456789 bytes",
        "pi is 3.14159265",
        "some 9807915762804490 number",
        "look at example.org for more",
    ]
    assert redact_texts(model, spark, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_accuracy_on_held_out_examples(spark, model):
    held_out = (
        generate_synthetic_examples(spark, 8000)
        .join(generate_synthetic_examples(spark), "text", "left_anti")
        .collect()
    )
    predicted = dict(
        rows_of(model.find(documents(spark, [row.text for row in held_out])))
    )

    def get_offsets(spans):
        return {
            offset for span in spans for offset in range(span["start"], span["end"])
        }

    correct = [
        get_offsets(predicted[doc_id]) == get_offsets(row.spans)
        for doc_id, row in enumerate(held_out)
    ]
    assert len(correct) > 1500 and sum(correct) / len(correct) >= 0.95


def test_redaction_preserves_surrounding_text(spark, model):
    texts = [
        "﻿😀 a@example.org﻿ é 1.2.3.4",
        "1.2.3.4",
        "x 1.2.3.4 " * 5000,
        "7" * 200_000,
        "a" * 200_000 + "@",
    ]
    expected = ["﻿😀 [EMAIL]﻿ é [IP]", "[IP]", "x [IP] " * 5000, *texts[3:]]
    rows = sorted(
        rows_of(
            model.redact(documents(spark, texts)).select("doc_id", "text", "n_chars")
        )
    )
    assert [row[1:] for row in rows] == [(text, len(text)) for text in expected]


def test_redaction_preserves_edge_case_rows_without_shuffles_or_udfs(
    spark, model, odd_dir
):
    docs = read_documents(spark, odd_dir)
    assert not re.search(
        "Exchange|Python|Arrow|UDF", get_physical_plan(model.redact(docs))
    )
    assert_same_rows(rows_of(model.redact(docs)), rows_of(docs))
    assert_same_rows(
        rows_of(model.find(docs)), [(row[0], []) for row in EDGE_CASE_ROWS]
    )


def test_untrained_model_redacts_only_well_formed_values(spark):
    untrained = pii.PiiModel.fit(generate_synthetic_examples(spark, 0))
    assert redact_texts(untrained, spark, ["Call 555-0142 or 1.2.3.4"]) == [
        "Call 555-0142 or [IP]"
    ]


def test_model_json_round_trip(model):
    assert model.thresholds and pii.PiiModel.from_json(model.to_json()) == model
