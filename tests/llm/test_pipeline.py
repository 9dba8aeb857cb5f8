"""Tests for the end-to-end corpus pipeline and for each job on empty input. All PII is synthetic."""

import pytest

import corpus_pipeline
from claimtally.llm import jobs
from tests.comparison import rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def test_output_tokens_reflect_every_stage(spark, tmp_path):
    near_duplicate = (60, generate_text(1) + " and more", "a")
    pii_row = (61, generate_text(61) + " jo@example.org", "a")
    rows = [*(row for row in EDGE_CASE_ROWS if row[0] != 9), near_duplicate, pii_row]
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    texts = rows_of(
        tokens.select(
            "doc_id",
            jobs.load_byte_pair_codec(spark).decode("token_ids").cast("string"),
        )
    )
    retained = {
        (doc_id, text)
        for doc_id, text, _ in rows
        if text and " the " in text and doc_id not in (40, 60)
    }
    redacted = {
        (doc_id, text.replace("jo@example.org", "[EMAIL]")) for doc_id, text in retained
    }
    assert (61, generate_text(61) + " [EMAIL]") in texts
    assert all(
        any(
            doc_id == input_id and full_text.startswith(text)
            for input_id, full_text in redacted
        )
        for doc_id, text in texts
    )
    output_words, retained_words = (
        sum(len(split_words(text)) for _, text in pairs) for pairs in (texts, retained)
    )
    assert output_words == pytest.approx(1.5 * retained_words, abs=2)


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_counts,
        jobs.quality_report,
        jobs.personal_data_report,
        jobs.source_mix,
        jobs.language_model_scores,
        jobs.quality_scores,
        jobs.token_round_trip,
        jobs.secret_report,
        jobs.near_duplicate_groups,
        jobs.document_fingerprints,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    result = job(spark, empty_dir)
    assert result.columns[0] == "doc_id" and result.collect() == []
