"""Tests for resuming checkpointed stages and for the pipeline and job CLIs."""

import pytest

import corpus_pipeline
from claimtally.llm import cli
from claimtally.llm.stages import checkpoint_stages
from tests.comparison import assert_same_rows, rows_of
from tests.interruption import run_with_injected_failures
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def test_stages_rerun_only_when_incomplete_or_input_changed(
    spark, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            return docs.filter(f"doc_id <> {doc_id}")

        return f"without_{doc_id}", stage

    def run_excluding(*doc_ids):
        _, table = checkpoint_stages(
            spark,
            list(map(make_filter_stage, doc_ids)),
            str(tmp_path),
            str(tmp_path / "out"),
        )[-1]
        return sorted(doc_id for (doc_id,) in rows_of(table.read().select("doc_id")))

    source_path = str(tmp_path / "documents.parquet")
    documents(spark, ["a", "b", "c", None]).write.parquet(source_path)
    assert (
        run_with_injected_failures(lambda: run_excluding(0, 1), monkeypatch)
        == run_excluding(0, 1)
        == [2, 3]
    )
    assert stage_calls == [0, 0, 1, 1]

    stage_calls.clear()
    assert run_excluding(0, 2) == [1, 3] and stage_calls == [2]
    assert run_excluding(3, 2) == [0, 1] and stage_calls == [2, 3, 2]

    stage_calls.clear()
    documents(spark, [(9, "late", "web")]).write.parquet(source_path, mode="append")
    assert run_excluding(0, 1) == [2, 3, 9] and stage_calls == [0, 1]


def test_pipeline_cli_reports_every_stage(spark, tmp_path, capsys):
    documents(
        spark, [generate_text(1), generate_text(1), generate_text(2), "too short"]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main(["--input", str(tmp_path), "--output", str(tmp_path / "out")])
    names, counts, _, _, output_dirs = zip(
        *map(str.split, capsys.readouterr().out.splitlines()), strict=True
    )
    assert list(names) == [name for name, _ in corpus_pipeline.STAGES]
    assert list(map(int, counts)) == [3, 2, 2, 3, 3]
    assert (
        spark.read.parquet(output_dirs[-1]).filter("size(token_ids) > 120").count() == 3
    )


@pytest.mark.parametrize("job", ["token_counts", "document_fingerprints"])
def test_job_cli_prints_report_path(spark, odd_dir, tmp_path, capsys, job):
    options = ["--cache-dir", str(tmp_path / "cache")] if job == "token_counts" else []
    cli.main([job, "--input", odd_dir, "--output", str(tmp_path), *options])
    report = spark.read.parquet(capsys.readouterr().out.strip())
    assert_same_rows(
        rows_of(report.select("doc_id")), [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert (tmp_path / "cache").exists() == bool(options)
