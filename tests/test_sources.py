"""Test reading inputs and writing stored tables, catalog tables and CSV extracts."""

import csv
import sys
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from claimtally.sources.calendar import Calendar
from claimtally.sources.catalog import OutputSchema
from claimtally.sources.csv_extract import export_extract, read_extract, write_extract
from claimtally.sources.files import Folder
from claimtally.sources.schemas import MEMBER_MONTHS, SchemaError
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import materialize, scratch_space, get_checkpoint_dir
from tests.comparison import assert_same_rows, rows_of
from tests.tables import table


def ids(df):
    return sorted(row.id for row in df.collect())


def uri_to_path(uri):
    return Path(urlparse(uri).path)


def test_schema_check_reports_all_missing_and_mistyped_columns(spark):
    invalid_df = (
        table(spark, MEMBER_MONTHS, [])
        .drop("payer", "person_id")
        .selectExpr("*", "1 as person_id")
    )
    with pytest.raises(
        SchemaError, match="payer is missing; person_id is int, expected string"
    ):
        Warehouse(spark, tables={"member_months": invalid_df}).table(MEMBER_MONTHS)


def test_schema_check_allows_missing_optional_columns(spark):
    MEMBER_MONTHS.check(table(spark, MEMBER_MONTHS, []).drop(*MEMBER_MONTHS.optional))


@pytest.mark.parametrize("days", [[], [1, 3], [1, 2, 2], [1, 1, 3]])
def test_calendar_rejects_missing_or_duplicate_dates(spark, days):
    with pytest.raises(ValueError, match="each day"):
        Calendar.from_table(
            spark.createDataFrame(
                [(date(2024, 1, day),) for day in days], "full_date date"
            )
        )


def test_stored_table_overwrites_only_specified_partitions(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "nullif(id % 3, 2)")
    stored_table.append(spark.range(6))
    unchanged_paths = stored_table.paths(["1"])
    stored_table.replace(spark.range(8, 10), ["0"])
    assert ids(stored_table.read()) == [1, 2, 4, 5, 8, 9]
    assert ids(stored_table.read(["none"])) == [2, 5, 8]
    assert ids(stored_table.read([])) == []
    assert stored_table.paths(["1"]) == unchanged_paths


def test_append_with_same_load_id_is_idempotent_across_runs(spark, tmp_path):
    for _ in range(2):
        StoredTable(spark, str(tmp_path)).append(spark.range(2), "first")
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 1]


def test_streaming_batches_are_deduplicated_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimtally.sources.stored_table.MAX_FOLDERS", 2)
    stored_table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0, 2):
        stored_table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(stored_table.read()) == [0, 1, 2]
    assert len(stored_table.paths()) == 1


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        stored_table.overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id) as id"),
            "second",
        )
    reopened_table = StoredTable(spark, str(tmp_path))
    assert ids(reopened_table.read()) == [0, 1]
    assert not reopened_table.holds("second")


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(1))


def test_replaced_paths_are_reported_as_unused_and_unrelated_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.overwrite(spark.range(1))
    replaced_paths = stored_table.paths()
    stored_table.overwrite(stored_table.read().selectExpr("id + 1 as id"))
    assert stored_table.unused_paths() == replaced_paths
    assert (tmp_path / "notes.txt").exists()


def test_republishing_replaces_catalog_table(spark, tmp_path):
    schema = OutputSchema(spark, "trial", str(tmp_path / "with space"))
    schema.publish("numbers", spark.range(3))
    assert ids(schema.publish("numbers", spark.range(5, 7))) == [5, 6]
    schema.publish("numbers", spark.range(1).selectExpr("id", "'new' as label"))
    assert rows_of(spark.table("trial_data_quality.numbers")) == [(0, "new")]


def test_publish_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.sql("create schema taken_data_quality")
    spark.range(1).write.saveAsTable("taken_data_quality.numbers")
    with pytest.raises(RuntimeError, match="not published by this library"):
        OutputSchema(spark, "taken", str(tmp_path)).publish("numbers", spark.range(3))
    assert ids(spark.table("taken_data_quality.numbers")) == [0]


def test_schema_prefix_must_be_simple_identifier(spark):
    assert OutputSchema(spark).name == "data_quality"
    with pytest.raises(ValueError, match="letters"):
        OutputSchema(spark, "a.b")


@pytest.mark.parametrize("column", ["person_id", "root_claim_id"])
def test_publish_and_export_reject_identifier_columns(spark, tmp_path, column):
    df = spark.range(1).toDF(column)
    with pytest.raises(SchemaError, match=column):
        OutputSchema(spark, output_dir=str(tmp_path)).publish("leak", df)
    with pytest.raises(SchemaError, match=column):
        write_extract(df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "0"]
    combinations = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    texts = [None, "null", "NULL", "\\N", "007", "x" * 5000, *combinations]
    rows = [(text, Decimal("-0.10"), None if text else 1 / 3, text) for text in texts]
    input_df = spark.createDataFrame(
        rows, "payer string, paid decimal(28,2), rate double, plan string"
    )
    restored_df = export_extract(input_df, str(tmp_path))
    assert restored_df.dtypes == input_df.dtypes
    assert_same_rows(rows_of(restored_df), rows)


def test_extract_is_overwritten_in_place_as_standard_csv(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not ours")
    write_extract(spark.range(5, numPartitions=3), str(tmp_path))
    extract_uri = write_extract(
        spark.sql("""select 'a,"b"' as payer, 1 as members"""), str(tmp_path)
    )
    assert uri_to_path(extract_uri) == tmp_path and (tmp_path / "_notes.txt").exists()
    assert rows_of(read_extract(spark, str(tmp_path))) == [('a,"b"', 1)]
    rows = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert rows == [{"payer": 'a,"b"', "members": "1"}]


def test_failed_export_preserves_extract_and_partial_extract_is_rejected(
    spark, tmp_path, monkeypatch
):
    write_extract(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="bad row"):
        write_extract(
            spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id) as id"),
            str(tmp_path),
        )
    assert ids(read_extract(spark, str(tmp_path))) == [0, 1]

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "copy_in", lambda *_: sys.exit())
        write_extract(spark.range(3), str(tmp_path))
    with pytest.raises(RuntimeError, match="half-written"):
        read_extract(spark, str(tmp_path))
    assert ids(export_extract(spark.range(3), str(tmp_path))) == [0, 1, 2]


def test_materialize_writes_to_checkpoint_dir_and_scratch_files_are_deleted(spark):
    with scratch_space(spark) as save:
        scratch_df = save(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        uri_to_path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in materialized_df.inputFiles()
    )
    assert not any(uri_to_path(file).exists() for file in scratch_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
