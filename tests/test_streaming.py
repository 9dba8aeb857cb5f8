"""Streams end with the batch result, however files arrive and wherever they are stopped."""

import os
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from claimtally.plans import streams, streams_sql
from claimtally.sources.schemas import CORE_MEDICAL, INPUT_MEDICAL, MEMBER_MONTHS
from claimtally.streaming.dedup import DistinctLineStore
from claimtally.streaming.deliveries import DeliveryStore
from claimtally.streaming.enrollment_match import (
    EnrollmentMatchStore,
    build_match_events,
)
from claimtally.streaming.runner import read_input_stream, start
from tests import awkward_data
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.interruption import run_with_injected_failures
from tests.tables import CALENDAR, build_arrow_table, table

CLAIM_TABLES = ("input_medical_claim", "input_pharmacy_claim")

STREAMS = [
    (streams.stream_mapping_validity, streams_sql.CURRENT_VALIDITY, CLAIM_TABLES),
    (streams.stream_new_invalid_codes, streams_sql.INVALID_CODE_REGISTER, CLAIM_TABLES),
    (streams.stream_monthly_summary, streams_sql.CLAIM_TOTALS, ("core_medical_claim",)),
    (streams.stream_claim_dedup, streams_sql.DISTINCT_LINES, ("input_medical_claim",)),
    (
        streams.stream_late_enrollment_match,
        streams_sql.ENROLLMENT_MATCH,
        ("member_months", "core_medical_claim"),
    ),
    (streams.stream_delivery_monitor, streams_sql.DELIVERIES, ("input_medical_claim",)),
]


@pytest.mark.parametrize(
    ("job", "sql", "streamed"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_files_out_of_order_with_stops(
    spark, tmp_path, monkeypatch, job, sql, streamed
):
    tables = awkward_data.generate_tables()
    data_dir = tmp_path / "input"
    growing = {name: tables.pop(name) for name in streamed}
    awkward_data.write_tables(data_dir, tables)

    def catch_up():
        return job(spark, str(data_dir), str(tmp_path / "output"))

    awkward_data.write_tables(data_dir, growing, range(1))
    assert_matches_sql(catch_up(), data_dir, sql)
    awkward_data.write_tables(data_dir, growing, range(1, awkward_data.FILES_PER_TABLE))
    for late_file in data_dir.glob("*/part-1.parquet"):
        os.utime(late_file, (0, 0))
    assert_matches_sql(run_with_injected_failures(catch_up, monkeypatch), data_dir, sql)


def test_running_stream_takes_one_file_per_batch(spark, awkward_dir, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    running = start(
        read_input_stream(spark, awkward_dir, INPUT_MEDICAL, files_per_batch=1),
        store,
        str(tmp_path),
        "0 seconds",
    )
    try:
        running.processAllAvailable()
    finally:
        running.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in running.recentProgress)
        == awkward_data.FILES_PER_TABLE
    )
    assert_matches_sql(store.read(), awkward_dir, streams_sql.DELIVERIES)


def test_dedup_neither_shuffles_nor_sorts_lines_that_were_sent_once(
    spark, tmp_path, monkeypatch, capsys
):
    open_files, write = [], DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if "/lines/" in path:
            writer._df.collect()
            writer._df.explain("formatted")
            open_files.append(
                writer._df.sparkSession.conf.get(
                    "spark.sql.maxConcurrentOutputFileWriters"
                )
            )
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    lines = [{"claim_line_number": number} for number in (*range(300), 7, 9)]
    pq.write_table(
        build_arrow_table(INPUT_MEDICAL, lines),
        tmp_path / "input_medical_claim.parquet",
    )
    distinct = streams.stream_claim_dedup(spark, str(tmp_path))
    assert sorted(row.claim_line_number for row in distinct.collect()) == list(
        range(300)
    )
    assert re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", capsys.readouterr().out
    ) == ["2"]
    assert "0" not in open_files


@pytest.mark.parametrize("filter_words", [1 << 19, 1], ids=["roomy", "crowded"])
def test_dedup_keeps_the_first_copy_of_odd_lines(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr("claimtally.operators.key_filter.FILTER_WORDS", filter_words)
    same_key = [
        {},
        {"hcpcs_code": ""},
        {"paid_amount": 0},
        {"claim_line_start_date": None},
    ]
    no_key = [
        {"data_source": None, "claim_id": "x"},
        {"data_source": "x", "claim_id": None},
    ]
    all_null = {
        name: None for name in INPUT_MEDICAL.columns if name != "ingest_datetime"
    }
    odd = [*same_key, *no_key, all_null]
    resent = [{**line, "ingest_datetime": "2024-03-01"} for line in odd]
    once = [{"claim_line_number": number} for number in (None, *range(2, 100))]
    correction = {"paid_amount": 5}
    store = DistinctLineStore(spark, str(tmp_path))
    for batch, lines in enumerate(
        ([], [*resent, *odd, *odd, *once], [], [*resent, correction])
    ):
        store.apply(batch, table(spark, INPUT_MEDICAL, lines))
    expected = table(spark, INPUT_MEDICAL, [*odd, *once, correction])
    assert_same_rows(rows_of(store.read().select(*expected.columns)), rows_of(expected))


def test_late_line_unites_two_deliveries_once(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    four_hours_apart = [
        {"ingest_datetime": f"2024-02-01 {hour}:00"} for hour in (10, 14)
    ]
    store.apply("first", table(spark, INPUT_MEDICAL, four_hours_apart))
    assert store.read().count() == 2
    for _ in range(2):
        store.apply(
            "late",
            table(spark, INPUT_MEDICAL, [{"ingest_datetime": "2024-02-01 12:00"}]),
        )
    united = store.read().select("first_ingested", "last_ingested", "claim_lines")
    assert rows_of(united) == [(datetime(2024, 2, 1, 10), datetime(2024, 2, 1, 14), 3)]


def test_late_enrollment_releases_waiting_lines_and_leaves_settled_ones_in_place(
    spark, tmp_path
):
    store = EnrollmentMatchStore(spark, str(tmp_path))

    def apply(batch, enrollment, lines):
        events = build_match_events(
            table(spark, MEMBER_MONTHS, enrollment),
            table(spark, CORE_MEDICAL, lines),
            CALENDAR,
        )
        store.apply(batch, events)
        return store.read().select("person_id", "outcome")

    first = apply(
        0,
        [{"person_id": "known"}],
        [{"person_id": person} for person in ("known", "late", "too late")],
    )
    assert dict(rows_of(first)) == {
        "known": "on_arrival",
        "late": "unmatched",
        "too late": "unmatched",
    }
    day_90 = {"late": "2024-05-01 00:00:00", "too late": "2024-05-01 00:00:00.000001"}
    second = apply(
        1,
        [
            {"person_id": person, "ingest_datetime": time}
            for person, time in day_90.items()
        ],
        [],
    )
    assert dict(rows_of(second)) == {
        "known": "on_arrival",
        "late": "released",
        "too late": "unmatched",
    }
    assert {file for file in first.inputFiles() if "settled" in file} < set(
        second.inputFiles()
    )


def test_batches_are_planned_adaptively(spark, awkward_dir, tmp_path):
    plans = []

    class Recorder:
        def apply(self, load_id, rows):
            plans.append(
                rows.groupBy("payer")
                .count()
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    start(
        read_input_stream(spark, awkward_dir, INPUT_MEDICAL), Recorder(), str(tmp_path)
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
