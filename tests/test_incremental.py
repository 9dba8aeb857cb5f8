"""Verify that incremental results match a full rebuild after every load, including after failures and retries."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from claimtally.incremental import claim_lines
from claimtally.incremental.claim_lines import ClaimLineStore
from claimtally.incremental.loads import plan_loads
from claimtally.incremental.summary import SummaryStore, get_affected_facts
from claimtally.operators.groups import filter_lines_to_calendar
from claimtally.operators.summary import (
    build_claim_facts,
    monthly_summary,
    with_join_keys,
)
from claimtally.plans import refresh, refresh_sql
from claimtally.sources.schemas import CORE_MEDICAL, INPUT_MEDICAL, MEMBER_MONTHS
from tests import awkward_data
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.interruption import run_with_injected_failures
from tests.tables import CALENDAR, build_arrow_table, table


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (refresh.summary_incremental_refresh, refresh_sql.REFRESHED_SUMMARY),
        (refresh.validity_incremental_refresh, refresh_sql.REFRESHED_VALIDITY),
        (refresh.claim_line_upsert, refresh_sql.CURRENT_CLAIM_LINES),
    ],
    ids=["summary", "validity", "claim lines"],
)
def test_out_of_order_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, sql
):
    input_dir = tmp_path / "inputs"
    output_dir = str(tmp_path / "output")
    tables = awkward_data.generate_tables()
    incremental_tables = {
        name: tables.pop(name)
        for name in list(tables)
        if name.endswith(("_claim", "_months"))
    }
    input_dir.mkdir()
    awkward_data.write_tables(input_dir, tables)
    # Each file spans all ingest times, so later files have timestamps before, equal to and after those already loaded.
    awkward_data.write_tables(input_dir, incremental_tables, range(1))
    job(spark, str(input_dir), output_dir, cuts=[])
    awkward_data.write_tables(
        input_dir, incremental_tables, range(1, awkward_data.FILES_PER_TABLE)
    )
    files = sorted(job(spark, str(input_dir), output_dir).inputFiles())

    rerun_df = job(spark, str(input_dir), output_dir)
    assert sorted(rerun_df.inputFiles()) == files
    assert_matches_sql(rerun_df, awkward_dir, sql)


def test_load_plan_appends_only_new_files_and_rebuilds_on_file_change(spark, tmp_path):
    input_dir = tmp_path / "in put"
    location = str(tmp_path / "store")
    input_dir.mkdir()

    def write_and_plan(filename, days, cuts):
        if filename:
            rows = [{"ingest_datetime": datetime(2024, 10, day)} for day in days]
            pq.write_table(build_arrow_table(MEMBER_MONTHS, rows), input_dir / filename)
        rows = spark.read.parquet(str(input_dir))
        plan = plan_loads(location, [rows], [datetime(2024, 10, day) for day in cuts])
        return plan.location, [
            [row.ingest_datetime.day for row in load.rows_of(rows).collect()]
            for load in plan.loads
        ]

    assert (
        write_and_plan("first", [1, 2, 4], cuts=[2])
        == write_and_plan(None, [], cuts=[3])
        == (location, [[1], [2, 4]])
    )
    assert write_and_plan("second", [1, 4, 5], cuts=[3]) == (
        location,
        [[1], [2, 4], [1], [4, 5]],
    )
    assert write_and_plan("second", [9], cuts=[9]) == (
        f"{location}/rebuild-1",
        [[1, 2, 4], [9]],
    )


def test_late_arriving_line_affects_only_its_person_and_persons_sharing_a_claim(spark):
    def make_facts(*lines):
        rows = [
            {
                "person_id": p,
                "claim_id": c,
                "claim_line_start_date": f"2024-0{month}-10",
            }
            for p, c, month in lines
        ]
        return with_join_keys(
            build_claim_facts(
                filter_lines_to_calendar(table(spark, CORE_MEDICAL, rows), CALENDAR)
            )
        )

    expected = [
        ("late", "old", 1),
        ("on the new claim", "new", 1),
        ("on the old claim", "old", 1),
    ]
    stored_df = make_facts(*expected, ("late", "old", 2), ("other", "own", 1))
    affected_df = get_affected_facts(
        stored_df, make_facts(("late", "new", 1)), save=lambda df: df
    )
    assert (
        sorted(
            rows_of(
                affected_df.selectExpr("person_id", "claim_id", "year_month_int % 100")
            )
        )
        == expected
    )


@pytest.fixture(params=[False, True], ids=["broadcast keys", "filtered keys"])
def any_load_size(request, monkeypatch):
    if request.param:
        monkeypatch.setattr("claimtally.incremental.summary.FILTER_FROM_FACTS", 0)
        monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", -1)


def test_summary_pushes_down_fact_type_filter_to_each_scan(
    spark, tmp_path, configure, saved_tables, capsys, any_load_size
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    store = SummaryStore(spark, str(tmp_path), CALENDAR)
    for load_id in ("first", "second"):
        store.apply(
            load_id, table(spark, MEMBER_MONTHS, [{}]), table(spark, CORE_MEDICAL, [{}])
        )
    for saved_df in saved_tables:
        saved_df.explain()
    pushed_filters = re.findall(
        r"/facts/.*PushedFilters: \[(.*?)\]", capsys.readouterr().out
    )
    assert pushed_filters == [
        "IsNotNull(claim_lines)",
        "IsNotNull(claim_lines)",
        "IsNull(claim_lines)",
    ]


def test_summary_with_null_and_shared_ids_matches_full_rebuild(
    spark, tmp_path, any_load_size
):
    null_keys = [{"person_id": None}, {"data_source": None}]
    unenrolled = [
        {"person_id": "p2", "claim_id": claim, "paid_amount": 3}
        for claim in ("c1", "c2", None, None, "")
    ]
    # One of these claim IDs collides with a person ID.
    unaffected = [
        {"person_id": "p3", "claim_id": claim, "paid_amount": 5}
        for claim in ("p2", None)
    ]
    loads = [
        (
            [{}, {"person_id": "p3"}, *null_keys],
            [{}, {"claim_id": "c3"}, *unenrolled, *unaffected, *null_keys],
        ),
        ([], []),
        (
            [
                {"person_id": "p2"},
                {"person_id": "p2"},
                {"plan": None},
                {"plan": ""},
                *null_keys,
            ],
            [{"plan": ""}],
        ),
    ]

    def make_inputs(selected_loads):
        enrollment, lines = (
            sum(rows, []) for rows in zip(*selected_loads, strict=True)
        )
        return table(spark, MEMBER_MONTHS, enrollment), table(
            spark, CORE_MEDICAL, lines
        )

    store = SummaryStore(spark, str(tmp_path), CALENDAR)
    for i, load in enumerate(loads):
        store.apply(i, *make_inputs([load]))
        assert_same_rows(
            rows_of(store.read()),
            rows_of(monthly_summary(*make_inputs(loads[: i + 1]), CALENDAR)),
        )


def test_upsert_rewrites_only_the_file_containing_the_updated_line(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    store = ClaimLineStore(spark, str(tmp_path))
    store.apply(
        "first",
        table(
            spark, INPUT_MEDICAL, [{"claim_line_number": number} for number in range(6)]
        ),
    )
    for load_id, number in enumerate((3, 0, 3)):
        files_before = set(store.read().inputFiles())
        store.apply(
            str(load_id), table(spark, INPUT_MEDICAL, [{"claim_line_number": number}])
        )
        assert (
            len(files_before) == 3
            and len(files_before - set(store.read().inputFiles())) == 1
        )
    assert dict(rows_of(store.read().select("claim_line_number", "deliveries"))) == {
        0: 2,
        1: 1,
        2: 1,
        3: 3,
        4: 1,
        5: 1,
    }


def test_backdated_enrollment_matches_existing_claims_and_fills_gap_months(
    spark, tmp_path, monkeypatch
):
    def apply_load(load_id, enrollment, lines):
        store = SummaryStore(spark, str(tmp_path), CALENDAR)
        store.apply(
            load_id,
            table(spark, MEMBER_MONTHS, enrollment),
            table(spark, CORE_MEDICAL, lines),
        )
        return store.read().select(
            "year_month_int", "member_months", "claims", "claim_lines"
        )

    first_df = apply_load("first", [{"year_month": "2024-07"}], [{}])
    assert rows_of(first_df) == [(202407, 1, 0, 0)]
    second_df = run_with_injected_failures(
        lambda: apply_load("second", [{}], [{"claim_line_number": 2}]), monkeypatch
    )
    gap_rows = [(month, 0, 0, 0) for month in range(202402, 202407)]
    assert_same_rows(
        rows_of(second_df), [(202401, 1, 1, 2), *gap_rows, (202407, 1, 0, 0)]
    )
    assert set(first_df.inputFiles()) < set(
        second_df.inputFiles()
    ), "the untouched quarter keeps its files"


def test_upsert_keeps_latest_line_regardless_of_load_order(
    spark, tmp_path, monkeypatch
):
    def upsert(load_id, lines):
        store = ClaimLineStore(spark, str(tmp_path))
        store.apply(load_id, table(spark, INPUT_MEDICAL, lines))
        return store.read().select("hcpcs_code", "first_ingested", "deliveries")

    correction = {
        "ingest_datetime": "2024-09-01",
        "claim_line_start_date": "2024-08-01",
    }
    upsert(
        "late",
        [
            {**correction, "hcpcs_code": "unpaid"},
            {**correction, "hcpcs_code": "paid", "paid_amount": -5},
        ],
    )
    current_df = run_with_injected_failures(
        lambda: upsert("early", [{"paid_amount": 99}, {"claim_id": None}]), monkeypatch
    )
    assert rows_of(current_df) == [("paid", datetime(2024, 2, 1), 3)]
    assert rows_of(
        ClaimLineStore(spark, str(tmp_path)).quarantined().select("claim_id")
    ) == [(None,)]


@pytest.mark.parametrize(
    ("filter_words", "most_shuffled"), [(1 << 19, 2), (1, 30)], ids=["roomy", "crowded"]
)
def test_upsert_does_not_shuffle_lines_with_one_version(
    spark, tmp_path, monkeypatch, filter_words, most_shuffled
):
    shuffled_counts = []
    original_fn = claim_lines._gathered
    monkeypatch.setattr(
        claim_lines,
        "_gathered",
        lambda df: shuffled_counts.append(df.count()) or original_fn(df),
    )
    monkeypatch.setattr(claim_lines, "FEW_ROWS", 0)
    monkeypatch.setattr("claimtally.operators.key_filter.FILTER_WORDS", filter_words)
    first_load = [
        {"claim_line_number": number, "paid_amount": 1} for number in (*range(300), 7)
    ]
    second_load = [
        {"claim_line_number": number, "paid_amount": 2} for number in (9, 300)
    ]
    store = ClaimLineStore(spark, str(tmp_path))
    for load_id, lines in (("first", first_load), ("second", second_load)):
        store.apply(load_id, table(spark, INPUT_MEDICAL, lines))
    expected = [
        (number, 2 if number in (9, 300) else 1, 2 if number in (7, 9) else 1)
        for number in range(301)
    ]
    assert (
        sorted(
            rows_of(
                store.read().select("claim_line_number", "paid_amount", "deliveries")
            )
        )
        == expected
    )
    assert len(shuffled_counts) == 2 and max(shuffled_counts) <= most_shuffled
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_upsert_scans_initial_load_three_times_and_incremental_load_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(claim_lines, "FEW_ROWS", 10)
    store = ClaimLineStore(spark, str(tmp_path / "store"))

    def count_last_line_reads(load_id, line_numbers):
        read_count = spark.sparkContext.accumulator(0)
        load_dir = tmp_path / load_id
        load_dir.mkdir()
        for name, part in (("large", line_numbers[:-1]), ("small", line_numbers[-1:])):
            pq.write_table(
                build_arrow_table(
                    INPUT_MEDICAL, [{"claim_line_number": n} for n in part]
                ),
                load_dir / name,
            )
        count_udf = udf(
            lambda number: read_count.add(int(number == line_numbers[-1])) or True,
            "boolean",
        )
        store.apply(
            load_id,
            spark.read.parquet(str(load_dir)).filter(
                count_udf.asNondeterministic()("claim_line_number")
            ),
        )
        return read_count.value

    assert (
        count_last_line_reads("first", range(100)),
        count_last_line_reads("second", range(90, 120)),
    ) == (3, 1)
    deliveries = dict(rows_of(store.read().select("claim_line_number", "deliveries")))
    assert deliveries == {
        number: 2 if 90 <= number < 100 else 1 for number in range(120)
    }


@pytest.mark.parametrize("large", [False, True], ids=["small loads", "large loads"])
def test_upsert_handles_empty_loads_duplicates_and_null_keys(
    spark, tmp_path, monkeypatch, configure, large
):
    if large:
        monkeypatch.setattr(claim_lines, "FEW_ROWS", 0)
        monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    no_feed, no_claim, no_number = (
        {name: None} for name in ("data_source", "claim_id", "claim_line_number")
    )
    loads = [
        [no_feed, {}, {}, {"claim_id": ""}],
        [],
        [no_claim],
        [no_feed, no_number, no_number, {"paid_amount": 0}],
    ]
    store = ClaimLineStore(spark, str(tmp_path))
    for load_id, lines in enumerate(loads):
        store.apply(load_id, table(spark, INPUT_MEDICAL, lines))
    current_df = store.read().select("claim_id", "paid_amount", "deliveries")
    assert sorted(rows_of(current_df)) == [("", None, 1), ("c1", 0, 3)]
    expected_quarantine_df = table(
        spark, INPUT_MEDICAL, [no_feed, no_feed, no_claim, no_number, no_number]
    )
    assert store.quarantined().dtypes == expected_quarantine_df.dtypes
    assert_same_rows(rows_of(store.quarantined()), rows_of(expected_quarantine_df))
