"""Test scalability properties: one scan per input, no Python UDFs, and skewed keys distributed across tasks."""

import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest

from claimtally.build import load_medical_lines, compute_summary, compute_validity
from claimtally.functions.expressions import alias_exprs
from claimtally.functions.fields import get_fields_for_systems
from claimtally.operators.claim_integrity import match_reversals
from claimtally.operators.code_lookup import (
    prepare_coded_lines,
    with_code_values,
    with_invalid_fields,
)
from claimtally.operators.joins import lookup_join, salted_join
from claimtally.operators.ranking import POSITIONS_PER_BLOCK, with_preceding_total
from claimtally.operators.repairs import build_change_log, apply_code_repairs
from claimtally.operators.rollups import Selection
from claimtally.operators.validity import get_medical_line_statuses
from claimtally.plans import code_quality, estimates
from claimtally.sources.schemas import CORE_MEDICAL, INPUT_MEDICAL
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, rows_of
from tests.tables import code_lists, table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_scans_with_column(plan, column):
    return [
        line
        for line in plan.splitlines()
        if re.search(rf"FileScan parquet \[[^\]]*\b{column}#", line)
    ]


@pytest.fixture
def warehouse(spark, awkward_dir, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.debug.maxToStringFields": "100",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Warehouse(spark, awkward_dir)


def test_summary_scans_each_input_once_with_predicate_pushdown(warehouse):
    plan = get_executed_plan(
        compute_summary(warehouse, Selection(data_sources=["north_feed"]))
    )
    (enrollment_scan,), (claims_scan,) = find_scans_with_column(
        plan, "year_month"
    ), find_scans_with_column(plan, "claim_id")
    assert (
        "EqualTo(data_source,north_feed)" in enrollment_scan
        and "EqualTo(data_source,north_feed)" in claims_scan
    )
    assert not re.search("ingest_datetime|Cartesian|NestedLoop|Python", plan)


def test_validity_scans_lines_once_with_single_broadcast_join(warehouse):
    plan = get_executed_plan(compute_validity(warehouse))
    assert (
        len(find_scans_with_column(plan, "hcpcs_code"))
        == len(find_scans_with_column(plan, "ndc_code"))
        == 1
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert not re.search("person_id|paid_amount|Python", plan)


@pytest.mark.parametrize(
    "job", [code_quality.top_invalid_codes, estimates.invalid_line_audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(warehouse, awkward_dir, job):
    plan = get_executed_plan(job(warehouse.spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert len(find_scans_with_column(plan, "hcpcs_code")) == 1


def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "md5(string(id)) as payload"
    )
    counts_df = spark.range(1000).selectExpr("id as key").groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, counts_df, ["key"]).selectExpr(
            "max(payload)", "sum(count)"
        )
    )


def test_salted_join_distributes_identical_rows_and_preserves_row_counts(
    spark, configure
):
    configure({**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, null, id) as key"
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (1, "cold")], "key long, name string"
    )
    joined_rows = (
        salted_join(skewed_df, lookup_df, ["key"])
        .selectExpr("name", "spark_partition_id() as task")
        .collect()
    )
    assert Counter(row.name for row in joined_rows) == {
        "hot": 10_000,
        "cold": 1,
        None: 19_999,
    }
    assert (
        max(Counter(row.task for row in joined_rows if row.name == "hot").values())
        <= 10_000 / 4
    )


def test_key_is_salted_when_larger_than_average_partition(spark, configure):
    configure({**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": "256"})
    skewed_df = spark.range(400_000, numPartitions=8).selectExpr(
        "if(id % 200 = 0, -1, id) as person"
    )
    joined_df = salted_join(
        skewed_df, spark.range(-1, 0).toDF("person"), ["person"], "inner"
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in rows_of(joined_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) <= 500


def test_line_statuses_avoid_shuffle_with_small_code_lists(warehouse):
    plan = get_executed_plan(
        get_medical_line_statuses(
            load_medical_lines(warehouse), warehouse.medical_code_lists
        )
    )
    assert set(re.findall(r"\w*Exchange", plan)) <= {
        "BroadcastExchange",
        "ReusedExchange",
    }
    assert (
        len(find_scans_with_column(plan, "hcpcs_code")) == 1
        and "NestedLoop" not in plan
    )


def test_skewed_provider_key_is_distributed_when_registry_cannot_be_broadcast(
    spark, configure, monkeypatch
):
    configure({**NO_BROADCAST, **NO_COALESCING, "spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", 0)
    column_exprs = {
        name: f"cast(null as {types[0]})"
        for name, types in INPUT_MEDICAL.columns.items()
    }
    column_exprs["billing_npi"] = "if(id % 10 = 0, 'hot', string(id))"
    medical_df = spark.range(20_000, numPartitions=8).select(
        *alias_exprs(**column_exprs)
    )
    valid_codes = replace(code_lists(spark, provider=["hot", "1"]), broadcast_bytes=0)
    billing_fields = [
        field
        for field in get_fields_for_systems("provider")
        if field.name == "billing_npi"
    ]
    flagged_df = with_invalid_fields(
        prepare_coded_lines(medical_df), valid_codes, billing_fields
    )
    rows = rows_of(
        flagged_df.selectExpr(
            "billing_npi", "invalid_fields = 0", "spark_partition_id()"
        )
    )
    assert (
        Counter(npi for npi, is_valid, _ in rows if is_valid) == {"hot": 2000, "1": 1}
        and len(rows) == 20_000
    )
    assert (
        max(
            Counter(
                partition_id for npi, _, partition_id in rows if npi == "hot"
            ).values()
        )
        <= 2000 / 2
    )


def test_preceding_total_accumulates_across_range_partitions(spark, configure):
    configure(NO_COALESCING)
    weights = {
        "hot": [1 + step % 5 for step in range(400)],
        None: [2, 3],
        "single": [7],
    }
    expected = [
        (group, step, weight, total - weight)
        for group, series in weights.items()
        for step, (weight, total) in enumerate(
            zip(series, accumulate(series), strict=True)
        )
    ]
    df = spark.createDataFrame(
        [row[:3] for row in reversed(expected)], "name string, step int, weight long"
    )
    assert_same_rows(
        rows_of(with_preceding_total(df, ["name"], ["step"], "weight")), expected
    )


def test_reversals_are_matched_when_duplicates_span_blocks(spark, configure):
    configure(NO_COALESCING)
    duplicate_count = POSITIONS_PER_BLOCK + 5
    lines = [{"claim_id": "first", "paid_amount": 9}] * duplicate_count + [
        {"claim_id": "second", "paid_amount": 9}
    ] * 2
    lines += [{"claim_id": "undo", "paid_amount": -9}] * (duplicate_count + 3)
    match_counts_df = (
        match_reversals(table(spark, CORE_MEDICAL, lines))
        .groupBy("payment_claim_id", "matched")
        .count()
    )
    assert_same_rows(
        rows_of(match_counts_df),
        [("first", True, duplicate_count), ("second", True, 2), (None, False, 1)],
    )


def test_repaired_lines_and_change_log_reuse_one_repair_lookup(spark):
    rows = [
        {"diagnosis_code_1": "d.1", "diagnosis_code_2": "?", "diagnosis_code_3": "D1"}
    ]
    repair_rows = [("icd_10_cm", "d.1", "D1"), ("icd_10_cm", "?", "")]
    repairs_df = spark.createDataFrame(
        repair_rows, "code_system string, code string, repaired_code string"
    )
    repaired_df = apply_code_repairs(
        prepare_coded_lines(table(spark, INPUT_MEDICAL, rows)),
        repairs_df,
        get_fields_for_systems("icd_10_cm"),
    )
    lines_df = repaired_df.select(
        "diagnosis_code_1", "diagnosis_code_2", "repaired_fields", "invalid_fields"
    )
    change_log_df = build_change_log(repaired_df).select(
        "field_name", "old_code", "new_code"
    )
    assert rows_of(lines_df) == [("D1", "?", 1, 1)] and rows_of(change_log_df) == [
        ("diagnosis_code_1", "d.1", "D1")
    ]
    assert "Join" not in get_executed_plan(lines_df) + get_executed_plan(change_log_df)


def test_large_table_lookup_shuffles_only_candidate_lines(
    spark, configure, monkeypatch
):
    configure({**NO_BROADCAST, **NO_COALESCING})
    monkeypatch.setattr("claimtally.operators.joins.BROADCAST_BYTES", 0)
    lines_df = spark.range(1000, numPartitions=1).selectExpr(
        "nullif(string(id), '0') as hcpcs_code"
    )
    notes_df = spark.createDataFrame(
        [("hcpcs_level_2", "7", "seven")],
        "code_system string, code string, note string",
    )
    enriched_df = with_code_values(
        lines_df, notes_df, "note", get_fields_for_systems("hcpcs_level_2")
    )
    rows = rows_of(
        enriched_df.selectExpr("hcpcs_code", "hcpcs_code_note", "spark_partition_id()")
    )
    assert len(rows) == 1000 and [(code, note) for code, note, _ in rows if note] == [
        ("7", "seven")
    ]
    assert len({partition_id for _, note, partition_id in rows if not note}) == 1
