"""Verify that sketch and sample estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from claimtally.build import load_claim_lines
from claimtally.operators import sampling, sketches
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.plans import estimates
from claimtally.plans.shared_sql import (
    ACTIVITY_AGGREGATES,
    CALENDAR_CTES,
    CORE_CTE,
    ENROLLED_CTES,
    STATUS_CTES,
)
from claimtally.sources.schemas import INPUT_MEDICAL, reject_identifier_columns
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, query, rows_of
from tests.tables import code_lists, table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_rollup(spark, data_dir, tmp_path):
    exact_sql = f"""
        with {ENROLLED_CTES}
        select data_source, year, member_months, members, members_with_claims, claims
        from (
            select data_source, year_month_int // 100 as year, {ACTIVITY_AGGREGATES} from activity group by cube (1, 2)
        )"""
    expected = {row[:2]: row[2:] for row in query(data_dir, exact_sql)}
    actual = {
        row[:2]: row[2:]
        for row in rows_of(
            estimates.approx_distinct_rollup(spark, data_dir, str(tmp_path))
        )
    }
    assert actual.keys() == expected.keys()
    for key, (member_months, *counts) in actual.items():
        assert member_months == expected[key][0]
        assert counts == pytest.approx(expected[key][1:], rel=0.05, abs=2)
    reject_identifier_columns(
        StoredTable(spark, str(tmp_path / "monthly-sketches")).read()
    )


def test_paid_quantiles(spark, data_dir):
    exact_sql = f"""
        with {CALENDAR_CTES}, {CORE_CTE}
        select data_source, claim_type, year_month_int, list(paid_amount order by paid_amount) from core
        where paid_amount is not null and year_month_int is not null group by all"""
    expected = {row[:3]: row[3] for row in query(data_dir, exact_sql)}
    actual = {
        row[:3]: row[3:]
        for row in rows_of(estimates.approx_paid_quantiles(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (count, min_paid, *quantiles, max_paid) in actual.items():
        amounts = expected[key]
        assert (count, min_paid, max_paid) == (len(amounts), amounts[0], amounts[-1])
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tol = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= probability * count <= max_rank + tol
            )


def assert_frequent_codes(actual, exact_counts):
    totals = Counter()
    for (field, _), count in exact_counts.items():
        totals[field] += count
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count * 100 >= totals[key[0]]
    }
    for field, code, estimate, total in actual:
        assert total == totals[field] and exact_counts[field, code] * 200 >= total
        assert abs(estimate - exact_counts[field, code]) * 200 <= total


def test_frequent_invalid_codes(spark, awkward_dir):
    exact_sql = f"with {STATUS_CTES} select field_name, code, count(*) from codes where status = 'invalid' group by all"
    exact_counts = {row[:2]: row[2] for row in query(awkward_dir, exact_sql)}
    assert_frequent_codes(
        rows_of(estimates.approx_frequent_invalid_codes(spark, awkward_dir)),
        exact_counts,
    )


def test_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "case when n % 100 = 0 then 'often' when n % 250 = 1 then 'seldom' else string(n) end as hcpcs_code"
    line_df = table(spark, INPUT_MEDICAL, [{}]).drop("hcpcs_code")
    medical_df = (
        line_df.selectExpr("*", "explode(sequence(1, 50000)) as n")
        .selectExpr("*", code_expr)
        .repartition(3)
    )
    actual = rows_of(
        sketches.find_frequent_invalid_codes(
            prepare_coded_lines(medical_df), code_lists(spark)
        )
    )
    assert actual == [("hcpcs_code", "often", pytest.approx(500, abs=250), 50000)]


def test_population_overlap(spark, awkward_dir):
    populations = {
        f"{name}:{feed}": set(person_ids)
        for name in ("member_months", "core_medical_claim", "input_pharmacy_claim")
        for feed, person_ids in query(
            awkward_dir,
            f"select data_source, list(person_id) from {name} where person_id is not null group by all",
        )
        if feed is not None
    }
    expected = [
        (a, b, len(x), len(y), len(x & y))
        for (a, x), (b, y) in combinations(sorted(populations.items()), 2)
    ]
    assert_same_rows(
        rows_of(estimates.approx_population_overlap(spark, awkward_dir)), expected
    )


def test_population_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def make_df(start, end):
        return spark.range(start, end).selectExpr(
            "'feed' as data_source", "string(id) as person_id"
        )

    (pair,) = sketches.estimate_population_overlap(
        {"a": make_df(0, 300_000), "b": make_df(200_000, 400_000)}
    ).collect()
    assert (pair.persons_a, pair.persons_b) == pytest.approx(
        (300_000, 200_000), rel=0.05
    )
    assert pair.shared_persons == pytest.approx(100_000, abs=0.03 * 400_000)


def test_sampled_validity(spark, sample_dir):
    exact_sql = f"""
        with {STATUS_CTES} select field_name, count(*), count_if(status = 'valid') from codes where applies group by 1"""
    expected = {
        field: (line_count, valid_count)
        for field, line_count, valid_count in query(sample_dir, exact_sql)
    }
    actual = rows_of(estimates.sampled_validity_estimate(spark, sample_dir))
    assert len(actual) == 18
    for field, sampled, sampled_valid, rate in actual:
        line_count, valid_count = expected[field]
        assert abs(sampled - line_count / 10) <= 2 * math.sqrt(line_count) + 3
        assert (
            rate
            == sampled_valid / sampled
            == pytest.approx(valid_count / line_count, abs=3 / math.sqrt(sampled))
        )


def test_fields_without_sampled_lines_are_still_listed(spark):
    result_df = sampling.estimate_validity(
        prepare_coded_lines(table(spark, INPUT_MEDICAL, [])), code_lists(spark)
    )
    assert rows_of(result_df.drop("field_name")) == [(0, 0, None)] * 18


def test_audit_sample_is_subset_of_candidates_and_ignores_order_and_duplicates(
    spark, awkward_dir
):
    candidates_sql = f"""
        with {STATUS_CTES}
        select data_source, field_name, claim_id, claim_line_number, code from codes
        where status = 'invalid'
            and data_source is not null and claim_id is not null and claim_line_number is not null"""
    candidates = defaultdict(set)
    sample_ranks = defaultdict(dict)
    for row in query(awkward_dir, candidates_sql):
        candidates[row[:2]].add(row[2:])
    sample = rows_of(estimates.invalid_line_audit_sample(spark, awkward_dir))
    for feed, field, rank, *line, candidate_count in sample:
        assert candidate_count == len(candidates[feed, field])
        sample_ranks[feed, field][tuple(line)] = rank
    for key, lines in candidates.items():
        assert sample_ranks[key].keys() <= lines
        assert sorted(sample_ranks[key].values()) == list(
            range(1, min(len(lines), 25) + 1)
        )

    warehouse = Warehouse(spark, awkward_dir)
    lines = load_claim_lines(warehouse)
    assert_same_rows(
        rows_of(
            sampling.sample_invalid_lines(
                lines.union(lines).repartition(5), warehouse.code_lists
            )
        ),
        sample,
    )


def test_audit_sample_partition_count_scales_with_line_count(spark, monkeypatch):
    medical_df = table(
        spark,
        INPUT_MEDICAL,
        [{"claim_id": str(number), "hcpcs_code": "?"} for number in range(130)],
    )
    lines_df = prepare_coded_lines(medical_df)
    reference_codes = code_lists(spark)
    expected = rows_of(sampling.sample_invalid_lines(lines_df, reference_codes))
    monkeypatch.setattr(sampling, "LINES_PER_TASK", 10)
    sample = sampling.sample_invalid_lines(lines_df, reference_codes)
    assert_same_rows(rows_of(sample), expected)
    assert (
        len(expected) == 25
        and ", 13), REPARTITION_BY_NUM"
        in sample._jdf.queryExecution().executedPlan().toString()
    )
