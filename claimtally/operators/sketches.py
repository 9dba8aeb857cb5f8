"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimtally.functions.dates import year_of
from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.operators.code_lookup import get_invalid_code_occurrences
from claimtally.operators.groups import (
    GROUP_KEY,
    GROUP_MONTH_KEY,
    all_not_null,
    filter_lines_to_calendar,
)
from claimtally.operators.joins import union_by_name
from claimtally.operators.summary import Facts, build_entities
from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LOG_SIZE = 14
# 2^15 hashes: a standard error of 0.55%.
THETA_LOG_SIZE = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Enough counters to keep a frequent code's count error below 0.1% of the field's invalid lines.
MAX_TRACKED_CODES = 3000
# Midpoint between the share that must be reported (1%) and the share that must be excluded (0.5%).
MIN_REPORTED_SHARE = 0.0075

# Sketches with low-cardinality keys are merged in two stages, so no task merges a sketch from every input split.
MERGE_BUCKETS = 256

PERCENTILES = (50, 90, 99)

_MERGE_BUCKET_SQL = f"spark_partition_id() % {MERGE_BUCKETS} as branch"
_SKETCHED_KINDS = {
    "members": "member",
    "members_with_claims": "claimant",
    "claims": "claim",
}


def build_monthly_sketches(facts: Facts) -> DataFrame:
    """Return member months and HyperLogLog sketches of members, claimants and claims per group and month."""
    # Claim IDs are only unique within a feed.
    entity_hash = "if(entity_id is null, null, xxhash64(entity_id, if(kind = 'claim', data_source, null)))"
    sketch_aggs = {
        f"{name}_sketch": f"hll_sketch_agg(if(kind = '{kind}', identity, null), {HLL_LOG_SIZE})"
        for name, kind in _SKETCHED_KINDS.items()
    }
    return (
        build_entities(facts)
        .selectExpr(*GROUP_MONTH_KEY, "kind", "row_count", f"{entity_hash} as identity")
        .groupBy("year_month_int", *GROUP_KEY)
        .agg(
            *alias_exprs(
                member_months="sum(if(kind = 'member', row_count, 0))", **sketch_aggs
            )
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per feed and year, per feed, per year and overall from :func:`build_monthly_sketches`."""
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}_sketch))"
        for name in _SKETCHED_KINDS
    }
    with_year = sketches.selectExpr("*", f"{year_of()} as service_year")
    totals = with_year.cube("data_source", "service_year").agg(
        *alias_exprs(member_months="sum(member_months)", **estimates)
    )
    return totals.filter("member_months > 0")


def estimate_paid_quantiles(medical: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the min, max and approximate percentiles of line paid amounts per feed, claim type and service month."""
    probabilities = to_sql_literals(percentile / 100 for percentile in PERCENTILES)
    quantiles = (
        f"percentile_approx(paid_amount, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    agg_exprs = alias_exprs(
        claim_lines="count(*)",
        min_paid="min(paid_amount)",
        **{
            f"p{percentile}_paid": f"{quantiles}[{index}]"
            for index, percentile in enumerate(PERCENTILES)
        },
        max_paid="max(paid_amount)",
    )
    paid_lines = filter_lines_to_calendar(medical, calendar).filter(
        "paid_amount is not null"
    )
    return paid_lines.groupBy("data_source", "claim_type", "year_month_int").agg(
        *agg_exprs
    )


def find_frequent_invalid_codes(lines: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Find each field's frequent invalid codes: all with at least 1% of its invalid lines, and none below 0.5%."""
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_CODES}), {int(2 / MIN_REPORTED_SHARE)})"
    return (
        get_invalid_code_occurrences(lines, code_lists)
        .selectExpr("field_name", "code", _MERGE_BUCKET_SQL)
        .groupBy("field_name", "branch")
        .agg(
            *alias_exprs(
                sketch=f"approx_top_k_accumulate(code, {MAX_TRACKED_CODES})",
                invalid_lines="count(*)",
            )
        )
        .groupBy("field_name")
        .agg(*alias_exprs(heaviest=top_k_expr, invalid_lines="sum(invalid_lines)"))
        .selectExpr(
            "field_name", "inline(heaviest) as (code, estimated_lines)", "invalid_lines"
        )
        .filter(f"estimated_lines >= invalid_lines * {MIN_REPORTED_SHARE}")
    )


def estimate_population_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the overlap of each pair of populations; a population is one feed's people in one of ``tables``.

    Each population is aggregated into one theta sketch and the sketches are intersected, avoiding a person-level join.
    """
    person_dfs = [
        df.filter(all_not_null(("data_source", "person_id"))).selectExpr(
            f"concat({literal(name + ':')}, data_source) as population",
            "xxhash64(person_id) as person",
            _MERGE_BUCKET_SQL,
        )
        for name, df in tables.items()
    ]
    sketches = materialize(
        union_by_name(*person_dfs)
        .groupBy("population", "branch")
        .agg(*alias_exprs(sketch=f"theta_sketch_agg(person, {THETA_LOG_SIZE})"))
        .groupBy("population")
        .agg(*alias_exprs(sketch=f"theta_union_agg(sketch, {THETA_LOG_SIZE})"))
    )
    population_names = sketches.selectExpr("collect_list(population)").scalar()
    pairs = (
        sketches.toDF("population_a", "sketch_a")
        .withColumn("names", population_names)
        .selectExpr("population_a", "sketch_a", "explode(names) as population_b")
        .filter("population_a < population_b")
        .join(sketches.toDF("population_b", "sketch_b"), "population_b")
    )
    return pairs.selectExpr(
        "population_a",
        "population_b",
        "theta_sketch_estimate(sketch_a) as persons_a",
        "theta_sketch_estimate(sketch_b) as persons_b",
        "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)) as shared_persons",
    )
