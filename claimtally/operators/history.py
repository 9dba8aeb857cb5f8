"""Month-end version history of the monthly summary, reflecting late-arriving claims and retroactive enrollment."""

from pyspark.sql import DataFrame

from claimtally.functions.dates import month_of
from claimtally.functions.expressions import to_money, alias_exprs, sum_columns
from claimtally.operators.groups import (
    GROUP_MONTH_KEY,
    PERSON_MONTH_KEY,
    normalize_enrollment,
    normalize_lines,
)
from claimtally.operators.joins import find_hot_keys, salted_join, union_by_name
from claimtally.operators.summary import SUMMARY_COUNTS
from claimtally.sources.calendar import Calendar

_LOAD_MONTH = month_of("ingest_datetime")


def build_summary_versions(
    member_months: DataFrame, medical: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build SCD Type 2 summary versions per group and month, effective from run ``valid_from`` until ``valid_to``.

    Empty payer and plan values are treated as null. Instead of replaying runs, each row, person and claim is
    attributed to the first run that includes it, and these contributions are summed cumulatively. Every
    contribution increases a count, so any run with a contribution starts a new version.
    """
    enrollment = normalize_enrollment(member_months, calendar).select(
        "*", *alias_exprs(run=_LOAD_MONTH)
    )
    members = (
        enrollment.filter("person_id is not null")
        .groupBy(*PERSON_MONTH_KEY)
        .agg(*alias_exprs(run="min(run)"))
    )
    contributions = union_by_name(
        enrollment.selectExpr(*GROUP_MONTH_KEY, "run", "1 as member_months"),
        members.selectExpr(*GROUP_MONTH_KEY, "run", "1 as members"),
        _compute_claim_contributions(
            normalize_lines(medical, calendar).filter("person_id is not null"), members
        ),
    )
    run_totals = contributions.groupBy(*GROUP_MONTH_KEY, "run").agg(
        *sum_columns(*SUMMARY_COUNTS)
    )
    window = f"over (partition by {', '.join(GROUP_MONTH_KEY)} order by run)"
    cumulative_exprs = {
        column: f"coalesce(sum({column}) {window}, 0)" for column in SUMMARY_COUNTS
    }
    cumulative_exprs["paid_amount"] = to_money(cumulative_exprs["paid_amount"])
    return run_totals.select(
        *GROUP_MONTH_KEY,
        *alias_exprs(
            valid_from="run", valid_to=f"lead(run) {window}", **cumulative_exprs
        ),
    )


def get_summary_as_of(versions: DataFrame, run_month: int) -> DataFrame:
    """Return the summary as reported at the end of ``run_month`` (YYYYMM)."""
    snapshot = versions.filter(
        f"valid_from <= {int(run_month)} and (valid_to is null or valid_to > {int(run_month)})"
    )
    return snapshot.drop("valid_from", "valid_to")


def _compute_claim_contributions(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per claim, one per claimant and one with each run's line and paid totals, using a single join."""
    by_load_month = lines.groupBy(
        "claim_id", *PERSON_MONTH_KEY, *alias_exprs(loaded=_LOAD_MONTH)
    )
    claims = by_load_month.agg(
        *alias_exprs(claim_lines="count(*)"), *sum_columns("paid_amount")
    )
    enrolled_claims = salted_join(
        claims, members, PERSON_MONTH_KEY, "inner", find_hot_keys(lines, ["person_id"])
    )
    grouping_keys = ("claim_id", "person_id", "counted")
    agg_exprs = alias_exprs(
        run="min(greatest(run, loaded))",
        claims="int(claim_id is not null)",
        members_with_claims="int(person_id is not null)",
        claim_lines="if(counted is null, null, sum(claim_lines))",
        paid_amount="if(counted is null, null, sum(paid_amount))",
    )
    return (
        enrolled_claims.selectExpr("*", "greatest(run, loaded) as counted")
        .groupingSets(
            [(key, *GROUP_MONTH_KEY) for key in grouping_keys],
            *grouping_keys,
            *GROUP_MONTH_KEY,
        )
        .agg(*agg_exprs)
    )
