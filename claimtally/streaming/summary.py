"""Aggregate streaming claim lines into monthly totals against a static enrollment snapshot."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import quarter_label, year_of
from claimtally.functions.expressions import to_money, alias_exprs, ratio, sum_columns
from claimtally.operators.groups import (
    GROUP_MONTH_KEY,
    normalize_enrollment,
    normalize_lines,
)
from claimtally.operators.joins import lookup_join, union_by_name
from claimtally.operators.summary import (
    ENTITY_KEY,
    Facts,
    build_claim_facts,
    build_distinct_claim_entities,
    build_entity_aggregates,
    build_member_facts,
    aggregate_member_totals,
)
from claimtally.sources.calendar import Calendar
from claimtally.sources.stored_table import LoadId, StoredTable
from claimtally.sources.workspace import scratch_space


class ClaimTotalsStore:
    """Claim, line and claimant counts and paid amounts for enrolled members, per group and month.

    Previously counted claims and claimants are persisted, so each batch adds only new ones and the distinct
    counts stay exact. Enrollment is snapshotted on the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        member_months: DataFrame,
        calendar: Calendar,
    ):
        self._spark = spark
        self._member_months = member_months
        self._calendar = calendar
        self._members = StoredTable(spark, f"{location}/members", "service_year")
        self._counted = StoredTable(spark, f"{location}/counted", quarter_label())
        self._totals = StoredTable(spark, f"{location}/totals", quarter_label())

    def apply(self, load_id: LoadId, medical_df: DataFrame) -> None:
        """Add a batch of core claim lines to the totals."""
        if self._counted.holds(load_id):
            return
        if not self._members.exists:
            self._members.append(
                build_member_facts(
                    normalize_enrollment(self._member_months, self._calendar)
                )
            )
        with scratch_space(self._spark) as save:
            claims_df = save(
                build_claim_facts(normalize_lines(medical_df, self._calendar))
            )
            quarters = self._totals.partitions_of(claims_df)
            years = self._members.partitions_of(
                claims_df.selectExpr(f"{year_of()} as service_year")
            )
            members_df = self._members.read(years)
            entities_df = self._marked_if_new(
                save(
                    build_distinct_claim_entities(
                        Facts.from_stored(members_df, claims_df)
                    )
                ),
                quarters,
            )
            # Commit the totals first: after a failure between the writes, the retry must still treat the entities as new.
            self._totals.replace(
                self._updated_totals(entities_df, members_df, quarters),
                quarters,
                load_id,
            )
            self._counted.append(
                entities_df.filter("is_new").select(*ENTITY_KEY), load_id
            )

    def read(self) -> DataFrame:
        """Return the totals for every group and month that has enrolled claim lines."""
        return self._totals.read()

    def _marked_if_new(self, entities_df: DataFrame, quarters: list[str]) -> DataFrame:
        if not self._counted.exists:
            return entities_df.selectExpr("*", "entity_id is not null as is_new")
        seen_df = lookup_join(
            self._counted.read(quarters),
            entities_df.select(*ENTITY_KEY),
            ENTITY_KEY,
            "left_semi",
        )
        flagged_df = lookup_join(
            entities_df, seen_df.selectExpr("*", "true as known"), ENTITY_KEY
        )
        return flagged_df.selectExpr(
            "*", "entity_id is not null and known is null as is_new"
        )

    def _updated_totals(
        self, entities_df: DataFrame, members_df: DataFrame, quarters: list[str]
    ) -> DataFrame:
        increment_exprs = alias_exprs(**build_entity_aggregates("int(is_new)"))
        partial_totals = [
            union_by_name(aggregate_member_totals(members_df), entities_df)
            .groupBy(*GROUP_MONTH_KEY)
            .agg(*increment_exprs)
        ]
        if self._totals.exists:
            partial_totals.append(self._totals.read(quarters).drop("member_months"))
        totals_df = (
            union_by_name(*partial_totals)
            .groupBy(*GROUP_MONTH_KEY)
            .agg(
                *sum_columns("member_months", "claims", "claim_lines"),
                *alias_exprs(
                    paid_amount=to_money("sum(paid_amount)"),
                    members_with_claims="sum(members_with_claims)",
                ),
            )
        )
        return totals_df.filter("claim_lines > 0").select(
            "*", *alias_exprs(pmpm_paid=ratio("paid_amount", "member_months"))
        )
