"""Incrementally update the monthly summary for late-arriving claims and retroactive enrollment."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.functions.dates import quarter_label
from claimtally.functions.expressions import alias_exprs
from claimtally.operators.groups import (
    GROUP_MONTH_KEY,
    filter_enrollment_to_calendar,
    filter_lines_to_calendar,
    count_person_months,
)
from claimtally.operators.joins import (
    BROADCAST_BYTES,
    broadcast_or_salted_join,
    union_by_name,
)
from claimtally.operators.key_filter import FILTER_WORDS, key_filter, split_by_filter
from claimtally.operators.rollups import SUMMARY_SUMS
from claimtally.operators.summary import (
    MONTH_JOIN_KEY,
    SUMMARY_COUNTS,
    Facts,
    build_claim_facts,
    build_member_facts,
    compute_summary_counts,
    build_summary_report,
    with_join_keys,
)
from claimtally.sources.calendar import Calendar
from claimtally.sources.stored_table import LoadId, StoredTable
from claimtally.sources.workspace import SaveFn, save_with_metrics, scratch_space

# Prefiltering helps once a load's keys may be too large to broadcast, until they number half the filter's bit count.
FILTER_FROM_FACTS = BROADCAST_BYTES // 256
MAX_PREFILTER_FACTS = FILTER_WORDS * 32

_PERSON_JOIN_KEYS = ("person_id", *MONTH_JOIN_KEY)
_CLAIM_JOIN_KEYS = ("claim_key", *MONTH_JOIN_KEY)
# Fall back to person_id when claim_id is null. A collision with a real claim ID only causes a harmless recount.
_CLAIM_KEY_EXPR = "coalesce(claim_id, person_id) as claim_key"
_IS_CLAIM = "claim_lines is not null"


class SummaryStore:
    """Stores the summary's facts, cells (aggregates per group and month) and report.

    Distinct counts are not additive, and new enrollment can make earlier claims eligible, so all facts are retained,
    including claims without enrollment. Counts for the affected persons and claims are computed before and after
    each load, and the delta is applied to the cells.
    """

    def __init__(self, spark: SparkSession, location: str, calendar: Calendar):
        self._spark = spark
        self._calendar = calendar
        self._facts = StoredTable(spark, f"{location}/facts", quarter_label())
        self._cells = StoredTable(spark, f"{location}/cells")
        self._summary = StoredTable(spark, f"{location}/summary", quarter_label())

    def apply(
        self, load_id: LoadId, member_months: DataFrame, medical: DataFrame
    ) -> None:
        """Merge a load of enrollment rows and core claim lines."""
        if self._summary.holds(load_id):
            return
        enrollment = filter_enrollment_to_calendar(member_months, self._calendar)
        lines = filter_lines_to_calendar(medical, self._calendar)
        facts = with_join_keys(
            union_by_name(count_person_months(enrollment), build_claim_facts(lines))
        )
        with scratch_space(self._spark) as save:
            incoming_facts, metrics = save_with_metrics(
                facts, save, fact_count="count(*)"
            )
            # Commit the cells first so that a retry never computes the delta from facts that already include this load.
            if not self._cells.holds(load_id):
                self._cells.overwrite(
                    self._cells_after(incoming_facts, metrics["fact_count"], save),
                    load_id,
                )
            self._facts.append(incoming_facts, load_id)
            self._update_summary(load_id, save)

    def read(self) -> DataFrame:
        """Return the summary across all applied loads."""
        return self._summary.read()

    def _cells_after(
        self, incoming_facts: DataFrame, fact_count: int, save: SaveFn
    ) -> DataFrame:
        if not self._cells.exists:
            return _compute_cells(incoming_facts)
        prefilter = FILTER_FROM_FACTS <= fact_count <= MAX_PREFILTER_FACTS
        affected_facts = save(
            get_affected_facts(
                self._facts.read(self._facts.partitions_of(incoming_facts)),
                incoming_facts,
                save,
                prefilter,
            )
        )
        facts_after = Facts.from_stored(
            *_split_member_and_claim_facts(
                union_by_name(affected_facts, incoming_facts)
            )
        )
        # Reuse the skew estimate: the affected claims are a subset of those just sampled for hot person keys.
        facts_before = Facts(
            *_split_member_and_claim_facts(affected_facts), facts_after.person_spread
        )
        retractions = compute_summary_counts(facts_before).selectExpr(
            *GROUP_MONTH_KEY, *(f"-{name} as {name}" for name in SUMMARY_COUNTS)
        )
        combined_counts = union_by_name(
            self._cells.read(), retractions, compute_summary_counts(facts_after)
        )
        return combined_counts.groupBy(*GROUP_MONTH_KEY).agg(
            *alias_exprs(**SUMMARY_SUMS)
        )

    def _update_summary(self, load_id: LoadId, save: SaveFn) -> None:
        report = build_summary_report(self._cells.read())
        if not self._summary.exists:
            self._summary.overwrite(report, load_id)
            return
        # Gap months can appear in quarters with no rows in this load, so diff the report to find changed partitions.
        report = save(report)
        changed_partitions = self._summary.partitions_of(
            report.exceptAll(self._summary.read())
        )
        self._summary.replace(
            self._summary.within(report, changed_partitions),
            changed_partitions,
            load_id,
        )


def get_affected_facts(
    stored_facts: DataFrame,
    incoming_facts: DataFrame,
    save: SaveFn,
    prefilter: bool = False,
) -> DataFrame:
    """Return the stored facts needed to compute a load's delta, matched within each group and month.

    This covers all facts for persons in the load. For anyone sharing a claim with them, it also covers that claim and
    their enrollment, which may already have made the claim eligible. Each lookup filters on one fact type so that its
    scan can skip the other.

    A lookup with too many keys to broadcast scans its facts three times and shuffles them. ``prefilter`` limits that
    cost to the facts that pass a key filter.
    """

    def semi_join(
        facts: DataFrame, lookup_df: DataFrame, join_keys: tuple[str, ...]
    ) -> DataFrame:
        distinct_keys = save(lookup_df.select(*join_keys).distinct())
        if prefilter:
            key_hash = f"xxhash64({', '.join(join_keys)})"
            candidates, _ = split_by_filter(
                facts, save(key_filter(distinct_keys, key_hash)), [key_hash]
            )
            facts = save(candidates)
        return broadcast_or_salted_join(facts, distinct_keys, join_keys, "left_semi")

    person_claims = semi_join(
        _filter_claim_facts(stored_facts), incoming_facts, _PERSON_JOIN_KEYS
    )
    claims = save(
        semi_join(
            _filter_claim_facts(stored_facts),
            union_by_name(_filter_claim_facts(incoming_facts), person_claims),
            _CLAIM_JOIN_KEYS,
        ).drop("claim_key")
    )
    enrollment = semi_join(
        stored_facts.filter(f"not {_IS_CLAIM}"),
        union_by_name(incoming_facts, claims),
        _PERSON_JOIN_KEYS,
    )
    return union_by_name(claims, enrollment)


def _filter_claim_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(_IS_CLAIM).selectExpr("*", _CLAIM_KEY_EXPR)


def _compute_cells(facts: DataFrame) -> DataFrame:
    return compute_summary_counts(
        Facts.from_stored(*_split_member_and_claim_facts(facts))
    )


def _split_member_and_claim_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    members = build_member_facts(
        facts.filter("member_months is not null"), rows="member_months"
    )
    return members, facts.filter(_IS_CLAIM).drop("payer_key", "plan_key")
