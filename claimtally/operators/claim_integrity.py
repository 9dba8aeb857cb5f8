"""Claim integrity checks: duplicate payments, claims with inconsistent lines, and reversals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimtally.functions.dates import MEDICAL_SERVICE_DATE
from claimtally.functions.expressions import is_populated, to_money, alias_exprs
from claimtally.operators.groups import CLAIM_KEY, all_not_null
from claimtally.operators.joins import salted_join, union_by_name
from claimtally.operators.ranking import explode_with_positions, with_preceding_total
from claimtally.operators.summary import with_join_keys
from claimtally.sources.calendar import Calendar


def find_suspected_duplicates(medical: DataFrame) -> DataFrame:
    """Find services paid under multiple claim IDs, excluding adjustments, and compute the overpayment."""
    required_columns = (
        "data_source",
        "claim_id",
        "person_id",
        "billing_npi",
        "hcpcs_code",
    )
    service_key = (
        "data_source",
        "person_id",
        "service_date",
        "billing_npi",
        "hcpcs_code",
        "paid_amount",
    )
    payments = (
        medical.selectExpr("*", f"{MEDICAL_SERVICE_DATE} as service_date")
        .filter(" and ".join(f"{column} <> ''" for column in required_columns))
        .filter(
            f"paid_amount > 0 and service_date is not null and not {is_populated('replaces_claim_id')}"
        )
        .select(*service_key, "claim_id")
        .distinct()
    )
    return (
        payments.groupBy(*service_key)
        .agg(
            *alias_exprs(
                claims="count(*)",
                first_claim_id="min(claim_id)",
                last_claim_id="max(claim_id)",
            )
        )
        .filter("claims > 1")
        .select("*", *alias_exprs(excess_paid=to_money("paid_amount * (claims - 1)")))
    )


def split_claims(medical: DataFrame, calendar: Calendar) -> DataFrame:
    """Find claims whose lines span multiple months, persons, claim types or groups.

    Four distinct counts multiply the number of shuffled rows, so a cheaper pass first narrows the input to the few
    claims with inconsistent lines.
    """
    claim_key = tuple(reversed(CLAIM_KEY))
    lines = with_join_keys(medical.filter(all_not_null(claim_key))).selectExpr(
        "*", f"{calendar.month_of(MEDICAL_SERVICE_DATE)} as year_month_int"
    )
    distinct_counts = {
        "month_count": "year_month_int",
        "person_count": "person_id",
        "type_count": "claim_type",
        "group_count": "payer_key, plan_key",
    }
    attribute_struct = f"struct({', '.join(distinct_counts.values())})"
    totals = {"claim_lines": "count(*)", "claim_paid": to_money("sum(paid_amount)")}
    claim_summary = lines.groupBy(*claim_key).agg(
        *alias_exprs(
            **totals, uneven=f"min({attribute_struct}) <> max({attribute_struct})"
        )
    )
    return (
        salted_join(lines, claim_summary.filter("uneven"), claim_key, "inner")
        .groupBy(*claim_key, *totals)
        .agg(
            *alias_exprs(
                **{
                    alias: f"count(distinct {columns})"
                    for alias, columns in distinct_counts.items()
                }
            )
        )
        .filter(f"greatest({', '.join(distinct_counts)}) > 1")
        .selectExpr(
            *CLAIM_KEY, *distinct_counts, "claim_lines", "claim_paid as paid_amount"
        )
    )


def match_reversals(medical: DataFrame) -> DataFrame:
    """Match each negative line to the payment it reverses, if any.

    Among lines with the same person, data source, service date and absolute amount, the k-th reversal in ingestion
    order matches the k-th payment, so no payment is reversed twice.
    """
    service_key = ("person_id", "data_source", "service_date")
    lines = medical.selectExpr("*", f"{MEDICAL_SERVICE_DATE} as service_date").filter(
        all_not_null(service_key)
    )
    return _match_reversals_to_payments(
        lines, service_key, ("ingest_datetime", "claim_id", "claim_line_number")
    ).selectExpr(
        "data_source",
        "person_id",
        "service_date",
        "reversal.claim_id",
        "reversal.claim_line_number",
        "-amount as paid_amount",
        "payment is not null as matched",
        "payment.claim_id as payment_claim_id",
        "payment.claim_line_number as payment_line_number",
    )


def match_pharmacy_reversals(pharmacy: DataFrame) -> DataFrame:
    """Match each negative pharmacy line to the fill it reverses, if any, by claim, drug and amount."""
    fill_key = ("claim_id", "data_source", "ndc_code")
    order_by = ("ingest_datetime", "claim_line_number")
    unkeyed_reversals = pharmacy.filter(
        f"paid_amount < 0 and not {all_not_null(CLAIM_KEY)}"
    ).selectExpr(
        *fill_key,
        "-paid_amount as amount",
        f"struct({', '.join(order_by)}) as reversal",
    )
    return union_by_name(
        _match_reversals_to_payments(
            pharmacy.filter(all_not_null(CLAIM_KEY)), fill_key, order_by
        ),
        unkeyed_reversals,
    ).selectExpr(
        *CLAIM_KEY,
        "reversal.claim_line_number",
        "ndc_code",
        "-amount as paid_amount",
        "reversal.ingest_datetime",
        "payment is not null as matched",
        "payment.claim_line_number as fill_line_number",
        "payment.ingest_datetime as fill_ingested",
    )


def _match_reversals_to_payments(
    lines: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pair the k-th ``reversal`` and ``payment`` in ``order_by`` order, per ``partition_by`` and absolute ``amount``."""
    match_key = (*partition_by, "amount")
    lines = lines.selectExpr(
        "*", "abs(paid_amount) as amount", "paid_amount < 0 as is_reversal"
    ).filter("amount > 0")
    distinct_lines = (
        salted_join(
            lines,
            lines.filter("is_reversal").select(*match_key).distinct(),
            match_key,
            "left_semi",
        )
        .groupBy(*match_key, "is_reversal", *order_by)
        .agg(*alias_exprs(copies="count(*)"))
    )
    ranked = with_preceding_total(
        distinct_lines, (*match_key, "is_reversal"), order_by, "copies"
    )
    line_struct = f"struct({', '.join(order_by)})"
    return (
        explode_with_positions(ranked, match_key, "copies")
        .groupBy(*match_key, "block", "position")
        .agg(
            *alias_exprs(
                reversal=f"max(if(is_reversal, {line_struct}, null))",
                payment=f"max(if(is_reversal, null, {line_struct}))",
            )
        )
        .filter("reversal is not null")
    )
