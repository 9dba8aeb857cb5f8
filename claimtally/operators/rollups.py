"""Filters, trends and totals over the monthly summary and the validity table.

Ratios are always recomputed from summed counts, never averaged.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimtally.functions.expressions import literal, to_money, alias_exprs, sum_columns
from claimtally.operators.groups import GROUP_KEY
from claimtally.operators.summary import SUMMARY_COUNTS, SUMMARY_RATIOS
from claimtally.operators.validity import VALIDITY_COUNTS, VALIDITY_RATES

MONTH_COLUMNS = ("year_month_int", "year_month")

SUMMARY_SUMS = {
    **{col_name: f"sum({col_name})" for col_name in SUMMARY_COUNTS},
    "paid_amount": to_money("sum(paid_amount)"),
}


@dataclass(frozen=True)
class Selection:
    """Filters on data source, payer and plan. An omitted filter matches all rows.

    Values are matched exactly. A ``None`` entry matches null, which is distinct from ``''``.
    """

    data_sources: Collection[str | None] | None = None
    payers: Collection[str | None] | None = None
    plans: Collection[str | None] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all three filters."""
        for column, values in zip(
            GROUP_KEY, (self.data_sources, self.payers, self.plans), strict=True
        ):
            if values is not None:
                predicate = col(column).isin(
                    [value for value in values if value is not None]
                )
                df = df.filter(
                    predicate | col(column).isNull() if None in values else predicate
                )
        return df

    def with_both_blanks(self) -> "Selection":
        """Return a selection in which a blank payer or plan matches both null and ``''``.

        It matches the input rows that the selected summary rows depend on, so it can be pushed down to the scan.
        """

        def expand_blanks(
            values: Collection[str | None] | None,
        ) -> Collection[str | None] | None:
            has_blank = values is not None and not all(values)
            return (*values, None, "") if has_blank else values

        return Selection(
            self.data_sources, expand_blanks(self.payers), expand_blanks(self.plans)
        )


SELECT_ALL = Selection()


def aggregate_summary_by_month(summary: DataFrame) -> DataFrame:
    """Aggregate the summary by month. A person or claim in two groups is counted twice."""
    return (
        summary.groupBy(*MONTH_COLUMNS)
        .agg(*alias_exprs(**SUMMARY_SUMS))
        .select("*", *alias_exprs(**SUMMARY_RATIOS))
    )


def aggregate_summary_by_group(summary: DataFrame) -> DataFrame:
    """Aggregate the summary by group. Summed monthly distinct counts are renamed to person-months and claim-months."""
    period_exprs = {
        "first_month": "min(year_month_int)",
        "last_month": "max(year_month_int)",
    }
    totals = (
        summary.groupBy(*GROUP_KEY)
        .agg(*alias_exprs(**period_exprs, **SUMMARY_SUMS))
        .select("*", *alias_exprs(**SUMMARY_RATIOS))
    )
    return totals.withColumnsRenamed(
        {
            "members": "person_months",
            "claims": "claim_months",
            "members_with_claims": "person_months_with_claims",
        }
    )


def aggregate_validity(validity: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up the validity counts to ``group_cols`` and recompute the rates."""
    return (
        validity.groupBy(*group_cols)
        .agg(*sum_columns(*VALIDITY_COUNTS))
        .select("*", *alias_exprs(**VALIDITY_RATES))
    )


def compute_exact_ratios(
    df: DataFrame, group_cols: Sequence[str], ratio_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute each ``metric`` in ``ratio_specs`` per month, plus an overall total with a null month.

    Each row has the summed ``numerator`` and ``denominator`` and their ``ratio``, rounded half away from zero to six
    decimal places. Integer arithmetic avoids the double rounding that decimal division would introduce.
    """
    metric_structs = ", ".join(
        f"struct({literal(name)} as metric, {to_money(f'sum({numerator})')} as numerator, sum({denominator}) as denominator)"
        for name, (numerator, denominator) in ratio_specs.items()
    )
    dividend = "(cast(abs(numerator) * 2000000 as decimal(37,0)) + denominator)"
    divisor = "(2 * denominator)"
    scaled_ratio = (
        f"cast(({dividend} - {dividend} % {divisor}) / {divisor} as decimal(28,0))"
    )
    ratio_expr = f"if(denominator = 0, null, cast(if(numerator < 0, -0.000001, 0.000001) * {scaled_ratio} as decimal(28,6)))"
    return (
        df.groupingSets(
            [group_cols, (*group_cols, "year_month_int")], *group_cols, "year_month_int"
        )
        .agg(*alias_exprs(metrics=f"array({metric_structs})"))
        .selectExpr(*group_cols, "year_month_int", "inline(metrics)")
        .select("*", *alias_exprs(ratio=ratio_expr))
    )
