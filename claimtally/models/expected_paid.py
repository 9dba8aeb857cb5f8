"""Estimate the expected paid amount of a claim line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimtally.functions.expressions import alias_exprs
from claimtally.operators.joins import broadcast_or_salted_join
from claimtally.sources.workspace import materialize

# Prior strength: the estimate from a coarser level counts as this many lines at a finer level.
PRIOR_LINES = 2

_RATE_LEVELS = (("data_source",), ("data_source", "payer", "plan"))
_PRICE_LEVELS = (("claim_type",), ("hcpcs_code", "claim_type"))


@dataclass(frozen=True)
class NestedMedians:
    """Hierarchical medians of a value, computed globally and at increasingly granular ``levels``.

    Each level moves the estimate towards its own median, weighted by its row count. Medians are robust to outliers,
    such as a month of amounts in the wrong unit.
    """

    levels: tuple[tuple[str, ...], ...]
    medians: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, value_expr: str, levels: tuple[tuple[str, ...], ...]
    ) -> "NestedMedians":
        """Compute all medians in one pass. Each level must include the columns of the previous level."""
        group_cols = levels[-1]
        grouped = df.selectExpr(*group_cols, f"{value_expr} as quantity").groupingSets(
            [(), *levels], *group_cols
        )
        agg_exprs = alias_exprs(
            level_columns=f"{len(group_cols)} - bit_count(grouping_id())",
            median="percentile_approx(quantity, 0.5, 1000)",
            support="count(quantity)",
        )
        return cls(levels, materialize(grouped.agg(*agg_exprs)))

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate as ``output_col``, which is null only if there was no training data.

        Each level is sized separately for its join, so coarse levels, whose keys are all hot, are always broadcast.
        """
        estimated = df.withColumn(
            output_col,
            self.medians.filter("level_columns = 0").select("median").scalar(),
        )
        shrinkage_expr = f"{output_col} + coalesce((median - {output_col}) * support / (support + {PRIOR_LINES}), 0)"
        for level in self.levels:
            medians = self.medians.filter(f"level_columns = {len(level)}").select(
                *level, "median", "support"
            )
            joined = broadcast_or_salted_join(estimated, medians, level, keys=df)
            estimated = joined.withColumn(output_col, expr(shrinkage_expr)).drop(
                "median", "support"
            )
        return estimated


@dataclass(frozen=True)
class ExpectedPaidModel:
    """Predicts the charge times the plan's typical paid-to-charge ratio, falling back to the typical service price."""

    log_rates: NestedMedians
    log_prices: NestedMedians

    @classmethod
    def fit(cls, medical: DataFrame) -> "ExpectedPaidModel":
        """Fit the model on lines with a positive ``paid_amount``."""
        paid_lines = medical.filter("paid_amount > 0")
        return cls(
            NestedMedians.fit(
                paid_lines.filter("charge_amount > 0"),
                "ln(paid_amount) - ln(charge_amount)",
                _RATE_LEVELS,
            ),
            NestedMedians.fit(paid_lines, "ln(paid_amount)", _PRICE_LEVELS),
        )

    def predict(self, medical: DataFrame) -> DataFrame:
        """Add ``expected_paid``, which is always positive, to each claim line."""
        estimated = self.log_prices.estimate(
            self.log_rates.estimate(medical, "log_rate"), "log_price"
        )
        log_paid = (
            "coalesce(ln(charge_amount) + log_rate, log_price, ln(charge_amount), 0)"
        )
        return estimated.selectExpr(
            *medical.columns, f"exp({log_paid}) as expected_paid"
        )
