"""Classify claim lines as institutional or professional based on which code fields are populated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.functions.fields import (
    INSTITUTIONAL,
    MEDICAL_FIELDS,
    PROFESSIONAL,
    populated_fields_mask,
)
from claimtally.models.logistic import LogisticFit, fit_logistic
from claimtally.sources.workspace import materialize

IS_LABELLED = (
    f"coalesce(claim_type in ({to_sql_literals([INSTITUTIONAL, PROFESSIONAL])}), false)"
)

# Prior strength: the regression's prediction for a pattern counts as this many training lines.
PRIOR_LINES = 2


@dataclass(frozen=True)
class ClaimTypeModel:
    """The institutional rate per pattern of populated fields, smoothed by a logistic regression on those fields.

    Observed counts dominate for common patterns, and the regression for rare or unseen ones.
    """

    patterns: DataFrame
    regression: LogisticFit

    @classmethod
    def fit(cls, medical: DataFrame) -> "ClaimTypeModel":
        """Fit the model on lines labelled exactly ``institutional`` or ``professional``."""
        patterns = materialize(
            medical.filter(IS_LABELLED)
            .groupBy(*alias_exprs(pattern=populated_fields_mask(MEDICAL_FIELDS)))
            .agg(
                *alias_exprs(
                    trials="count(*)",
                    successes=f"count_if(claim_type = '{INSTITUTIONAL}')",
                )
            )
        )
        features_sql = ", ".join(
            f"if({field.is_in('pattern')}, {literal(field.name)}, null)"
            for field in MEDICAL_FIELDS
        )
        training_df = patterns.selectExpr(
            "*", f"array_compact(array({features_sql})) as features"
        )
        return cls(patterns, fit_logistic(training_df, penalty=0.0005, tolerance=0.2))

    def predict(self, medical: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and ``p_institutional`` to each claim line."""
        terms = (
            f"if({field.is_in('pattern')}, {literal(self.regression.coefficients.get(field.name, 0.0))}, 0)"
            for field in MEDICAL_FIELDS
        )
        prior = f"1 / (1 + exp(-({literal(self.regression.intercept)} + {' + '.join(terms)})))"
        smoothed_rate = f"(coalesce(successes, 0) + {PRIOR_LINES} * {prior}) / (coalesce(trials, 0) + {PRIOR_LINES})"
        return (
            medical.selectExpr(
                "*", f"{populated_fields_mask(MEDICAL_FIELDS)} as pattern"
            )
            # Safe to broadcast: there are at most 2^17 patterns.
            .join(broadcast(self.patterns), "pattern", "left")
            .selectExpr(*medical.columns, f"{smoothed_rate} as p_institutional")
            .selectExpr(
                "*",
                f"if(p_institutional >= 0.5, '{INSTITUTIONAL}', '{PROFESSIONAL}') as predicted_type",
            )
        )
