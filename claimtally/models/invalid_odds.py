"""Estimate adjusted odds ratios of an invalid code by data source, field and claim type."""

import pyarrow as pa
from pyspark.sql import DataFrame

from claimtally.functions.expressions import literal, alias_exprs
from claimtally.functions.fields import MEDICAL_FIELDS
from claimtally.models.logistic import fit_logistic
from claimtally.operators.validity import aggregate_by_status
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize

FACTOR_COLUMNS = ("data_source", "field_name", "claim_type")


def estimate_invalid_odds_ratios(
    lines: DataFrame, code_lists: CodeLists, penalty: float = 0.0005
) -> DataFrame:
    """Return the odds ratio of each factor level from a ridge logistic regression on the medical codes.

    Only codes with a valid or invalid status are included. If all have the same status, every odds ratio is 1.
    """
    features_sql = ", ".join(
        _feature_name(literal(factor), factor) for factor in FACTOR_COLUMNS
    )
    training_df = materialize(
        aggregate_by_status(
            lines, code_lists, ("data_source", "claim_type"), MEDICAL_FIELDS
        )
        .selectExpr(
            *FACTOR_COLUMNS,
            f"array({features_sql}) as features",
            "valid_claim_lines + invalid_claim_lines as trials",
            "invalid_claim_lines as successes",
        )
        .filter("trials > 0")
    )
    model = fit_logistic(training_df, penalty)
    columns = {
        "feature": list(model.coefficients),
        "coefficient": list(model.coefficients.values()),
    }
    coefficients = lines.sparkSession.createDataFrame(
        pa.table(columns), "feature string, coefficient double"
    )
    levels = (
        training_df.unpivot(
            ["trials", "successes"], list(FACTOR_COLUMNS), "factor", "factor_value"
        )
        .groupBy("factor", "factor_value")
        .agg(
            *alias_exprs(
                observations="sum(trials)", invalid_observations="sum(successes)"
            )
        )
    )
    with_feature = levels.select(
        "*", *alias_exprs(feature=_feature_name("factor", "factor_value"))
    )
    return with_feature.join(coefficients, "feature").selectExpr(
        *levels.columns, "exp(coefficient) as odds_ratio"
    )


def _feature_name(factor: str, value: str) -> str:
    """Build SQL for a short feature name by hashing the factor value. Null and the empty string get different names."""
    return f"concat_ws('=', {factor}, md5({value}))"
