"""Ridge logistic regression on binary features, fitted to aggregated binomial counts rather than individual rows."""

import json
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, from_json, lit, unwrap_udt

from claimtally.functions.expressions import alias_exprs


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model. The log odds of success are ``intercept`` plus the coefficients of the active features."""

    intercept: float
    coefficients: dict[str, float]


def fit_logistic(
    grouped_counts: DataFrame, penalty: float, tolerance: float = 1e-5
) -> LogisticFit:
    """Minimize the mean log loss plus a positive ``penalty`` times the sum of squared coefficients.

    Each input row has ``features``, an array of distinct short names, and counts of ``trials`` and ``successes``.
    Newton's method runs until the step is below ``tolerance``, which takes a few iterations and leaves an error of
    about its square. Each iteration runs one aggregation, producing a row per pair of co-occurring features.
    """
    feature_names, trials, successes = (
        grouped_counts.selectExpr(
            "*", "posexplode(array_prepend(features, null)) as (slot, feature)"
        )
        .selectExpr(
            "sort_array(collect_set(feature))",
            "sum(trials * int(slot = 0))",
            "sum(successes * int(slot = 0))",
        )
        .collect()[0]
    )
    if not trials:
        return LogisticFit(0.0, {})
    if successes in (0, trials):
        return LogisticFit(
            log((successes + 0.5) / (trials - successes + 0.5)),
            dict.fromkeys(feature_names, 0.0),
        )
    intercept, *coefficients = _minimize_newton(
        grouped_counts, feature_names, penalty * trials, tolerance
    )
    return LogisticFit(intercept, dict(zip(feature_names, coefficients, strict=True)))


def _minimize_newton(
    grouped_counts: DataFrame,
    feature_names: list[str],
    total_penalty: float,
    tolerance: float,
) -> list[float]:
    # Index 0 is the intercept: an unnamed feature that is present in every row and is not regularized.
    encoder = CountVectorizerModel.from_vocabulary(
        ["", *feature_names], inputCol="present", outputCol="indicators"
    )
    encoded = encoder.transform(
        grouped_counts.withColumn("present", array_prepend("features", ""))
    )
    indexed = encoded.select(
        "trials", "successes", unwrap_udt("indicators")["indices"].alias("slots")
    )
    penalties = np.array([0.0] + [total_penalty] * len(feature_names))
    weights = np.zeros_like(penalties)
    step = np.zeros_like(penalties)
    best_loss = np.inf
    while True:
        candidate_weights = weights - step
        i, j, losses, gradient_terms, hessian_terms = _compute_loss_derivatives(
            indexed, candidate_weights
        )
        loss = losses[(i == 0) & (j == 0)].sum() + penalties @ candidate_weights**2
        if loss > best_loss:
            step /= 2
        else:
            weights, best_loss = candidate_weights, loss
            gradient = (
                np.bincount(j, gradient_terms * (i == 0)) + 2 * penalties * weights
            )
            step = _solve_conjugate_gradient(
                i, j, hessian_terms + 2 * penalties[i] * (i == j), gradient
            )
        if not np.abs(step).max() >= tolerance:
            return (weights - step).tolist()


def _compute_loss_derivatives(
    indexed: DataFrame, weights: np.ndarray
) -> list[np.ndarray]:
    """Sum the log loss and its first two derivatives for each pair of co-occurring feature indices ``i`` and ``j``."""
    margin = "aggregate(slots, 0D, (total, slot) -> total + weights[slot])"
    aggregations = alias_exprs(
        loss="sum(trials * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - successes * margin)",
        slope="sum(trials * p - successes)",
        bend="sum(trials * p * (1 - p))",
    )
    entries = (
        indexed.withColumn(
            "weights", from_json(lit(json.dumps(weights.tolist())), "array<double>")
        )
        .selectExpr(*indexed.columns, f"{margin} as margin")
        .selectExpr(
            "*",
            "1 / (1 + exp(-margin)) as p",
            "explode(slots) as i",
            "explode(slots) as j",
        )
        .groupBy("i", "j")
        .agg(*aggregations)
    )
    return [column.to_numpy() for column in entries.toArrow().columns]


def _solve_conjugate_gradient(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a sparse positive definite system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    diagonal = np.bincount(rows, values * (rows == columns))
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > 1e-24 * initial_norm_sq:
        matvec = np.bincount(rows, values * direction[columns])
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return solution
