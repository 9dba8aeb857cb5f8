"""Cluster billing providers by per-field error rate, so that one fix can apply to many providers."""

from pyspark.sql import DataFrame

from claimtally.functions.expressions import alias_exprs
from claimtally.functions.fields import MEDICAL_FIELDS
from claimtally.models import kmeans
from claimtally.operators.code_lookup import (
    IS_LINE_ROW,
    LINE_COUNT,
    get_lines_and_invalid_codes,
)
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize


def cluster_providers_by_errors(
    lines: DataFrame,
    code_lists: CodeLists,
    providers: DataFrame,
    num_clusters: int = 5,
    min_lines: int = 20,
) -> DataFrame:
    """Cluster the registered providers that billed at least ``min_lines`` lines.

    A provider's feature vector, ``point``, holds the fraction of its lines on which each medical field is invalid.
    """
    line_count = f"sum(if({IS_LINE_ROW}, claim_lines, 0))"
    invalid_rates = ", ".join(
        f"sum(if(field_bit = {field.bit}, claim_lines, 0)) / {line_count}"
        for field in MEDICAL_FIELDS
    )
    profiles = (
        get_lines_and_invalid_codes(
            lines.filter("billing_npi is not null"),
            code_lists,
            ["billing_npi"],
            LINE_COUNT,
        )
        .groupBy("billing_npi")
        .agg(*alias_exprs(claim_lines=line_count, point=f"array({invalid_rates})"))
        .filter(f"claim_lines >= {min_lines}")
        .join(providers.selectExpr("npi as billing_npi"), "billing_npi", "left_semi")
    )
    return kmeans.assign_clusters(materialize(profiles), num_clusters)


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's provider count and mean invalid rate per field."""
    means = {
        field.name: f"avg(point[{index}])" for index, field in enumerate(MEDICAL_FIELDS)
    }
    return clustered.groupBy("cluster_id").agg(
        *alias_exprs(providers="count(*)", **means)
    )
