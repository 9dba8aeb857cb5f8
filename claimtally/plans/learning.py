"""Model training and scoring jobs for the input medical claims."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimtally.build import load_medical_lines
from claimtally.models.claim_type import IS_LABELLED, ClaimTypeModel
from claimtally.models.expected_paid import ExpectedPaidModel
from claimtally.models.invalid_odds import estimate_invalid_odds_ratios
from claimtally.models.local_codes import map_local_codes
from claimtally.models.provider_clusters import (
    summarize_clusters,
    cluster_providers_by_errors,
)
from claimtally.models.unusual_claims import score_claims
from claimtally.operators.groups import CLAIM_LINE_KEY
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir

TRAIN_UNTIL = datetime(2024, 7, 1)


def claim_type_classifier(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on labelled lines ingested before ``train_until`` and predict the claim type for all other lines."""
    medical = Warehouse(spark, data_dir).input_medical
    is_training = f"({IS_LABELLED} and ingest_datetime < timestamp_ntz'{train_until}')"
    predictions = ClaimTypeModel.fit(medical.filter(is_training)).predict(
        medical.filter(f"not {is_training}")
    )
    return predictions.select(
        *CLAIM_LINE_KEY, "claim_type", "predicted_type", "p_institutional"
    )


def missing_paid_estimate(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict missing paid amounts, and score paid lines ingested from ``train_until`` onward as a holdout set."""
    medical = Warehouse(spark, data_dir).input_medical
    is_before_cutoff = f"(ingest_datetime < timestamp_ntz'{train_until}')"
    lines_to_score = medical.filter(
        f"paid_amount is null or (paid_amount > 0 and not {is_before_cutoff})"
    )
    predictions = ExpectedPaidModel.fit(medical.filter(is_before_cutoff)).predict(
        lines_to_score
    )
    return predictions.select(*CLAIM_LINE_KEY, "paid_amount", "expected_paid")


def invalid_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate invalid-code odds ratios for data source, field and claim type."""
    warehouse = Warehouse(spark, data_dir)
    return estimate_invalid_odds_ratios(
        load_medical_lines(warehouse), warehouse.medical_code_lists
    )


def provider_error_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster billing providers by their per-field error profile and write each cluster's mean profile."""
    warehouse = Warehouse(spark, data_dir)
    clustered = cluster_providers_by_errors(
        load_medical_lines(warehouse), warehouse.medical_code_lists, warehouse.providers
    )
    StoredTable(
        spark, resolve_job_dir(spark, output_dir, "cluster-profiles")
    ).overwrite(summarize_clusters(clustered))
    return clustered.select("billing_npi", "claim_lines", "cluster_id", "distance")


def local_code_mapping_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each local code to its most likely reference code, for every medical code system."""
    warehouse = Warehouse(spark, data_dir)
    return map_local_codes(warehouse.input_medical, warehouse.code_sets)


def unusual_claim_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each claim from its combination of reference codes, providers and amounts."""
    warehouse = Warehouse(spark, data_dir)
    return score_claims(
        warehouse.input_medical, warehouse.code_sets, warehouse.providers
    )
