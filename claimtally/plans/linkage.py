"""Record linkage jobs for claims, people and providers."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.operators import linkage
from claimtally.sources.warehouse import Warehouse


def claim_adjustment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each claim through reversals and replacements to its root claim, with the chain's net paid amount."""
    return linkage.resolve_adjustment_chains(Warehouse(spark, data_dir).input_medical)


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person IDs that share a member ID and may be duplicates of the same member."""
    return linkage.cluster_person_ids(Warehouse(spark, data_dir).member_months)


def provider_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into connected components linked by billing and rendering NPI pairs."""
    warehouse = Warehouse(spark, data_dir)
    return linkage.cluster_affiliated_providers(
        warehouse.input_medical, warehouse.providers
    )
