"""Incremental refresh jobs for stored results.

When an ``output_dir`` is reused, only input files added since the previous run are applied, and the result matches
a full rebuild. New rows are split into loads at the cutoff timestamps in ``cuts``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimtally.incremental.claim_lines import ClaimLineStore
from claimtally.incremental.loads import plan_loads
from claimtally.incremental.summary import SummaryStore
from claimtally.incremental.validity import ValidityStore
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.operators.groups import CLAIM_LINE_KEY
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir

LOAD_CUTOFFS = (datetime(2024, 10, 1), datetime(2024, 12, 1))


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the stored monthly summary as late claims and retroactive enrollment are loaded."""
    warehouse = Warehouse(spark, data_dir)
    location = resolve_job_dir(spark, output_dir, "refreshed-summary")
    member_months = warehouse.member_months
    medical = warehouse.core_medical
    load_plan = plan_loads(location, [member_months, medical], cuts)
    store = SummaryStore(spark, load_plan.location, warehouse.calendar)
    for load in load_plan.loads:
        store.apply(load.id, load.rows_of(member_months), load.rows_of(medical))
    return store.read()


def validity_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge newly loaded medical and pharmacy lines into a stored code validity table."""
    warehouse = Warehouse(spark, data_dir)
    location = resolve_job_dir(spark, output_dir, "refreshed-validity")
    medical = warehouse.input_medical
    pharmacy = warehouse.input_pharmacy
    load_plan = plan_loads(location, [medical, pharmacy], cuts)
    store = ValidityStore(
        spark, load_plan.location, warehouse.code_lists, warehouse.calendar
    )
    for load in load_plan.loads:
        store.apply(
            load.id, prepare_coded_lines(load.rows_of(medical), load.rows_of(pharmacy))
        )
    return store.read()


def claim_line_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert medical claim lines, keeping the latest version of each as feeds resend or correct them."""
    medical = Warehouse(spark, data_dir).input_medical
    location = resolve_job_dir(spark, output_dir, "claim-lines")
    load_plan = plan_loads(location, [medical], cuts)
    store = ClaimLineStore(spark, load_plan.location)
    for load in load_plan.loads:
        store.apply(load.id, load.rows_of(medical))
    return store.read().select(
        *CLAIM_LINE_KEY,
        "paid_amount",
        "ingest_datetime",
        "first_ingested",
        "deliveries"
    )
