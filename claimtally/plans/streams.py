"""Structured Streaming jobs that update stored results as input files arrive.

Each job processes the available files and returns the stored result. Rerunning with the same ``output_dir`` resumes
from the checkpoint. To run a job continuously, pass its stream and store to ``runner.start``.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtally.incremental.validity import ValidityStore
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.operators.groups import CLAIM_LINE_KEY
from claimtally.sources.schemas import (
    CORE_MEDICAL,
    INPUT_MEDICAL,
    INPUT_PHARMACY,
    MEMBER_MONTHS,
)
from claimtally.sources.warehouse import Warehouse
from claimtally.sources.workspace import resolve_job_dir
from claimtally.streaming.dedup import DistinctLineStore
from claimtally.streaming.deliveries import DeliveryStore
from claimtally.streaming.enrollment_match import (
    EnrollmentMatchStore,
    build_match_events,
)
from claimtally.streaming.invalid_codes import InvalidCodeStore
from claimtally.streaming.runner import read_input_stream, process_available_files
from claimtally.streaming.summary import ClaimTotalsStore


def stream_mapping_validity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the code validity table as medical and pharmacy files arrive."""
    warehouse = Warehouse(spark, data_dir)
    location = resolve_job_dir(spark, output_dir, "streamed-validity")
    store = ValidityStore(spark, location, warehouse.code_lists, warehouse.calendar)
    return process_available_files(
        _read_coded_line_stream(spark, data_dir), store, location
    )


def stream_new_invalid_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track invalid codes per feed with their first-seen and last-seen timestamps."""
    location = resolve_job_dir(spark, output_dir, "invalid-codes")
    store = InvalidCodeStore(spark, location, Warehouse(spark, data_dir).code_lists)
    return process_available_files(
        _read_coded_line_stream(spark, data_dir), store, location
    )


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly claim counts and cost per member as core claim lines arrive."""
    warehouse = Warehouse(spark, data_dir)
    location = resolve_job_dir(spark, output_dir, "claim-totals")
    store = ClaimTotalsStore(
        spark, location, warehouse.member_months, warehouse.calendar
    )
    return process_available_files(
        read_input_stream(spark, data_dir, CORE_MEDICAL).select(*CORE_MEDICAL.required),
        store,
        location,
    )


def stream_claim_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming medical lines so each is emitted once, even if a feed resends it."""
    location = resolve_job_dir(spark, output_dir, "distinct-lines")
    lines = process_available_files(
        read_input_stream(spark, data_dir, INPUT_MEDICAL),
        DistinctLineStore(spark, location),
        location,
    )
    return lines.select(*CLAIM_LINE_KEY, "person_id", "hcpcs_code", "paid_amount")


def stream_late_enrollment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Buffer claim lines for up to 90 days until matching enrollment arrives, and return each line's outcome."""
    calendar = Warehouse(spark, data_dir).calendar
    location = resolve_job_dir(spark, output_dir, "enrollment-match")
    events = build_match_events(
        read_input_stream(spark, data_dir, MEMBER_MONTHS),
        read_input_stream(spark, data_dir, CORE_MEDICAL),
        calendar,
    )
    lines = process_available_files(
        events, EnrollmentMatchStore(spark, location), location
    )
    return lines.select(
        *CLAIM_LINE_KEY,
        "person_id",
        "year_month_int",
        "ingest_datetime",
        "enrolled_at",
        "outcome"
    )


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming medical lines into deliveries, with control totals and a stale line count for each."""
    location = resolve_job_dir(spark, output_dir, "deliveries")
    lines = read_input_stream(spark, data_dir, INPUT_MEDICAL).select(
        "data_source",
        "ingest_datetime",
        "claim_line_start_date",
        "claim_start_date",
        "paid_amount",
    )
    return process_available_files(lines, DeliveryStore(spark, location), location)


def _read_coded_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream coded medical and pharmacy lines, dropping unused columns because a store cannot prune the scan."""
    lines = prepare_coded_lines(
        read_input_stream(spark, data_dir, INPUT_MEDICAL),
        read_input_stream(spark, data_dir, INPUT_PHARMACY),
    )
    return lines.drop(
        *(column for column in INPUT_MEDICAL.optional if column != "ingest_datetime")
    )
