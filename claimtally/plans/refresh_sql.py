"""DuckDB reference queries for the jobs in :mod:`claimtally.plans.refresh`."""

from claimtally.plans.shared_sql import SUMMARY, VALIDITY

REFRESHED_SUMMARY = SUMMARY

REFRESHED_VALIDITY = VALIDITY

CURRENT_CLAIM_LINES = """
select data_source, claim_id, claim_line_number, paid_amount, ingest_datetime,
    min(ingest_datetime) over line as first_ingested, count(*) over line as deliveries
from input_medical_claim
where data_source is not null and claim_id is not null and claim_line_number is not null
window line as (partition by data_source, claim_id, claim_line_number)
qualify row_number() over (line order by ingest_datetime desc, paid_amount desc nulls last) = 1"""
