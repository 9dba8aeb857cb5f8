"""DuckDB reference queries for the final results of the jobs in :mod:`claimtally.plans.streams`."""

from claimtally.plans.shared_sql import (
    ENROLLED_CTES,
    GROUP_MONTH_KEY,
    MONTHLY_CTES,
    STATUS_CTES,
    VALIDITY,
    safe_divide,
    null_safe_equals,
    total,
)

CURRENT_VALIDITY = VALIDITY

INVALID_CODE_REGISTER = f"""
with {STATUS_CTES}
select data_source, field_name, code, min(ingest_datetime) as first_seen, max(ingest_datetime) as last_seen,
    count(*) as claim_lines
from codes where status = 'invalid' group by all"""

CLAIM_TOTALS = f"""
with {MONTHLY_CTES}
select {GROUP_MONTH_KEY}, member_months, claims, claim_lines, paid_amount, members_with_claims,
    {safe_divide("paid_amount", "member_months")} as pmpm_paid
from monthly where claim_lines > 0"""

DISTINCT_LINES = """
select data_source, claim_id, claim_line_number, person_id, hcpcs_code, paid_amount
from (select distinct * exclude (ingest_datetime) from input_medical_claim)"""

ENROLLMENT_MATCH = f"""
with {ENROLLED_CTES}
select *,
    case when enrolled_at is null then 'unmatched' when enrolled_at > ingest_datetime then 'released'
        else 'on_arrival' end as outcome
from (
    select data_source, claim_id, claim_line_number, person_id, year_month_int, ingest_datetime, (
        select min(c.ingest_datetime) from covered c
        where c.person_id = l.person_id and {null_safe_equals("c", "l", GROUP_MONTH_KEY)}
            and c.ingest_datetime <= l.ingest_datetime + interval 90 days
    ) as enrolled_at
    from judged l
)"""

DELIVERIES = f"""
with moments as (
    select *, ingest_datetime > lag(ingest_datetime) over (partition by data_source order by ingest_datetime)
        + interval 2 hours as starts
    from (select distinct data_source, ingest_datetime from input_medical_claim)
),
numbered as (
    select *, count(*) filter (starts) over (partition by data_source order by ingest_datetime) as delivery from moments
),
placed as (
    select l.*, delivery, coalesce(claim_line_start_date, claim_start_date)::date as service_date
    from input_medical_claim l join numbered n on {null_safe_equals("n", "l", "data_source, ingest_datetime")}
)
select data_source, min(ingest_datetime) as first_ingested, max(ingest_datetime) as last_ingested,
    count(*) as claim_lines, {total("paid_amount")} as paid_amount,
    count(*) filter (service_date is null) as undated_lines,
    count(*) filter (ingest_datetime::date - service_date > 90) as stale_lines
from placed group by data_source, delivery"""
