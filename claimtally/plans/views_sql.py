"""DuckDB SQL equivalents of the jobs in :mod:`claimtally.plans.views`."""

from claimtally.plans.shared_sql import (
    ACTIVITY_AGGREGATES,
    CORE_CTE,
    COUNTED_LINES_CTES,
    COVERED_CTES,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    MEDICAL_FIELD_RULES,
    MONTHLY_CTES,
    STATUS_CTES,
    SUMMARY,
    SUMMARY_RATIOS,
    VALIDITY,
    normalize_relation,
    null_safe_equals,
    sum_or_zero,
    total,
    union_all,
    aggregate_validity_by,
)

SUMMARY_FILTERED = f"""
select * from ({SUMMARY})
where data_source in ('north_feed', 'legacy_export')
    and (payer = 'Quillmere Health' or payer is null)
    and plan in ('Gold HMO', 'Silver PPO', 'Indemnity')"""

VALIDITY_FILTERED = f"""
select * from ({VALIDITY})
where data_source in ('harbor_edi', 'state_extract', 'legacy_export') and plan in ('Premier', 'Managed Care', '')"""

_SUMMARY_SUMS = f"""
    {sum_or_zero("member_months")} as member_months, {sum_or_zero("members")} as members, {sum_or_zero("claims")} as claims,
    {sum_or_zero("claim_lines")} as claim_lines, {total("paid_amount")} as paid_amount,
    {sum_or_zero("members_with_claims")} as members_with_claims"""

SUMMARY_TREND = f"""
select *, {SUMMARY_RATIOS} from (select year_month_int, year_month, {_SUMMARY_SUMS} from ({SUMMARY}) group by all)"""

SUMMARY_ROLLUP = f"""
select {GROUP_KEY}, first_month, last_month, member_months, members as person_months, claims as claim_months, claim_lines,
    paid_amount, members_with_claims as person_months_with_claims, {SUMMARY_RATIOS}
from (
    select {GROUP_KEY}, min(year_month_int) as first_month, max(year_month_int) as last_month, {_SUMMARY_SUMS}
    from ({SUMMARY}) group by all
)"""

VALIDITY_TREND = f"with {STATUS_CTES} {aggregate_validity_by('year_month_int, year_month, field_name')}"

VALIDITY_ROLLUP = f"with {STATUS_CTES} {aggregate_validity_by('field_name')}"

MAPPING_VALIDITY_DISTINCT_CODES = f"with {STATUS_CTES} {aggregate_validity_by(f'{GROUP_MONTH_KEY}, year_month, field_name', '1')}"

MONTHLY_SUMMARY_MERGED_BLANKS = (
    f"with {MONTHLY_CTES} select *, {SUMMARY_RATIOS} from every_month"
)

SHAREABLE_SUMMARY = f"""
with {MONTHLY_CTES},
marked as (select *, members >= 11 as large, members_with_claims not between 1 and 10 as claims_safe from monthly)
select {GROUP_MONTH_KEY},
    case when large then member_months end as member_months,
    case when large then members end as members,
    case when large and claims_safe then members_with_claims end as members_with_claims,
    case when large and claims_safe then claim_lines end as claim_lines,
    case when large and claims_safe then paid_amount end as paid_amount,
    case when not large then 'all' when claims_safe then 'none' else 'claims' end as withheld
from marked"""

ENROLLED_CLAIM_LINES = f"""
with {COUNTED_LINES_CTES}
select {GROUP_MONTH_KEY}, person_id, claim_id, claim_line_number, coalesce(paid_amount, 0)::decimal(18,2) as paid_amount,
    times_counted
from counted"""

_STATUS_COLUMNS = ", ".join(
    f"max(status) filter (field_name = '{name}') as {name}_status"
    for name, _, _ in MEDICAL_FIELD_RULES
)

CLAIM_LINE_FIELD_STATUS = f"""
with {STATUS_CTES}
select data_source, claim_id, claim_line_number, service_date, {_STATUS_COLUMNS}
from medical_codes
group by line_no, data_source, claim_id, claim_line_number, service_date"""

PHARMACY_LINE_STATUS = f"""
with {STATUS_CTES}
select data_source, claim_id, claim_line_number, service_date, code as ndc_code, status as ndc_code_status
from codes where field_name = 'ndc_code'
"""

_REVIEWED_FRACTIONS = (
    (
        "monthly_summary",
        "pct_members_with_claims",
        "members_with_claims",
        "member_months",
    ),
    ("monthly_summary", "claims_per_1000", "1000 * claims", "member_months"),
    ("monthly_summary", "pmpm_paid", "paid_amount", "member_months"),
    ("monthly_summary", "avg_paid_per_claim", "paid_amount", "claims"),
    *(
        (
            "mapping_validity_monthly",
            f"{status}_rate",
            f"{status}_claim_lines",
            "claim_lines_total",
        )
        for status in ("valid", "invalid", "null", "not_applicable")
    ),
    (
        "mapping_validity_monthly",
        "valid_rate_applicable",
        "valid_claim_lines",
        "applicable_claim_lines",
    ),
)
_REVIEWED_TERMS = union_all(
    f"""select '{table}' as table_name, {GROUP_MONTH_KEY}, field_name, '{metric}' as metric, {numerator} as above,
        {denominator} as below from {table}"""
    for table, metric, numerator, denominator in _REVIEWED_FRACTIONS
)

EXTRACT_REVIEW = f"""
with monthly_summary as materialized (select *, null::varchar as field_name from ({SUMMARY})),
mapping_validity_monthly as materialized ({VALIDITY}),
terms as ({_REVIEWED_TERMS}),
selected as (
    select 'all' as selection, * from terms
    union all
    select 'chosen', * from terms
    where data_source in ('north_feed', 'legacy_export') and plan in ('Gold HMO', 'Indemnity', '')
        and (payer in ('Quillmere Health', 'Thrumwick Assurance') or payer is null)
),
summed as (
    select selection, table_name, field_name, year_month_int, metric, {total("above")} as numerator,
        {sum_or_zero("below")} as denominator
    from (from selected union all select * replace (null as year_month_int) from selected) group by all
)
select *, (sign(numerator) * (((abs(numerator) * 100)::hugeint * 100000 // nullif(denominator, 0) + 5) // 10)
    ::decimal(26,0) * 0.000001)::decimal(28,6) as ratio
from summed"""

_VERSIONED_COLUMNS = (
    "member_months, members, claims, claim_lines, paid_amount, members_with_claims"
)

SUMMARY_HISTORY = f"""
with {COVERED_CTES}, {CORE_CTE},
loaded as (
    select {GROUP_MONTH_KEY}, person_id, claim_id, paid_amount, is_line, strftime(ingest_datetime, '%Y%m')::int as since
    from (select *, false as is_line from covered union all by name select *, true as is_line from {normalize_relation("core")})
),
seen as materialized (from loaded join (select distinct since as run from loaded) on since <= run),
reported as (
    select {GROUP_MONTH_KEY}, run, {ACTIVITY_AGGREGATES} from seen l
    where not is_line or exists (
        from seen c where not c.is_line and c.person_id = l.person_id and {null_safe_equals("c", "l", f"{GROUP_MONTH_KEY}, run")})
    group by all
),
changed as (
    from reported
    qualify ({_VERSIONED_COLUMNS}) is distinct from lag(({_VERSIONED_COLUMNS})) over (partition by {GROUP_MONTH_KEY} order by run)
)
select {GROUP_MONTH_KEY}, run as valid_from, lead(run) over (partition by {GROUP_MONTH_KEY} order by run) as valid_to,
    {_VERSIONED_COLUMNS}
from changed"""
