"""DuckDB reference queries for the jobs in :mod:`claimtally.plans.reconciliation`."""

from claimtally.plans.shared_sql import (
    CALENDAR_CTES,
    CORE_CTE,
    COVERED_CTES,
    ENROLLED_CTES,
    ENROLLMENT_CTE,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    MEDICAL_CTE,
    MEDICAL_FIELD_RULES,
    MONTHLY_CTES,
    PHARMACY_CTE,
    SUMMARY,
    group_month_join_condition,
    normalize_relation,
    null_safe_equals,
    sum_or_zero,
    total,
    union_all,
)

INPUT_QUARANTINE = f"""
with {CALENDAR_CTES}, {CORE_CTE}, {MEDICAL_CTE}, {PHARMACY_CTE},
all_rows(table_name, data_source, undated, misdated, lacks_person) as (
    select 'member_months', data_source, e.year_month is null, m.year_month_int is null, person_id is null
    from member_months e
    left join months m on m.year_month_int = try_cast(replace(trim(e.year_month, ' '), '-', '') as int)
    union all
    select 'core_medical_claim', data_source, service_date is null, year_month_int is null, person_id is null from core
    union all
    select 'input_medical_claim', data_source, service_date is null, year_month_int is null, false from medical
    union all
    select 'input_pharmacy_claim', data_source, service_date is null, year_month_int is null, false from pharmacy
)
select table_name, data_source,
    case when data_source is null then 'no_source' when undated then 'no_date' when misdated then 'bad_date'
        when lacks_person then 'no_person' else 'accepted' end as outcome,
    count(*) as row_count
from all_rows group by all"""

_COMMON_TEXT_COLUMNS = ["claim_id", "payer", "plan", "person_id"]
_TEXT_COLUMNS = {
    "input_medical_claim": [
        *_COMMON_TEXT_COLUMNS,
        "claim_type",
        "drg_code_type",
        "replaces_claim_id",
        *(name for name, _, _ in MEDICAL_FIELD_RULES),
    ],
    "input_pharmacy_claim": [*_COMMON_TEXT_COLUMNS, "ndc_code"],
}
_TEXT_VALUES = union_all(
    f"select '{table}' as table_name, data_source, '{column}' as column_name, {column} as v from {table}"
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)

INPUT_COLUMN_PROFILE = rf"""
select table_name, data_source, column_name, count(*) as row_count,
    count(*) filter (v is null) as null_count,
    count(*) filter (v = '') as empty_count,
    count(*) filter (v like ' %' or v like '% ') as padded_count,
    count(*) filter (regexp_matches(v, '[^\x00-\x7f]')) as non_ascii_count,
    count(distinct v) as distinct_count,
    (min(length(v)) filter (v <> ''))::int as min_length,
    (max(length(v)) filter (v <> ''))::int as max_length
from ({_TEXT_VALUES}) group by all"""

_PERSON_ENROLLMENT_SUBQUERY = "select 1 from enrollment e where e.person_id = l.person_id and e.data_source = l.data_source"


def _waterfall_sql(lines_cte: str) -> str:
    return f"""
with {CALENDAR_CTES}, {ENROLLMENT_CTE}, {CORE_CTE}, {PHARMACY_CTE},
outcomes as (
    select data_source, paid_amount,
        case when service_date is null then 'no_date'
            when year_month_int is null then 'outside_calendar'
            when data_source is null then 'no_source'
            when person_id is null then 'no_person'
            when exists ({_PERSON_ENROLLMENT_SUBQUERY} and {group_month_join_condition("e", "l")}) then 'counted'
            when exists ({_PERSON_ENROLLMENT_SUBQUERY} and e.year_month_int = l.year_month_int) then 'other_plan'
            when exists ({_PERSON_ENROLLMENT_SUBQUERY}) then 'other_month'
            else 'never_enrolled' end as outcome
    from {lines_cte} l
)
select data_source, outcome, count(*) as claim_lines, {total("paid_amount")} as paid_amount
from outcomes group by all"""


CLAIM_DROP_WATERFALL = _waterfall_sql("core")

PHARMACY_DROP_WATERFALL = _waterfall_sql("pharmacy")

GROUP_SPELLING_VARIANTS = f"""
with spelled as (
    select {GROUP_KEY}, count(*) filter (not is_line) as member_months, count(*) filter (is_line) as claim_lines,
        {total("paid_amount")} as paid_amount,
        [data_source, lower(trim(coalesce(payer, ''), ' ')), lower(trim(coalesce(plan, ''), ' '))] as plain_name
    from (
        select *, false as is_line from member_months
        union all by name select *, true as is_line from core_medical_claim
    )
    where data_source is not null group by all
),
names as (
    select plain_name, count(*) as spellings,
        first([payer, plan] order by member_months desc, claim_lines desc, payer nulls first, plan nulls first) as best
    from spelled group by all having count(*) > 1
)
select spelled.* exclude (plain_name), spellings, best[1] as suggested_payer, best[2] as suggested_plan
from spelled join names using (plain_name)"""

ENROLLMENT_MONTH_FAULTS = f"""
with {CALENDAR_CTES},
faulty as (
    select data_source, year_month, count(*) as member_months,
        regexp_extract(trim(year_month, ' '), '^([0-9]{{4}})[-/.]?([0-9][0-9]?)(?:[-/.]?[0-9][0-9])?$', ['y', 'm'])
            as part
    from member_months e
    where not exists (select 1 from months where year_month_int = try_cast(replace(e.year_month, '-', '') as int))
    group by all
)
select f.* exclude (part), year_month_int as suggested_month
from faulty f left join months on year_month_int = try_cast(part.y || lpad(part.m, 2, '0') as int)"""

_PERSON_IN_GROUP = (
    f"from covered c where {null_safe_equals('c', 'u', f'{GROUP_KEY}, person_id')}"
)

UNENROLLED_CLAIMS = f"""
with {ENROLLED_CTES}
select u.*,
    (select max(c.year_month_int) {_PERSON_IN_GROUP} and c.year_month_int < u.year_month_int) as last_enrolled_month,
    (select min(c.year_month_int) {_PERSON_IN_GROUP} and c.year_month_int > u.year_month_int) as next_enrolled_month
from (
    select {GROUP_KEY}, person_id, year_month_int, count(distinct claim_id) as claims, count(*) as claim_lines,
        {total("paid_amount")} as paid_amount
    from judged where not is_enrolled and person_id is not null group by all
) u"""

INPUT_CORE_MONTHLY_TIEOUT = f"""
with {CALENDAR_CTES}, {CORE_CTE}, {MEDICAL_CTE}
select *, core_lines - input_lines as line_difference, (core_paid - input_paid)::decimal(28,2) as paid_difference
from (
    select data_source, nullif(payer, '') as payer, nullif(plan, '') as plan, year_month_int,
        count(*) filter (is_input) as input_lines, count(*) filter (not is_input) as core_lines,
        count(distinct claim_id) filter (is_input) as input_claims,
        count(distinct claim_id) filter (not is_input) as core_claims,
        {total("paid_amount", "is_input")} as input_paid, {total("paid_amount", "not is_input")} as core_paid
    from (select *, true as is_input from medical union all by name select *, false as is_input from core)
    group by all
)"""


def _latest_lines_sql(table: str) -> str:
    return f"""(
    select * from (select *, coalesce(claim_line_start_date, claim_start_date)::date as service_date from {table})
    where data_source is not null and claim_id is not null and claim_line_number is not null
    qualify row_number() over (
        partition by data_source, claim_id, claim_line_number
        order by ingest_datetime desc, paid_amount desc nulls last, person_id desc nulls last,
            service_date desc nulls last) = 1)"""


INPUT_CORE_LINE_DIFF = f"""
select data_source, claim_id, claim_line_number,
    case when c.ingest_datetime is null then 'missing_in_core' when i.ingest_datetime is null then 'missing_in_input'
        else 'changed' end as difference,
    i.paid_amount as input_paid, c.paid_amount as core_paid,
    i.person_id as input_person_id, c.person_id as core_person_id,
    i.service_date as input_service_date, c.service_date as core_service_date
from {_latest_lines_sql("input_medical_claim")} i
full join {_latest_lines_sql("core_medical_claim")} c using (data_source, claim_id, claim_line_number)
where c.ingest_datetime is null or i.ingest_datetime is null
    or not ({null_safe_equals("i", "c", "paid_amount, person_id, service_date")})"""

SUMMARY_RESTATEMENT = f"""
with {ENROLLED_CTES},
all_rows as (
    select {GROUP_MONTH_KEY}, false as is_line, ingest_datetime < '2024-07-01' as early, null as known, null as paid_amount
    from covered
    union all
    select {GROUP_MONTH_KEY}, true, ingest_datetime < '2024-07-01',
        exists (
            select 1 from covered c
            where c.ingest_datetime < '2024-07-01' and {null_safe_equals("c", "l", f"{GROUP_MONTH_KEY}, person_id")}),
        paid_amount
    from enrolled l
)
select {GROUP_MONTH_KEY},
    count(*) filter (not is_line and early) as member_months_before,
    count(*) filter (not is_line) as member_months_after,
    count(*) filter (early and known) as claim_lines_before,
    count(*) filter (is_line) as claim_lines_after,
    {total("paid_amount", "early and known")} as paid_before,
    {total("paid_amount")} as paid_after,
    {total("paid_amount", "not early")} as late_claim_paid,
    {total("paid_amount", "early and not known")} as late_enrollment_paid
from all_rows
group by all
having member_months_before <> member_months_after or claim_lines_before <> claim_lines_after"""

_RELATIONS = {
    "member_months": "enrollment",
    "core_medical_claim": "core",
    "input_medical_claim": "medical",
    "input_pharmacy_claim": "pharmacy",
}
_MONTHS_WITH_DATA = union_all(
    f"select distinct {GROUP_KEY}, month_no, '{table}' as table_name from {normalize_relation(relation)}"
    for table, relation in _RELATIONS.items()
)

FEED_COVERAGE_GAPS = f"""
with {COVERED_CTES}, {CORE_CTE}, {MEDICAL_CTE}, {PHARMACY_CTE},
present as ({_MONTHS_WITH_DATA}),
expected as (
    select {GROUP_MONTH_KEY}, month_no, unnest({list(_RELATIONS)}) as table_name
    from (select {GROUP_KEY}, min(month_no) as low, max(month_no) as high from present group by all)
    join months on month_no between low and high
),
missing as (
    select *, month_no - row_number() over (partition by {GROUP_KEY}, table_name order by month_no) as run
    from expected e
    where not exists (select 1 from present p where {null_safe_equals("p", "e", f"{GROUP_KEY}, month_no, table_name")})
)
select {GROUP_KEY}, table_name, min(year_month_int) as first_month, max(year_month_int) as last_month,
    count(*)::int as missing_months
from missing group by {GROUP_KEY}, table_name, run"""

SUSPECTED_DUPLICATE_CLAIMS = """
select data_source, person_id, coalesce(claim_line_start_date, claim_start_date)::date as service_date, billing_npi,
    hcpcs_code, paid_amount, count(distinct claim_id) as claims, min(claim_id) as first_claim_id,
    max(claim_id) as last_claim_id, (paid_amount * (count(distinct claim_id) - 1))::decimal(28,2) as excess_paid
from input_medical_claim
where paid_amount > 0 and coalesce(replaces_claim_id, '') = '' and service_date is not null
    and data_source <> '' and claim_id <> '' and person_id <> '' and billing_npi <> '' and hcpcs_code <> ''
group by 1, 2, 3, 4, 5, 6
having claims > 1"""

SPLIT_CLAIMS = f"""
with {CALENDAR_CTES}, {CORE_CTE}
select data_source, claim_id, count(distinct year_month_int) as month_count, count(distinct person_id) as person_count,
    count(distinct claim_type) as type_count, count(distinct (coalesce(payer, ''), coalesce(plan, ''))) as group_count,
    count(*) as claim_lines, {total("paid_amount")} as paid_amount
from core
where data_source is not null and claim_id is not null
group by all
having greatest(month_count, person_count, type_count, group_count) > 1"""

REVERSAL_MATCHING = """
with ranked as (
    select *, row_number() over (
        partition by data_source, person_id, service_date, paid_amount
        order by ingest_datetime, claim_id nulls first, claim_line_number nulls first) as k
    from (select *, coalesce(claim_line_start_date, claim_start_date) as service_date from core_medical_claim)
    where data_source is not null and person_id is not null and service_date is not null
)
select r.data_source, r.person_id, r.service_date, r.claim_id, r.claim_line_number, r.paid_amount,
    p.k is not null as matched, p.claim_id as payment_claim_id, p.claim_line_number as payment_line_number
from ranked r
left join ranked p on p.data_source = r.data_source and p.person_id = r.person_id and p.service_date = r.service_date
    and p.paid_amount = -r.paid_amount and p.k = r.k
where r.paid_amount < 0"""

PHARMACY_REVERSAL_MATCHING = """
with numbered as (
    select *, row_number() over (
        partition by data_source, claim_id, ndc_code, paid_amount
        order by ingest_datetime, claim_line_number nulls first) as k
    from input_pharmacy_claim where paid_amount <> 0
)
select r.data_source, r.claim_id, r.claim_line_number, r.ndc_code, r.paid_amount, r.ingest_datetime,
    f.k is not null as matched, f.claim_line_number as fill_line_number, f.ingest_datetime as fill_ingested
from numbered r left join numbered f on f.data_source = r.data_source and f.claim_id = r.claim_id
    and f.ndc_code is not distinct from r.ndc_code and f.paid_amount = -r.paid_amount and f.k = r.k
where r.paid_amount < 0"""

SUMMARY_SPELLING_INFLATION = f"""
with reported as (
    select {GROUP_MONTH_KEY}, count(*) as summary_rows, {sum_or_zero("member_months")} as member_months,
        {sum_or_zero("claim_lines")} as claim_lines, {total("paid_amount")} as paid_amount
    from {normalize_relation(f"({SUMMARY})")} group by all
)
select r.data_source, r.payer, r.plan, r.year_month_int, summary_rows,
    r.member_months as reported_member_months, t.member_months as true_member_months,
    r.member_months - t.member_months as excess_member_months,
    r.claim_lines as reported_claim_lines, t.claim_lines as true_claim_lines,
    r.claim_lines - t.claim_lines as excess_claim_lines,
    r.paid_amount as reported_paid, t.paid_amount as true_paid,
    (r.paid_amount - t.paid_amount)::decimal(28,2) as excess_paid
from reported r join (with {MONTHLY_CTES} from every_month) t on {null_safe_equals("r", "t", GROUP_MONTH_KEY)}
where excess_member_months <> 0 or excess_claim_lines <> 0 or excess_paid <> 0"""
