"""Equivalent DuckDB queries for the jobs in :mod:`claimtally.plans.code_quality`."""

from claimtally.plans.shared_sql import (
    CODES_CTES,
    ENROLLED_CTES,
    GROUP_MONTH_KEY,
    LISTED_CODES_CTE,
    MEDICAL_FIELD_RULES,
    STATUS_CTES,
    normalize_relation,
    month_key,
    safe_divide,
    null_safe_equals,
    sum_or_zero,
    total,
)

TOP_INVALID_CODES = f"""
with {STATUS_CTES}
select data_source, field_name, (row_number() over (field order by claim_lines desc, code))::int as code_rank, code,
    claim_lines, {safe_divide("claim_lines", "sum(claim_lines) over field")} as invalid_share
from (select data_source, field_name, code, count(*) as claim_lines from codes where status = 'invalid' group by all)
window field as (partition by data_source, field_name)
qualify code_rank <= 20"""

INVALID_CODE_REPAIRS = f"""
with {STATUS_CTES},
stripped as (
    select field_name, code_system, code, count(*) as claim_lines,
        translate(regexp_replace(code, '[ .-]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            as bare,
        case when code_system in ('ms_drg', 'apr_drg') then 3 when code_system = 'revenue_center' then 4
            when code_system in ('discharge_disposition', 'place_of_service') then 2
            when code_system = 'ndc' then 11 else 0 end as width
    from codes where status = 'invalid' group by all
),
repaired as (
    select field_name, code_system, code,
        case when regexp_full_match(bare, '[0-9]+') and length(bare) < width then lpad(bare, width, '0') else bare end
            as repaired_code,
        claim_lines
    from stripped where bare <> ''
)
select r.* from repaired r join listed l on l.code_system = r.code_system and l.code = r.repaired_code"""

# Blocking keys: codes at edit distance 1 share a two-character prefix or suffix, unless one is very short.
INVALID_CODE_SUGGESTIONS = f"""
with {STATUS_CTES},
uses as (
    select code_system, code, status, count(*) as occurrences from codes
    where status in ('valid', 'invalid') and code_system in ('hcpcs_level_2', 'icd_10_cm', 'icd_10_pcs', 'ndc')
    group by all
),
wrong as materialized (select * from uses where status = 'invalid'),
near(code_system, a, b) as (
    select w.code_system, w.code, l.code from wrong w join listed l
    on l.code_system = w.code_system and left(l.code, 2) = left(w.code, 2)
    union
    select w.code_system, w.code, l.code from wrong w join listed l
    on l.code_system = w.code_system and right(l.code, 2) = right(w.code, 2)
    union
    select w.code_system, w.code, l.code from wrong w join listed l
    on l.code_system = w.code_system where length(w.code) < 4 and length(l.code) < 5
),
neighbours as (
    select * from near
    where abs(length(a) - length(b)) <= 1 and levenshtein(a, b) <= 4 and len(list_filter(
        range(1, greatest(length(a), length(b)) + 1),
        lambda i: left(a, i - 1) = left(b, i - 1)
            and substr(a, i + (length(a) >= length(b))::int) = substr(b, i + (length(b) >= length(a))::int))) > 0
)
select w.code_system, w.code, w.occurrences, count(n.b) as candidates,
    first(n.b order by coalesce(u.occurrences, 0) desc, n.b) as suggested_code
from wrong w
left join neighbours n on n.code_system = w.code_system and n.a = w.code
left join uses u on u.code_system = n.code_system and u.code = n.b
group by all"""

DRG_TYPE_MISMATCHES = f"""
with stays as (
    select *,
        exists (select 1 from code_sets where code_system = 'ms_drg' and code = drg_code) as in_ms,
        exists (select 1 from code_sets where code_system = 'apr_drg' and code = drg_code) as in_apr
    from input_medical_claim where coalesce(claim_type, 'institutional') = 'institutional' and drg_code <> ''
)
select data_source, drg_code_type,
    case when in_ms and in_apr then 'both' when in_ms then 'ms_drg' when in_apr then 'apr_drg' else 'neither' end
        as listed_in,
    case drg_code_type when 'ms-drg' then in_ms when 'apr-drg' then in_apr else false end as is_valid,
    count(*) as claim_lines, {total("paid_amount")} as paid_amount
from stays group by all"""

_LUHN_SUM = """list_sum(list_transform(
    string_split('80840' || code, ''),
    lambda digit, i: case when i % 2 = 0 then digit::int * 2 % 10 + digit::int // 5 else digit::int end))"""

NPI_FAILURE_REASONS = f"""
with {STATUS_CTES}
select data_source, field_name, outcome, count(*) as claim_lines, count(distinct nullif(code, '')) as distinct_values
from (
    select *,
        case when status = 'null' then 'missing' when status = 'valid' then 'registered'
            when not regexp_full_match(code, '[0-9]{{10}}') then 'malformed'
            when {_LUHN_SUM} % 10 <> 0 then 'bad_check_digit' else 'unregistered' end as outcome
    from codes where code_system = 'provider'
)
group by all"""

HIDDEN_CODES_BY_CLAIM_TYPE = f"""
with {STATUS_CTES}
select data_source, claim_type, field_name, count(*) as not_applicable_lines,
    count(*) filter (code <> '') as filled_lines, count(*) filter (code <> '' and listings > 0) as listed_lines,
    {safe_divide("count(*) filter (code <> '')", "count(*)")} as filled_rate
from codes where not applies group by all"""

REPEATED_CODE_INFLATION = f"""
with {STATUS_CTES}
select field_name, code_system, code, listings, count(*) as claim_lines, {sum_or_zero("listings - 1")} as extra_lines
from codes where listings > 1 and year_month_int is not null group by all"""

CODE_RELEASE_IMPACT = f"""
with {STATUS_CTES},
marked as (
    select *, exists (
        select 1 from code_sets s
        where s.code_system = c.code_system and s.code = c.code and (added_on is null or added_on < '2024-10-01')
    ) as was_listed
    from medical_codes c where applies and year_month_int is not null and field_name not like '%npi'
)
select data_source, field_name, year_month_int, count(*) as applicable_lines,
    count(*) filter (status = 'valid' and was_listed) as valid_before,
    count(*) filter (status = 'valid') as valid_after,
    count(distinct code) filter (status = 'valid' and not was_listed) as new_codes_used
from marked group by all having valid_before <> valid_after"""

VALIDITY_DROP_ALERTS = f"""
with {STATUS_CTES},
rates as (
    select data_source, field_name, year_month_int, month_no, count(*) as n, count(*) filter (status = 'valid') as good
    from codes where applies and year_month_int is not null group by all
),
compared as (
    select t.data_source, t.field_name, t.year_month_int, t.n, t.good, sum(b.n) as base_n, sum(b.good) as base_good
    from rates t
    join rates b on {null_safe_equals("b", "t", "data_source, field_name")} and t.month_no - b.month_no between 1 and 3
    group by all
)
select data_source, field_name, year_month_int, n as applicable_lines, {safe_divide("good", "n")} as valid_rate_applicable,
    base_n::bigint as baseline_lines, {safe_divide("base_good", "base_n")} as baseline_rate
from compared where n >= 30 and base_n >= 30 and (10 * good + n) * base_n < 10 * base_good * n"""

CODE_MIX_DRIFT = f"""
with {STATUS_CTES},
shares as (
    select *, n / sum(n) over (partition by data_source, field_name, month_no) as share
    from (
        select data_source, field_name, month_no, code, count(*) as n from codes
        where code <> '' and month_no is not null group by all
    )
),
paired as (
    select data_source, field_name, month_no + later as month_no, code,
        {sum_or_zero("n", "later = 0")} as now_lines, {sum_or_zero("n", "later = 1")} as old_lines,
        abs(sum(case when later = 0 then share else -share end)) as moved
    from (select *, unnest([0, 1]) as later from shares) group by all
)
select data_source, field_name, {month_key("month_no")} as year_month_int, {sum_or_zero("now_lines")} as coded_lines,
    {sum_or_zero("old_lines")} as previous_lines, count(*) filter (old_lines = 0) as new_codes, sum(moved) / 2 as drift
from paired group by all having coded_lines > 0 and previous_lines > 0"""

PAID_BY_FIELD_STATUS = f"""
with {STATUS_CTES}
select data_source, year_month_int, field_name,
    {total("paid_amount", "status = 'valid'")} as valid_paid,
    {total("paid_amount", "status = 'invalid'")} as invalid_paid,
    {total("paid_amount", "status = 'null'")} as null_paid,
    {total("paid_amount", "not applies")} as not_applicable_paid,
    {total("paid_amount")} as total_paid
from codes where year_month_int is not null group by all"""

GROUP_HEALTH_SCORECARD = f"""
with {ENROLLED_CTES}, {CODES_CTES}
select {GROUP_MONTH_KEY}, count(is_member) as member_months, count(is_enrolled) as core_lines,
    avg(is_enrolled::int) as enrolled_share, count(*) filter (applies) as applicable_codes,
    avg((status = 'valid')::int) filter (applies) as valid_share
from (
    select {GROUP_MONTH_KEY}, true as is_member from covered
    union all by name select {GROUP_MONTH_KEY}, is_enrolled from judged
    union all by name select {GROUP_MONTH_KEY}, applies, status from {normalize_relation("codes")}
)
group by all"""

CLEAN_CLAIM_RATE = f"""
with {STATUS_CTES},
whole_claims as (
    select data_source, claim_id, min(year_month_int) as first_month, bool_and(status <> 'invalid') as is_clean,
        {total("paid_amount", "field_name = 'hcpcs_code'")} as paid
    from medical_codes where data_source is not null and claim_id is not null and year_month_int is not null
    group by all
)
select data_source, first_month as year_month_int, count(*) as claims, count(*) filter (is_clean) as clean_claims,
    avg(is_clean::int) as clean_rate, {total("paid", "not is_clean")} as unclean_paid
from whole_claims group by all"""

BILLING_PROVIDER_SCORECARD = f"""
with {STATUS_CTES},
worst as (
    select billing_npi, field_name from medical_codes where status = 'invalid' group by billing_npi, field_name
    qualify row_number() over (partition by billing_npi order by count(*) desc, field_name) = 1
),
volume as (
    select billing_npi, count(distinct line_no) as claim_lines, count(distinct person_id) as persons,
        {total("paid_amount", "field_name = 'billing_npi'")} as paid_amount,
        count(distinct line_no) filter (status = 'invalid') as invalid_lines
    from medical_codes where billing_npi <> '' group by all
)
select billing_npi, npi is not null as registered, specialty, claim_lines, persons, paid_amount, invalid_lines,
    {safe_divide("invalid_lines", "claim_lines")} as invalid_line_rate, field_name as worst_field
from volume left join worst using (billing_npi) left join provider_registry on npi = billing_npi"""

FIELD_FAILURE_PATTERNS = f"""
with recursive {STATUS_CTES},
line_count as (select count(*) as n from input_medical_claim),
faults as materialized (
    select line_no, field_name, count(*) over (partition by field_name) / (select n from line_count) as share
    from medical_codes where status = 'invalid'
),
failing as (
    select line_no, field_name as field_names, field_name as last_name, 1 as set_size, share as expected from faults
    union all
    select line_no, field_names || ',' || field_name, field_name, set_size + 1, expected * share
    from failing join faults using (line_no) where field_name > last_name
)
select field_names, set_size, claim_lines, claim_lines / n as support, claim_lines / n / expected as lift
from (
    select field_names, set_size, count(*) as claim_lines, max(expected) as expected, (select n from line_count) as n
    from failing where set_size > 1 group by field_names, set_size
)
where claim_lines * 1000 >= n"""

_FIELD_RULES = (*MEDICAL_FIELD_RULES, ("ndc_code", None, "'ndc'"))


def _repaired_lines_sql(table: str, rules: tuple) -> str:
    code_exprs = {name: "null" for name, *_ in _FIELD_RULES}
    repaired_flags = []
    invalid_flags = []
    for name, claim_type, code_system in rules:
        is_applicable = (
            f"coalesce(l.claim_type = '{claim_type}', true)" if claim_type else "true"
        )
        match_condition = f"x.code_system = {code_system} and x.code = l.{name}"
        repair_subquery = f"(select repaired_code from fixes x where {match_condition} and x.field_name = '{name}')"
        code_exprs[name] = (
            f"coalesce(case when {is_applicable} then {repair_subquery} end, l.{name})"
        )
        repaired_flags.append(
            f"({is_applicable} and {repair_subquery} is not null)::int"
        )
        is_unmatched = f"not exists (from listed x where {match_condition})"
        invalid_flags.append(
            f"({is_applicable} and coalesce(l.{name}, '') <> '' and {is_unmatched})::int"
        )
    return f"""select '{table}' as table_name, data_source, claim_id, claim_line_number,
        {", ".join(f"{expr}::varchar as {name}" for name, expr in code_exprs.items())},
        {" + ".join(repaired_flags)} as repaired_fields, {" + ".join(invalid_flags)} as invalid_before
    from {table} l"""


CLAIM_REPAIR_RUN = f"""
with fixes as materialized ({INVALID_CODE_REPAIRS}), {LISTED_CODES_CTE}
select * exclude (invalid_before), invalid_before - repaired_fields as invalid_fields
from (
    {_repaired_lines_sql("input_medical_claim", _FIELD_RULES[:-1])}
    union all {_repaired_lines_sql("input_pharmacy_claim", _FIELD_RULES[-1:])}
)"""
