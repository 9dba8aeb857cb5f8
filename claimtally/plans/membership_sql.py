"""Equivalent DuckDB queries for the jobs in :mod:`claimtally.plans.membership`."""

from claimtally.plans.shared_sql import (
    COVERED_CTES,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    null_safe_equals,
)

_PERSON_MONTHS_CTES = f"""{COVERED_CTES},
person_months as (select distinct {GROUP_MONTH_KEY}, month_no, person_id from covered where person_id is not null)"""

ENROLLMENT_SPANS = f"""
with {_PERSON_MONTHS_CTES},
runs as (
    select *, month_no - row_number() over (partition by {GROUP_KEY}, person_id order by month_no) as run from person_months
)
select {GROUP_KEY}, person_id, min(year_month_int) as first_month, max(year_month_int) as last_month,
    count(*)::int as span_months,
    (run - lag(run) over (partition by {GROUP_KEY}, person_id order by run))::int as gap_before
from runs group by {GROUP_KEY}, person_id, run"""

ENROLLMENT_ROLL_FORWARD = f"""
with {_PERSON_MONTHS_CTES},
persons as (select {GROUP_KEY}, person_id, list(month_no) as enrolled from person_months group by all),
states as (
    select s.data_source, s.payer, s.plan, year_month_int, month_no = list_min(enrolled) as is_first,
        list_contains(enrolled, month_no) as is_in, list_contains(enrolled, month_no - 1) as was_in
    from (select {GROUP_KEY}, min(month_no) as low, max(month_no) as high from person_months group by all) s
    join months on month_no between low and high
    join persons p on {null_safe_equals("p", "s", GROUP_KEY)}
)
select {GROUP_MONTH_KEY}, count(*) filter (was_in) as opening_members, count(*) filter (is_first) as joined,
    count(*) filter (is_in and not was_in and not is_first) as returned,
    count(*) filter (was_in and not is_in) as departed, count(*) filter (is_in) as closing_members
from states group by all"""

ENROLLMENT_CONFLICTS = f"""
with {COVERED_CTES}
select *,
    case when source_count > 1 then 'several_sources' when group_count > 1 then 'several_plans'
        when spelling_count > 1 then 'mixed_spelling' else 'repeated' end as conflict
from (
    select person_id, year_month_int, count(*) as enrollment_rows, count(distinct data_source) as source_count,
        count(distinct (data_source, coalesce(payer, ''), coalesce(plan, ''))) as group_count,
        count(distinct (data_source, payer, plan)) as spelling_count
    from enrollment where person_id is not null and data_source is not null
    group by all having count(*) > 1
)"""
