"""Equivalent DuckDB queries for the jobs in :mod:`claimtally.plans.cost`."""

from claimtally.plans.shared_sql import (
    ACTIVITY_AGGREGATES,
    CALENDAR_CTES,
    CORE_CTE,
    ENROLLED_CTES,
    GROUP_KEY,
    GROUP_MONTH_KEY,
    IS_COVERED,
    MONTHLY_CTES,
    PHARMACY_CTE,
    normalize_relation,
    month_key,
    safe_divide,
    null_safe_equals,
    total,
    union_all,
)

_PMPM = safe_divide("paid_amount", "member_months")

YEARLY_SUMMARY_CUBE = f"""
with {ENROLLED_CTES}
select *, {_PMPM} as pmpm_paid
from (
    select grouping({GROUP_KEY}, service_year)::int as rolled_up, {GROUP_KEY}, service_year, {ACTIVITY_AGGREGATES}
    from (select *, (year_month_int // 100)::int as service_year from activity)
    group by cube ({GROUP_KEY}, service_year)
)
where member_months > 0"""

ROLLING_12_MONTH_SUMMARY = f"""
with {ENROLLED_CTES},
periods as (
    select a.* replace (p.year_month_int as year_month_int)
    from (select distinct {GROUP_MONTH_KEY}, month_no from covered) p
    join activity a on {null_safe_equals("a", "p", GROUP_KEY)} and a.month_no between p.month_no - 11 and p.month_no
)
select {GROUP_MONTH_KEY}, months_covered, member_months, members, claims, members_with_claims, paid_amount,
    {_PMPM} as pmpm_paid
from (
    select {GROUP_MONTH_KEY}, count(distinct month_no)::int as months_covered, {ACTIVITY_AGGREGATES} from periods group by all
)"""

SUMMARY_PERIOD_CHANGES = f"""
with {MONTHLY_CTES},
measures as (
    select *, {_PMPM} as pmpm, {safe_divide("claims", "member_months")} as claim_use,
        {safe_divide("paid_amount", "claims")} as price
    from monthly
)
select t.data_source, t.payer, t.plan, t.year_month_int, t.pmpm as pmpm_paid,
    {safe_divide("t.pmpm", "m.pmpm")} as pmpm_month_ratio, {safe_divide("t.pmpm", "y.pmpm")} as pmpm_year_ratio,
    {safe_divide("t.claim_use", "y.claim_use")} as use_year_ratio, {safe_divide("t.price", "y.price")} as price_year_ratio
from measures t
left join measures m on {null_safe_equals("m", "t", GROUP_KEY)} and m.month_no = t.month_no - 1
left join measures y on {null_safe_equals("y", "t", GROUP_KEY)} and y.month_no = t.month_no - 12"""

# Scale by 400 (quarter cents) so the median and the median absolute deviation are both integers.
_METRIC_SERIES = union_all(
    f"select {GROUP_MONTH_KEY}, '{metric}' as metric, ({metric} * 400)::hugeint as v from every_month"
    for metric in ("member_months", "claim_lines", "paid_amount")
)

MONTHLY_METRIC_OUTLIERS = f"""
with {MONTHLY_CTES},
centred as (select *, median(v) over (partition by {GROUP_KEY}, metric) as middle from ({_METRIC_SERIES})),
spread as (select *, median(abs(v - middle)) over (partition by {GROUP_KEY}, metric) as deviation from centred)
select {GROUP_KEY}, metric, year_month_int, v / 400 as metric_value, middle / 400 as median_value,
    deviation / 400 as median_deviation
from spread where abs(v - middle) > 5 * deviation"""

PMPM_TREND_FORECAST = f"""
with {MONTHLY_CTES},
points as (select {GROUP_KEY}, month_no as x, {_PMPM} as y, unnest(range(member_months)) as copy from monthly),
fits as (
    select {GROUP_KEY}, count(distinct x)::int as months_fitted, max(x) as last_x, regr_slope(y, x) as monthly_slope,
        avg(x) as mean_x, avg(y) as mean_y
    from points group by all having months_fitted >= 12
)
select {GROUP_KEY}, {month_key("x")} as year_month_int, months_fitted, monthly_slope,
    mean_y + monthly_slope * (x - mean_x) as forecast_pmpm
from (select *, last_x + unnest(range(1, 7)) as x from fits)"""

TOTAL_COST_PMPM = f"""
with {ENROLLED_CTES}, {PHARMACY_CTE},
all_rows as (
    select {GROUP_MONTH_KEY}, 'enrollment' as kind, null as paid_amount from covered
    union all
    select {GROUP_MONTH_KEY}, case when claim_type in ('institutional', 'professional') then claim_type else 'other' end,
        paid_amount
    from enrolled
    union all
    select {GROUP_MONTH_KEY}, 'pharmacy', paid_amount from {normalize_relation("pharmacy")} l where {IS_COVERED}
)
select *, {safe_divide("total_paid", "member_months")} as pmpm_total
from (
    select {GROUP_MONTH_KEY}, count(*) filter (kind = 'enrollment') as member_months,
        {total("paid_amount", "kind = 'institutional'")} as institutional_paid,
        {total("paid_amount", "kind = 'professional'")} as professional_paid,
        {total("paid_amount", "kind = 'other'")} as other_medical_paid,
        {total("paid_amount", "kind = 'pharmacy'")} as pharmacy_paid,
        {total("paid_amount")} as total_paid
    from all_rows group by all
)"""

MEMBER_COST_CONCENTRATION = f"""
with {ENROLLED_CTES},
costs as (
    select data_source, (year_month_int // 100)::int as service_year, person_id, {total("paid_amount")} as cost
    from activity where person_id is not null group by all
),
ranked as (
    select *, row_number() over (feed_year order by cost desc) as place, count(*) over feed_year as n,
        sum(cost) over feed_year as all_costs
    from costs window feed_year as (partition by data_source, service_year)
)
select data_source, service_year, top_percent, count(*) as members, {total("cost")} as paid_amount,
    min(cost) as lowest_cost, {safe_divide("sum(cost)", "max(all_costs)")} as paid_share
from (select *, unnest([1, 5, 10, 50]) as top_percent from ranked)
where (place - 1) * 100 < n * top_percent
group by all"""

_LAGGED_CTES = f"""{CALENDAR_CTES}, {CORE_CTE},
lagged as (
    select *, (year(paid_date) * 12 + month(paid_date) - month_no)::int as lag_months from core where lag_months >= 0
)"""

CLAIM_LAG_TRIANGLE = f"""
with {_LAGGED_CTES}
select *,
    (sum(paid_amount) over (partition by data_source, year_month_int order by lag_months))::decimal(28,2)
        as cumulative_paid
from (
    select data_source, year_month_int, lag_months, count(*) as claim_lines, {total("paid_amount")} as paid_amount
    from lagged where paid_date in (select full_date from days) group by all
)"""

COMPLETED_PAID_ESTIMATE = f"""
with {_LAGGED_CTES},
known as (select *, (2024 * 12 + 12 - month_no)::int as age_months from lagged where paid_date <= '2024-12-31'),
growth as (
    select data_source, k, {total("paid_amount", "age_months > k and lag_months <= k")} as paid_before,
        {total("paid_amount", "age_months > k and lag_months <= k + 1")} as paid_after
    from (select *, unnest(range(12)) as k from known) group by all
),
developed as (
    select m.*, coalesce((
        select product({safe_divide("paid_after", "paid_before")}) from growth g
        where {null_safe_equals("g", "m", "data_source")} and k >= age_months and paid_before > 0 and paid_after > 0
    ), 1) as development_factor
    from (
        select data_source, year_month_int, age_months, {total("paid_amount")} as paid_to_date from known group by all
    ) m
)
select *, paid_to_date::double * development_factor as estimated_paid from developed"""
