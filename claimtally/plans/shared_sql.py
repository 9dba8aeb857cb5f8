"""Common table expressions and SQL helpers shared by the DuckDB reference queries.

They are deliberately simple, with a calendar join and one branch per field, and share no code with the operators.
"""

from collections.abc import Iterable

# Each rule is (field name, required claim type, SQL expression for the code system).
MEDICAL_FIELD_RULES = (
    (
        "drg_code",
        "institutional",
        "case drg_code_type when 'ms-drg' then 'ms_drg' when 'apr-drg' then 'apr_drg' end",
    ),
    ("revenue_center_code", "institutional", "'revenue_center'"),
    ("hcpcs_code", None, "'hcpcs_level_2'"),
    ("diagnosis_code_1", None, "'icd_10_cm'"),
    ("diagnosis_code_2", None, "'icd_10_cm'"),
    ("diagnosis_code_3", None, "'icd_10_cm'"),
    ("procedure_code_1", "institutional", "'icd_10_pcs'"),
    ("procedure_code_2", "institutional", "'icd_10_pcs'"),
    ("procedure_code_3", "institutional", "'icd_10_pcs'"),
    ("discharge_disposition_code", "institutional", "'discharge_disposition'"),
    ("admit_source_code", "institutional", "'admit_source'"),
    ("admit_type_code", "institutional", "'admit_type'"),
    ("bill_type_code", "institutional", "'bill_type'"),
    ("place_of_service_code", "professional", "'place_of_service'"),
    ("rendering_npi", None, "'provider'"),
    ("billing_npi", None, "'provider'"),
    ("facility_npi", None, "'provider'"),
)

GROUP_KEY = "data_source, payer, plan"
GROUP_MONTH_KEY = f"{GROUP_KEY}, year_month_int"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``union all``."""
    return "\nunion all\n".join(queries)


def null_safe_equals(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two relations on the given columns."""
    return " and ".join(
        f"{left}.{name} is not distinct from {right}.{name}"
        for name in columns.split(", ")
    )


def total(amount_expr: str, condition: str = "true") -> str:
    """Build a decimal sum of the amounts in rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount_expr}) filter ({condition}), 0)::decimal(28,2)"


def sum_or_zero(count_expr: str, condition: str = "true") -> str:
    """Build a bigint sum of the counts in rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({count_expr}) filter ({condition}), 0)::bigint"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a double-precision division that returns null when the denominator is zero."""
    return f"({numerator})::double / nullif(({denominator})::double, 0)"


def month_key(month_index: str) -> str:
    """Build an expression that converts a month index (``year * 12 + month``) to YYYYMM."""
    return f"(({month_index} - 1) // 12 * 100 + ({month_index} - 1) % 12 + 1)::int"


CALENDAR_CTES = """
days as (select *, year(full_date) * 12 + month(full_date) as month_no from ref_calendar),
months as (select distinct year_month_int, year_month, month_no from days)"""

ENROLLMENT_CTE = """
enrollment as (
    select e.* exclude (year_month), m.year_month_int, m.month_no
    from member_months e join months m on m.year_month_int = try_cast(replace(trim(e.year_month, ' '), '-', '') as int)
)"""


def _lines(
    cte_name: str, table: str, date_column: str, fallback_date_column: str
) -> str:
    return f"""
{cte_name} as (
    select l.*, d.year_month_int, d.year_month, d.month_no
    from (select *, coalesce({date_column}::date, {fallback_date_column}::date) as service_date from {table}) l
    left join days d on d.full_date = l.service_date
)"""


CORE_CTE = _lines(
    "core", "core_medical_claim", "claim_line_start_date", "claim_start_date"
)
MEDICAL_CTE = _lines(
    "medical", "input_medical_claim", "claim_line_start_date", "claim_start_date"
)
PHARMACY_CTE = _lines(
    "pharmacy", "input_pharmacy_claim", "dispensing_date", "paid_date"
)


def normalize_relation(relation: str) -> str:
    """Build a subquery that drops rows missing a data source or month and converts empty payers and plans to null."""
    return f"""(select * replace (nullif(payer, '') as payer, nullif(plan, '') as plan)
        from {relation} where data_source is not null and year_month_int is not null)"""


COVERED_CTES = (
    f"{CALENDAR_CTES}, {ENROLLMENT_CTE}, covered as {normalize_relation('enrollment')}"
)

IS_COVERED = f"exists (select 1 from covered c where c.person_id = l.person_id and {null_safe_equals('c', 'l', GROUP_MONTH_KEY)})"

ENROLLED_CTES = f"""{COVERED_CTES}, {CORE_CTE},
judged as (select l.*, {IS_COVERED} as is_enrolled from {normalize_relation("core")} l),
enrolled as (select * from judged where is_enrolled),
activity as (
    select {GROUP_MONTH_KEY}, month_no, person_id, false as is_line, null as claim_id, null as paid_amount from covered
    union all
    select {GROUP_MONTH_KEY}, month_no, person_id, true, claim_id, paid_amount from enrolled
)"""

ACTIVITY_AGGREGATES = f"""
    count(*) filter (not is_line) as member_months,
    count(distinct person_id) filter (not is_line) as members,
    count(distinct (data_source, claim_id)) filter (claim_id is not null) as claims,
    count(*) filter (is_line) as claim_lines,
    {total("paid_amount")} as paid_amount,
    count(distinct person_id) filter (is_line) as members_with_claims"""

MONTHLY_CTES = f"""{ENROLLED_CTES},
monthly as (select {GROUP_MONTH_KEY}, month_no, {ACTIVITY_AGGREGATES} from activity group by all),
every_month as (
    select s.data_source, s.payer, s.plan, m.year_month_int, m.year_month,
        coalesce(member_months, 0) as member_months, coalesce(members, 0) as members, coalesce(claims, 0) as claims,
        coalesce(claim_lines, 0) as claim_lines, coalesce(paid_amount, 0)::decimal(28,2) as paid_amount,
        coalesce(members_with_claims, 0) as members_with_claims
    from (select {GROUP_KEY}, min(month_no) as low, max(month_no) as high from monthly group by all) s
    join months m on m.month_no between low and high
    left join monthly x on {null_safe_equals("x", "s", GROUP_KEY)} and x.month_no = m.month_no
)"""

SUMMARY_RATIOS = f"""
    {safe_divide("members_with_claims", "member_months")} as pct_members_with_claims,
    {safe_divide("1000 * claims", "member_months")} as claims_per_1000,
    {safe_divide("paid_amount", "member_months")} as pmpm_paid,
    {safe_divide("paid_amount", "claims")} as avg_paid_per_claim"""

LISTED_CODES_CTE = """
listed as (
    select code_system, code, count(*) as listings
    from (
        select code_system, code from code_sets
        union all select 'provider', npi from provider_registry
        union all select 'ndc', ndc from ndc_codes
    )
    group by all
)"""

_LINE_COLUMNS = (
    f"{GROUP_MONTH_KEY}, year_month, month_no, service_date, claim_id, claim_line_number, person_id, paid_amount, "
    "ingest_datetime"
)
_MEDICAL_CODES = union_all(
    f"""select {_LINE_COLUMNS}, line_no, claim_type, billing_npi, '{name}' as field_name, {code_system} as code_system,
        {name} as code, {f"(claim_type is null or claim_type = '{claim_type}')" if claim_type else "true"} as applies
    from numbered"""
    for name, claim_type, code_system in MEDICAL_FIELD_RULES
)

CODES_CTES = f"""{MEDICAL_CTE}, {PHARMACY_CTE}, {LISTED_CODES_CTE},
numbered as materialized (select *, row_number() over () as line_no from medical),
codes as (
    select o.*, coalesce(listings, 0) as listings,
        case when not applies then 'not_applicable' when coalesce(o.code, '') = '' then 'null'
            when listings > 0 then 'valid' else 'invalid' end as status
    from (
        {_MEDICAL_CODES}
        union all
        select {_LINE_COLUMNS}, null, null, null, 'ndc_code', 'ndc', ndc_code, true from pharmacy
    ) o
    left join listed l on l.code_system = o.code_system and l.code = o.code
),
medical_codes as (select * from codes where field_name <> 'ndc_code')"""

STATUS_CTES = f"{CALENDAR_CTES}, {CODES_CTES}"

VALIDITY_RATES = f"""
    {safe_divide("valid_claim_lines", "claim_lines_total")} as valid_rate,
    {safe_divide("invalid_claim_lines", "claim_lines_total")} as invalid_rate,
    {safe_divide("null_claim_lines", "claim_lines_total")} as null_rate,
    {safe_divide("not_applicable_claim_lines", "claim_lines_total")} as not_applicable_rate,
    {safe_divide("valid_claim_lines", "applicable_claim_lines")} as valid_rate_applicable"""


def aggregate_validity_by(
    grouping_columns: str, weight: str = "greatest(listings, 1)"
) -> str:
    """Build a query for status counts and rates of ``codes`` by ``grouping_columns``, weighted by ``weight``."""
    return f"""
select *, {VALIDITY_RATES}
from (
    select {grouping_columns},
        {sum_or_zero(weight)} as claim_lines_total,
        {sum_or_zero(weight, "applies")} as applicable_claim_lines,
        {sum_or_zero(weight, "status = 'valid'")} as valid_claim_lines,
        {sum_or_zero(weight, "status = 'invalid'")} as invalid_claim_lines,
        {sum_or_zero(weight, "status = 'null'")} as null_claim_lines,
        {sum_or_zero(weight, "not applies")} as not_applicable_claim_lines
    from codes
    where year_month_int is not null
    group by all
)"""


VALIDITY = f"with {STATUS_CTES} {aggregate_validity_by(f'{GROUP_MONTH_KEY}, year_month, field_name')}"


def group_month_join_condition(left: str, right: str) -> str:
    """Build a join condition on feed, month, payer and plan, treating null and empty payers or plans as equal."""
    equality_conditions = [
        f"{left}.{name} = {right}.{name}" for name in ("data_source", "year_month_int")
    ]
    null_safe_conditions = [
        f"nullif({left}.{name}, '') is not distinct from nullif({right}.{name}, '')"
        for name in ("payer", "plan")
    ]
    return " and ".join(equality_conditions + null_safe_conditions)


COUNTED_LINES_CTES = f"""{CALENDAR_CTES}, {ENROLLMENT_CTE}, {CORE_CTE},
counted as (
    select * from (
        select l.*, (
            select count(distinct (e.payer, e.plan)) from enrollment e
            where e.person_id = l.person_id and {group_month_join_condition("e", "l")}
        )::int as times_counted
        from core l
    )
    where times_counted > 0
)"""

SUMMARY = f"""
with {COUNTED_LINES_CTES},
membership as (
    select {GROUP_MONTH_KEY}, count(*) as member_months, count(distinct person_id) as members from enrollment group by all
),
spending as (
    select {GROUP_MONTH_KEY}, count(distinct claim_id) as claims, {sum_or_zero("times_counted")} as claim_lines,
        {total("paid_amount::decimal(28,2) * times_counted")} as paid_amount
    from counted group by all
),
claimants as (
    select {GROUP_MONTH_KEY}, count(distinct person_id) as members_with_claims
    from enrollment e
    where exists (select 1 from counted l where l.person_id = e.person_id and {group_month_join_condition("e", "l")})
    group by all
),
spans as (
    select {GROUP_KEY}, min(year_month_int) as low, max(year_month_int) as high
    from (select * from membership union all by name select * from spending)
    group by all
),
figures as (
    select s.*, coalesce(member_months, 0) as member_months, coalesce(members, 0) as members,
        coalesce(claims, 0) as claims, coalesce(claim_lines, 0) as claim_lines,
        coalesce(paid_amount, 0)::decimal(28,2) as paid_amount, coalesce(members_with_claims, 0) as members_with_claims
    from (select {GROUP_MONTH_KEY}, year_month from spans join months on year_month_int between low and high) s
    left join membership on {group_month_join_condition("membership", "s")}
    left join spending on {group_month_join_condition("spending", "s")}
    left join claimants on {group_month_join_condition("claimants", "s")}
)
select *, {SUMMARY_RATIOS} from figures"""
