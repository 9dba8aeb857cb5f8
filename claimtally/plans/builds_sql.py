"""DuckDB reference queries for :mod:`claimtally.plans.builds`."""

from claimtally.plans.shared_sql import (
    GROUP_MONTH_KEY,
    LISTED_CODES_CTE,
    SUMMARY,
    VALIDITY,
    union_all,
)

_LAST_RUN_COLUMN = "'2025-02-01 00:00:00+00:00' as last_run"

MONTHLY_SUMMARY = f"select *, {_LAST_RUN_COLUMN} from ({SUMMARY})"

MAPPING_VALIDITY_MONTHLY = f"select *, {_LAST_RUN_COLUMN} from ({VALIDITY})"

CODE_SET_UNION = f"with {LISTED_CODES_CTE} select * from listed"

_OUTPUT_TABLE_CTES = f"""
monthly_summary as materialized (select *, null::varchar as field_name from ({SUMMARY})),
mapping_validity_monthly as materialized ({VALIDITY})"""
_GRAIN = f"{GROUP_MONTH_KEY}, field_name"
_REQUIRED_COLUMNS = {
    "monthly_summary": "data_source year_month_int year_month".split(),
    "mapping_validity_monthly": """data_source year_month_int year_month field_name claim_lines_total
        applicable_claim_lines valid_claim_lines invalid_claim_lines null_claim_lines
        not_applicable_claim_lines""".split(),
}
_RATES = (
    "valid_rate, invalid_rate, null_rate, not_applicable_rate, valid_rate_applicable"
)
_OUT_OF_BOUNDS = f"least({_RATES}) < 0 or greatest({_RATES}) > 1"

_VIOLATION_COUNTS = union_all(
    [
        *(
            f"""select '{table}', 'unique', '*', count(*)
            from (select 1 from {table} group by {_GRAIN} having count(*) > 1)"""
            for table in _REQUIRED_COLUMNS
        ),
        *(
            f"select '{table}', 'not_null', '{column}', count(*) from {table} where {column} is null"
            for table, columns in _REQUIRED_COLUMNS.items()
            for column in columns
        ),
        f"""select 'mapping_validity_monthly', 'rate_bounds', '*', count(*)
        from mapping_validity_monthly where {_OUT_OF_BOUNDS}""",
    ]
)

OUTPUT_DATA_TESTS = f"""
with {_OUTPUT_TABLE_CTES}
select *, violations = 0 as passed from ({_VIOLATION_COUNTS}) t(table_name, test_name, column_name, violations)"""

_FAILURE_CONDITIONS = [
    *((table, "unique", "count(*) > 1") for table in _REQUIRED_COLUMNS),
    *((table, "not_null", "data_source is null") for table in _REQUIRED_COLUMNS),
    ("mapping_validity_monthly", "rate_bounds", f"bool_or({_OUT_OF_BOUNDS})"),
]

OUTPUT_TEST_FAILURES = f"with {_OUTPUT_TABLE_CTES}\n" + union_all(
    f"""select '{table}' as table_name, '{test}' as test_name, {_GRAIN}, count(*) as row_count
    from {table} group by {_GRAIN} having {condition}"""
    for table, test, condition in _FAILURE_CONDITIONS
)

_FEED_ROWS = union_all(
    f"""select '{table}' as table_name, data_source, count(*) over (partition by {_GRAIN}) > 1 as is_duplicate,
        {" or ".join(f"{column} is null" for column in columns)} as has_null,
        {"false" if table == "monthly_summary" else _OUT_OF_BOUNDS} as has_bad_rate
    from {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
)

TESTED_FEED_RELEASE = f"""
with {_OUTPUT_TABLE_CTES}, marked as ({_FEED_ROWS}),
clean as (select data_source from marked group by all having not bool_or(is_duplicate or has_null or has_bad_rate))
select table_name, data_source, count(*) as row_count, count(*) filter (is_duplicate) as duplicate_rows,
    count(*) filter (has_null) as null_rows, count(*) filter (has_bad_rate) as bad_rate_rows,
    coalesce(data_source in (from clean), false) as released,
    count(*) filter (data_source in (from clean)) as released_rows, {_LAST_RUN_COLUMN}
from marked group by table_name, data_source"""
