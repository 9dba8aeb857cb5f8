"""Code validity: counts of lines with a valid, invalid, missing or not-applicable code in each field.

A field's status on a line is determined by the first matching rule:

* ``not_applicable``: the field belongs to another claim type;
* ``null``: the code is null or empty;
* ``valid``: the code has an exact match in the field's code list;
* ``invalid``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimtally.functions.dates import month_label
from claimtally.functions.expressions import literal, to_money, alias_exprs, ratio
from claimtally.functions.fields import (
    ALL_FIELDS,
    MEDICAL_FIELDS,
    PHARMACY_FIELDS,
    CodeField,
)
from claimtally.operators.code_lookup import (
    IS_INVALID,
    IS_LINE_ROW,
    unpivot_codes,
    aggregate_measures,
    with_invalid_fields,
    with_match_counts,
)
from claimtally.operators.groups import (
    CLAIM_LINE_KEY,
    GROUP_MONTH_KEY,
    filter_lines_to_calendar,
)
from claimtally.sources.calendar import Calendar
from claimtally.sources.code_lists import CodeLists

STATUSES = ("valid", "invalid", "null", "not_applicable")

VALIDITY_KEY = (*GROUP_MONTH_KEY, "year_month", "field_name")
VALIDITY_COUNTS = (
    "claim_lines_total",
    "applicable_claim_lines",
    *(f"{status}_claim_lines" for status in STATUSES),
)
VALIDITY_FRACTIONS = {
    **{
        f"{status}_rate": (f"{status}_claim_lines", "claim_lines_total")
        for status in STATUSES
    },
    "valid_rate_applicable": ("valid_claim_lines", "applicable_claim_lines"),
}
VALIDITY_RATES = {
    name: ratio(*fraction) for name, fraction in VALIDITY_FRACTIONS.items()
}


def compute_monthly_validity(
    lines: DataFrame,
    code_lists: CodeLists,
    calendar: Calendar,
    per_listing: bool = True,
    group_cols: Sequence[str] = GROUP_MONTH_KEY,
) -> DataFrame:
    """Compute line counts and rates by status per field and ``group_cols`` (by default, unnormalized group and month).

    With ``per_listing``, a line whose code appears n times in the code list counts n times, as it would in a
    regular join. Otherwise every line counts once.
    """
    dated_lines = filter_lines_to_calendar(lines, calendar, "service_date")
    counts = aggregate_by_status(
        dated_lines, code_lists, group_cols, per_listing=per_listing
    )
    label_cols = (
        alias_exprs(year_month=month_label()) if "year_month_int" in group_cols else []
    )
    return counts.select(
        *group_cols,
        *label_cols,
        "field_name",
        *VALIDITY_COUNTS,
        *alias_exprs(**VALIDITY_RATES),
    )


def sum_paid_by_status(
    lines: DataFrame, code_lists: CodeLists, calendar: Calendar
) -> DataFrame:
    """Sum the paid amount by status per feed, service month and field."""
    group_cols = ("data_source", "year_month_int")
    totals = aggregate_by_status(
        filter_lines_to_calendar(lines, calendar, "service_date"),
        code_lists,
        group_cols,
        measure="paid_amount",
    )
    amounts = {
        f"{status}_paid": to_money(f"{status}_paid_amount") for status in STATUSES
    }
    return totals.select(
        *group_cols,
        "field_name",
        *alias_exprs(**amounts, total_paid=to_money("paid_amount_total")),
    )


def get_medical_line_statuses(lines: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return every medical line with a ``FIELD_status`` column for each field."""
    return with_invalid_fields(lines, code_lists).selectExpr(
        *CLAIM_LINE_KEY, "service_date", *map(_status_sql, MEDICAL_FIELDS)
    )


def get_pharmacy_line_statuses(lines: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return every pharmacy line with its NDC code and that code's status."""
    flagged_lines = with_invalid_fields(lines, code_lists, PHARMACY_FIELDS)
    return flagged_lines.selectExpr(
        *CLAIM_LINE_KEY, "service_date", "ndc_code", *map(_status_sql, PHARMACY_FIELDS)
    )


def _status_sql(field: CodeField) -> str:
    return f"""case
        when not {field.is_in("applicable_fields")} then 'not_applicable'
        when not {field.is_in("filled_fields")} then 'null'
        when {field.is_in("invalid_fields")} then 'invalid'
        else 'valid' end as {field.name}_status"""


def aggregate_by_status(
    lines: DataFrame,
    code_lists: CodeLists,
    group_cols: Sequence[str],
    fields: Sequence[CodeField] = ALL_FIELDS,
    measure: str = "claim_lines",
    per_listing: bool = False,
) -> DataFrame:
    """Sum the ``measure`` column of coded lines by status, grouped by ``group_cols`` and ``field_name``.

    Returns ``MEASURE_total``, ``applicable_MEASURE`` and one ``STATUS_MEASURE`` per status. ``valid`` is derived by
    subtracting the other three statuses from the total, which avoids aggregating a row per line and field.
    """
    field_structs = ", ".join(
        f"({literal(field.name)}, {field.bit})" for field in fields
    )
    # A line counts once via its line-level row, plus once for each duplicate of its code in the code list.
    duplicate_matches = "greatest(listings - 1, 0)" if per_listing else "0"
    per_field = (
        _aggregate_validation_results(
            lines, code_lists, group_cols, fields, measure, per_listing
        )
        .selectExpr("*", f"inline(array({field_structs})) as (field_name, bit)")
        .filter("(own_fields & bit) <> 0")
        .selectExpr(
            *group_cols,
            "field_name",
            "(applicable_fields & bit) <> 0 as applies",
            "(filled_fields & bit) <> 0 as filled",
            f"coalesce({measure}, 0) as amount",
            f"cast(if({IS_LINE_ROW}, 1, {duplicate_matches}) as int) as times",
            f"not {IS_LINE_ROW} and listings = 0 as unlisted",
        )
    )
    totals = per_field.groupBy(*group_cols, "field_name").agg(
        *alias_exprs(
            total="sum(amount * times)",
            applicable="sum(if(applies, amount * times, 0))",
            missing="sum(if(applies and not filled, amount * times, 0))",
            invalid="sum(if(unlisted, amount, 0))",
        )
    )
    return totals.selectExpr(
        *group_cols,
        "field_name",
        f"total as {measure}_total",
        f"applicable as applicable_{measure}",
        f"applicable - missing - invalid as valid_{measure}",
        f"invalid as invalid_{measure}",
        f"missing as null_{measure}",
        f"total - applicable as not_applicable_{measure}",
    )


def _aggregate_validation_results(
    lines: DataFrame,
    code_lists: CodeLists,
    group_cols: Sequence[str],
    fields: Sequence[CodeField],
    measure: str,
    per_listing: bool,
) -> DataFrame:
    """Aggregate lines by their field bitmasks, along with codes that are invalid or duplicated in the code list.

    A code-level row's bitmasks are restricted to its own field, so both row types can be processed the same way.
    """
    mask_cols = ("own_fields", "applicable_fields", "filled_fields")
    codes = (
        unpivot_codes(lines, [*group_cols, measure, *mask_cols], fields, line_rows=True)
        .filter(f"code is not null or {IS_LINE_ROW}")
        .withColumns(
            {
                name: expr(f"if({IS_LINE_ROW}, {name}, {name} & field_bit)")
                for name in mask_cols
            }
        )
    )
    row_filter = f"{IS_LINE_ROW} or {IS_INVALID}" + (
        " or listings > 1" if per_listing else ""
    )
    measures = {measure: "sum"}
    lookup_results = with_match_counts(codes, code_lists, row_filter, measures)
    return aggregate_measures(
        lookup_results, [*group_cols, "field_bit", *mask_cols, "listings"], measures
    )
