"""Repair malformed codes on claim lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimtally.functions.codes import zero_pad_code, normalize_code
from claimtally.functions.expressions import literal, alias_exprs
from claimtally.functions.fields import CodeField
from claimtally.operators.code_lookup import (
    CODE_KEYS,
    count_invalid_codes,
    with_code_values,
    with_match_counts,
)
from claimtally.operators.groups import CLAIM_LINE_KEY
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize


def build_code_repairs(
    lines: DataFrame, code_lists: CodeLists, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each invalid code's line count and ``repaired_code``, which is empty unless the repair is in the code list.

    A repair strips punctuation and spaces, converts to uppercase and restores missing leading zeros.
    """
    candidates = (
        count_invalid_codes(lines, code_lists, [*group_cols, *CODE_KEYS])
        .withColumnRenamed("code", "written")
        .selectExpr("*", f"{normalize_code('written')} as bare")
        .selectExpr("*", f"nullif({zero_pad_code('bare', 'code_system')}, '') as code")
    )
    return with_match_counts(candidates, code_lists).selectExpr(
        *group_cols,
        "code_system",
        "written as code",
        "if(listings > 0, code, '') as repaired_code",
        "claim_lines",
    )


def apply_code_repairs(
    lines: DataFrame, repairs: DataFrame, fields: Sequence[CodeField]
) -> DataFrame:
    """Apply the materialized output of :func:`build_code_repairs` to the applicable fields of coded lines.

    Adds ``changes``, ``repaired_fields`` (the number of changes) and ``invalid_fields`` (the number still invalid).
    The lookup is materialized once, so downstream queries read only the columns they need.
    """
    repair_cols = {field.name: f"{field.name}_repaired_code" for field in fields}
    applicable_repairs = {
        repair_cols[f.name]: expr(
            f"if({f.is_in('applicable_fields')}, {repair_cols[f.name]}, null)"
        )
        for f in fields
    }
    lines_with_repairs = materialize(
        with_code_values(lines, repairs, "repaired_code", fields).withColumns(
            applicable_repairs
        )
    )

    def change_struct_sql(field_name: str, repair_col: str) -> str:
        return f"struct({literal(field_name)} as field_name, {field_name} as old_code, {repair_col} as new_code)"

    # Use array filters because one term per field would generate a method too large for the JVM to compile.
    def count_fields_sql(condition: str) -> str:
        return f"size(filter(array({', '.join(repair_cols.values())}), repair -> repair {condition}))"

    changes_expr = f"filter(array({', '.join(change_struct_sql(*entry) for entry in repair_cols.items())}), entry -> entry.new_code <> '')"
    audit_cols = alias_exprs(
        changes=changes_expr,
        repaired_fields=count_fields_sql("<> ''"),
        invalid_fields=count_fields_sql("= ''"),
    )
    corrections = {
        field_name: expr(f"if({repair_col} <> '', {repair_col}, {field_name})")
        for field_name, repair_col in repair_cols.items()
    }
    return lines_with_repairs.select("*", *audit_cols).withColumns(corrections)


def build_change_log(repaired_lines: DataFrame) -> DataFrame:
    """Return one row per :func:`apply_code_repairs` change: the line key, ``field_name``, ``old_code`` and ``new_code``."""
    return repaired_lines.filter("repaired_fields > 0").selectExpr(
        *CLAIM_LINE_KEY, "inline(changes)"
    )
