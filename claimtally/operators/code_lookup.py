"""Validate claim line codes against the code lists.

For aggregates, lines are read once and unpivoted, so all fields share a single join. Nearly every code is valid, so
callers filter to the exceptions right after that join, leaving little to aggregate or shuffle. For line-level
results, lines stay in wide format and each field is looked up in its own list.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from claimtally.functions.dates import MEDICAL_SERVICE_DATE, PHARMACY_SERVICE_DATE
from claimtally.functions.expressions import to_sql_literals, alias_exprs
from claimtally.functions.fields import (
    ALL_FIELDS,
    CODE_SYSTEMS,
    MEDICAL_FIELDS,
    PHARMACY_FIELDS,
    CodeField,
    applicable_medical_fields_mask,
    drg_system,
    field_bitmask,
    populated_fields_mask,
)
from claimtally.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    split_join_chain,
    lookup_join,
    salted_join,
    broadcast_or_salted_join,
    union_by_name,
)
from claimtally.operators.key_filter import key_filter, split_by_filter
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize

CODE_KEYS = ("code", "code_system")

IS_CHECKED = "(applies and code <> '')"
IS_INVALID = f"({IS_CHECKED} and listings = 0)"
IS_LINE_ROW = "(field_bit = 0)"
# Field name, bit and code system of the sentinel row that represents a whole line.
_LINE_SLOT = (None, 0, "")

# Maps each measure column to its aggregate function.
Measures = Mapping[str, str]
LINE_COUNT: Measures = {"claim_lines": "sum"}


def prepare_coded_lines(
    medical: DataFrame | None = None, pharmacy: DataFrame | None = None
) -> DataFrame:
    """Convert source claim lines to the schema used for code validation.

    Adds ``service_date``, ``claim_lines`` (always 1) and three field bitmasks: ``own_fields`` (defined for this line
    type, medical or pharmacy), ``applicable_fields`` (expected for its claim type) and ``filled_fields`` (populated
    with a code). Fields of the other line type are null.
    """

    def prepare_lines(
        lines: DataFrame,
        fields: Sequence[CodeField],
        service_date: str,
        applicable_mask: str | int,
    ) -> DataFrame:
        null_columns = [field.name for field in ALL_FIELDS if field not in fields]
        return lines.drop(*set(null_columns).intersection(lines.columns)).selectExpr(
            "*",
            *(f"string(null) as {name}" for name in null_columns),
            f"{service_date} as service_date",
            "1L as claim_lines",
            f"{field_bitmask(fields)} as own_fields",
            f"{applicable_mask} as applicable_fields",
            f"{populated_fields_mask(fields)} as filled_fields",
        )

    sources = [
        (
            medical,
            MEDICAL_FIELDS,
            MEDICAL_SERVICE_DATE,
            applicable_medical_fields_mask(),
        ),
        (
            pharmacy,
            PHARMACY_FIELDS,
            PHARMACY_SERVICE_DATE,
            field_bitmask(PHARMACY_FIELDS),
        ),
    ]
    return union_by_name(
        *(prepare_lines(lines, *args) for lines, *args in sources if lines is not None)
    )


def unpivot_codes(
    lines: DataFrame,
    passthrough_columns: Sequence[str],
    fields: Sequence[CodeField] = ALL_FIELDS,
    line_rows: bool = False,
) -> DataFrame:
    """Return one row per coded line and field: ``field_name``, ``field_bit``, ``code_system``, ``code``, ``applies``.

    The ``passthrough_columns`` are repeated on each row. With ``line_rows``, every line also emits a sentinel row
    with no field (see ``IS_LINE_ROW``), so that lines can be counted in the same pass.
    """
    field_specs = [(field.name, field.bit, field.system) for field in fields] + (
        [_LINE_SLOT] if line_rows else []
    )
    # Explode only the codes and look up each field's metadata by position.
    codes = ", ".join(column or "null" for column, _, _ in field_specs)
    name, bit, system = (
        f"array({to_sql_literals(values)})[slot]"
        for values in zip(*field_specs, strict=True)
    )
    if any(field.system is None for field in fields):
        system = f"coalesce({system}, {drg_system()})"
    unpivoted = lines.selectExpr("*", f"posexplode(array({codes})) as (slot, code)")
    return unpivoted.selectExpr(
        *passthrough_columns,
        f"{name} as field_name",
        f"{bit} as field_bit",
        f"{system} as code_system",
        "code",
        f"(applicable_fields & {bit}) <> 0 as applies",
    )


def with_match_counts(
    codes: DataFrame,
    code_lists: CodeLists,
    condition: str = "true",
    measures: Measures | None = None,
) -> DataFrame:
    """Add ``listings``, the number of times each row's code appears in its code list, and filter by ``condition``.

    Lists known to be small are broadcast, and larger ones use a shuffle join. Rows that differ only in their
    ``measures`` are pre-aggregated before that join, so callers must aggregate the result with the same functions.
    """
    small_systems = [
        system for system in CODE_SYSTEMS if system not in code_lists.large_systems
    ]
    small_lists = code_lists.listings.filter(col("code_system").isin(small_systems))
    joined = codes.join(broadcast(small_lists), list(CODE_KEYS), "left").fillna(
        {"listings": 0}
    )
    if code_lists.large_systems:
        joined = _with_large_list_match_counts(joined, code_lists, condition, measures)
    return joined.filter(condition)


def _with_large_list_match_counts(
    codes: DataFrame, code_lists: CodeLists, condition: str, measures: Measures | None
) -> DataFrame:
    """Fill in ``listings`` from the large lists, after dropping rows already known to fail ``condition``."""
    needs_lookup = f"(code_system in ({to_sql_literals(code_lists.large_systems)}) and code is not null)"
    pending = codes.filter(f"({condition}) or {needs_lookup}")
    if measures:
        pending = aggregate_measures(
            pending,
            [column for column in pending.columns if column not in measures],
            measures,
        )
    # To avoid skew, rows that need no lookup, such as those with a null code, get salted join keys that never match.
    join_keys = {
        "lookup_code": f"if({needs_lookup}, code, string(spark_partition_id()))",
        "lookup_system": f"if({needs_lookup}, code_system, null)",
    }
    large_lists = (
        code_lists.listings.filter(needs_lookup)
        .select(*CODE_KEYS, "listings")
        .toDF(*join_keys, "large_listings")
    )
    return (
        lookup_join(
            pending.select("*", *alias_exprs(**join_keys)), large_lists, list(join_keys)
        )
        .withColumn("listings", expr("coalesce(large_listings, listings)"))
        .drop("large_listings", *join_keys)
    )


def aggregate_measures(
    df: DataFrame, group_by: Sequence[str], measures: Measures
) -> DataFrame:
    """Group by the ``group_by`` columns and apply each measure's aggregate function."""
    return df.groupBy(*group_by).agg(
        *alias_exprs(
            **{column: f"{agg_func}({column})" for column, agg_func in measures.items()}
        )
    )


def get_lines_and_invalid_codes(
    lines: DataFrame,
    code_lists: CodeLists,
    passthrough_columns: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Return invalid medical :func:`unpivot_codes` rows plus an ``IS_LINE_ROW`` row per line, for aggregation."""
    codes = unpivot_codes(
        lines, [*passthrough_columns, *measures], MEDICAL_FIELDS, line_rows=True
    )
    return with_match_counts(
        codes.filter(f"{IS_LINE_ROW} or {IS_CHECKED}"),
        code_lists,
        "listings = 0",
        measures,
    )


def count_invalid_codes(
    lines: DataFrame,
    code_lists: CodeLists,
    group_by: Sequence[str],
    fields: Sequence[CodeField] = ALL_FIELDS,
    measures: Measures = LINE_COUNT,
) -> DataFrame:
    """Aggregate invalid codes. ``group_by`` may include line columns, ``field_name``, ``code_system`` or ``code``."""
    passthrough_columns = [
        column for column in group_by if column not in ("field_name", *CODE_KEYS)
    ]
    codes = unpivot_codes(lines, [*passthrough_columns, *measures], fields).filter(
        IS_CHECKED
    )
    return aggregate_measures(
        with_match_counts(codes, code_lists, "listings = 0", measures),
        group_by,
        measures,
    )


def with_invalid_fields(
    lines: DataFrame,
    code_lists: CodeLists,
    fields: Sequence[CodeField] = MEDICAL_FIELDS,
) -> DataFrame:
    """Add the ``invalid_fields`` bitmask to each coded line.

    To avoid shuffling lines against a list that is too large to broadcast, the distinct codes in use are validated
    first. Only the few invalid ones are joined back: broadcast if they fit, otherwise with hot keys salted.
    """
    large_list_fields = _get_large_list_fields(fields, code_lists)
    flagged = lines
    if large_list_fields:
        invalid_codes = materialize(
            _get_distinct_invalid_codes(
                lines, code_lists, large_list_fields
            ).selectExpr(*CODE_KEYS, "true as unlisted")
        )
        flagged = with_code_values(
            flagged, invalid_codes, "unlisted", large_list_fields
        )
    small_list_fields = [field for field in fields if field not in large_list_fields]
    flagged = flagged.select(
        "*",
        *alias_exprs(
            **{f"{field.name}_system": field.line_system for field in small_list_fields}
        ),
    )
    flagged = flagged.withColumns(
        {
            f"{field.name}_unlisted": ~_is_in_code_list(field, code_lists)
            for field in small_list_fields
        }
    )
    unlisted_mask = " | ".join(
        f"if({field.name}_unlisted, {field.bit}, 0)" for field in fields
    )
    return flagged.select(
        *lines.columns,
        *alias_exprs(
            invalid_fields=f"({unlisted_mask}) & applicable_fields & filled_fields"
        ),
    )


def with_code_values(
    lines: DataFrame,
    lookup_table: DataFrame,
    value_column: str,
    fields: Sequence[CodeField],
) -> DataFrame:
    """Add ``<field>_<value_column>`` for each field from a materialized lookup table that is unique on ``CODE_KEYS``.

    A shuffle is used only for fields whose subset of the table is too large to broadcast, and only for lines that
    may have a code in such a subset.
    """

    def get_lookup_subset(field: CodeField) -> DataFrame:
        return lookup_table.filter(
            f"coalesce(code_system in ({to_sql_literals(field.systems)}), {field.system is None})"
        )

    subsets = {field.system: get_lookup_subset(field) for field in fields}
    large_systems = (
        ()
        if fits_broadcast(lookup_table)
        else [
            system for system, subset in subsets.items() if not fits_broadcast(subset)
        ]
    )
    shuffle_fields = [field for field in fields if field.system in large_systems]
    broadcast_fields = [field for field in fields if field not in shuffle_fields]

    def join_values(df: DataFrame, lookup_fields: Sequence[CodeField]) -> DataFrame:
        joined = df
        for join_count, field in enumerate(lookup_fields):
            join_keys = {"code": field.name} | (
                {}
                if field.system
                else {"code_system": f"coalesce({field.line_system}, '')"}
            )
            keyed = split_join_chain(joined, join_count).select(
                "*", *alias_exprs(**join_keys)
            )
            subset = subsets[field.system].fillna({"code_system": ""})
            values = subset.selectExpr(
                *join_keys, f"{value_column} as {field.name}_{value_column}"
            )
            if field in shuffle_fields:
                hot_keys = find_hot_keys(
                    df.select(*alias_exprs(**join_keys)), list(join_keys)
                )
                joined = salted_join(
                    keyed, values, list(join_keys), spread=hot_keys
                ).drop(*join_keys)
            else:
                joined = keyed.join(broadcast(values), list(join_keys), "left").drop(
                    *join_keys
                )
        return joined

    if not shuffle_fields:
        return join_values(lines, broadcast_fields)
    bitmap = materialize(
        key_filter(
            union_by_name(*(subsets[system] for system in large_systems)),
            "xxhash64(code)",
        )
    )
    candidate_lines, other_lines = split_by_filter(
        lines, bitmap, [f"xxhash64({field.name})" for field in shuffle_fields]
    )
    # Run the shuffle joins first, while the rows are narrowest.
    return union_by_name(
        join_values(candidate_lines, shuffle_fields + broadcast_fields),
        join_values(other_lines, broadcast_fields),
    )


def get_invalid_code_occurrences(
    lines: DataFrame, code_lists: CodeLists, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`unpivot_codes` rows whose field is applicable and holds a code missing from its code list.

    Each task holds one lookup table rather than one per field: the small lists, or the large lists' invalid codes.
    """

    def get_codes_to_validate(fields: Sequence[CodeField]) -> DataFrame:
        return unpivot_codes(lines, passthrough_columns, fields).filter(IS_CHECKED)

    large_list_fields = _get_large_list_fields(ALL_FIELDS, code_lists)
    invalid_dfs = []
    if small_list_fields := [
        field for field in ALL_FIELDS if field not in large_list_fields
    ]:
        invalid_dfs.append(
            get_codes_to_validate(small_list_fields).join(
                broadcast(_get_entries_for_fields(small_list_fields, code_lists)),
                list(CODE_KEYS),
                "left_anti",
            )
        )
    if large_list_fields:
        invalid_codes = materialize(
            _get_distinct_invalid_codes(lines, code_lists, large_list_fields)
        )
        invalid_dfs.append(
            broadcast_or_salted_join(
                get_codes_to_validate(large_list_fields),
                invalid_codes,
                CODE_KEYS,
                "left_semi",
            )
        )
    return union_by_name(*invalid_dfs)


def _get_distinct_invalid_codes(
    lines: DataFrame, code_lists: CodeLists, fields: Sequence[CodeField]
) -> DataFrame:
    """Return the distinct invalid codes in the given fields.

    Used and listed codes are unioned into a single aggregation, so each task holds a code once, however many fields
    use it, and needs no sort.
    """
    used_codes = (
        unpivot_codes(lines, (), fields)
        .filter(IS_CHECKED)
        .selectExpr(*CODE_KEYS, "false as is_listed")
    )
    listed_codes = _get_entries_for_fields(fields, code_lists).selectExpr(
        *CODE_KEYS, "true as is_listed"
    )
    return (
        aggregate_measures(
            union_by_name(used_codes, listed_codes), CODE_KEYS, {"is_listed": "max"}
        )
        .filter("not is_listed")
        .select(*CODE_KEYS)
    )


def _get_entries_for_fields(
    fields: Sequence[CodeField], code_lists: CodeLists
) -> DataFrame:
    return code_lists.entries.filter(
        col("code_system").isin([name for field in fields for name in field.systems])
    )


def _get_large_list_fields(
    fields: Sequence[CodeField], code_lists: CodeLists
) -> list[CodeField]:
    return [
        field
        for field in fields
        if set(field.systems).intersection(code_lists.large_systems)
    ]


def _is_in_code_list(field: CodeField, code_lists: CodeLists) -> Column:
    """Check whether a line's code is in the broadcast code list named by its ``<field>_system`` column."""
    entries = (
        code_lists.entries.filter(col("code_system").isin(*field.systems))
        .select(*CODE_KEYS)
        .toDF("_code", "_system")
    )
    code, system = (
        col(column).outer() for column in (field.name, f"{field.name}_system")
    )
    return (
        broadcast(entries)
        .filter((col("_code") == code) & (col("_system") == system))
        .exists()
    )
