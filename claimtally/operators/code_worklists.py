"""Worklists for mapping teams: invalid codes, failure reasons and suggested corrections."""

from pyspark.sql import DataFrame

from claimtally.functions.codes import has_valid_npi_check_digit, has_npi_format
from claimtally.functions.expressions import (
    is_populated,
    to_sql_literals,
    to_money,
    alias_exprs,
    ratio,
    sum_columns,
)
from claimtally.functions.fields import (
    DRG_SYSTEMS,
    INSTITUTIONAL,
    MEDICAL_FIELDS,
    drg_system,
    get_fields_for_systems,
)
from claimtally.operators.code_lookup import (
    CODE_KEYS,
    IS_CHECKED,
    LINE_COUNT,
    unpivot_codes,
    count_invalid_codes,
    aggregate_measures,
    with_match_counts,
)
from claimtally.operators.joins import lookup_join, union_by_name
from claimtally.operators.ranking import top_n_per_group
from claimtally.operators.repairs import build_code_repairs
from claimtally.sources.code_lists import CodeLists
from claimtally.sources.workspace import materialize

# Code systems whose codes are long enough for a match at edit distance 1 to be a likely correction.
TYPO_SYSTEMS = ("hcpcs_level_2", "icd_10_cm", "icd_10_pcs", "ndc")


def get_top_invalid_codes(
    lines: DataFrame, code_lists: CodeLists, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` invalid codes by line count per source and field, with their share of invalid lines."""
    field_key = ("data_source", "field_name")
    counts = count_invalid_codes(lines, code_lists, [*field_key, "code"])
    totals = counts.groupBy(*field_key).agg(
        *alias_exprs(invalid_lines="sum(claim_lines)")
    )
    top_codes = top_n_per_group(
        counts, field_key, "claim_lines desc, code", limit, "code_rank"
    )
    return lookup_join(top_codes, totals, field_key).select(
        *field_key,
        "code_rank",
        "code",
        "claim_lines",
        *alias_exprs(invalid_share=ratio("claim_lines", "invalid_lines")),
    )


def suggest_format_repairs(lines: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return invalid codes that become valid after normalizing punctuation and case and restoring leading zeros."""
    return build_code_repairs(lines, code_lists, ["field_name"]).filter(
        "repaired_code <> ''"
    )


def suggest_typo_corrections(lines: DataFrame, code_lists: CodeLists) -> DataFrame:
    """For each invalid code, count the valid codes at edit distance 1 and suggest the most frequently used one.

    Uses a symmetric delete index to avoid pairwise comparison. Each valid code is indexed by its full text and by
    every single-character deletion, along with the deleted position. Each invalid code probes the index keys
    reachable in one edit. Codes share an index key only if they differ at that position alone.
    """
    claim_codes = unpivot_codes(
        lines, ["claim_lines"], get_fields_for_systems(*TYPO_SYSTEMS)
    ).filter(IS_CHECKED)
    reference_codes = code_lists.entries.filter(
        f"code_system in ({to_sql_literals(TYPO_SYSTEMS)})"
    ).selectExpr("*", "1 as listings")
    code_counts = materialize(
        union_by_name(claim_codes, reference_codes)
        .groupBy(*CODE_KEYS)
        .agg(
            *alias_exprs(
                occurrences="coalesce(sum(claim_lines), 0)",
                is_listed="count(listings) > 0",
            )
        )
    )
    valid_codes = code_counts.filter("is_listed")
    invalid_codes = code_counts.filter("not is_listed")

    # Position 0 means no character is deleted.
    positions_expr = "explode(sequence(0, length(code))) as position"
    remainder_expr = "concat(left(code, position - 1), substr(code, position + 1))"
    deletion_index = valid_codes.selectExpr("*", positions_expr).selectExpr(
        "code_system",
        f"{remainder_expr} as remainder",
        "position",
        "code as candidate",
        "occurrences as uses",
    )
    max_lengths = valid_codes.groupBy("code_system").agg(
        *alias_exprs(longest="max(length(code))")
    )
    # The full code probes for a missing character at any position; each deletion, for an extra or substituted one.
    probe_positions_expr = "explode(if(position = 0, sequence(1, length(code) + 1), array(0, position))) as wanted"
    probes = (
        lookup_join(invalid_codes, max_lengths, ["code_system"], "inner")
        .filter("length(code) <= longest + 1")
        .selectExpr("*", positions_expr)
        .selectExpr(*CODE_KEYS, f"{remainder_expr} as remainder", probe_positions_expr)
        .withColumnRenamed("wanted", "position")
    )
    candidates = probes.join(
        deletion_index, ["remainder", "position", "code_system"]
    ).select(*CODE_KEYS, "candidate", "uses")
    agg_exprs = alias_exprs(
        occurrences="max(occurrences)",
        candidates="count(candidate)",
        suggested_code="min_by(candidate, (-uses, candidate)) filter (where candidate is not null)",
    )
    return (
        union_by_name(invalid_codes, candidates.distinct())
        .groupBy("code_system", "code")
        .agg(*agg_exprs)
    )


def count_drg_type_mismatches(medical: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Aggregate lines with a DRG code by source, raw ``drg_code_type`` and the code systems containing the code."""
    drg_lookup = (
        code_sets.filter(f"code_system in ({to_sql_literals(DRG_SYSTEMS.values())})")
        .groupBy(*alias_exprs(drg_code="code"))
        .agg(*alias_exprs(systems="collect_set(code_system)"))
    )
    drg_totals = (
        medical.filter(
            f"drg_code <> '' and (claim_type is null or claim_type = '{INSTITUTIONAL}')"
        )
        .groupBy("data_source", "drg_code_type", "drg_code")
        .agg(*alias_exprs(claim_lines="count(*)"), *sum_columns("paid_amount"))
    )
    validation_exprs = alias_exprs(
        listed_in="case when systems is null then 'neither' when size(systems) > 1 then 'both' else systems[0] end",
        is_valid=f"coalesce(array_contains(systems, {drg_system()}), false)",
    )
    return (
        lookup_join(drg_totals, drg_lookup, ["drg_code"])
        .groupBy("data_source", "drg_code_type", *validation_exprs)
        .agg(
            *alias_exprs(
                claim_lines="sum(claim_lines)", paid_amount=to_money("sum(paid_amount)")
            )
        )
    )


def count_npi_outcomes(lines: DataFrame, providers: DataFrame) -> DataFrame:
    """Count NPIs by source, field and outcome: missing, registered, malformed, bad check digit or unregistered."""
    field_key = ("data_source", "field_name")
    npi_codes = unpivot_codes(
        lines, ["data_source", "claim_lines"], get_fields_for_systems("provider")
    )
    registered_npis = providers.selectExpr("npi as code", "true as registered")
    outcome_expr = f"""case
        when not {is_populated("code")} then 'missing'
        when registered then 'registered'
        when not {has_npi_format("code")} then 'malformed'
        when not {has_valid_npi_check_digit("code")} then 'bad_check_digit'
        else 'unregistered' end"""
    return (
        lookup_join(
            aggregate_measures(npi_codes, ["code", *field_key], LINE_COUNT),
            registered_npis,
            ["code"],
        )
        .groupBy(*field_key, *alias_exprs(outcome=outcome_expr))
        .agg(
            *alias_exprs(
                claim_lines="sum(claim_lines)", distinct_values="count_if(code <> '')"
            )
        )
    )


def find_unvalidated_codes(lines: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Summarize codes that skip validation because the line's raw claim type is not the one their field requires."""
    claim_type_fields = [field for field in MEDICAL_FIELDS if field.claim_type]
    unvalidated = unpivot_codes(
        lines, ["data_source", "claim_type", "claim_lines"], claim_type_fields
    ).filter("not applies")
    agg_exprs = alias_exprs(
        not_applicable_lines="sum(claim_lines)",
        filled_lines="sum(if(code <> '', claim_lines, 0))",
        listed_lines="sum(if(code <> '' and listings > 0, claim_lines, 0))",
    )
    return (
        with_match_counts(unvalidated, code_lists, measures=LINE_COUNT)
        .groupBy("data_source", "claim_type", "field_name")
        .agg(*agg_exprs)
        .select(
            "*", *alias_exprs(filled_rate=ratio("filled_lines", "not_applicable_lines"))
        )
    )
