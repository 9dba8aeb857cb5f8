"""Detect anomalous claims whose codes, providers and amounts are individually valid but rarely co-occur.

Each claim is split into (context, value) observations, such as the department for a service or the provider type
for a role. An observation's tail probability (``tail_share``) is the fraction of observations in its context whose
value is at least as rare, so a rare value stands out only in contexts without a long tail of rare values.

A claim has about twenty observations, so they are dictionary-encoded for counting and lookups: every term gets an
integer ID, and each observation packs the IDs of its value, context and signal into a single long.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from claimtally.functions.expressions import (
    literal,
    to_sql_literals,
    alias_exprs,
    ratio,
)
from claimtally.functions.fields import (
    DRG_SYSTEMS,
    INSTITUTIONAL,
    PROFESSIONAL,
    get_fields_for_systems,
)
from claimtally.operators.groups import CLAIM_KEY, all_not_null
from claimtally.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    has_hot_key,
    split_join_chain,
    salted_join,
    broadcast_or_salted_join,
    union_by_name,
)
from claimtally.operators.provider_lookup import with_provider_attributes
from claimtally.operators.ranking import with_preceding_total
from claimtally.sources.workspace import SaveFn, materialize, scratch_space

# Upper limit on how many of the most frequent observations are broadcast.
MAX_BROADCAST_OBSERVATIONS = 500_000

_SIGNAL_BITS, _TERM_BITS = 5, 29
_SERVICE_CODE_SYSTEM = "hcpcs_level_2"
_OBSERVATION_KEYS = ("context", "value", "signal")


@dataclass(frozen=True)
class Signal:
    """A ``context`` and ``value`` to observe on each line. Codes are scored only if listed in their code system."""

    name: str
    context: str
    value: str
    context_system: str | None = None
    value_system: str | None = None

    @property
    def sides(self) -> tuple[tuple[str, str | None], ...]:
        """The context and value operands, as (expression, code system) pairs."""
        return (self.context, self.context_system), (self.value, self.value_system)


def _log2_bucket(amount: str) -> str:
    """Return SQL that labels a positive amount with the power of two at or below it, such as ``2^7``."""
    return f"concat('2^', floor(log2({amount})))"


def _service_signal(name: str, value: str, system: str | None = None) -> Signal:
    return Signal(
        f"{name}_for_service", "hcpcs_code", value, _SERVICE_CODE_SYSTEM, system
    )


def _bill_type_signal(name: str, value: str, system: str) -> Signal:
    return Signal(f"{name}_for_bill_type", "bill_type_code", value, "bill_type", system)


# Providers are represented by their registry attributes, joined to lines as ``<role>_<attribute>`` columns.
_PROVIDER_ROLES = tuple(field.name for field in get_fields_for_systems("provider"))
_PROVIDER_ATTRIBUTES = ("entity_type", "specialty")

SIGNALS = (
    _service_signal("diagnosis", "diagnosis_code_1", "icd_10_cm"),
    _service_signal("further_diagnosis", "diagnosis_code_2", "icd_10_cm"),
    _service_signal("further_diagnosis", "diagnosis_code_3", "icd_10_cm"),
    _service_signal("department", "revenue_center_code", "revenue_center"),
    _service_signal("setting", "place_of_service_code", "place_of_service"),
    _service_signal("bill_type", "bill_type_code", "bill_type"),
    *(
        _service_signal(
            f"{claim_type}_charge",
            f"if(claim_type = '{claim_type}', {_log2_bucket('charge_amount')}, null)",
        )
        for claim_type in (INSTITUTIONAL, PROFESSIONAL)
    ),
    *(
        _bill_type_signal(
            system, f"if(drg_code_type = '{drg_code_type}', drg_code, null)", system
        )
        for drg_code_type, system in DRG_SYSTEMS.items()
    ),
    _bill_type_signal(
        "discharge", "discharge_disposition_code", "discharge_disposition"
    ),
    _bill_type_signal("admit_type", "admit_type_code", "admit_type"),
    Signal(
        "admit_source_for_admit_type",
        "admit_type_code",
        "admit_source_code",
        "admit_type",
        "admit_source",
    ),
    *(
        Signal(
            "procedure_for_diagnosis",
            "diagnosis_code_1",
            field.name,
            "icd_10_cm",
            "icd_10_pcs",
        )
        for field in get_fields_for_systems("icd_10_pcs")
    ),
    Signal(
        "paid_share_for_claim_type",
        "claim_type",
        _log2_bucket(ratio("abs(paid_amount)", "charge_amount")),
    ),
    *(
        Signal("provider_kind_in_role", literal(role), f"{role}_entity_type")
        for role in _PROVIDER_ROLES
    ),
    _service_signal("specialty", "rendering_npi_specialty"),
)

_SIGNAL_NAMES = sorted({signal.name for signal in SIGNALS})
_OPERANDS = list(
    dict.fromkeys(operand for signal in SIGNALS for operand in signal.sides)
)
_SYSTEMS = sorted({system for _, system in _OPERANDS if system})
_ROLE_ATTRIBUTE_COLUMNS = [
    f"{role}_{attribute}"
    for role in _PROVIDER_ROLES
    for attribute in _PROVIDER_ATTRIBUTES
]
# Maps each operand computed directly from a claim line to its term ID column.
_LINE_OPERAND_COLUMNS = {
    operand: f"term_{position}"
    for position, operand in enumerate(_OPERANDS)
    if operand[0] not in (*_ROLE_ATTRIBUTE_COLUMNS, *map(literal, _PROVIDER_ROLES))
}


def score_claims(
    medical: DataFrame, code_sets: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per claim, with the ``signal``, ``context`` and ``value`` of its most unusual observation.

    An ``unusual_score`` of s means that about one in 10^s claims with that many distinct ``observations`` would have
    one so rare. A claim with no observations scores 0.
    """
    with scratch_space(medical.sparkSession) as save:
        lines = medical.filter(all_not_null(CLAIM_KEY))
        vocabulary = save(_build_vocabulary(lines, code_sets, providers, save))
        claims = save(_extract_observations(lines, providers, vocabulary, save))
        tail_probabilities = save(_compute_tail_probabilities(claims, vocabulary))
        rarest_per_claim = save(_find_rarest_per_claim(claims, tail_probabilities))
        reasons = tail_probabilities.filter("rarity is not null").select(
            "rarity", "tail_share", *_OBSERVATION_KEYS
        )
        return materialize(
            broadcast_or_salted_join(rarest_per_claim, reasons, ["rarity"]).selectExpr(
                *CLAIM_KEY,
                "observations",
                "coalesce(abs(log10(-expm1(observations * log1p(-tail_share)))), 0) as unusual_score",
                "signal",
                "context",
                "value",
            )
        )


def _build_vocabulary(
    lines: DataFrame, code_sets: DataFrame, providers: DataFrame, save: SaveFn
) -> DataFrame:
    """Return every observable term with its ID (``number``) and a bitmask of the code ``systems`` that list it."""
    system_bits = ", ".join(
        f"{literal(system)}, {1 << position}"
        for position, system in enumerate(_SYSTEMS)
    )
    non_code_exprs = ", ".join(
        expr for expr, system in _LINE_OPERAND_COLUMNS if not system
    )
    all_terms = union_by_name(
        code_sets.selectExpr(
            "code as term", f"map({system_bits})[code_system] as systems"
        ).filter("systems is not null"),
        lines.selectExpr(f"explode(array({non_code_exprs})) as term"),
        providers.selectExpr(
            f"explode(array({', '.join(_PROVIDER_ATTRIBUTES)}, {to_sql_literals(_PROVIDER_ROLES)})) as term"
        ),
    )
    terms = save(
        all_terms.filter("term <> ''")
        .groupBy("term")
        .agg(*alias_exprs(systems="bit_or(systems)", whole="0", one="1L"))
    )
    term_id = f"if(preceding < {1 << _TERM_BITS}, preceding, raise_error('too many distinct codes')) as number"
    return with_preceding_total(terms, ["whole"], ["term"], "one", save).selectExpr(
        "term", "systems", term_id
    )


def _with_term_ids(
    df: DataFrame,
    vocabulary: DataFrame,
    operand_columns: dict[tuple[str, str | None], str],
) -> DataFrame:
    """Add a term ID column per operand. The ID is null for empty strings and codes missing from their code system."""
    can_broadcast = fits_broadcast(vocabulary)
    encoded = df
    for join_count, ((expr, system), name) in enumerate(operand_columns.items()):
        keyed = split_join_chain(encoded, join_count).selectExpr("*", f"{expr} as term")
        if can_broadcast:
            joined = keyed.join(vocabulary.hint("broadcast"), "term", "left")
        else:
            hot_keys = find_hot_keys(df.selectExpr(f"{expr} as term"), ["term"])
            joined = salted_join(keyed, vocabulary, ["term"], spread=hot_keys)
        term_id = (
            f"if(getbit(systems, {_SYSTEMS.index(system)}) = 1, number, null)"
            if system
            else "number"
        )
        encoded = joined.selectExpr("*", f"{term_id} as {name}").drop(
            *vocabulary.columns
        )
    return encoded


def _extract_observations(
    lines: DataFrame, providers: DataFrame, vocabulary: DataFrame, save: SaveFn
) -> DataFrame:
    """Collect each claim's distinct observations into the ``observed`` array. Hot-key claims get a row per observation.

    Counting claims rather than lines prevents a claim with many lines from making its own values look common.
    """
    text_exprs = {
        f"{name}_text": expr for (expr, _), name in _LINE_OPERAND_COLUMNS.items()
    }
    operand_columns = {
        (f"{name}_text", system): name
        for (_, system), name in _LINE_OPERAND_COLUMNS.items()
    }
    encoded = save(
        _with_term_ids(
            lines.select(*CLAIM_KEY, *_PROVIDER_ROLES, *alias_exprs(**text_exprs)),
            vocabulary,
            operand_columns,
        ).drop(*text_exprs)
    )
    attribute_columns = {
        (attribute, None): f"{attribute}_number" for attribute in _PROVIDER_ATTRIBUTES
    }
    registered = providers.filter("npi <> ''").select("npi", *_PROVIDER_ATTRIBUTES)
    registry = save(
        _with_term_ids(registered, vocabulary, attribute_columns)
        .select("npi", *attribute_columns.values())
        .toDF("npi", *_PROVIDER_ATTRIBUTES)
    )
    enriched = with_provider_attributes(encoded, registry, _PROVIDER_ROLES, save)

    role_ids = dict(
        vocabulary.filter(f"term in ({to_sql_literals(_PROVIDER_ROLES)})")
        .select("term", "number")
        .collect()
    )
    term_id_exprs = {
        **_LINE_OPERAND_COLUMNS,
        **{(column, None): column for column in _ROLE_ATTRIBUTE_COLUMNS},
        **{
            (literal(role), None): f"bigint({literal(role_ids.get(role))})"
            for role in _PROVIDER_ROLES
        },
    }

    def pack_observation(signal: Signal) -> str:
        context_id, value_id = (term_id_exprs[operand] for operand in signal.sides)
        packed_ids = f"shiftleft({value_id}, {_TERM_BITS}) | {context_id}"
        return f"coalesce(shiftleft({packed_ids}, {_SIGNAL_BITS}) | {_SIGNAL_NAMES.index(signal.name)}, -1)"

    # Put the hash first in the key because it sorts faster than IDs with a common prefix.
    claim_key_exprs = (f"xxhash64({', '.join(CLAIM_KEY)}) as claim", *CLAIM_KEY)
    line_observations = enriched.selectExpr(
        *claim_key_exprs,
        f"array_remove(array({', '.join(map(pack_observation, SIGNALS))}), -1) as observed",
    )
    is_hot = has_hot_key(encoded, CLAIM_KEY)
    claim_observations = (
        line_observations.filter(f"not {is_hot}")
        .repartition("claim")
        .groupBy("claim", *CLAIM_KEY)
        .agg(*alias_exprs(observed="array_distinct(flatten(collect_list(observed)))"))
    )
    hot_claim_observations = (
        line_observations.filter(is_hot)
        .selectExpr(*CLAIM_KEY, "explode_outer(observed) as observation")
        .distinct()
    )
    singleton_array = "if(observation is null, array(), array(observation)) as observed"
    return union_by_name(
        claim_observations.drop("claim"),
        hot_claim_observations.selectExpr(*CLAIM_KEY, singleton_array),
    )


def _compute_tail_probabilities(claims: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode and rank observations. ``rarity`` increases with the tail probability and is null where that is 1."""
    counts = (
        claims.selectExpr("explode(observed) as observation")
        .groupBy("observation")
        .agg(*alias_exprs(claims="count(*)"))
    )
    # Window partition size is bounded by the size of a code list, or the number of specialties or amount buckets.
    partition_by_context = (
        f"partition by observation % {1 << (_TERM_BITS + _SIGNAL_BITS)}"
    )
    tail_probabilities = counts.selectExpr(
        "*",
        f"sum(claims) over ({partition_by_context} order by claims) / sum(claims) over ({partition_by_context}) as tail_share",
        f"array({to_sql_literals(_SIGNAL_NAMES)})[int(observation % {1 << _SIGNAL_BITS})] as signal",
        f"shiftright(observation, {_SIGNAL_BITS}) % {1 << _TERM_BITS} as context_number",
        f"shiftright(observation, {_TERM_BITS + _SIGNAL_BITS}) as value_number",
    )
    for operand in ("context", "value"):
        term_lookup = vocabulary.selectExpr(
            f"number as {operand}_number", f"term as {operand}"
        )
        tail_probabilities = broadcast_or_salted_join(
            tail_probabilities, term_lookup, [f"{operand}_number"]
        )
    ordered = tail_probabilities.orderBy("tail_share", *_OBSERVATION_KEYS).selectExpr(
        "*", "monotonically_increasing_id() as place"
    )
    rarity = "if(tail_share < 1, place, null) as rarity"
    return ordered.selectExpr(
        "observation", "claims", "tail_share", *_OBSERVATION_KEYS, rarity
    )


def _find_rarest_per_claim(
    claims: DataFrame, tail_probabilities: DataFrame
) -> DataFrame:
    """Return each claim's number of ``observations`` and minimum ``rarity``.

    Common observations use a broadcast join. Only the rest are shuffled, and none of those is a hot key.
    """
    frequency_buckets = sorted(
        tail_probabilities.groupBy(*alias_exprs(band="length(bin(claims))"))
        .count()
        .collect(),
        reverse=True,
    )
    running_totals = zip(
        frequency_buckets,
        accumulate(count for _, count in frequency_buckets),
        strict=True,
    )
    min_common_count = next(
        (
            1 << bucket
            for (bucket, _), total in running_totals
            if total > MAX_BROADCAST_OBSERVATIONS
        ),
        0,
    )
    common = (
        tail_probabilities.filter(f"claims >= {min_common_count}")
        .select("observation", "rarity")
        .hint("broadcast")
    )
    observations = claims.selectExpr(
        *CLAIM_KEY, "explode_outer(observed) as observation"
    )
    scored = observations.join(common, "observation", "left")
    if min_common_count:
        rare = tail_probabilities.filter(f"claims < {min_common_count}").select(
            "observation", "rarity"
        )
        rare_scored = observations.join(common, "observation", "left_anti").join(
            rare.hint("shuffle_hash"), "observation"
        )
        scored = union_by_name(scored, rare_scored.drop("observation"))
    return scored.groupBy(*CLAIM_KEY).agg(
        *alias_exprs(observations="count(observation)", rarity="min(rarity)")
    )
