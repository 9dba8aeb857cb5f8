"""Map local (non-standard) codes to listed codes using co-occurring features.

For each code system, a naive Bayes model is trained on claims with listed codes. For example, a service is
characterized by its diagnoses, departments and price, and a setting by its services and providers. Features are
aggregated over all claims of an unlisted code and scored against the model.

Naive Bayes is overconfident, so confidence is calibrated on a holdout (``is_trial``): some claims with listed codes
are relabelled as local, excluded from training a second model, and mapped in the same way.

Each line yields about fifteen code-feature pairs, so codes and features (the ``clue`` column) are encoded as integers
for aggregations, shuffles and joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimtally.functions.codes import zero_pad_code, normalize_code
from claimtally.functions.expressions import to_sql_literals, alias_exprs, sum_columns
from claimtally.functions.fields import INSTITUTIONAL, MEDICAL_FIELDS, PROFESSIONAL
from claimtally.models.candidate_scores import score_top_candidates
from claimtally.operators.code_lookup import (
    CODE_KEYS,
    prepare_coded_lines,
    unpivot_codes,
)
from claimtally.operators.groups import CLAIM_KEY
from claimtally.operators.joins import (
    has_hot_key,
    lookup_join,
    broadcast_or_salted_join,
    union_by_name,
)
from claimtally.operators.ranking import top_n_per_group
from claimtally.sources.workspace import SaveFn, materialize, scratch_space

# The source columns of each feature kind, and the kinds used to distinguish the codes of each system.
FEATURE_COLUMNS = {
    "diagnosis": ("diagnosis_code_1",),
    "further_diagnosis": ("diagnosis_code_2", "diagnosis_code_3"),
    "department": ("revenue_center_code",),
    "service": ("hcpcs_code",),
    "provider": ("billing_npi",),
    "bill_type": ("bill_type_code",),
    "admission": ("admit_type_code",),
}
FEATURES_BY_SYSTEM = {
    "hcpcs_level_2": ("diagnosis", "further_diagnosis", "department"),
    "icd_10_cm": ("service",),
    "icd_10_pcs": ("diagnosis", "further_diagnosis"),
    "ms_drg": ("diagnosis", "further_diagnosis"),
    "apr_drg": ("diagnosis", "further_diagnosis"),
    "revenue_center": ("service", "bill_type"),
    "place_of_service": ("service", "provider"),
    "bill_type": ("provider", "admission"),
    "admit_type": ("provider", "bill_type"),
    "admit_source": ("provider", "admission"),
    "discharge_disposition": ("provider", "bill_type"),
}
PRICED_SYSTEM = "hcpcs_level_2"

# A feature is typical of a code if it reaches this lift over its overall frequency, or this share of the code's
# claims. Other features are modelled as background, which keeps the model sparse regardless of training set size.
MIN_LIFT = 2
MIN_SHARE = 0.05
# Smoothing for unseen features: the background gets a discount from each typical feature's count, plus a pseudocount.
DISCOUNT = 0.75
BACKGROUND_CLAIMS = 1
# Prior probability that an unlisted code, such as a placeholder, maps to no specific listed code.
NO_MATCH_PRIOR = 0.1
# Log price variances: between two codes for the same service, between services, and between lines (as a prior).
SAME_SERVICE_VARIANCE = 0.01
ANY_SERVICE_VARIANCE = 1.0
LINE_VARIANCE = 0.25
# Maximum number of holdout samples per code system. Each sample contains 1/4, 1/16, 1/64 or less
# of one code's claims.
CALIBRATION_SAMPLES = 1000
# Each line explodes into about fifteen code-feature pairs, so tasks get fewer lines than their byte size suggests.
LINES_PER_TASK = 200_000

_MODEL_KEYS = ("system", "is_trial")
_MODEL_CODE_KEYS = ("code", *_MODEL_KEYS)
_FEATURE_KEYS = ("clue", *_MODEL_KEYS)
_TOTAL_COLUMNS = ("lines", "charges", "total", "squares")
_SAMPLE_CLAIM_COLUMNS = tuple(f"claims_{sample}" for sample in range(6))
_FIELDS = tuple(field for field in MEDICAL_FIELDS if field.system != "provider")
# Code systems and feature kinds are encoded as their index in these tuples.
_SYSTEMS = tuple(FEATURES_BY_SYSTEM)
_FEATURE_KINDS = ("price", *FEATURE_COLUMNS)
# Code ID layout, from high to low bits: lexicographic position, code system, listed flag, sample number.
_PLACE_UNIT = 256
_SYSTEM_UNIT = 16
_LISTED_UNIT = 8
_SYSTEM_EXPR = f"int(code % {_PLACE_UNIT} div {_SYSTEM_UNIT})"
_IS_LISTED = f"((code & {_LISTED_UNIT}) <> 0)"
_CODE_WITHOUT_SAMPLE = f"(code & -{_LISTED_UNIT})"
# A feature ID stores its kind in the high bits and a hash of its value in this many low bits.
_HASH_BITS = 60
_KIND_EXPR = f"int(shiftright(clue, {_HASH_BITS}))"
_IS_PRICE = f"(clue < {1 << _HASH_BITS})"


def map_local_codes(medical: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Return one row per ``code_system`` and ``local_code``, a code that is unlisted even after format normalization.

    ``claim_lines`` counts its occurrences. ``suggested_code`` is the most likely listed code and ``runner_up_code``
    the next best. ``confidence`` is the holdout accuracy of suggestions with similar posterior and support. All three
    are null if the code more likely has no single listed equivalent.
    """
    with scratch_space(medical.sparkSession) as save:
        lines = _lines(medical)
        listed_codes = save(
            code_sets.filter(f"code_system in ({to_sql_literals(_SYSTEMS)})")
            .select(*CODE_KEYS)
            .distinct()
        )
        local_codes = save(_find_local_codes(lines, listed_codes))
        code_ids = save(_assign_code_ids(listed_codes, local_codes))
        counts = save(_aggregate_evidence(lines, local_codes, code_ids, save))
        evidence = save(_with_calibration_samples(counts, code_ids)).select(
            "*", *alias_exprs(system=_SYSTEM_EXPR, kind=_KIND_EXPR)
        )
        profiles = save(_build_code_profiles(evidence))
        features = evidence.filter(f"not {_IS_PRICE}")
        weights, backgrounds = _compute_feature_weights(
            features.filter(_IS_LISTED), profiles.filter(_IS_LISTED), save
        )
        local_profiles, local_features = (
            df.filter(f"not {_IS_LISTED}") for df in (profiles, features)
        )
        scores = _score_candidates(
            local_features,
            local_profiles,
            weights,
            save(_candidates(profiles, backgrounds)),
            save,
        )
        return materialize(
            _decode_code_ids(
                _calibrate_suggestions(
                    save(
                        lookup_join(
                            local_profiles,
                            _select_best_candidate(scores),
                            _MODEL_CODE_KEYS,
                        )
                    )
                ),
                code_ids,
            )
        )


def _lines(medical: DataFrame) -> DataFrame:
    """Select the model's input columns, with the hashed ``claim`` key, log ``charge`` and encoded claim type."""
    derived_cols = alias_exprs(
        claim=f"xxhash64({', '.join(CLAIM_KEY)})",
        charge="ln(charge_amount)",
        setting=f"case claim_type when '{INSTITUTIONAL}' then 1L when '{PROFESSIONAL}' then 2L else 0L end",
    )
    columns = {field.name for field in _FIELDS}.union(*FEATURE_COLUMNS.values())
    return prepare_coded_lines(medical).select(
        *derived_cols, *sorted(columns), "drg_code_type", "applicable_fields"
    )


def _extract_codes(lines: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return unpivot_codes(lines, passthrough_cols, _FIELDS).filter(
        "code <> '' and code_system is not null"
    )


def _find_local_codes(lines: DataFrame, listed_codes: DataFrame) -> DataFrame:
    """Return each occurrence of a code that is unlisted both as is and after normalization, with its ``claim``."""
    normalized_expr = zero_pad_code(normalize_code("code"), "code_system")
    codes = _extract_codes(lines, ["claim"])
    unlisted = broadcast_or_salted_join(
        codes, listed_codes, CODE_KEYS, "left_anti"
    ).selectExpr("claim", *CODE_KEYS, f"{normalized_expr} as repaired")
    lookup = listed_codes.withColumnRenamed("code", "repaired")
    return broadcast_or_salted_join(unlisted, lookup, lookup.columns, "left_anti").drop(
        "repaired"
    )


def _assign_code_ids(listed_codes: DataFrame, local_codes: DataFrame) -> DataFrame:
    """Assign each listed and local code a ``system`` index and an ID (``number``) that preserves string sort order."""
    system_expr = f"int(array_position(array({to_sql_literals(_SYSTEMS)}), code_system) - 1) as system"
    id_expr = f"monotonically_increasing_id() * {_PLACE_UNIT} + system * {_SYSTEM_UNIT} + coalesce(listed, 0) as number"
    codes = union_by_name(
        listed_codes.selectExpr("*", f"{_LISTED_UNIT} as listed"),
        local_codes.select(*CODE_KEYS).distinct(),
    )
    return (
        codes.selectExpr("*", system_expr)
        .orderBy(*CODE_KEYS)
        .selectExpr(*CODE_KEYS, "system", id_expr)
    )


def _aggregate_evidence(
    lines: DataFrame, local_codes: DataFrame, code_ids: DataFrame, save: SaveFn
) -> DataFrame:
    """Aggregate line counts, log charges and per-sample claim counts by code and feature.

    For the ``price`` kind, the feature is the claim type and each sample has its own row.
    """
    local_with_ids = broadcast_or_salted_join(local_codes, code_ids, CODE_KEYS, "inner")
    system_masks = save(
        local_with_ids.groupBy("claim").agg(
            *alias_exprs(mixed_systems="bit_or(shiftleft(1, system))")
        )
    )

    # Repartition by claim first to shuffle lines rather than exploded features. Skip hot claims to avoid skew.
    is_hot = has_hot_key(lines, ["claim"])
    num_partitions = max(
        lines.count() // LINES_PER_TASK,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = lines.filter(f"not {is_hot}").repartition(num_partitions, "claim")
    parts = (
        repartitioned.join(
            system_masks.repartition(num_partitions, "claim").hint("shuffle_hash"),
            "claim",
            "left",
        ),
        lines.filter(is_hot).join(
            system_masks.filter(is_hot).hint("broadcast"), "claim", "left"
        ),
    )
    sample_aggs = {
        name: f"sum(if(sample = {sample}, 1, 0))"
        for sample, name in enumerate(_SAMPLE_CLAIM_COLUMNS)
    }
    return (
        union_by_name(
            *(
                _extract_claim_evidence(part, code_ids, _extract_codes(lines, ()))
                for part in parts
            )
        )
        .selectExpr("*", "int(-log(4, (pmod(claim, 1024) + 1) / 1024)) as sample")
        .selectExpr(
            f"code + if({_IS_PRICE}, sample, 0) as code",
            "clue",
            "sample",
            *_TOTAL_COLUMNS,
        )
        .groupBy("code", "clue")
        .agg(*alias_exprs(**sample_aggs), *sum_columns(*_TOTAL_COLUMNS))
    )


def _extract_claim_evidence(
    lines: DataFrame, code_ids: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return one row per claim, code and feature. A claim's lines share most features, so they are one observation.

    A listed code is counted only if its claim has no local code in the same system. Otherwise a local code would be
    mapped to whichever listed code appears on the same claim and therefore shares all its features.
    """
    kind_by_column = {
        column: kind for kind, columns in FEATURE_COLUMNS.items() for column in columns
    }

    def encode_feature(column: str) -> str:
        text_hash = f"shiftrightunsigned(xxhash64({column}_clue), {64 - _HASH_BITS})"
        return f"if({column}_clue <> '', {_FEATURE_KINDS.index(kind_by_column[column]) << _HASH_BITS} | {text_hash}, -1)"

    def build_positions_expr(system: str) -> str:
        positions = [
            position
            for position, kind in enumerate(kind_by_column.values(), 1)
            if kind in FEATURES_BY_SYSTEM[system]
        ]
        return f"array({to_sql_literals([0, *positions])})"

    normalized = lines.select(
        "*",
        *alias_exprs(
            **{
                f"{column}_clue": _canonicalize_code(column)
                for column in kind_by_column
            }
        ),
    )
    with_features = normalized.selectExpr(
        "*",
        f"array(setting, {', '.join(map(encode_feature, kind_by_column))}) as clues",
    )
    codes = broadcast_or_salted_join(
        _extract_codes(with_features, ["claim", "charge", "clues", "mixed_systems"]),
        code_ids,
        CODE_KEYS,
        "inner",
        keys,
    )
    position_expr = f"explode(array({', '.join(map(build_positions_expr, _SYSTEMS))})[system]) as position"
    charge_expr = f"if(position = 0 and system = {_SYSTEMS.index(PRICED_SYSTEM)}, charge, null) as charge"
    return (
        codes.selectExpr(
            "claim", "number as code", "system", "charge", "clues", "mixed_systems"
        )
        .filter(f"not {_IS_LISTED} or getbit(coalesce(mixed_systems, 0), system) = 0")
        .selectExpr("*", position_expr)
        .selectExpr("claim", "code", "clues[position] as clue", charge_expr)
        .filter("clue >= 0")
        .groupBy("claim", "code", "clue")
        .agg(
            *alias_exprs(
                lines="count(*)",
                charges="count(charge)",
                total="sum(charge)",
                squares="sum(charge * charge)",
            )
        )
    )


def _canonicalize_code(code: str) -> str:
    """Build SQL that strips formatting and leading zeros. Checking first is much faster than always stripping."""
    return f"if({code} rlike '^0|[^0-9A-Z]', trim(leading '0' from {normalize_code(code)}), {code})"


def _with_calibration_samples(evidence: DataFrame, code_ids: DataFrame) -> DataFrame:
    """Union the full evidence with a calibration copy in which holdout samples of listed codes are marked unlisted."""
    prices = evidence.filter(_IS_PRICE)
    samples = prices.filter(_IS_LISTED).select(
        *alias_exprs(number=_CODE_WITHOUT_SAMPLE, sample=f"int(code % {_LISTED_UNIT})")
    )
    decoded_samples = samples.filter("sample > 0").distinct().join(code_ids, "number")
    holdout_samples = top_n_per_group(
        decoded_samples,
        ["code_system"],
        "xxhash64(code, sample), code",
        CALIBRATION_SAMPLES,
        "draw",
    )

    def combine_samples(df: DataFrame, *total_cols: str) -> DataFrame:
        claims_expr = " + ".join(_SAMPLE_CLAIM_COLUMNS)
        return df.select(
            *alias_exprs(
                code=_CODE_WITHOUT_SAMPLE, is_trial="false", claims=claims_expr
            ),
            "clue",
            *total_cols,
        )

    calibration_evidence = (
        evidence.filter(_IS_LISTED)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(_SAMPLE_CLAIM_COLUMNS)})) as (sample, claims)",
        )
        .filter("claims > 0")
        .selectExpr(
            f"{_CODE_WITHOUT_SAMPLE} + sample as code",
            "sample",
            "clue",
            "claims",
            *_TOTAL_COLUMNS,
        )
        .join(
            holdout_samples.selectExpr("number + sample as code", "draw").hint(
                "broadcast"
            ),
            "code",
            "left",
        )
        .filter("sample = 0 or draw is not null")
        .select(
            *alias_exprs(
                code=f"code - if(sample = 0, 0, {_LISTED_UNIT})", is_trial="true"
            ),
            "clue",
            "claims",
            *_TOTAL_COLUMNS,
        )
    )
    price_totals = (
        combine_samples(prices, *_TOTAL_COLUMNS)
        .groupBy("code", "is_trial", "clue")
        .agg(*sum_columns("claims", *_TOTAL_COLUMNS))
    )
    return union_by_name(
        price_totals,
        combine_samples(evidence.filter(f"not {_IS_PRICE}")),
        calibration_evidence,
    )


def _build_code_profiles(evidence: DataFrame) -> DataFrame:
    """Compute each code's usage counts, log ``price`` relative to the claim type's mean, and price variance.

    ``scatter`` is the log odds that the code's price dispersion reflects many services rather than one.
    """
    within_sum_squares = "(squares - total * total / nullif(charges, 0))"
    total_sum_squares = "(sum(squares) - pow(sum(total), 2) / sum(charges))"
    scatter_expr = f"{within_sum_squares} * (1 / variance - 1 / mixed_variance) - (charges - 1) * ln(mixed_variance / variance)"
    setting_aggs = alias_exprs(
        usual="sum(total) / sum(charges)",
        variance=f"(sum({within_sum_squares}) + {LINE_VARIANCE}) / (sum(charges - 1) + 1)",
        mixed_variance=f"({total_sum_squares} + {LINE_VARIANCE}) / sum(charges)",
    )
    # Safe to broadcast: there are three settings in each of the two models.
    setting_stats = (
        evidence.filter("charges > 0")
        .groupBy(*_FEATURE_KEYS)
        .agg(*setting_aggs)
        .hint("broadcast")
    )
    code_aggs = alias_exprs(
        claim_lines=f"sum(if({_is_kind('price')}, lines, 0))",
        claims=f"sum(if({_is_kind('price')}, claims, 0))",
        **{
            f"{kind}_claims": f"sum(if({_is_kind(kind)}, claims, 0))"
            for kind in FEATURE_COLUMNS
        },
        price="try_divide(sum((total - charges * usual) / variance), sum(charges / variance))",
        price_variance="try_divide(1, sum(charges / variance))",
        scatter=f"coalesce(sum({scatter_expr}) / 2, 0)",
    )
    kind_counts = (
        evidence.filter(f"not {_IS_PRICE}")
        .groupBy(*_MODEL_CODE_KEYS, "kind")
        .agg(*sum_columns("claims"))
    )
    return (
        union_by_name(
            lookup_join(evidence.filter(_IS_PRICE), setting_stats, _FEATURE_KEYS),
            kind_counts,
        )
        .groupBy(*_MODEL_CODE_KEYS)
        .agg(*code_aggs)
    )


def _compute_feature_weights(
    features: DataFrame, profiles: DataFrame, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the weights of each listed code's typical features, and its background per feature kind.

    Each claim with a feature of that kind adds ``log_background`` to the code's log odds. A claim with the exact
    feature also adds ``weight``.
    """
    kind_keys = ("kind", *_MODEL_KEYS)
    code_kind_keys = ("code", "kind", *_MODEL_KEYS)

    feature_counts = save(
        features.groupBy(*_FEATURE_KEYS, "kind").agg(
            *alias_exprs(clue_claims="sum(claims)")
        )
    )
    kind_counts = (
        feature_counts.groupBy(*kind_keys)
        .agg(*alias_exprs(kind_claims="sum(clue_claims)"))
        .hint("broadcast")
    )
    shares = save(
        lookup_join(feature_counts, kind_counts, kind_keys).selectExpr(
            *_FEATURE_KEYS, "clue_claims / kind_claims as overall_share"
        )
    )
    code_counts = profiles.select(
        *_MODEL_CODE_KEYS, *(f"{name}_claims" for name in FEATURE_COLUMNS)
    )
    when_clauses = " ".join(
        f"when {_is_kind(name)} then {name}_claims" for name in FEATURE_COLUMNS
    )
    # Providers exceed the broadcast limit long before codes do. Join them separately so only their pairs are shuffled.
    pairs = features.select("code", *_FEATURE_KEYS, "kind", "claims")
    predicates = (
        f"{_KIND_EXPR} {op} {_FEATURE_KINDS.index('provider')}" for op in ("=", "<>")
    )
    with_shares = union_by_name(
        *(
            broadcast_or_salted_join(
                pairs.filter(predicate), shares.filter(predicate), _FEATURE_KEYS
            )
            for predicate in predicates
        )
    )
    typical_features = save(
        broadcast_or_salted_join(
            with_shares, code_counts, _MODEL_CODE_KEYS, keys=features
        )
        .selectExpr(
            "*",
            f"case {when_clauses} end as code_claims",
            f"claims - {DISCOUNT}D as own_claims",
        )
        .filter(
            f"claims / code_claims >= least({MIN_LIFT} * overall_share, {MIN_SHARE})"
        )
        .select(
            "code", *_FEATURE_KEYS, "kind", "code_claims", "own_claims", "overall_share"
        )
    )
    backgrounds = save(
        typical_features.groupBy(*code_kind_keys, "code_claims")
        .agg(
            *alias_exprs(
                background=f"code_claims - sum(own_claims) + {BACKGROUND_CLAIMS}"
            )
        )
        .selectExpr(
            *code_kind_keys,
            "background",
            f"ln(background / (code_claims + {BACKGROUND_CLAIMS})) as log_background",
        )
    )
    weight_expr = "ln(1 + own_claims / (background * overall_share)) as weight"
    return (
        broadcast_or_salted_join(
            typical_features, backgrounds, code_kind_keys
        ).selectExpr("code", *_FEATURE_KEYS, weight_expr),
        backgrounds,
    )


def _candidates(profiles: DataFrame, backgrounds: DataFrame) -> DataFrame:
    """Build each listed code's ``profile``: price, price variance, log prior and log background per feature kind."""
    background_exprs = (
        f"coalesce(max(if({_is_kind(kind)}, log_background, null)), 0)"
        for kind in FEATURE_COLUMNS
    )
    profile_expr = f"""array(
        max(price), max(price_variance) + {SAME_SERVICE_VARIANCE}, max(ln(claims / all_claims)),
        {", ".join(background_exprs)})"""
    # Each window partition holds at most one code list.
    total_claims_expr = f"sum(claims) over (partition by {', '.join(_MODEL_KEYS)})"
    listed_profiles = profiles.filter(_IS_LISTED).select(
        "*", *alias_exprs(all_claims=total_claims_expr)
    )
    return (
        union_by_name(listed_profiles, backgrounds)
        .groupBy(*_MODEL_CODE_KEYS)
        .agg(*alias_exprs(profile=profile_expr))
    )


def _score_candidates(
    features: DataFrame,
    local_profiles: DataFrame,
    weights: DataFrame,
    candidates: DataFrame,
    save: SaveFn,
) -> DataFrame:
    """Return the top log odds among the candidates that share a typical feature with each unlisted code."""
    baseline_price_score = _normal_log_density(
        "price", f"price_variance + {ANY_SERVICE_VARIANCE}"
    )
    kind_counts_sql = ", ".join(f"{kind}_claims" for kind in FEATURE_COLUMNS)
    profile_expr = f"array(price, price_variance, {baseline_price_score}, scatter, {kind_counts_sql}) as profile"
    return score_top_candidates(
        union_by_name(
            features.selectExpr(*_MODEL_CODE_KEYS, "clue", "claims as amount"),
            local_profiles.selectExpr(*_MODEL_CODE_KEYS, profile_expr),
        ),
        union_by_name(
            weights.selectExpr(*_MODEL_CODE_KEYS, "clue", "weight as amount"),
            candidates,
        ),
        _MODEL_KEYS,
        save,
    )


def _select_best_candidate(scores: DataFrame) -> DataFrame:
    """Return each code's best candidate and its ``posterior``, if it is more likely than no match."""
    no_match_odds = f"{NO_MATCH_PRIOR} * exp(ranked[0].cost)"
    total_odds = f"aggregate(ranked, {no_match_odds}, (odds, rival) -> odds + rival.odds * exp(ranked[0].cost - rival.cost))"
    return (
        scores.groupBy(*_MODEL_CODE_KEYS)
        .agg(
            *alias_exprs(
                ranked="sort_array(collect_list(struct(-score as cost, candidate, odds)))"
            )
        )
        .filter(f"-ranked[0].cost > ln({NO_MATCH_PRIOR})")
        .selectExpr(
            *_MODEL_CODE_KEYS,
            "ranked[0].candidate as suggested_code",
            f"1 / {total_odds} as posterior",
            "get(ranked, 1).candidate as runner_up_code",
        )
    )


def _calibrate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Set each suggestion's confidence from holdout accuracy, binned by code system, posterior and claim count."""
    bin_exprs = alias_exprs(
        certainty="size(filter(array(0.3, 0.6, 0.9, 0.99, 0.9999), bound -> posterior >= bound))",
        support="size(filter(array(2, 4), bound -> claims >= bound))",
    )
    bin_keys = ("certainty", "support", "system")
    binned = suggestions.select("*", *bin_exprs)
    holdout_groups = binned.filter("is_trial and suggested_code is not null").groupBy(
        *bin_keys
    )
    true_code_expr = f"{_CODE_WITHOUT_SAMPLE} + {_LISTED_UNIT}"
    bin_stats = holdout_groups.agg(
        *alias_exprs(
            tried="count(*)", hits=f"count_if(suggested_code = {true_code_expr})"
        )
    )
    # Two pseudo-observations, one at the posterior and one miss, keep confidence conservative in sparse bins.
    return lookup_join(
        binned.filter("not is_trial"), bin_stats.hint("broadcast"), bin_keys
    ).selectExpr(
        f"array({to_sql_literals(_SYSTEMS)})[system] as code_system",
        "code as local_code",
        "claim_lines",
        "suggested_code",
        "(coalesce(hits, 0) + posterior) / (coalesce(tried, 0) + 2) as confidence",
        "runner_up_code",
    )


def _decode_code_ids(suggestions: DataFrame, code_ids: DataFrame) -> DataFrame:
    """Replace code IDs with the original code strings."""
    decoded = suggestions
    for column in ("local_code", "suggested_code", "runner_up_code"):
        lookup = code_ids.selectExpr(f"number as {column}", "code as text")
        joined = broadcast_or_salted_join(decoded, lookup, [column], keys=suggestions)
        decoded = joined.drop(column).withColumnRenamed("text", column)
    return decoded.select(suggestions.columns)


def _is_kind(kind: str) -> str:
    return f"kind = {_FEATURE_KINDS.index(kind)}"


def _normal_log_density(difference: str, variance: str) -> str:
    return f"(-pow({difference}, 2) / ({variance}) - ln({variance})) / 2"
