"""Score unlisted codes against all their candidates without materializing a row per pair.

Pairs far outnumber features, so they are never shuffled. Unlisted codes and candidates are hash-partitioned into
blocks. Each task scores one block against another and emits only each code's top two candidates and total odds.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from claimtally.functions.expressions import alias_exprs
from claimtally.operators.joins import union_by_name
from claimtally.sources.workspace import SaveFn

# Approximate number of rows per block, and of pairs a task holds in memory at once.
BLOCK_ROWS = 1_000_000
PAIRS_PER_BATCH = 200_000


def score_top_candidates(
    local: DataFrame, listed: DataFrame, model_keys: Sequence[str], save: SaveFn
) -> DataFrame:
    """Return, per unlisted ``code`` and block, the ``score`` of the top two candidates that share a feature with it.

    For each ``model_keys`` value and ``code``, both inputs have feature rows with a ``clue`` and its ``amount`` (claim
    count or weight), and one ``profile`` row. An unlisted code's profile holds its price, price variance, log density
    of the price across all services, scatter, and claim count per feature kind. A candidate's profile holds its
    price, price variance, log prior, and log background per feature kind.

    ``odds`` is the block's total odds relative to its best candidate, and 0 on the runner-up row.
    """
    tagged = union_by_name(
        local.selectExpr(*model_keys, "true as is_local"),
        listed.selectExpr(*model_keys, "false as is_local"),
    )
    count_exprs = alias_exprs(
        local_blocks=f"int(ceil(count_if(is_local) / {BLOCK_ROWS}))",
        listed_blocks=f"int(ceil(count_if(not is_local) / {BLOCK_ROWS}))",
    )
    block_counts = save(
        tagged.groupBy(*model_keys)
        .agg(*count_exprs)
        .filter("local_blocks > 0 and listed_blocks > 0")
    )
    (num_tiles,) = block_counts.selectExpr(
        "coalesce(sum(local_blocks * listed_blocks), 1)"
    ).first()
    tile_keys = ("tile", *model_keys, "local_block", "listed_block")
    # Consecutive null arrays are many times slower to convert to Arrow than empty arrays.
    profile_expr = "coalesce(profile, array())"

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(block_counts.hint("broadcast"), list(model_keys))
            .selectExpr("*", f"pmod(hash(code), {side}_blocks) as {side}_block")
            .selectExpr(
                "*",
                f"explode(sequence(0, {other_side}_blocks - 1)) as {other_side}_block",
            )
            .selectExpr(
                f"xxhash64({', '.join(tile_keys[1:])})",
                *tile_keys[1:],
                "code",
                "clue",
                "double(amount)",
                profile_expr,
            )
            .toDF(*tile_keys, "code", "clue", "amount", "profile")
            .repartition(2 * num_tiles, *tile_keys)
            .groupBy(*tile_keys)
        )

    def score_cogroup(codes: pa.Table, candidates: pa.Table) -> pa.Table:
        scores = _score_tile(codes, candidates)
        for name in model_keys:
            scores = scores.append_column(
                name, codes[name].take(np.zeros(len(scores), int))
            )
        return scores

    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in local.select(*model_keys).dtypes
    )
    cogrouped = group_by_tile(local, "local", "listed").cogroup(
        group_by_tile(listed, "listed", "local")
    )
    code_type = dict(local.dtypes)["code"]
    return cogrouped.applyInArrow(
        score_cogroup,
        f"code {code_type}, candidate {code_type}, score double, odds double, {key_schema}",
    )


def _score_tile(local: pa.Table, listed: pa.Table) -> pa.Table:
    code_type = local["code"].type
    schema = pa.schema(
        {
            "code": code_type,
            "candidate": code_type,
            "score": pa.float64(),
            "odds": pa.float64(),
        }
    )
    if not len(local) or not len(listed):
        return schema.empty_table()
    vocabulary = pc.unique(local["clue"]).drop_null().sort()
    codes, local_profiles, code_ids, feature_ids, claim_counts = _unpack_rows(
        local, vocabulary
    )
    candidates, listed_profiles, candidate_ids, listed_feature_ids, weights = (
        _unpack_rows(listed, vocabulary)
    )
    # A deterministic summation order gives tied candidates identical scores in every block.
    code_order = np.lexsort((feature_ids, code_ids))
    feature_order = np.argsort(listed_feature_ids)
    code_ids = code_ids[code_order]
    feature_ids = feature_ids[code_order]
    claim_counts = claim_counts[code_order]
    candidate_ids = candidate_ids[feature_order]
    weights = weights[feature_order]
    feature_counts = np.bincount(listed_feature_ids, minlength=len(vocabulary))
    match_counts = feature_counts[feature_ids]
    match_offsets = (feature_counts.cumsum() - feature_counts)[feature_ids]

    cumulative_pairs = (
        np.bincount(code_ids, match_counts, len(codes)) + len(candidates)
    ).cumsum()
    _, batch_starts = np.unique(
        cumulative_pairs[code_ids] // PAIRS_PER_BATCH, return_index=True
    )
    results = []
    for start, end in pairwise([*batch_starts, len(code_ids)]):
        repeats = match_counts[start:end]
        match_idx = np.arange(repeats.sum()) + np.repeat(
            match_offsets[start:end] - (repeats.cumsum() - repeats), repeats
        )
        pair_ids = (
            np.repeat(
                (code_ids[start:end] - code_ids[start]) * len(candidates), repeats
            )
            + candidate_ids[match_idx]
        )
        feature_scores = np.bincount(
            pair_ids, np.repeat(claim_counts[start:end], repeats) * weights[match_idx]
        )
        # Weights are positive, so these are the pairs that share a feature.
        matched_pairs = np.flatnonzero(feature_scores > 0)
        if len(matched_pairs):
            code_idx, candidate_idx = np.divmod(matched_pairs, len(candidates))
            code_idx += code_ids[start]
            scores = _log_odds(
                feature_scores[matched_pairs],
                local_profiles,
                code_idx,
                listed_profiles,
                candidate_idx,
            )
            results += [
                (code_idx[rows], candidate_idx[rows], scores[rows], odds)
                for rows, odds in _top_two_per_code(code_idx, scores)
            ]
    if not results:
        return schema.empty_table()
    code_idx, candidate_idx, scores, odds = map(
        np.concatenate, zip(*results, strict=True)
    )
    return pa.table(
        [codes.take(code_idx), candidates.take(candidate_idx), scores, odds],
        schema=schema,
    )


def _unpack_rows(rows: pa.Table, vocabulary: pa.Array) -> tuple:
    """Return the sorted codes, their profiles as matrix columns, and arrays of code index, feature index and amount.

    Features outside ``vocabulary`` are dropped.
    """
    profile_rows = (
        rows.select(["code", "profile"]).filter(rows["clue"].is_null()).sort_by("code")
    )
    codes = profile_rows["code"].combine_chunks()
    profiles = (
        pc.list_flatten(profile_rows["profile"])
        .to_numpy()
        .reshape(len(codes), -1)
        .T.copy()
    )
    indices = {
        "code": pc.index_in(rows["code"], codes),
        "clue": pc.index_in(rows["clue"], vocabulary),
    }
    code_ids, feature_ids, amounts = (
        column.to_numpy()
        for column in pa.table({**indices, "amount": rows["amount"]}).drop_null()
    )
    return codes, profiles, code_ids.astype(int), feature_ids, amounts


def _log_odds(
    feature_scores: np.ndarray,
    local_profiles: np.ndarray,
    code_idx: np.ndarray,
    listed_profiles: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    price, price_variance, baseline_price_score, scatter, *claims_by_kind = (
        local_profiles
    )
    listed_price, listed_variance, log_prior, *backgrounds = listed_profiles
    scores = log_prior[candidate_idx] + feature_scores
    batch_slice = slice(code_idx[0], code_idx[-1] + 1)
    for claim_counts, background in zip(claims_by_kind, backgrounds, strict=True):
        if claim_counts[batch_slice].any():
            scores += claim_counts[code_idx] * background[candidate_idx]
    if not np.isnan(price[batch_slice]).all():
        variance = price_variance[code_idx] + listed_variance[candidate_idx]
        price_score = (
            -np.square(price[code_idx] - listed_price[candidate_idx]) / variance
            - np.log(variance)
        ) / 2
        scores += np.nan_to_num(price_score - baseline_price_score[code_idx])
    return scores - scatter[code_idx]


def _top_two_per_code(
    code_idx: np.ndarray, scores: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the indices and odds of each code's best and second-best pair. Ties go to the earlier pair."""
    group_starts = np.flatnonzero(np.diff(code_idx, prepend=-1) > 0)
    group_sizes = np.diff(group_starts, append=len(code_idx))

    def argmax_per_group(values: np.ndarray) -> np.ndarray:
        max_idx = np.flatnonzero(
            values == np.repeat(np.maximum.reduceat(values, group_starts), group_sizes)
        )
        return max_idx[np.searchsorted(max_idx, group_starts)]

    best_idx = argmax_per_group(scores)
    masked_scores = scores.copy()
    masked_scores[best_idx] = -np.inf
    runner_up_idx = argmax_per_group(masked_scores)[group_sizes > 1]
    odds = np.add.reduceat(
        np.exp(scores - np.repeat(scores[best_idx], group_sizes)), group_starts
    )
    return [(best_idx, odds), (runner_up_idx, np.zeros(len(runner_up_idx)))]
