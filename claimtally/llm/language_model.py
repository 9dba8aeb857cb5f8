"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A text is tokenized into words, with A-Z lowercased, followed by an end token. A token's probability is a mixture of
the uniform distribution and the maximum-likelihood estimates of each order. Mixture weights are bucketed by the
longest context seen in training and its frequency. They are fitted by expectation-maximisation (EM) on one fold of
the training documents (the deleted fold), using leave-one-out counts that exclude the document being predicted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimtally.functions.expressions import to_sql_literals, alias_exprs
from claimtally.llm.corpus_counts import Block, packed_corpus
from claimtally.llm.text_arrays import (
    CHUNK_BYTES,
    list_sums,
    hash_ngrams,
    lengths_to_offsets,
    list_parent_indices,
    lag_within_lists,
)
from claimtally.sources.workspace import materialize

# Document roles. Documents in the deleted fold also contribute to the training counts.
_SCORED, _TRAINING, _DELETED = range(3)
_END_TOKEN = np.uint64(1)
_FREQUENCY_BUCKETS = 64
# Additive smoothing pseudocount for the baseline score.
_BASELINE_PRIOR = 0.5

_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double"""


@dataclass(frozen=True)
class _TrainingStats:
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The uniform token probability over the vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.vocabulary + 1)


@dataclass(frozen=True)
class InterpolatedModel:
    """Interpolated n-gram model configuration. One in ``folds`` training documents is in the deleted fold.

    EM stops when an iteration improves the log10 probability per token by less than ``tolerance``.
    """

    order: int = 3
    folds: int = 16
    tolerance: float = 1e-3
    block_bytes: int = CHUNK_BYTES

    def score(self, docs: DataFrame, held_out: str = "false") -> DataFrame:
        """Train on the documents that do not match the SQL predicate ``held_out``, then score all documents.

        Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``score`` (log10 probability) and ``base_score`` (the same under an additively smoothed unigram model).
        A null or empty text contains only the end token. Without training documents, every score is 0.
        """
        role_expr = f"""case when {held_out} then {_SCORED}
            when pmod(xxhash64(doc_id), {self.folds}) = 0 then {_DELETED} else {_TRAINING} end"""
        with packed_corpus(docs, role_expr, self.block_bytes) as corpus:
            totals = [
                corpus.totals(partial(_count_training_ngrams, order))
                for order in range(1, self.order + 1)
            ]
            sizes = _compute_training_stats(corpus.blocks, totals[0])

            estimate_fields = ", ".join(
                f"p{order} double" for order in range(1, self.order + 1)
            )
            events = corpus.with_totals(
                totals,
                partial(_count_deleted_fold_events, sizes),
                f"bucket long, {estimate_fields}, n long",
            )
            weights = self._mixture_weights(corpus.save(events), sizes)
            return materialize(
                corpus.with_totals(
                    totals, partial(_score_block, sizes, weights), _SCORES_SCHEMA
                )
            )

    def _mixture_weights(self, events: DataFrame, sizes: _TrainingStats) -> np.ndarray:
        """Fit mixture weights per bucket. Each EM iteration runs one aggregation and collects one row per bucket."""
        orders = np.arange(self.order + 1)
        is_usable = orders <= np.repeat(orders, _FREQUENCY_BUCKETS)[:, None]
        events = events.selectExpr("*", f"{to_sql_literals([sizes.uniform])} as p0")
        expected_counts = np.zeros(is_usable.shape)
        prev_log_likelihood = None
        log_likelihood = -np.inf
        while True:
            # Add-one smoothing keeps the weight of every usable order positive in sparse buckets.
            weights = (expected_counts + is_usable) / (expected_counts + is_usable).sum(
                axis=1, keepdims=True
            )
            if (
                prev_log_likelihood is not None
                and log_likelihood - prev_log_likelihood < self.tolerance
            ):
                return weights
            components = {
                f"part{k}": f"array({to_sql_literals(weights[:, k].tolist())})[int(bucket)] * p{k}"
                for k in orders
            }
            mixture_df = events.select(
                "bucket", "n", *alias_exprs(**components)
            ).selectExpr("*", f"{' + '.join(components)} as p")
            count_exprs = alias_exprs(
                **{name: f"sum(n * {name} / p)" for name in components}
            )
            bucket_rows = (
                mixture_df.groupBy("bucket")
                .agg(*alias_exprs(n="sum(n)", log_p="sum(n * log10(p))"), *count_exprs)
                .collect()
            )
            for row in bucket_rows:
                expected_counts[row.bucket] = [row[name] for name in components]
            num_tokens = max(sum(row.n for row in bucket_rows), 1)
            prev_log_likelihood = log_likelihood
            log_likelihood = sum(row.log_p for row in bucket_rows) / num_tokens


def _compute_training_stats(blocks: DataFrame, unigrams: DataFrame) -> _TrainingStats:
    training_df = blocks.selectExpr("inline(arrays_zip(tags, lengths))").filter(
        f"tags <> {_SCORED}"
    )
    num_docs, num_tokens = training_df.selectExpr(
        "count(*)", "coalesce(sum(lengths + 1), 0)"
    ).first()
    return _TrainingStats(
        num_docs, num_tokens, unigrams.selectExpr("coalesce(sum(seen), 0)").first()[0]
    )


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(
        block.words, block.offsets[1:], _END_TOKEN
    ), block.offsets + np.arange(len(block.offsets))


def _count_training_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = _tokens(block)
    keys, key_indices = np.unique(
        hash_ngrams(tokens, offsets, order), return_inverse=True
    )
    return keys, np.bincount(
        key_indices[np.repeat(block.tags != _SCORED, np.diff(offsets))],
        minlength=len(keys),
    )


def _estimate_probabilities(
    counts: list[np.ndarray],
    offsets: np.ndarray,
    num_docs: int,
    num_tokens: int | np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and per-order probability estimates, given the counts of the n-grams ending at it.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at the previous token.
    """
    context_counts = [np.broadcast_to(num_tokens, counts[0].shape)]
    context_counts += [
        lag_within_lists(lower_order_counts, offsets, num_docs)
        for lower_order_counts in counts[:-1]
    ]
    buckets = np.zeros(len(counts[0]), np.int64)
    for order, context_count in enumerate(context_counts, 1):
        frequency_bucket = np.frexp(context_count)[1] if order > 1 else 0
        buckets = np.where(
            context_count > 0, order * _FREQUENCY_BUCKETS + frequency_bucket, buckets
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts, strict=True)
    ]


def _count_deleted_fold_events(
    sizes: _TrainingStats, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    """Count the tokens in the deleted fold, grouped by bucket and leave-one-out probability estimates."""
    tokens, offsets = _tokens(block)
    is_deleted = block.tags == _DELETED
    lengths = np.diff(offsets)[is_deleted]
    in_fold = np.repeat(is_deleted, np.diff(offsets))
    fold_offsets = lengths_to_offsets(lengths)
    leave_one_out_counts = []
    for order, total in enumerate(totals, 1):
        keys = hash_ngrams(tokens, offsets, order)
        key_indices = np.searchsorted(
            np.unique(keys, return_counts=True)[0], keys[in_fold]
        )
        doc_ngram_keys = (list_parent_indices(fold_offsets) << 32) + key_indices
        _, doc_ngram_indices, doc_ngram_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        leave_one_out_counts.append(
            total[key_indices] - doc_ngram_counts[doc_ngram_indices]
        )
    num_other_tokens = sizes.tokens - lengths.repeat(lengths)
    buckets, estimates = _estimate_probabilities(
        leave_one_out_counts, fold_offsets, sizes.documents - 1, num_other_tokens
    )
    events = pa.table(
        {"bucket": buckets, **{f"p{order}": p for order, p in enumerate(estimates, 1)}}
    )
    event_counts = events.group_by(events.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return event_counts.rename_columns({"count_all": "n"})


def _score_block(
    sizes: _TrainingStats, weights: np.ndarray, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    tokens, offsets = _tokens(block)
    counts = [
        total[np.unique(hash_ngrams(tokens, offsets, order), return_inverse=True)[1]]
        for order, total in enumerate(totals, 1)
    ]
    buckets, estimates = _estimate_probabilities(
        counts, offsets, sizes.documents, sizes.tokens
    )
    mixture_probs = sum(
        weights[:, order][buckets] * estimate
        for order, estimate in enumerate([sizes.uniform, *estimates])
    )
    baseline_probs = (counts[0] + _BASELINE_PRIOR) / (
        sizes.tokens + _BASELINE_PRIOR * (sizes.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.tags == _SCORED,
            "n_tokens": np.diff(offsets),
            "n_known": list_sums((counts[0] > 0).astype(np.int64), offsets),
            "train_tokens": np.full(len(block.tags), sizes.tokens),
            "base_score": list_sums(np.log10(baseline_probs), offsets),
            "score": list_sums(np.log10(mixture_probs), offsets),
        }
    )
