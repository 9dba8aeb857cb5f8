"""Weak supervision for quality labels: labelling functions vote, and their accuracy is estimated from their agreement.

The label model is that of Dawid and Skene (1979), fitted by expectation-maximisation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimtally.llm.quality_rules import SYMBOL_PATTERN
from claimtally.llm.text_arrays import (
    distinct_per_list,
    list_sums,
    lag_within_lists,
    split_words,
)
from claimtally.llm.word_lists import STOP_WORDS

BAD, GOOD, ABSTAIN = range(3)
# Fitting collects a count per vote pattern, and n labelling functions produce up to 3^n patterns.
MAX_LABELLING_FUNCTIONS = 12


class TokenizedTexts:
    """Dictionary-encoded texts: ``ids`` index the ``spellings`` vocabulary, so each distinct word is evaluated once."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = split_words(texts)
        self.spellings = words.dictionary
        self.ids = words.indices.to_numpy()
        self.counts = np.diff(self.offsets)
        self.distinct_ids, self.distinct_offsets = distinct_per_list(
            self.ids, self.offsets
        )

    def mean(self, vocab_values: pa.Array) -> np.ndarray:
        """Return the mean over each text's words, given one value per vocabulary entry."""
        return self.per_word(vocab_values.to_numpy(False)[self.ids])

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's words, given one value per word occurrence."""
        return list_sums(values, self.offsets) / np.maximum(self.counts, 1)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes BAD if ``measure`` is outside ``tolerated``, GOOD if within ``typical``, else ABSTAIN."""

    name: str
    measure: Callable[[TokenizedTexts], np.ndarray]
    tolerated: tuple[float, float]
    typical: tuple[float, float] = (np.inf, np.inf)

    def vote(self, words: TokenizedTexts) -> np.ndarray:
        """Return the vote for each text."""
        value = self.measure(words)
        is_tolerated, is_typical = (
            (low <= value) & (value <= high)
            for low, high in (self.tolerated, self.typical)
        )
        return np.select([~is_tolerated, is_typical], [BAD, GOOD], ABSTAIN)


def _make_match_ratio(pattern: str) -> Callable[[TokenizedTexts], np.ndarray]:
    return lambda words: words.mean(pc.match_substring_regex(words.spellings, pattern))


def _stop_word_ratio(words: TokenizedTexts) -> np.ndarray:
    return words.mean(pc.is_in(words.spellings, pa.array(STOP_WORDS)))


def _lexical_diversity(words: TokenizedTexts) -> np.ndarray:
    # By Heaps' law, the vocabulary of natural text grows roughly as this power of its length.
    return np.diff(words.distinct_offsets) / np.maximum(words.counts, 1) ** 0.8


def _repetition_ratio(words: TokenizedTexts) -> np.ndarray:
    return words.per_word(
        words.ids
        == lag_within_lists(
            lag_within_lists(words.ids, words.offsets, -1), words.offsets, -1
        )
    )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", _make_match_ratio(SYMBOL_PATTERN), (0, 0.1), (0, 0)),
    LabellingFunction("shouting", _make_match_ratio("!!|[A-Z]{4}"), (0, 0.3)),
    LabellingFunction(
        "full_stops", _make_match_ratio(r"\.$"), (0.005, 0.5), (0.02, 0.25)
    ),
    LabellingFunction(
        "plain_words",
        lambda words: words.mean(pc.utf8_is_alpha(words.spellings)),
        (0.55, 1),
        (0.7, 0.97),
    ),
    LabellingFunction(
        "word_length",
        lambda words: words.mean(pc.utf8_length(words.spellings)),
        (3.5, 7.5),
        (4.2, 6.2),
    ),
    LabellingFunction("stop_words", _stop_word_ratio, (0.08, 0.7), (0.15, 0.6)),
    LabellingFunction("variety", _lexical_diversity, (0.9, np.inf), (1.3, np.inf)),
    LabellingFunction("echoes", _repetition_ratio, (0, 0.2), (0, 0.1)),
)


def apply_labelling_functions(
    labelling_functions: Sequence[LabellingFunction], words: TokenizedTexts
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.vote(words) for lf in labelling_functions])


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model with a ``prior`` per label and ``confusion[function, label, vote]`` = P(vote | label)."""

    prior: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, votes_df: DataFrame, num_functions: int, tolerance: float = 1e-7
    ) -> "LabelModel":
        """Fit the model to the ``votes`` column. Only the count of each vote pattern is collected to the driver."""
        if not 0 < num_functions <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in patterns], int).reshape(
            -1, num_functions
        )
        counts = np.array([count for _, count in patterns], float)
        # Pseudocounts favouring correct votes prevent label switching and keep a single-class corpus from being split.
        pseudocounts = np.array([[8.0, 1.0, 4.0], [0.1, 8.0, 4.0]])

        p_good = np.where((votes == BAD).any(axis=1), 0.1, 0.99)
        while True:
            label_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
            vote_counts = (
                np.einsum("py,plv->lyv", label_counts, np.eye(3)[votes]) + pseudocounts
            )
            model = cls(
                (label_counts.sum(axis=0) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.confusion[:, :, :ABSTAIN] * self.prior[:, None]
        return joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of GOOD for each row of votes."""
        likelihoods = (
            self.confusion[np.arange(len(self.confusion)), :, votes].prod(axis=1)
            * self.prior
        )
        return likelihoods[:, GOOD] / likelihoods.sum(axis=1)
