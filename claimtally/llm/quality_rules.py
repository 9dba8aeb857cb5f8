"""Quality rules: configurable thresholds on length, symbol, stop-word and line ratios.

All rules compile to one SQL expression, so a corpus is evaluated in a single scan without a shuffle.
A word is a sequence of characters other than ASCII whitespace.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimtally.functions.expressions import literal, to_sql_literals, ratio
from claimtally.llm.text_sql import (
    TEXT_OR_EMPTY,
    WORD_PATTERN,
    expand_struct,
    let,
    count_matches,
    extract_matches,
    named_struct,
)
from claimtally.llm.word_lists import INSULTS, STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Metrics available to threshold rules. A ratio with a zero denominator is null and violates no rule.
QUALITY_METRICS = {
    "words": "counts.n_words",
    "mean_word_length": ratio("counts.word_chars", "counts.n_words"),
    "symbols_per_word": ratio("counts.n_symbols", "counts.n_words"),
    "stop_word_share": ratio("counts.n_stop_words", "counts.n_words"),
    "blocked_word_share": ratio("counts.n_blocked_words", "counts.n_words"),
    "repeated_word_share": ratio("counts.n_repeat_words", "counts.n_words"),
    "repeated_line_share": ratio("counts.n_dup_lines", "counts.n_lines"),
    "bullet_line_share": ratio("counts.n_bullet_lines", "counts.n_lines"),
    "ellipsis_line_share": ratio("counts.n_ellipsis_lines", "counts.n_lines"),
    "words_per_line": ratio("counts.n_words", "counts.n_lines"),
}


@dataclass(frozen=True)
class ThresholdRule:
    """Inclusive lower and upper bounds on one of the ``QUALITY_METRICS``."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(QUALITY_METRICS)}"
            )


THRESHOLDS = (
    ThresholdRule("words", at_least=50),
    ThresholdRule("mean_word_length", at_least=3, at_most=10),
    ThresholdRule("symbols_per_word", at_most=0.1),
    ThresholdRule("stop_word_share", at_least=0.04),
    ThresholdRule("blocked_word_share", at_most=0.005),
    ThresholdRule("repeated_word_share", at_most=0.5),
    ThresholdRule("repeated_line_share", at_most=0.5),
    ThresholdRule("bullet_line_share", at_most=0.9),
    ThresholdRule("ellipsis_line_share", at_most=0.5),
    ThresholdRule("words_per_line", at_least=3),
)


@dataclass(frozen=True)
class QualityRules:
    """Threshold rules and their word lists. The default stop words cover English, German, French and Spanish.

    All counts are zero for null or empty text, so only a lower bound on ``words`` rejects it.
    """

    thresholds: Sequence[ThresholdRule] = THRESHOLDS
    stop_words: Sequence[str] = STOP_WORDS
    blocked_words: Sequence[str] = INSULTS

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id``, its counts, the failed metrics in ``broken_rules``, and ``kept``."""
        result_sql = let(
            named_struct(counts="counts", broken_rules=self._broken_rules()),
            counts=self._counts(),
        )
        evaluated = docs.selectExpr("doc_id", expand_struct(result_sql))
        return evaluated.selectExpr(
            "doc_id", "counts.*", "broken_rules", "size(broken_rules) = 0 as kept"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, unchanged."""
        return docs.filter(
            let(f"size({self._broken_rules()}) = 0", counts=self._counts())
        )

    def _broken_rules(self) -> str:
        checks_sql = "".join(
            f"""if({QUALITY_METRICS[rule.measure]} not between double('{rule.at_least}') and double('{rule.at_most}'),
                   {literal(rule.measure)}, null), """
            for rule in self.thresholds
        )
        return f"array_compact(array({checks_sql} string(null)))"

    def _counts(self) -> str:
        count_exprs = {
            "n_words": "size(words)",
            "word_chars": "length(concat_ws('', words))",
            "n_symbols": count_matches(TEXT_OR_EMPTY, SYMBOL_PATTERN),
            "n_stop_words": count_words_in_list("words", self.stop_words),
            "n_blocked_words": count_words_in_list("words", self.blocked_words),
            "n_repeat_words": _count_words_in_repeated_windows("words"),
            "n_lines": "size(lines)",
            "n_dup_lines": "size(lines) - size(array_distinct(lines))",
            "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 2) in ('- ', '* ', '\u2022 ')))",
            "n_ellipsis_lines": r"size(filter(lines, line -> endswith(line, '...') or endswith(line, '\u2026')))",
        }
        return let(
            named_struct(
                **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
            ),
            words=extract_matches(TEXT_OR_EMPTY, WORD_PATTERN),
            lines=rf"filter(split({TEXT_OR_EMPTY}, '\n'), line -> line rlike {literal(WORD_PATTERN)})",
        )


def count_words_in_list(words: str, word_list: Sequence[str]) -> str:
    """Build SQL that counts the words matching an entry of ``word_list``, either verbatim or capitalized."""
    variants = sorted(
        {variant for word in word_list for variant in (word, word.capitalize())}
    )
    return (
        f"size(filter({words}, word -> word in ({to_sql_literals(variants)})))"
        if variants
        else "0"
    )


def _count_words_in_repeated_windows(words: str) -> str:
    """Build SQL that counts the words covered by a window (word n-gram) occurring at least twice in the text.

    Sorting integers is much cheaper than sorting strings, so candidates are found by hash and only those are compared.
    """
    window = ", ".join(f"{words}[at + {offset}]" for offset in range(WINDOW_WORDS))

    def find_duplicates(items: str, key: str) -> str:
        current, lag, lead = (
            key.format(item)
            for item in ("item", "get(ordered, nth - 1)", "get(ordered, nth + 1)")
        )
        return let(
            f"filter(ordered, (item, nth) -> {current} in ({lag}, {lead}))",
            ordered=f"sort_array({items})",
        )

    hashes = f"transform(sequence(0, size({words}) - {WINDOW_WORDS}), at -> shiftleft(xxhash64({window}), 32) + at)"
    candidates = f"transform({find_duplicates(hashes, 'shiftright({}, 32)')}, item -> int(item & {2**32 - 1}))"
    ngrams = f"transform({candidates}, at -> {named_struct(window=f"concat_ws(' ', {window})", at='at')})"
    newly_covered = f"transform(starts, (at, nth) -> least({WINDOW_WORDS}, get(starts, nth + 1) - at))"
    covered_count = let(
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        starts=f"sort_array({find_duplicates(ngrams, '{}.window')}.at)",
    )
    return f"if(size({words}) < {WINDOW_WORDS}, 0, {covered_count})"
