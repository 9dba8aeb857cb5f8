"""Detect passwords, keys and tokens using a trigram index.

Each rule's pattern is compiled to a Boolean trigram query and evaluated against an inverted index. The regex then
runs only on the resulting candidate documents. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimtally.functions.expressions import literal, to_sql_literals, alias_exprs
from claimtally.llm.documents import TEXT_HASH, Annotated
from claimtally.llm.spans import find_match_spans, redact_spans
from claimtally.llm.text_sql import TEXT_OR_EMPTY, let, named_struct, with_text
from claimtally.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from claimtally.sources.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret type and its regex, written in syntax common to Java and Python.

    Leftmost, non-overlapping matches are reported, provided they also contain a match of the ``confirm`` regex.
    """

    kind: str
    pattern: str
    confirm: str = ""


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]+[:=]\x20*["']?+[^\x20]{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "bearer", r"(?i:authorization): ?(?i:bearer|basic) [A-Za-z0-9+/_.=-]{16,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES

# Rows with the same ID share an index entry. Null IDs fall back to the text hash to avoid skew.
_INDEX_ID = f"coalesce(bigint(doc_id), {TEXT_HASH})"


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of the lowercased texts, optionally restricted to ``trigrams``.

    Each row holds a ``trigram``, a ``block`` of 64 consecutive IDs and a ``bitmap`` of those containing the trigram,
    so a trigram that occurs in every document is spread over one key per block.
    """
    trigrams_sql = let(
        _extract_trigrams("lowered", trigrams), lowered=f"lower({TEXT_OR_EMPTY})"
    )
    postings = docs.selectExpr(
        f"shiftright({_INDEX_ID}, 6) as block",
        f"shiftleft(1L, int({_INDEX_ID} & 63)) as bit",
        f"explode({trigrams_sql}) as trigram",
    )
    return postings.groupBy("trigram", "block").agg(*alias_exprs(bitmap="bit_or(bit)"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` of ``start``, ``rule`` (its position), ``end`` and ``kind``.

    Spans are sorted by start, then by rule; spans from different rules may overlap. ``index`` is a stored result of
    :func:`build_trigram_index` for the same documents. If omitted, only the trigrams the rules need are indexed.
    Null or empty text has no spans, duplicate rows are each reported, and empty input returns no rows.
    """
    annotated, spans = _prepare_scan(docs, rules, index)
    return annotated.selectExpr("doc_id", f"{spans} as spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each span reported by :func:`find_secrets` with a tag such as ``[JWT]``.

    Overlapping spans are merged under the first span's tag. Null text stays null.
    """
    annotated, spans = _prepare_scan(docs, rules, index)
    return with_text(annotated, redact_spans("text", spans)).drop(
        *annotated.columns[len(docs.columns) :]
    )


def _prepare_scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, str]:
    """Return the documents with any index lookup results appended, and SQL that computes each row's spans."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if queries:
        trigrams = set().union(*(query.trigrams() for query in queries.values()))
        index = build_trigram_index(docs, trigrams) if index is None else index
        joined = Annotated.join(
            docs,
            materialize(_candidates(index, queries, trigrams)),
            {"index_id": _INDEX_ID},
        )
        docs = joined.rows

    def build_rule_spans(rule_id: int, rule: SecretRule) -> str:
        is_candidate = (
            f"array_contains({joined.field('picked_by')}, {rule_id})"
            if rule_id in queries
            else "true"
        )
        matches = find_match_spans(TEXT_OR_EMPTY, rule.pattern, is_candidate)
        span = named_struct(
            start="span.start",
            rule=str(rule_id),
            end="span.end",
            kind=literal(rule.kind),
        )
        return f"transform(filter({matches}, span -> span.value rlike {literal(rule.confirm)}), span -> {span})"

    spans = ", ".join(
        build_rule_spans(rule_id, rule) for rule_id, rule in enumerate(rules)
    )
    return docs, f"sort_array(concat({spans}))"


def _candidates(
    index: DataFrame, queries: dict[int, Query], trigrams: Collection[str]
) -> DataFrame:
    """Return each ``index_id`` that matches at least one query, with the matching rule IDs in ``picked_by``."""
    results_sql = ", ".join(
        named_struct(
            query=str(rule_id),
            bitmap=query.sql(
                lambda trigram: f"coalesce(postings[{literal(trigram)}], 0)"
            ),
        )
        for rule_id, query in queries.items()
    )
    return (
        index.filter(f"trigram in ({to_sql_literals(sorted(trigrams))})")
        .groupBy("block")
        .agg(
            *alias_exprs(
                postings="map_from_entries(collect_list(struct(trigram, bitmap)))"
            )
        )
        .selectExpr(
            "block",
            f"filter(array({results_sql}), answer -> answer.bitmap <> 0) as answers",
        )
        .selectExpr(
            "block",
            "answers",
            "explode(if(size(answers) > 0, sequence(0, 63), null)) as bit",
        )
        .selectExpr(
            "shiftleft(block, 6) + bit as index_id",
            "filter(answers, answer -> getbit(answer.bitmap, bit) = 1).query as picked_by",
        )
        .filter("size(picked_by) > 0")
    )


def _extract_trigrams(text: str, trigrams: Collection[str] | None) -> str:
    """Build SQL for the distinct trigrams of a text, optionally restricted to ``trigrams``.

    For a small set, one byte search per trigram is faster than extracting every trigram from the text.
    """
    if trigrams is None:
        return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...))', 1))"
    searches = [
        f"if(contains({text}, {trigram}), {trigram}, null)"
        for trigram in map(literal, sorted(trigrams))
    ]
    return f"array_compact(array({', '.join([*searches, 'string(null)'])}))"
