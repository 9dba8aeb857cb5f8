"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase.
Unsupported regex constructs add no constraints, so a query never excludes a matching text.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded to its exact set of matching strings only up to this many strings.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean ``and`` or ``or`` of trigrams and subqueries."""

    operator: str
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def sql(self, bitmap_sql: Callable[[str], str]) -> str:
        """Compile the query to bitwise SQL over document bitmaps. ``bitmap_sql`` returns the SQL for one trigram."""
        terms = sorted(
            bitmap_sql(term) if isinstance(term, str) else term.sql(bitmap_sql)
            for term in self.terms
        )
        return "(" + {"and": " & ", "or": " | "}[self.operator].join(terms) + ")"


MATCH_ALL = Query("and", frozenset())

# Analysis result for a subpattern: either the exact set of strings it can match, or a query they all satisfy.
_MatchInfo = frozenset[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern requires no trigrams."""
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except syntax.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    constraints: list[Query] = []
    exact_strings = frozenset([""])
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, Query):
            constraints += [_to_query(exact_strings), match_info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            constraints.append(_to_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return (
        _all_of([*constraints, _to_query(exact_strings)])
        if constraints
        else exact_strings
    )


def _analyze_node(opcode: object, operand) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, operand)])
        case syntax.IN:
            return _analyze_char_class(operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset([""])
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if min_count == 0:
                return (
                    _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
                    if max_count == 1
                    else MATCH_ALL
                )
            prefix_info = _analyze_sequence(list(body) * min(min_count, 3))
            return (
                prefix_info if min_count == max_count <= 3 else _to_query(prefix_info)
            )
    return MATCH_ALL


def _analyze_char_class(members: Iterable[tuple]) -> _MatchInfo:
    code_points: set[int] = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = operand if opcode is syntax.RANGE else (operand, operand)
        # Python and Spark may lowercase non-ASCII characters differently.
        if not chr(last).isascii():
            return MATCH_ALL
        code_points.update(range(first, last + 1))
    exact_strings = frozenset(chr(code_point).lower() for code_point in code_points)
    return exact_strings if len(exact_strings) <= MAX_EXACT_STRINGS else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        not any(isinstance(branch, Query) for branch in branches)
        and sum(map(len, branches)) <= MAX_EXACT_STRINGS
    ):
        return frozenset().union(*branches)
    return _any_of(map(_to_query, branches))


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query("and", frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        "and",
        frozenset().union(
            *(query.terms if query.operator == "and" else [query] for query in queries)
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query("or", alternatives)
    )
