"""Candidate PII spans and the features used to classify them.

*Standard* generators match only well-formed values, which are always redacted. *Loose* generators favour recall:
their matches overlap and include false positives, such as dates and order numbers, for a model to filter out.

Every repeated group in a pattern is bounded or possessive. Java's regex engine would otherwise recurse once per
repetition and overflow the stack on a long match.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from claimtally.functions.expressions import literal
from claimtally.llm.spans import find_match_spans
from claimtally.llm.text_sql import let, named_struct

PII_KINDS = ("email", "ip", "card", "phone", "ssn")
CONTEXT_CHARS = 32

# Keywords that, when they precede a span, indicate a kind of PII or a likely false positive.
CONTEXT_KEYWORDS = {
    "email": (
        "contact",
        "correo",
        "courriel",
        "e-mail",
        "email",
        "mail",
        "reach me",
        "write to",
    ),
    "ip": ("address", "client", "gateway", "host", "ip", "logged in from", "server"),
    "card": (
        "amex",
        "card",
        "carte",
        "credit",
        "debit",
        "kreditkarte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "telephone",
        "téléphone",
    ),
    "ssn": ("social security", "ssn", "taxpayer"),
}
NON_PII_KEYWORDS = (
    "build",
    "date",
    "invoice",
    "isbn",
    "order",
    "section",
    "serial",
    "total",
    "tracking",
    "version",
)
UNITS = ("bytes", "dollars", "eur", "km", "ms", "people", "usd")

_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_HAS_VALID_OCTETS = (
    r"span.value rlike '^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:[^0-9]+|$)){4}$'"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one kind of PII. The SQL predicate ``only_if`` prefilters texts and ``valid`` validates each ``span``."""

    kind: str
    pattern: str
    only_if: str
    valid: str = "true"


STANDARD_GENERATORS = (
    # An address can only start at the beginning of a run of local-part characters or at the end of the previous match.
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "has.at_sign",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "has.digit", _HAS_VALID_OCTETS
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "has.digit",
        f"length({_DIGITS}) between 14 and 19 and luhn_check({_DIGITS})",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "has.digit",
        f"length({_DIGITS}) between 10 and 15",
    ),
)

_AT_PATTERN = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?| dot )"
_DOMAIN_LABEL_PATTERN = r"[\p{L}0-9-]{1,63}+"
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,6}}",
        "has.at_sign or has.spelled_address",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        "has.digit and has.colon",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4,6}){2}(?:[ .-]?[0-9]{4})?(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", "has.digit"),
    CandidateGenerator(
        "phone",
        r"[+(]?(?<![0-9])[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "phone",
        r"(?:\+1 ?)?\(?(?<![0-9])[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "has.digit",
    ),
    CandidateGenerator(
        "ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])", "has.digit"
    ),
)


def _matches_pattern(pattern: str, text_expr: str = "span.value") -> str:
    return f"{text_expr} rlike {literal(pattern)}"


def _preceded_by_keyword(keywords: Iterable[str]) -> str:
    return _matches_pattern(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})", "span.before"
    )


FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in PII_KINDS},
    "digits": f"length({_DIGITS})",
    "digit_groups": "regexp_count(span.value, '[0-9]+')",
    "has_dial_prefix": _matches_pattern("^[+(0]"),
    "has_usual_format": f"""case span.kind
        when 'email' then {_matches_pattern(r"\S@\S|[\[(](?i:at)[\])]| dot ")}
        when 'ip' then {_HAS_VALID_OCTETS} or {_matches_pattern("::|(?:.*:){7}")}
        when 'card' then luhn_check({_DIGITS}) and {_matches_pattern("^[2-6]")}
        when 'phone' then {_matches_pattern(r"^\+|^\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}$")}
        else {_matches_pattern("^[0-9]{3}-[0-9]{2}-[0-9]{4}$")} end""",
    "is_date": _matches_pattern(
        r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2})"
    ),
    "has_own_cue": f"case span.kind {' '.join(f"when '{kind}' then {_preceded_by_keyword(CONTEXT_KEYWORDS[kind])}" for kind in PII_KINDS)} end",
    "has_harmless_cue": _preceded_by_keyword(NON_PII_KEYWORDS),
    "is_part_of_more": f"""{_matches_pattern(r"(?:[\p{L}#$€£/_]|[\p{L}0-9][.,-])\z", "span.before")}
        or {_matches_pattern(r"^(?:[\p{L}%/_]|[.,-][0-9])", "span.after")}""",
    "has_unit": _matches_pattern(rf"(?i)^ (?:{'|'.join(UNITS)})\b", "span.after"),
}
FEATURE_VECTOR = (
    "array(" + ", ".join(f"double({feature})" for feature in FEATURES.values()) + ")"
)


def candidate_spans_expr(
    text_expr: str, generators: Sequence[CandidateGenerator]
) -> str:
    """Build a SQL expression for the candidate spans, each with ``kind``, ``is_standard``, ``value`` and context."""

    def generator_to_sql(generator: CandidateGenerator) -> str:
        span_struct = named_struct(
            start="span.start",
            end="span.end",
            kind=literal(generator.kind),
            is_standard=str(generator in STANDARD_GENERATORS),
            value="span.value",
            before=f"right(span.before, {CONTEXT_CHARS})",
            after=f"left(span.after, {CONTEXT_CHARS})",
        )
        matches_expr = find_match_spans(text_expr, generator.pattern, generator.only_if)
        return f"transform(filter({matches_expr}, span -> {generator.valid}), span -> {span_struct})"

    # Cheap prefilters on the whole text let most documents skip all of the generator regexes.
    prefilters = named_struct(
        digit=f"{text_expr} rlike '[0-9]'",
        colon=f"contains({text_expr}, ':')",
        at_sign=f"contains({text_expr}, '@')",
        spelled_address=" or ".join(
            f"contains({text_expr}, '{marker}')" for marker in ("[", "(", " dot ")
        ),
    )
    return let(
        f"concat({', '.join(map(generator_to_sql, generators))})", has=prefilters
    )
