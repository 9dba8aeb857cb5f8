"""SQL expressions for text spans: structs with ``start`` (inclusive) and ``end`` (exclusive) code point offsets.

Spark locates the n-th code point by scanning from the start, so these expressions avoid slicing the string per span.
"""

from claimtally.functions.expressions import literal
from claimtally.llm.text_sql import let, extract_matches, named_struct, prefix_scan


def find_match_spans(text: str, pattern: str, condition: str = "true") -> str:
    """Build SQL for a pattern's matches as spans, each with its ``value`` and the text ``before`` and ``after`` it.

    ``before`` and ``after`` extend to the adjacent matches. The pattern must not match the empty string, and is
    evaluated only when ``condition`` is true.
    """
    span = named_struct(
        start="ends[nth] - length(hit)",
        end="ends[nth]",
        value="hit",
        before="gaps[nth]",
        after="gaps[nth + 1]",
    )
    spans = let(
        f"transform(hits, (hit, nth) -> {span})",
        gaps=f"split({text}, {literal(pattern)}, -1)",
        ends=prefix_scan(
            "transform(hits, (hit, nth) -> length(gaps[nth]) + length(hit))"
        ),
    )
    return let(
        f"if(size(hits) = 0, array(), {spans})",
        hits=f"if({condition}, {extract_matches(text, pattern)}, array())",
    )


def count_spans_of_kind(spans: str, kind: str) -> str:
    """Build SQL that counts the spans of the given ``kind``."""
    return f"bigint(size(filter({spans}, span -> span.kind = {literal(kind)})))"


def format_spans(spans: str) -> str:
    """Build SQL that formats the spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def cumulative_max_end(spans: str) -> str:
    """Build SQL for the running maximum of ``end`` over spans sorted by start.

    Element i is the maximum over the first i spans; element 0 is 0.
    """
    return prefix_scan(f"concat(array(0), {spans}.end)", "greatest({}, {})")


def redact_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``[KIND]``. Spans must be sorted by start; overlaps share one tag."""

    # UTF-32 allows constant-time code point access. Prepend a byte order mark so a U+FEFF in the text is preserved.
    def slice_text(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    tagged_segment = f"concat({slice_text('covered[nth]', 'span.start')}, '[', upper(span.kind), ']')"
    segment = f"if(span.start < covered[nth], '', {tagged_segment})"
    tail = slice_text("element_at(covered, -1)", "(length(wide) div 4)")
    redacted = let(
        f"concat(array_join(transform(hidden, (span, nth) -> {segment}), ''), {tail})",
        wide=f"encode({text}, 'UTF-32')",
        covered=cumulative_max_end("hidden"),
    )
    return let(f"if(size(hidden) = 0, {text}, {redacted})", hidden=spans)
