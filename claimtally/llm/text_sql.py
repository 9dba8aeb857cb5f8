"""SQL expression builders for a single string or array. Each expression is at most O(n log n) for n elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from claimtally.functions.expressions import literal

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_OR_EMPTY = "coalesce(text, '')"


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in let bindings that are each evaluated once. A binding may reference earlier ones.

    Unlike columns in chained projections, bindings are not inlined into filters by predicate pushdown, and their
    names cannot collide with table columns.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def named_struct(**fields: str) -> str:
    """Build SQL for a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def expand_struct(struct: str) -> str:
    """Build SQL for ``selectExpr`` that expands a struct into columns, evaluating the struct only once."""
    return f"inline(array({struct}))"


def extract_matches(text: str, pattern: str) -> str:
    """Build SQL that extracts the leftmost, non-overlapping matches of a regex."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def count_matches(text: str, pattern: str) -> str:
    """Build SQL for the number of matches that :func:`extract_matches` finds, as a long."""
    return f"bigint(regexp_count({text}, {literal(pattern)}))"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for an array's prefix sums, or any other associative ``combine`` such as a running maximum.

    Each step doubles the range that an element aggregates (a Hillis-Steele scan). Appending one element at a time
    would copy the array at every step.
    """
    step = f"transform(so_far, (item, at) -> if(at < reach, item, {combine.format('so_far[at - reach]', 'item')}))"
    strides = "transform(sequence(0, int(log2(size(series) + 1))), power -> shiftleft(1, power))"
    return let(
        f"aggregate({strides}, series, (so_far, reach) -> {step})", series=values
    )


def with_text(docs: DataFrame, text_sql: str) -> DataFrame:
    """Replace the ``text`` column. If ``n_chars`` exists, recompute it for rows where the new text is not null."""
    updated = docs.withColumn("text", F.expr(text_sql))
    if "n_chars" not in docs.columns:
        return updated
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated.withColumn("n_chars", coalesce(length, "n_chars"))
