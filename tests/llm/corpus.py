"""Small test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = """kept spans span words size score label features target taken digest n_tokens text_hash counts value kind
    node copies weight block body token_ids fingerprint _____notes""".split()

_SYLLABLES = ["ka", "lo", "mi", "ten", "ur", "é", "sha", "von", "ño", "ris"]
_STOP_WORDS = ["the", "of", "and", "to", "in"]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + (".\n" if i % 20 == 19 else " ") for i in range(num_words)
    ).rstrip()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingle_set(text: str | None, size: int) -> frozenset:
    """Return the distinct shingles of ``size`` words; a shorter, non-empty text yields a single shingle."""
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "É é İ ß nbsp em\x1cfs\x85nel ﻿ \x00 nul",
    "😀 日本語 😀😀 text <|endoftext|> it's  we'll \n\n x ",
    "la " * 40 + "\n" + "la " * 40 + "\n" + "la " * 40,
    "x" * 30_000,
    generate_text(99, 30_000),
]

# (doc_id, text, source) rows, including null and duplicate IDs, duplicate texts and exact duplicate rows.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((20 + seed, generate_text(seed), "abc"[seed % 3]) for seed in range(12)),
    (40, generate_text(0), "a"),
    (None, generate_text(50), "a"),
    (None, None, None),
    (-7, generate_text(51), "b"),
    (2**62, generate_text(52), "b"),
    (41, generate_text(53), "c"),
    (41, generate_text(54), "c"),
    *[(42, generate_text(55), "c")] * 3,
]


def documents(
    spark: SparkSession, rows: Sequence[tuple | str | None], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) tuples, or from texts, which get sequential IDs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    ids, texts, sources = zip(*rows, strict=True) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    docs = spark.createDataFrame(pa.table(columns), SCHEMA)
    return (
        docs.selectExpr("*", *(f"'mine' as {name}" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
