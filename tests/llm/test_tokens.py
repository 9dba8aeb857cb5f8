"""Tests for byte-pair encoding and token counts against the reference tokenizer libraries."""

import random
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from claimtally.llm import jobs
from claimtally.llm.bpe import SPLIT_PATTERN, Vocabulary
from claimtally.llm.perfect_hash import PerfectHash
from claimtally.llm.token_counts import TokenizerFile, count_tokens
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents

_TEXT_FRAGMENTS = [
    *"ab é1'😀日.\n\t  \x1c\x85\x00",
    " ",
    "  ",
    "'s",
    "'ll",
    " the",
    "aaaa",
    "<|endoftext|>",
    "Жж",
    "٣",
]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=seed % 40))
    for seed in range(800)
]


def build_reference_encoding(name, pattern=SPLIT_PATTERN):
    lines = map(
        bytes.split, Path(jobs.resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def build_reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=jobs.resolve_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 5000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(size):
    keys = pa.array([b"key%d" % i for i in range(size)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(size))
    assert table.find(pa.array([b"", b"key", b"stranger"])).tolist() == [-1, -1, -1]


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_50k.tiktoken", r"[^\n]+|\n"),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(name, pattern):
    vocabulary = Vocabulary.from_file(jobs.resolve_tokenizer_path(name), pattern)
    reference = build_reference_encoding(name, pattern)
    ids = vocabulary.encode(pa.array(FUZZ_TEXTS).slice(1))
    assert ids.to_pylist() == [
        reference.encode_ordinary(text) for text in FUZZ_TEXTS[1:]
    ]
    assert vocabulary.decode(ids.slice(1)).to_pylist() == [
        text.encode() for text in FUZZ_TEXTS[2:]
    ]


def test_whole_tokens_skip_merges_and_ties_merge_leftmost_first():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 258}
    )
    assert vocabulary.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [258],
        list(b"xyzz"),
    ]
    assert vocabulary.decode(
        pa.array([None, [], [258]], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b"", b"xyz"]
    for invalid_id in (257, 259, -1, None):
        with pytest.raises((ValueError, IndexError)):
            vocabulary.decode(pa.array([[invalid_id]], pa.list_(pa.int32())))


def test_round_trip_on_edge_case_rows(spark, odd_dir):
    reference = build_reference_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = reference.encode_ordinary(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(rows_of(jobs.token_round_trip(spark, odd_dir)), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(name):
    counter = TokenizerFile.read(jobs.resolve_tokenizer_path(name)).counter()
    expected = list(map(build_reference_token_counter(name), FUZZ_TEXTS))
    assert [counter(pa.array(FUZZ_TEXTS)).tolist() for _ in range(2)] == [
        expected,
        expected,
    ]


def test_edge_case_counts_are_cached_once_per_distinct_text(spark, odd_dir, tmp_path):
    counter = build_reference_token_counter("byte_bpe_50k.json")
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), (num_tokens := counter(text)), num_tokens > 512)
        for doc_id, text in texts
    ]
    assert_same_rows(
        rows_of(jobs.token_counts(spark, odd_dir, cache_dir=str(tmp_path))), expected
    )
    assert spark.read.parquet(str(tmp_path / "token_counts")).count() == len(
        {text for _, text in texts}
    )


def test_cache_hits_skip_encoding_and_are_scoped_per_tokenizer(spark, tmp_path):
    byte_bpe_path = jobs.resolve_tokenizer_path("byte_bpe_50k.json")
    sentencepiece_path = jobs.resolve_tokenizer_path("piece_bpe_32k.model")
    cache_path = str(
        tmp_path
        / "token_counts"
        / f"tokenizer={TokenizerFile.read(byte_bpe_path).digest}"
    )
    # Seed the cache with a deliberately wrong count, stored twice, to distinguish cache hits from recomputed counts.
    spark.range(2).selectExpr(
        "unhex(sha2('old', 256)) as digest", "99L as n_tokens"
    ).write.parquet(cache_path)

    def get_counts(tokenizer_path):
        counts_df = count_tokens(
            documents(spark, ["old", "new", "new"]), tokenizer_path, str(tmp_path)
        )
        return [row[2] for row in sorted(rows_of(counts_df))]

    assert get_counts(byte_bpe_path) == get_counts(byte_bpe_path) == [99, 1, 1]
    assert spark.read.parquet(cache_path).count() == 3
    assert get_counts(sentencepiece_path) == [1, 1, 1]
