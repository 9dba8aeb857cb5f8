"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Text is split into pre-tokens, which are encoded in two stages. A minimal perfect hash looks up those already in the
vocabulary. The rest go through byte-pair merging, lowest rank first, using a heap over a linked list.
"""

from array import array
from base64 import b64decode
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from claimtally.llm.perfect_hash import PerfectHash
from claimtally.llm.text_arrays import (
    to_binary,
    chunk_batches,
    split_before_spaces,
    from_binary,
    lengths_to_offsets,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fast path: SPLIT_PATTERN never splits a word of Latin-1 letters, and checking for one is much cheaper than running it.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Limits for the per-worker merge cache: number of entries and bytes per cached pre-token.
MAX_CACHED_MERGES = 500_000
MAX_CACHED_PIECE_BYTES = 32


class Vocabulary:
    """A BPE vocabulary that encodes and decodes rows in batches. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = pattern
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._whole_tokens = PerfectHash(pa.array(ranks.keys(), pa.binary()))
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls yield an empty list; special tokens are treated as ordinary text."""
        if self._pattern == SPLIT_PATTERN:
            pieces, piece_offsets = split_before_spaces(texts)
        else:
            pieces = texts.fill_null("").dictionary_encode()
            piece_offsets = np.arange(len(texts) + 1)
        splits = self._split(pieces.dictionary)
        pre_tokens = splits.flatten().cast(pa.binary()).dictionary_encode()

        piece_ids = _concat_by_index(
            self._resolve(pre_tokens.dictionary),
            pre_tokens.indices,
            splits.offsets.to_numpy(),
        )
        ids, offsets = from_binary(
            _concat_by_index(piece_ids, pieces.indices, piece_offsets), np.int32
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists yield empty bytes; unknown ids raise an error."""
        flat_ids = ids.flatten()
        if not pc.all(
            pc.is_valid(self._tokens).take(flat_ids), skip_nulls=False, min_count=0
        ).as_py():
            raise ValueError("an id is not in the vocabulary")
        return _concat_by_index(
            self._tokens,
            flat_ids,
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )

    def merge(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        get_rank, size = self._ranks.get, len(pre_token)
        # Linked list of segments indexed by start offset: each stores its end and the previous segment's start.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pre_token[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if middle < 0 or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if (
                start
                and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : ends[end]])) is not None
            ):
                heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(pre_token[start : ends[start]])
            for start in range(size)
            if ends[start] > 0
        ]

    def _split(self, pieces: pa.Array) -> pa.ListArray:
        """Split each piece of text into pre-tokens."""
        is_plain = pc.and_(
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN),
            self._pattern == SPLIT_PATTERN,
        )
        regex_indices = np.flatnonzero(~is_plain.to_numpy(False))
        matches = list(
            map(
                regex.compile(self._pattern).findall,
                pieces.take(regex_indices).to_numpy(False),
            )
        )
        unsplit = pa.ListArray.from_arrays(np.arange(len(pieces) + 1), pieces)
        indices = np.arange(len(pieces))
        indices[regex_indices] = len(pieces) + np.arange(len(regex_indices))
        return pa.concat_arrays([unsplit, pa.array(matches, unsplit.type)]).take(
            indices
        )

    def _resolve(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token as packed int32 bytes."""
        positions = self._whole_tokens.find(pre_tokens)
        lookup_ids = to_binary(self._ids[positions], np.arange(len(positions) + 1))
        is_miss = pa.array(positions < 0)
        get_cached = self._remembered.get
        merged_ids = [
            get_cached(miss) or self._merge_anew(miss)
            for miss in pre_tokens.filter(is_miss).to_numpy(False)
        ]
        return pc.replace_with_mask(
            lookup_ids, is_miss, pa.array(merged_ids, pa.binary())
        )

    def _merge_anew(self, pre_token: bytes) -> bytes:
        ids = array("i", self.merge(pre_token)).tobytes()
        if (
            len(pre_token) <= MAX_CACHED_PIECE_BYTES
            and len(self._remembered) < MAX_CACHED_MERGES
        ):
            self._remembered[pre_token] = ids
        return ids


class BytePairCodec:
    """Encodes documents and decodes token ids using a vocabulary broadcast once to each executor."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = spark.sparkContext.broadcast(_PickleByValue(vocabulary))

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each document. Null or empty text has no tokens."""
        vocabulary = self._vocabulary

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "token_ids": vocabulary.value.encode(chunk["text"]),
                    }
                )

        texts = docs.selectExpr("bigint(doc_id) as doc_id", "text")
        encoded = texts.mapInArrow(encode_batches, "doc_id long, token_ids array<int>")
        return encoded.selectExpr("*", "bigint(size(token_ids)) as n_tokens")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. The result is valid UTF-8 if the ids encode a complete text."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def token_bytes(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return token_bytes(ids)


class _PickleByValue:
    """Unpickles to the wrapped object. Unlike a plain broadcast, it does not need the class installed on workers."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _concat_by_index(
    values: pa.Array, indices: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Take the byte strings at ``indices`` and concatenate each group delimited by ``offsets``."""
    data, byte_offsets = from_binary(values.take(indices), np.uint8)
    return to_binary(data, byte_offsets[offsets])
