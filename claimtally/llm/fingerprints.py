"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once and assigned to one bin,
which keeps its minimum hash. Empty bins are filled by optimal densification (Shrivastava, 2017), and only the low
bits of each bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from claimtally.llm.text_arrays import (
    chunk_batches,
    hash_strings,
    mix,
    list_parent_indices,
    hash_shingles,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins * bits`` bits from ASCII-lowercased shingles of ``shingle_words`` words.

    A text with fewer words is treated as a single shingle. All texts without words, including nulls, share the same
    fingerprint. Fingerprints are only comparable if computed with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "a bin has 1, 2, 4, 8 or 16 bits, and the bins must fill whole words of 64 bits"
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and :meth:`fingerprint` of each document."""
        return docs.select("doc_id", self.fingerprint("text").alias("fingerprint"))

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text column, with the bins bit-packed into an array of longs."""

        @arrow_udf("array<long>")
        def minhash(texts: pa.Array) -> pa.Array:
            chunks = chunk_batches([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            packed = np.concatenate(
                [
                    self._packed(self._densified(self._minima(chunk["text"])))
                    for chunk in chunks
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * packed.shape[1], packed.ravel()
            )

        return minhash(text)

    def likeness(self, left_column: str, right_column: str) -> Column:
        """Estimate the Jaccard similarity of two fingerprint columns, from 0 to 1.

        Corrects for chance collisions, where bins holding different shingles have the same low bits.
        """
        low_bit_mask = (1 << np.arange(0, 64, self.bits, dtype=np.int64)).sum()
        diff_bits = " | ".join(
            f"shiftrightunsigned(x ^ y, {shift})" for shift in range(self.bits)
        )
        mismatches = f"zip_with({left_column}, {right_column}, (x, y) -> bit_count(({diff_bits}) & {low_bit_mask}L))"
        mismatch_rate = (
            f"aggregate({mismatches}, 0D, (total, bins) -> total + bins) / {self.bins}"
        )
        return expr(f"greatest(1 - {mismatch_rate} / (1 - {2.0**-self.bits}D), 0D)")

    def _minima(self, texts: pa.Array) -> np.ndarray:
        words, offsets = split_words(pc.ascii_lower(texts))
        hashes, offsets = hash_shingles(
            hash_strings(words.dictionary)[words.indices], offsets, self.shingle_words
        )
        hashes = mix(hashes)
        bin_ids = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).view(np.int64)
        minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima.ravel(), list_parent_indices(offsets) * self.bins + bin_ids, hashes
        )
        minima[np.diff(offsets) == 0] = 0
        return minima

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence."""
        probe_order = np.argsort(
            mix(np.arange(self.bins**2, dtype=np.uint64)).reshape(self.bins, -1)
        )
        probe_ranks = np.ascontiguousarray(
            np.argsort(probe_order).T, np.min_scalar_type(self.bins)
        )
        is_empty = minima == _EMPTY_BIN
        for row in np.flatnonzero(is_empty.any(axis=1)):
            empty = np.flatnonzero(is_empty[row])
            minima[row, empty] = minima[
                row, probe_order[empty, probe_ranks[~is_empty[row]].min(axis=0)[empty]]
            ]
        return minima

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        # Rehash with the bin index so that bins copied from the same value collide independently.
        low_bits = mix(minima + np.arange(self.bins, dtype=np.uint64)) & np.uint64(
            2**self.bits - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            (low_bits.reshape(len(minima), -1, len(shifts)) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )


def to_hex(fingerprint: str) -> Column:
    """Format a fingerprint column as a lowercase hex string."""
    return expr(
        f"lower(array_join(transform({fingerprint}, word -> lpad(hex(word), 16, '0')), ''))"
    )
