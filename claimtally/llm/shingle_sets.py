"""Build the shingle sets of a corpus, pruned to what a similarity join needs."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimtally.llm.corpus_counts import Block, packed_corpus
from claimtally.llm.documents import TEXT_HASH
from claimtally.llm.prefix_signatures import prefix_signatures
from claimtally.llm.text_arrays import (
    to_binary,
    distinct_per_list,
    list_sums,
    mix,
    lengths_to_offsets,
    hash_shingles,
    slice_batch,
)
from claimtally.sources.workspace import SaveFn

# Bit i of a set's parity bitmap is 1 if an odd number of its shared shingles hash to bin i.
PARITY_COLUMNS = ("parity_0", "parity_1", "parity_2", "parity_3")

_SHINGLES_PER_BATCH = 250_000
_SETS_SCHEMA = """row_number long, doc_id long, text_hash long, size long, digest binary, shingles array<long>,
    frequencies array<long>"""
_POSTING_COLUMNS = ("signature", "reach", "node", "size", "unshared", *PARITY_COLUMNS)


def build_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction, save: SaveFn
) -> DataFrame:
    """Return one row per document: ``row_number``, ``doc_id``, ``text_hash`` and the ``size`` of its shingle set.

    Most documents have too many unshared shingles to reach the similarity threshold with any other document.
    The rest also get a ``digest`` of the set, its shared ``shingles`` and their document ``frequencies``.
    """
    with packed_corpus(docs, TEXT_HASH) as corpus:
        frequencies = corpus.totals(partial(_count_document_frequencies, words))
        return save(
            corpus.with_totals(
                [frequencies],
                partial(_extract_shared_shingles, words, threshold),
                _SETS_SCHEMA,
            )
        )


def build_postings(
    shingle_sets: DataFrame, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Return one row per ``signature`` of each distinct set, given its ID (``node``) and document count (``copies``).

    Each row also has the columns that bound the overlap with another set: ``reach``, ``size``, ``unshared`` and
    the parity bitmap.
    """

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(
                batch, batch["size"].to_numpy(), _SHINGLES_PER_BATCH
            ):
                nodes = zip(
                    *(column.to_numpy(False) for column in chunk.columns), strict=True
                )
                postings = np.concatenate(
                    [
                        _build_set_postings(*node, threshold, class_limits)
                        for node in nodes
                    ]
                )
                yield pa.record_batch(list(postings.T), _POSTING_COLUMNS)

    schema = ", ".join(f"{column} long" for column in _POSTING_COLUMNS)
    return shingle_sets.select(
        "node", "size", "copies", "shingles", "frequencies"
    ).mapInArrow(generate_postings, schema)


def _build_set_postings(
    node: int,
    size: int,
    copies: int,
    hashes: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> np.ndarray:
    # Drop shingles that occur only in duplicates of this set, since no other node shares them.
    order = np.lexsort((hashes, frequencies))
    order = order[frequencies[order] > copies]
    reaches = prefix_signatures(
        hashes[order].tolist(),
        frequencies[order].tolist(),
        int(size),
        threshold,
        class_limits,
    )
    num_bins = 64 * len(PARITY_COLUMNS)
    parity = np.packbits(
        np.bincount(hashes[order] % num_bins, minlength=num_bins) % 2
    ).view(np.int64)
    postings = np.empty((len(reaches), len(_POSTING_COLUMNS)), np.int64)
    postings[:, 0], postings[:, 1] = list(reaches), list(reaches.values())
    postings[:, 2:] = [node, size, size - len(order), *parity]
    return postings


def _distinct_shingles(
    words: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes, each document's set as indices into them, and the set offsets."""
    hashes, offsets = hash_shingles(block.words, block.offsets, words)
    keys, indices = np.unique(hashes, return_inverse=True)
    return keys, *distinct_per_list(indices, offsets)


def _count_document_frequencies(
    words: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    keys, indices, _ = _distinct_shingles(words, block)
    return keys, np.bincount(indices)


def _extract_shared_shingles(
    words: int, threshold: Fraction, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    keys, indices, offsets = _distinct_shingles(words, block)
    sizes = np.diff(offsets)
    shared_counts = list_sums((totals[0] > 1)[indices].astype(np.int64), offsets)
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )

    indices = indices[np.repeat(is_candidate, sizes)]
    hashes = keys[indices]
    frequencies = totals[0][indices]
    offsets = lengths_to_offsets(sizes * is_candidate)
    # Two sums of mixed hashes form an order-independent 128-bit digest.
    digest_halves = np.column_stack(
        [list_sums(mix(hashes), offsets), list_sums(mix(~hashes), offsets)]
    )
    digests = to_binary(digest_halves.ravel(), 2 * np.arange(len(offsets)))
    is_shared = frequencies > 1
    shared_offsets = lengths_to_offsets(shared_counts * is_candidate)
    return pa.table(
        {
            "row_number": block.row_numbers,
            "doc_id": block.doc_ids,
            "text_hash": block.tags,
            "size": sizes,
            "digest": digests.take(pa.array(np.arange(len(sizes)), mask=~is_candidate)),
            "shingles": pa.ListArray.from_arrays(
                shared_offsets, hashes[is_shared].view(np.int64)
            ),
            "frequencies": pa.ListArray.from_arrays(
                shared_offsets, frequencies[is_shared]
            ),
        }
    )
