"""Vectorized steps on a batch of texts, for use inside tasks.

Lists of varying length are held as one flat array with ``offsets``: list i runs from offset i to offset i + 1.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 4 << 20
# What a row counts for beyond its text, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``chunk_bytes`` in the column ``text``, to bound working memory."""
    for batch in batches:
        yield from slice_batch(
            batch,
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES,
            chunk_bytes,
        )


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the sizes of its rows add up to about ``limit``. A larger row stays whole."""
    _, starts, lengths = np.unique(
        lengths_to_offsets(sizes)[:-1] // limit, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the list that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    filled = np.diff(offsets) > 0
    totals = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), totals.dtype)
    sums[filled] = totals
    return sums


def distinct_per_list(
    numbers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each list of numbers below 2^32 sorted and without repeats, and the new offsets."""
    keyed = np.sort((list_parent_indices(offsets) << 32) + numbers)
    keyed = keyed[np.diff(keyed, prepend=-1) > 0]
    return keyed & (2**32 - 1), np.searchsorted(keyed, np.arange(len(offsets)) << 32)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each list, without a copy."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and offsets of a column of bytes or text without nulls; the inverse of :func:`as_binary`."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of the texts, which ASCII white space separates, and the offsets of each text's words."""
    fields = pc.ascii_split_whitespace(texts.fill_null(""))
    words = fields.flatten()
    offsets = lengths_to_offsets(fields.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    return words.dictionary_encode(), offsets


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and the offsets of each text's runs.

    A shorter text has its whole sequence of words as its one run, and a text without words has none.
    """
    lengths = np.diff(offsets)
    run_offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    )
    runs = np.diff(run_offsets)
    last_words = np.arange(run_offsets[-1]) + np.repeat(
        offsets[1:] - run_offsets[1:], runs
    )
    return hash_ngrams(word_hashes, offsets, size)[last_words], run_offsets


def hash_ngrams(word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """For each word, the hash of the ``size`` words that end with it; a marker stands for those before the text."""
    keys = word_hashes
    for _ in range(size - 1):
        keys = mix(lag_within_lists(keys, offsets, 0)) + word_hashes
    return keys


def lag_within_lists(values: np.ndarray, offsets: np.ndarray, first: int) -> np.ndarray:
    """Each element's predecessor in its list, and ``first`` where there is none."""
    previous = np.roll(values, 1)
    previous[offsets[:-1][np.diff(offsets) > 0]] = first
    return previous


def split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts into pieces before spaces that end a word; returns the pieces and the offsets of each text's.

    A byte-level tokenizer never joins across such a cut, so it only needs to see each distinct piece once.
    """
    data, offsets = from_binary(texts.fill_null(""), np.uint8)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    # Printable ASCII and the two-byte characters from U+00C0 on are never white space.
    last = data[spaces - 1]
    before_last = data[spaces - 2]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[
        spaces[
            (last > 0x20) & (last < 0x7F)
            | (before_last >= 0xC3) & (before_last <= 0xDF)
        ]
    ] = True
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary(data, cuts).view(pa.string()).dictionary_encode(), np.searchsorted(
        cuts, offsets
    )
