"""Compute the corpus-wide frequency of every n-gram.

One Spark row per n-gram would shuffle many times the size of the corpus, so documents are packed into blocks of a
few megabytes. Each block sorts its distinct keys and sends one slice to each hash-range partition (the ``lane``
column). A partition sums the counts it receives and responds to each slice with only the totals, in the same order.

Keys are 64-bit hashes, so with n distinct n-grams, about one in 2^64 / n collides and shares its count with another.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimtally.llm.text_arrays import (
    CHUNK_BYTES,
    to_binary,
    chunk_batches,
    from_binary,
    hash_strings,
    lengths_to_offsets,
    split_words,
)
from claimtally.operators.joins import get_shuffle_partitions, union_by_name
from claimtally.sources.workspace import SaveFn, save_with_metrics, scratch_space

# Maximum slices per sender or receiving partition. Above this, an intermediate aggregation stage is added.
FAN_OUT = 16_384

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_SCHEMA = "block long, doc_ids array<long>, tags array<long>, lengths array<long>, vocabulary binary, word_ids binary"
_COUNTS_SCHEMA = "small binary, large binary"
_SLICE_SCHEMA = f"lane long, sender long, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"lane long, sender long, seen long, {_COUNTS_SCHEMA}"
_SMALL_COUNT_LIMIT = 255

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Block:
    """A batch of documents with their caller-supplied tags and the hashes of their ASCII-lowercased words."""

    number: int
    doc_ids: pa.Array
    tags: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block from a single-row table."""
        offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        byte_planes = pa.decompress(
            row["word_ids"][0].as_buffer(), 4 * offsets[-1], "zstd"
        )
        word_ids = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, offsets[-1])
            .T.flatten()
            .view(np.int32)
        )
        words = from_binary(row["vocabulary"], np.uint64)[0][word_ids]
        return cls(
            row["block"][0].as_py(),
            row["doc_ids"][0].values,
            row["tags"][0].values.to_numpy(),
            words,
            offsets,
        )

    @property
    def row_numbers(self) -> np.ndarray:
        """A row number for each document, unique across the corpus."""
        return (self.number << 20) + np.arange(len(self.doc_ids))


# Returns a block's distinct keys in ascending order, along with their partial counts.
KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus materialized as a table of blocks."""

    blocks: DataFrame
    block_count: int
    save: SaveFn
    fan_out: int

    def totals(self, count_keys: KeyCounter) -> DataFrame:
        """Compute the corpus-wide counts of each block's keys, for use with :meth:`with_totals`.

        The ``seen`` column sums to the number of distinct keys with a positive count.
        """

        def build_slices(num_partitions: int) -> DataFrame:
            def partition_blocks(batches: _Batches) -> _Batches:
                for batch in batches:
                    for row_index in range(len(batch)):
                        block = Block.unpack(batch.slice(row_index, 1))
                        yield from _partition_counts(
                            block.number, *count_keys(block), num_partitions
                        ).to_batches()

            return self.blocks.mapInArrow(partition_blocks, _SLICE_SCHEMA)

        with scratch_space(self.blocks.sparkSession) as save:
            return self.save(
                _exchange_counts(
                    build_slices, max(self.block_count, 1), 1, self.fan_out, save
                )
            )

    def with_totals(
        self,
        totals: Sequence[DataFrame],
        func: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its key counts, passed as one key-ordered array per table in ``totals``."""
        num_kinds = len(totals)

        def apply_to_block(rows: pa.Table) -> pa.Table:
            responses = rows.select(["kind", "lane", "small", "large"]).sort_by("lane")
            counts = [
                _decode_counts(responses.filter(pc.equal(responses["kind"], kind)))
                for kind in range(num_kinds)
            ]
            return func(Block.unpack(rows.filter(rows["kind"].is_null())), counts)

        responses = (
            df.selectExpr("*", "sender as block", f"{kind} as kind")
            for kind, df in enumerate(totals)
        )
        return (
            union_by_name(self.blocks, *responses)
            .repartitionByRange("block")
            .groupBy("block")
            .applyInArrow(apply_to_block, schema)
        )


@contextmanager
def packed_corpus(
    docs: DataFrame, tag: str, block_bytes: int = CHUNK_BYTES, fan_out: int = FAN_OUT
) -> Iterator[PackedCorpus]:
    """Pack documents, tagging each with the SQL expression ``tag``. The corpus and its totals are deleted on exit.

    Every step materializes its output, so eager shuffle file cleanup is enabled while the context is open.
    """

    def pack_batches(batches: _Batches) -> _Batches:
        for chunk_index, chunk in enumerate(chunk_batches(batches, block_bytes)):
            yield _packed((TaskContext.get().partitionId() << 16) + chunk_index, chunk)

    spark = docs.sparkSession
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_space(spark) as save:
            tagged = docs.selectExpr(
                "bigint(doc_id) as doc_id", f"bigint({tag}) as tag", "text"
            )
            blocks, metrics = save_with_metrics(
                tagged.mapInArrow(pack_batches, _BLOCK_SCHEMA), save, blocks="count(*)"
            )
            yield PackedCorpus(blocks, metrics["blocks"], save, fan_out)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_cleanup)


def _packed(block_id: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(pc.ascii_lower(chunk["text"]))
    # Group bytes by significance (byte shuffle) so the mostly zero high bytes compress well.
    byte_planes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    row = {
        "block": [block_id],
        "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
        "tags": pa.ListArray.from_arrays([0, len(chunk)], chunk["tag"]),
        "lengths": [np.diff(offsets)],
        "vocabulary": [hash_strings(words.dictionary).tobytes()],
        "word_ids": [pa.compress(byte_planes, "zstd", asbytes=True)],
    }
    return pa.record_batch(row)


def _exchange_counts(
    build_slices: Callable[[int], DataFrame],
    num_senders: int,
    num_partitions: int,
    fan_out: int,
    save: SaveFn,
) -> DataFrame:
    """Aggregate partial counts and return the totals to each sender.

    Each of the ``num_partitions`` hash ranges has about ``num_senders`` senders, and ``build_slices`` splits their
    keys into narrower ranges. The split factor matches the number of senders merged, so each group stays about the
    size of one block regardless of key skew.
    """
    num_groups = ceil(num_senders / fan_out)
    split_factor = ceil(num_senders / num_groups)
    slices = build_slices(num_partitions * split_factor)

    def aggregate_partition(received: pa.Table) -> pa.Table:
        _, counts, positions = _merge_counts(received)
        return _build_responses(received, counts[positions], np.count_nonzero(counts))

    if num_groups == 1:
        # Assign ranges to tasks round-robin: with only a few per task, hash partitioning would be heavily skewed.
        num_tasks = min(
            get_shuffle_partitions(slices.sparkSession), num_partitions * split_factor
        )
        repartitioned = slices.selectExpr(
            "*", f"int(lane % {num_tasks}) as task"
        ).repartitionById(num_tasks, "task")
        return repartitioned.groupBy("task", "lane").applyInArrow(
            aggregate_partition, _RESPONSE_SCHEMA
        )

    relays = save(
        slices.selectExpr(
            "*", f"lane * {num_groups} + pmod(xxhash64(sender), {num_groups}) as relay"
        )
    )

    def build_relay_slices(num_subpartitions: int) -> DataFrame:
        def merge_and_partition(received: pa.Table) -> pa.Table:
            return _partition_counts(
                received["relay"][0].as_py(),
                *_merge_counts(received)[:2],
                num_subpartitions,
            )

        return relays.groupBy("relay").applyInArrow(merge_and_partition, _SLICE_SCHEMA)

    def propagate_totals(received: pa.Table, responses: pa.Table) -> pa.Table:
        counts = _decode_counts(responses.sort_by("lane"))
        return _build_responses(
            received,
            counts[_merge_counts(received)[2]],
            pc.sum(responses["seen"]).as_py(),
        )

    relay_totals = _exchange_counts(
        build_relay_slices, num_groups, num_partitions * split_factor, fan_out, save
    )
    return (
        relays.groupBy("relay")
        .cogroup(relay_totals.groupBy("sender"))
        .applyInArrow(propagate_totals, _RESPONSE_SCHEMA)
    )


def _partition_counts(
    sender: int, keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.Table:
    partition_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    routing_columns = {
        "lane": partition_ids[starts],
        "sender": np.full(len(starts), sender),
    }
    return pa.table(
        {
            **routing_columns,
            "keys": to_binary(keys, offsets),
            **_encode_counts(counts, offsets),
        }
    )


def _merge_counts(received: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slices' distinct keys, their summed counts, and each input key's index among the distinct keys."""
    keys, positions = np.unique(
        from_binary(received["keys"], np.uint64)[0], return_inverse=True
    )
    return (
        keys,
        np.bincount(positions, _decode_counts(received)).astype(np.int64),
        positions,
    )


def _build_responses(
    received: pa.Table, counts: np.ndarray, num_distinct: int
) -> pa.Table:
    offsets = lengths_to_offsets(pc.binary_length(received["keys"]).to_numpy() // 8)
    # Report the distinct count to the lowest sender id regardless of arrival order, so task retries don't double count.
    distinct_counts = np.where(
        np.arange(len(received)) == np.argmin(received["sender"]), num_distinct, 0
    )
    routing_columns = {"lane": received["lane"], "sender": received["sender"]}
    return pa.table(
        {**routing_columns, "seen": distinct_counts, **_encode_counts(counts, offsets)}
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as one byte each, storing the rare large values in a separate overflow column."""
    large_indices = np.flatnonzero(counts >= _SMALL_COUNT_LIMIT)
    return {
        "small": to_binary(
            np.minimum(counts, _SMALL_COUNT_LIMIT).astype(np.uint8), offsets
        ),
        "large": to_binary(
            counts[large_indices].astype(np.int64),
            np.searchsorted(large_indices, offsets),
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _SMALL_COUNT_LIMIT] = from_binary(rows["large"], np.int64)[0]
    return counts
