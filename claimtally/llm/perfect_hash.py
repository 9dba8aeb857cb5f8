"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm (Belazzougui et al., ESA 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimtally.llm.text_arrays import hash_strings, mix, lengths_to_offsets


class PerfectHash:
    """A collision-free mapping from n distinct keys to slots 0 to n - 1, with vectorized lookups.

    Keys are hashed into buckets. Each bucket stores either a seed that hashes its keys to unique slots or, if it has
    a single key, that key's slot encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if not len(keys) or (np.diff(np.sort(hashes)) == 0).any():
            raise ValueError("a perfect hash needs keys, and distinct ones")
        self._size = np.uint64(len(keys))
        self._seeds = np.zeros(len(keys), np.int64)
        buckets = (hashes % self._size).view(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=len(keys))
        sorted_indices = np.argsort(buckets)
        bucket_offsets = lengths_to_offsets(bucket_sizes)

        is_free = np.ones(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            bucket_ids = np.flatnonzero(bucket_sizes == size)
            self._place(
                bucket_ids,
                hashes[
                    sorted_indices[bucket_offsets[bucket_ids, None] + np.arange(size)]
                ],
                is_free,
            )
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(is_free)

        self._positions = np.argsort(self.slots(keys))
        self._keys = keys.take(self._positions)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot for each string. Strings that are not keys map to an arbitrary slot."""
        hashes = hash_strings(strings)
        seeds = self._seeds[hashes % self._size]
        return np.where(
            seeds < 0, ~seeds, self._seeded_slots(hashes, seeds.view(np.uint64))
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the original key array, or -1 if it is not found."""
        slots = self.slots(strings)
        return np.where(
            pc.equal(self._keys.take(slots), strings).to_numpy(False),
            self._positions[slots],
            -1,
        )

    def _seeded_slots(
        self, hashes: np.ndarray, seeds: np.ndarray | np.uint64
    ) -> np.ndarray:
        return (mix(hashes + seeds) % self._size).view(np.int64)

    def _place(
        self, buckets: np.ndarray, hashes: np.ndarray, is_free: np.ndarray
    ) -> None:
        """Try successive seeds on equal-sized buckets until each maps its keys to free slots without collisions."""
        for seed in count():
            if not len(buckets):
                return
            slots = self._seeded_slots(hashes, np.uint64(seed))
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (is_first_occurrence & is_free[slots]).all(axis=1)
            self._seeds[buckets[is_collision_free]] = seed
            is_free[slots[is_collision_free]] = False
            buckets = buckets[~is_collision_free]
            hashes = hashes[~is_collision_free]
