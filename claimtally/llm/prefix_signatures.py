"""Generate signatures for shingle sets such that any two sufficiently similar sets share at least one.

This is prefix filtering with token combinations (Wang et al., "Local Similarity Search for Unstructured Text",
SIGMOD 2016). Shingles are sorted by ascending frequency. A rare shingle is a signature by itself. Frequent shingles
would produce too many candidate pairs, so they are hashed into groups and each k-combination in a group is a signature.

A set with no signature in common is missing every rare shingle in the prefix and shares at most k - 1 shingles per
group. The prefix is extended until such a set can no longer reach the required overlap.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import ceil
from operator import xor

# Shingles with a document frequency up to 1,024 are used alone, up to 32,768 in pairs, and otherwise in triples. Pruning
# a thousand candidate pairs by their bounds costs about as much as shuffling the extra signatures that would avoid them.
CLASS_LIMITS = (1024, 32_768)


def prefix_signatures(
    shingles: Sequence[int],
    frequencies: Sequence[int],
    set_size: int,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> dict[int, int]:
    """Map each signature to its *reach*: an upper bound on the overlap with a set that shares no earlier signature.

    ``set_size`` is the size of the full set. ``shingles`` holds only those that also occur in another set, sorted by
    frequency and then by value.
    """
    overlap_bounds: dict[int, int] = {}
    for min_size in _size_classes(set_size, threshold):
        min_overlap = ceil(threshold * max(set_size, min_size))
        # Keep groups small at any set size, while leaving too few shingles uncovered to reach the required overlap.
        num_groups = (
            int(threshold * min_size) // (2 * len(class_limits) ** 2)
            if class_limits
            else 0
        )
        groups: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        max_overlap = len(shingles)
        for shingle, frequency in zip(shingles, frequencies, strict=True):
            if max_overlap < min_overlap:
                break
            num_extra_shingles = (
                bisect_left(class_limits, frequency) if num_groups else 0
            )
            group = (
                groups[num_extra_shingles, shingle % num_groups]
                if num_extra_shingles
                else []
            )
            for extra_shingles in combinations(group, num_extra_shingles):
                signature = reduce(xor, extra_shingles, shingle)
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
            max_overlap -= len(group) >= num_extra_shingles
            group.append(shingle)
    return overlap_bounds


def _size_classes(set_size: int, threshold: Fraction) -> Iterable[int]:
    """Return the possible size classes of a similar pair that includes this set.

    Both sets must group shingles identically, so they use the larger set's size rounded down to a power of two.
    """
    return (
        1 << exponent
        for exponent in range(
            set_size.bit_length() - 1, int(set_size / threshold).bit_length()
        )
    )
