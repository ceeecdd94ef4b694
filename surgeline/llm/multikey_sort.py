"""Find frequent prefixes of suffixes with multikey quicksort (Bentley and Sedgewick, 1997)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import lengths_to_offsets, segment_sums

END_OF_SUFFIX = -1


@dataclass
class Suffixes:
    """Pointers into one array of word ids, in which ``END_OF_SUFFIX`` terminates every suffix.

    Attributes:
        weights: The number of identical suffixes that each entry represents.
        whole_from: For each suffix, the minimum prefix length at which all suffixes sharing that
            prefix are in this batch. Counts for shorter prefixes are partial.
    """

    words: np.ndarray
    pointers: np.ndarray
    weights: np.ndarray
    whole_from: np.ndarray


def find_frequent_prefixes(
    suffixes: Suffixes, sizes: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a representative suffix, length and count for each prefix that may reach ``min_count``.

    Each partition is split three ways on the word at its current depth. The part equal to the pivot
    shares one more word, and its total weight is that prefix's count. Parts too small to contain a
    frequent prefix are pruned unless their counts are partial. Each iteration splits all partitions.

    Args:
        sizes: The lengths of the runs of suffixes to count separately.
    """
    suffix_ids = np.arange(len(suffixes.pointers))
    depths = np.zeros(len(sizes), np.int64)
    randint = np.random.default_rng(0).integers
    while len(sizes):
        offsets = lengths_to_offsets(sizes)
        suffix_depths = np.repeat(depths, sizes)
        keys = suffixes.words.take(suffixes.pointers.take(suffix_ids) + suffix_depths)
        pivots = keys[offsets[:-1] + randint(sizes)]
        sides = np.sign(keys - np.repeat(pivots, sizes))
        is_partial = suffixes.whole_from.take(suffix_ids) > suffix_depths + 1
        parts = []
        for side in (-1, 0, 1):
            indices = np.flatnonzero(sides == side)
            side_ids = suffix_ids.take(indices)
            bounds = np.searchsorted(indices, offsets)
            counts = segment_sums(suffixes.weights.take(side_ids), bounds)
            keep_mask = (counts >= min_count) | (
                segment_sums(is_partial.take(indices), bounds) > 0
            )
            if side == 0:
                keep_mask &= pivots != END_OF_SUFFIX
                yield side_ids[bounds[:-1][keep_mask]], depths[keep_mask] + 1, counts[
                    keep_mask
                ]
            lengths = np.diff(bounds)
            remaining_ids = side_ids[np.repeat(keep_mask, lengths)]
            parts.append(
                (remaining_ids, lengths[keep_mask], depths[keep_mask] + (side == 0))
            )
        suffix_ids, sizes, depths = map(np.concatenate, zip(*parts))
