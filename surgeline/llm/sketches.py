"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Two sketches match in each coordinate with probability equal to their sets' Jaccard similarity, and
the number of matches obeys Chernoff bounds, as with independent MinHash functions. However, a set
of n items needs only O(n + t log t) hashes for t coordinates instead of O(n * t).
"""

import math
from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import offsets_to_parent_indices, mix64

EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = 16


def compute_similarity_sketches(
    items: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set of 64-bit items.

    Each round hashes every item to a bin and a value. A bin keeps the minimum value from the
    earliest round that hit it. After ``size`` rounds, each further round assigns all items to a
    single bin, which guarantees that every bin is filled. A set is skipped once all its bins are
    filled. An empty set has ``EMPTY_BIN`` in every coordinate.
    """
    sketches = np.full((len(offsets) - 1, size), EMPTY_BIN)
    set_idx = offsets_to_parent_indices(offsets)
    is_active = np.diff(offsets) > 0
    for round_idx in range(2 * size):
        if not len(items):
            break
        hashes = mix64(items, round_idx)
        bins = (
            ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        values = hashes >> _ROUND_BITS | np.uint64(round_idx << 64 - _ROUND_BITS)
        np.minimum.at(sketches.reshape(-1), set_idx * size + bins, values)
        is_active[is_active] = sketches[is_active].max(axis=1) == EMPTY_BIN
        keep_mask = is_active[set_idx]
        items = items[keep_mask]
        set_idx = set_idx[keep_mask]
    return sketches


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if all ``rows`` coordinates match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose bands and rows for a false negative rate of ``miss_rate`` at ``similarity``."""
        similarity = min(similarity, 0.95)
        rows = max(1, round(math.log(1 / 3, similarity)))
        return cls(math.ceil(math.log(miss_rate, 1 - similarity**rows)), rows)

    def buckets(self, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per band for each set."""
        sketches = compute_similarity_sketches(items, offsets, self.bands * self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys) + sketches[:, row :: self.rows]
        return keys.view(np.int64)
