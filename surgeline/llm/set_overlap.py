"""Compare shingle sets within a task using a bitmap filter followed by exact verification.

Each item in a set flips one bit of its bitmap. The Hamming distance between two bitmaps is a lower
bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020), so the filter
has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    segment_sums,
)

_ITEMS_PER_WORD = 32


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard similarity of shingle sets, in percent, for two texts to match."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def holds(self, overlap, size, other_size):
        """Check whether the similarity meets the threshold. Accepts integers, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_hold(
        self, bitmap: np.ndarray, size: int, bitmaps: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Flag the sets that could match the given set, using only their bitmaps and sizes."""
        hamming_distances = np.bitwise_count(bitmaps ^ bitmap).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size + sizes - hamming_distances) // 2, np.minimum(size, sizes)
        )
        return self.holds(max_overlap, size, sizes)


def get_bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    """Return power-of-two bitmap widths, in 64-bit words, that give two to four bits per item."""
    return 2 ** np.ceil(np.log2(np.maximum(sizes / _ITEMS_PER_WORD, 1))).astype(
        np.int64
    )


def build_parity_bitmaps(
    items: np.ndarray, offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Build a parity bitmap for each set of 64-bit items, concatenated into one array."""
    set_idx = offsets_to_parent_indices(offsets)
    hashes = mix64(items, seed=2)
    starts = lengths_to_offsets(widths)
    word_idx = starts[set_idx] + ((hashes >> 6).view(np.int64) & widths[set_idx] - 1)
    bitmaps = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (hashes & 63))
    return bitmaps


def fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold each bitmap row down to ``width`` words."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


class IndexedSets:
    """Sets of zero-based item ids, stored as a flat array with offsets."""

    def __init__(self, items: np.ndarray, offsets: np.ndarray):
        self.items = items
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self._is_held = np.zeros(items.max(initial=0) + 1, bool)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the probe set with each candidate set."""
        probe_items = self.items[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        self._is_held[probe_items] = True
        is_shared = self._is_held[
            self.items[concat_ranges(self.offsets[candidates], sizes)]
        ]
        self._is_held[probe_items] = False
        return segment_sums(is_shared, lengths_to_offsets(sizes))

    def spanning_links(
        self, start: int, labels: np.ndarray, threshold: SimilarityThreshold
    ) -> Iterator[tuple[int, int]]:
        """Yield one matching pair per merge of component ``labels``, for sets from ``start`` on."""
        labels, offsets = labels.copy(), self.offsets[start : start + len(labels) + 1]
        items = self.items[offsets[0] : offsets[-1]]
        sizes = np.diff(offsets)
        widths = np.full(len(sizes), get_bitmap_widths(sizes.mean()))
        bitmaps = build_parity_bitmaps(items, offsets, widths).reshape(len(sizes), -1)
        for probe in np.flatnonzero(sizes):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            if not len(candidates):
                continue
            size = sizes[probe]
            candidates = candidates[
                threshold.may_hold(
                    bitmaps[probe], size, bitmaps[candidates], sizes[candidates]
                )
            ]
            overlaps = self.overlaps(start + probe, start + candidates)
            matches = candidates[threshold.holds(overlaps, size, sizes[candidates])]
            merged_labels, first_idx = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[probe]
            yield from ((start + probe, start + match) for match in matches[first_idx])
