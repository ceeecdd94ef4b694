"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share a signature.

Similar sets of about the same size have a small Hamming distance. The item universe is hashed into
enough partitions that at least one contains very few differences, and each partition is divided
into cells. A signature hashes a set's items in one partition with a few cells omitted; one is
generated for every combination of omitted cells.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from surgeline.llm.arrays import lengths_to_offsets, concat_ranges, mix64

# The low bits of a signature encode its size band.
BAND_BITS = 6
_BAND_RATIO = 1.5
# Multiplier on the minimum partition count, so similar sets share several signatures, not just one.
_SLACK_FACTOR = 1.1
_ITEMS_AT_ONCE = 2**20


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard similarity threshold of ``percent``.

    A pair of sets is matched in the size band of the smaller set.

    Attributes:
        cells: The number of cells per partition.
        left_out: The number of cells a signature omits, and so the number of differences a
            partition tolerates.
    """

    percent: int
    cells: int = 3
    left_out: int = 1

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.floor(upper_bounds[-1] * max(_BAND_RATIO, 100 / self.percent)) + 1
            )
        return np.array(upper_bounds)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign sets to size bands, returning parallel arrays of set indices and bands.

        Each set gets its own band, preceded by the band below if a similar set could fall there.
        """
        own_band = np.searchsorted(self.band_tops, sizes)
        min_band = np.searchsorted(self.band_tops, (sizes * self.percent + 99) // 100)
        return np.repeat(np.arange(len(sizes)), own_band - min_band + 1), concat_ranges(
            min_band, own_band - min_band + 1
        )

    def least_shared(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum signature overlap between each set and any match in the given band.

        The worst case is when the differences are spread evenly across the partitions.
        """
        subset_size = self.cells - self.left_out
        shared_by_diffs = np.array(
            [
                math.comb(self.cells - n_diffs, subset_size)
                for n_diffs in range(self.left_out + 2)
            ]
        )
        n_parts = self._parts(bands)
        diffs_per_part, remainder = np.divmod(
            self._differences(np.minimum(sizes, self.band_tops[bands])), n_parts
        )
        return (n_parts - remainder) * shared_by_diffs[
            diffs_per_part
        ] + remainder * shared_by_diffs[diffs_per_part + 1]

    def signatures(
        self, items: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their offsets for sets of 64-bit items, given one band per set."""
        n_parts = self._parts(bands)
        offsets = lengths_to_offsets(sizes)
        cell_hashes = np.zeros((n_parts.sum(), self.cells), np.uint64)
        for start in range(0, len(items), _ITEMS_AT_ONCE):
            item_hashes = mix64(items[start : start + _ITEMS_AT_ONCE])
            sizes_in_batch = np.diff(offsets.clip(start, start + len(item_hashes)))
            cell_indices = (item_hashes >> 33).view(np.int64) * np.repeat(
                n_parts * self.cells, sizes_in_batch
            ) >> 31
            cell_indices += np.repeat(
                lengths_to_offsets(n_parts * self.cells)[:-1], sizes_in_batch
            )
            np.add.at(cell_hashes.reshape(-1), cell_indices, item_hashes)

        subsets = np.array(
            list(combinations(range(self.cells), self.cells - self.left_out))
        )
        counts = n_parts * len(subsets)
        position_salts = mix64(concat_ranges(np.zeros_like(counts), counts), seed=1)
        hashes = mix64(cell_hashes[:, subsets].sum(axis=2).ravel() + position_salts)
        return (hashes << BAND_BITS).view(np.int64) | np.repeat(
            bands, counts
        ), lengths_to_offsets(counts)

    def _differences(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return smaller_sizes * (100 - self.percent) // self.percent

    def _parts(self, bands: np.ndarray) -> np.ndarray:
        min_parts = (self._differences(self.band_tops[bands]) + 1) / (self.left_out + 1)
        return np.ceil(_SLACK_FACTOR * min_parts).astype(np.int64) + 1
