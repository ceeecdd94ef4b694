"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from collections.abc import Iterator

import numpy as np

_ROTATION_ROUNDS = 3
# Below this width, there are too few distinct Hadamard rotations to approximate random ones.
_MIN_WIDTH = 32


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(d log d) time."""
    width = len(columns)
    result = np.ascontiguousarray(columns / width**0.5)
    for level in range(width.bit_length() - 1):
        halves = result.reshape(width >> level + 1, 2, columns.shape[1] << level)
        differences = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = differences
    return result


class CrossPolytopeTables:
    """Hash tables of 2 ** ``bits`` cells each, numbered consecutively across the tables.

    Each hash rotates a unit vector using three rounds of random sign flips and a Hadamard
    transform, then returns the nearest signed axis. A cell ID concatenates enough hashes to fill
    its bits; the last hash may use only a subset of the axes.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int = 0):
        self.dimension = dimension
        self.tables = tables
        self.bits = bits
        self._width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        bits_per_hash = self._width.bit_length()
        self._hash_bits = [
            min(bits_per_hash, bits - offset)
            for offset in range(0, bits, bits_per_hash)
        ]
        shape = (tables, len(self._hash_bits), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def cells(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the probe sequence for each non-zero vector and table.

        The vector's own cell comes first, then those most likely to contain its neighbours. Cells
        are ranked by the sum of squared projection gaps between their axes and the nearest axes.
        """
        return np.stack(list(self.cells_by_table(vectors, probes)), axis=1)

    def cells_by_table(
        self, vectors: np.ndarray, probes: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield ``cells`` one table at a time. Each result is independent of the table count."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors)), np.float32)
        unit_vectors[: self.dimension] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        for table in range(self.tables):
            cells, costs = np.full((len(vectors), 1), table), np.zeros(
                (len(vectors), 1)
            )
            for bits, gaps in self._shortfalls(unit_vectors, table):
                axes, axis_costs = _select_lowest_costs(gaps**2, probes)
                # At least i * j - 1 combinations rank ahead of the i-th cell with the j-th axis.
                ranks = np.outer(
                    *(1 + np.arange(side.shape[1]) for side in (cells, axes))
                )
                cell_indices, axis_indices = np.nonzero(ranks <= probes)
                best_indices, costs = _select_lowest_costs(
                    costs[:, cell_indices] + axis_costs[:, axis_indices], probes
                )
                cells = np.take_along_axis(
                    cells[:, cell_indices] << bits | axes[:, axis_indices],
                    best_indices,
                    axis=1,
                )
            yield cells

    def _shortfalls(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        for bits, rounds in zip(self._hash_bits, self._signs[table]):
            rotated = unit_vectors
            for signs in rounds:
                rotated = hadamard(signs * rotated)
            projections = rotated[: 1 << bits - 1].T
            projections = np.hstack([projections, -projections])
            yield bits, projections.max(axis=1, keepdims=True) - projections


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    if count == 1:
        best_indices = costs.argmin(axis=1, keepdims=True)
    else:
        best_indices = np.argsort(costs, axis=1, kind="stable")[:, :count]
    return best_indices, np.take_along_axis(costs, best_indices, axis=1)
