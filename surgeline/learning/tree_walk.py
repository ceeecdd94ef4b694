"""Vectorized, executor-side traversal of portable trees for batches of feature vectors."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from surgeline.learning.binning import feature_values

# Pickle this module by value with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRAVERSAL_BATCH_SIZE = 32_768


class PackedTrees:
    """Trees stored as flat arrays, where each node compares one column with a split value.

    The comparison outcome, (value <= split) + 2 * (value >= split), selects one of four branches:
    missing, less, greater or equal. Splits on a station indicator compare station_idx directly, so
    the one-hot encoding is never materialized. In a chain of such splits, traversal skips to the
    only one that can match. Leaves point to themselves.

    Args:
        trees: In boosting order, each tree's ``nodes`` and its model's ``slot`` in ``margins``.
        width: The vector index of the first station indicator.
    """

    def __init__(self, trees: pa.Table, width: int):
        node_lists = trees["nodes"].combine_chunks()
        nodes = node_lists.flatten()
        sizes = node_lists.value_lengths().to_numpy()

        def get_field(name: str) -> np.ndarray:
            return nodes.field(name).fill_null(0).to_numpy()

        self.slots = trees["slot"].to_numpy()
        self.roots = np.cumsum(sizes) - sizes
        self.longest_walk = sizes.max()
        self.is_leaf = nodes.field("leaf").is_valid().to_numpy(zero_copy_only=False)
        self.leaf = get_field("leaf")

        children = np.array(
            [get_field(name) for name in ("go_less", "go_else", "go_missing")]
        )
        if (
            ~self.is_leaf & ((children < 0) | (children >= np.repeat(sizes, sizes)))
        ).any():
            raise ValueError("A node leads out of its tree")
        left, right, missing = children + np.repeat(self.roots, sizes)
        feature = get_field("feature")
        split = get_field("split_value").astype(np.float64)
        if_zero, if_one = (np.where(value < split, left, right) for value in (0, 1))
        is_indicator = feature >= width
        branches = np.where(
            is_indicator,
            [if_zero, if_zero, if_zero, if_one],
            [missing, left, right, right],
        )
        self.exits = np.where(self.is_leaf, np.arange(len(nodes)), branches).T.ravel()
        self.column = feature.clip(0, width).astype(np.intp)
        self.split = np.where(is_indicator, feature - width, split)

        station = np.where(is_indicator & ~self.is_leaf, feature - width, -1)
        continues_chain = (station >= 0) & (np.append(station[1:], -1) > station)
        continues_chain &= if_zero == np.arange(1, len(nodes) + 1)
        chain_ends = np.flatnonzero(~continues_chain)
        self.in_chain = continues_chain if continues_chain.any() else None
        self.chain_end = np.repeat(chain_ends, np.diff(chain_ends, prepend=-1))
        self.chain_order = (self.chain_end << 32) + station

    def add_margins(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch with each row's predicted leaf values added to its ``margins``."""
        margins = _margins_by_model(batch)
        for slot, leaf_values in zip(self.slots, self._leaves(batch)):
            margins[slot] += leaf_values
        field_index = batch.schema.get_field_index("margins")
        offsets = np.arange(0, margins.size + 1, len(margins), dtype=np.int32)
        column = pa.ListArray.from_arrays(
            offsets, margins.T.ravel(), batch["margins"].type
        )
        return batch.set_column(field_index, batch.field(field_index), column)

    def loss_sums(self, batch: pa.RecordBatch, epsilon: float) -> np.ndarray:
        """Return the batch's total log loss per tree, with its model truncated after that tree."""
        margins = _margins_by_model(batch)
        max_margin = np.log((1 - epsilon) / epsilon)
        signs = 1.0 - 2.0 * batch["label"].to_numpy()
        sums = []
        for slot, leaf_values in zip(self.slots, self._leaves(batch)):
            margins[slot] += leaf_values
            sums.append(
                np.log1p(
                    np.exp(signs * margins[slot].clip(-max_margin, max_margin))
                ).sum()
            )
        return np.array(sums)

    def _leaves(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield one array per tree with the predicted leaf value for each row in the batch."""
        n_rows = batch.num_rows
        features = feature_values(batch["features"]).reshape(n_rows, -1)
        station = batch["station_idx"].fill_null(-1).to_numpy()
        values = np.concatenate([features.T.ravel(), station], dtype=np.float64)
        step = max(1, _TRAVERSAL_BATCH_SIZE // n_rows)
        for start in range(0, len(self.roots), step):
            yield from self._walk(values, n_rows, self.roots[start : start + step])

    def _walk(self, values: np.ndarray, n_rows: int, roots: np.ndarray) -> np.ndarray:
        rows, node = np.arange(n_rows), roots[:, None]
        for _ in range(self.longest_walk):
            if _take_unchecked(self.is_leaf, node).all():
                return _take_unchecked(self.leaf, node)
            if self.in_chain is not None:
                node = self._skip_ahead(node, values[-n_rows:].astype(np.int64))
            value = _take_unchecked(
                values, _take_unchecked(self.column, node) * n_rows + rows
            )
            split = _take_unchecked(self.split, node)
            outcome = (value <= split).view(np.int8) + 2 * (value >= split).view(
                np.int8
            )
            node = _take_unchecked(self.exits, 4 * node + outcome)
        raise ValueError("A tree has a path that never reaches a leaf")

    def _skip_ahead(self, node: np.ndarray, stations: np.ndarray) -> np.ndarray:
        node = node + np.zeros_like(stations)
        trees, rows = np.nonzero(_take_unchecked(self.in_chain, node))
        start = node[trees, rows]
        end = self.chain_end[node[trees, rows]]
        target = self.chain_order.searchsorted((end << 32) + stations[rows])
        node[trees, rows] = target.clip(start, end)
        return node


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checks (twice as fast). Indices must be valid."""
    return values.take(indices, mode="wrap")


def _margins_by_model(batch: pa.RecordBatch) -> np.ndarray:
    return batch["margins"].flatten().to_numpy().reshape(batch.num_rows, -1).T.copy()
