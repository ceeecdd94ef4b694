"""Binning of feature vectors into compact columns for tree training.

Each feature is mapped to its equal-frequency bin index once for all trees. The one-hot station
indicators are mutually exclusive, so they can be bundled losslessly into categorical columns
(Ke et al., "LightGBM", 2017), which keeps vectors short regardless of the number of stations.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many stations get one column each. Beyond that, stations are bundled into this many
# columns, provided each column has enough bins to distinguish its stations.
STATION_COLUMNS = 64
_GRID_CELLS = 4096


@dataclass(frozen=True)
class Binning:
    """Mapping from a vector's ``features`` and ``station_idx`` to binned columns.

    Attributes:
        edges: Lower bin edges for each feature, starting at bin 1. Bin 0 is reserved for
            missing values.
        per_column: Number of stations bundled into each column, as categories starting at 1.
            Category 0 represents any other station, known or unknown.
    """

    edges: list[np.ndarray]
    n_stations: int
    per_column: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_stations: int, max_bins: int) -> "Binning":
        """Fit equal-frequency bins to a sample of feature rows."""
        edges = []
        quantiles = np.arange(1, max_bins - 1) / (max_bins - 1)
        for values in np.sort(sample.T):
            values = values[~np.isnan(values)]
            inner_edges = np.unique(values)[1:]
            if len(inner_edges) > len(quantiles):
                inner_edges = np.unique(values[(quantiles * len(values)).astype(int)])
            edges.append(np.append(np.finfo(np.float32).min, inner_edges))
        per_column = min(
            ceil(n_stations / STATION_COLUMNS), max_bins - 1, len(sample) - 1
        )
        return cls(edges, n_stations, max(per_column, 1))

    @property
    def width(self) -> int:
        """The number of features, which is also the index of the first indicator or station column."""
        return len(self.edges)

    @property
    def n_columns(self) -> int:
        """The length of a binned vector."""
        return self.width + ceil(self.n_stations / self.per_column)

    @cached_property
    def n_bins(self) -> int:
        """The maximum number of bins or categories in any column."""
        return 1 + max(self.per_column, *map(len, self.edges))

    @property
    def record(self) -> np.dtype:
        """The dtype of a packed example. ``station`` is station column * ``n_bins`` + category."""
        bins_field = "bins", np.min_scalar_type(self.n_bins - 1), (self.width,)
        return np.dtype(
            [("lot", "<u8"), ("station", "<i4"), ("label", "i1"), bins_field],
            align=True,
        )

    def stations_in(self, column: int) -> range:
        """Return the station_idx for each category of a station column, starting at category 1."""
        first = (column - self.width) * self.per_column
        return range(first, min(first + self.per_column, self.n_stations))

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``features`` and ``station_idx`` with the binned vector ``columns``."""
        for batch in filter(len, batches):
            columns = np.zeros((len(batch), self.n_columns), np.int32)
            columns[:, : self.width] = self._bins(batch)
            stations = batch["station_idx"].fill_null(-1).to_numpy()
            known_station_rows = np.flatnonzero(stations >= 0)
            column, category = np.divmod(stations[known_station_rows], self.per_column)
            columns[known_station_rows, self.width + column] = category + 1
            offsets = np.arange(0, columns.size + 1, self.n_columns, dtype=np.int32)
            vectors = pa.ListArray.from_arrays(offsets, columns.ravel())
            yield batch.drop_columns(["features", "station_idx"]).append_column(
                "columns", vectors
            )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``lot``, ``label``, ``features`` and ``station_idx`` with a binary ``record``."""
        for batch in filter(len, batches):
            records = np.zeros(len(batch), self.record)
            records["lot"], records["label"] = (
                batch["lot"].to_numpy(),
                batch["label"].to_numpy(),
            )
            records["bins"] = self._bins(batch)
            stations = batch["station_idx"].fill_null(-1).to_numpy()
            column, category = np.divmod(stations, self.per_column)
            records["station"] = np.where(
                stations < 0, 0, column * self.n_bins + category + 1
            )
            buffers = [None, pa.py_buffer(records.view(np.uint8))]
            packed = pa.Array.from_buffers(
                pa.binary(records.itemsize), len(batch), buffers
            )
            passthrough = batch.drop_columns(
                ["lot", "label", "features", "station_idx"]
            )
            yield passthrough.append_column("record", packed.cast(pa.binary()))

    def unpack(self, blocks: pa.BinaryArray) -> np.ndarray:
        """Return a zero-copy structured array over blocks of packed records."""
        return np.frombuffer(_get_data_buffer(blocks), self.record)

    def _bins(self, batch: pa.RecordBatch) -> np.ndarray:
        features = np.ascontiguousarray(
            to_feature_matrix(batch["features"], self.width).T
        )
        bins = np.empty(features.shape, self.record["bins"].base)
        for feature_idx, values in enumerate(features):
            bins[feature_idx] = self._finders[feature_idx].bins(values)
        return bins.T

    @cached_property
    def _finders(self) -> list["BinFinder"]:
        return [BinFinder(edges) for edges in self.edges]


class BinFinder:
    """Looks up bins on a uniform grid, using binary search only for cells with multiple edges."""

    def __init__(self, edges: np.ndarray):
        self.edges = edges
        bounds = np.float32([edges[min(1, len(edges) - 1)], edges[-1]])
        self.low, high = np.float64(np.nan_to_num(bounds))
        self.scale = (_GRID_CELLS - 2) / max(high - self.low, 1e-30)
        counts = np.bincount(self._cells(edges), minlength=_GRID_CELLS)
        self.before = counts.cumsum() - counts
        self.crowded = counts > 1
        self.next_edge = np.append(edges, edges.dtype.type("nan"))[self.before]

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index: the number of edges at or below it, or 0 for NaN."""
        cells = self._cells(values)
        bins = self.before.take(cells) + (values >= self.next_edge.take(cells))
        ambiguous_idx = np.flatnonzero(self.crowded.take(cells) & ~np.isnan(values))
        bins[ambiguous_idx] = self.edges.searchsorted(values[ambiguous_idx], "right")
        return bins

    def _cells(self, values: np.ndarray) -> np.ndarray:
        """Map values to grid cells. The mapping is monotonic despite floating-point rounding."""
        with np.errstate(over="ignore", invalid="ignore"):
            positions = (values - self.low) * self.scale + 1
        return np.minimum(np.fmax(positions, 0), _GRID_CELLS - 1).astype(np.intp)


def feature_values(features: pa.Array) -> np.ndarray:
    """Flatten list or packed binary features into a 1-D array, with NaN for missing values."""
    if features.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(_get_data_buffer(features), "<f4")
    return features.flatten().to_numpy(zero_copy_only=False)


def to_feature_matrix(features: pa.Array, width: int) -> np.ndarray:
    """Reshape ``feature_values`` into a matrix with ``width`` columns."""
    return feature_values(features).reshape(-1, width)


def _get_data_buffer(values: pa.BinaryArray) -> memoryview:
    """Return a zero-copy view of the contiguous bytes of all values."""
    if not len(values):
        return memoryview(b"")
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32 if values.type == pa.binary() else np.int64
    )
    start, end = offsets[[values.offset, values.offset + len(values)]]
    return memoryview(data_buffer)[start:end]
