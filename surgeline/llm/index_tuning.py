"""Jointly tune the number of tables, cells and probes of a cross-polytope index to minimise cost.

Smaller cells yield fewer false positives but separate more true neighbours, which takes more tables
or probes to offset. The best trade-off depends on the number of vectors, so it is measured on a
small sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from surgeline.llm.cross_polytope import CrossPolytopeTables

# Cost of sending a vector or a query to a cell, measured in inner products.
VISIT_COST = 100
# With this few bits every cell can be probed, so any recall target is reachable.
_MIN_BITS = 4
_MIN_PROBES_TRIED = 32
# Early-stopping patience. Cost decreases unevenly because a cell's last hash may be partial.
_PATIENCE_BITS = 3


@dataclass(frozen=True)
class TuningSample:
    """Sample data for tuning an index. Only the two counts grow with the dataset.

    Attributes:
        queries: A sample of the queries.
        neighbours: The true nearest neighbours of those queries.
        askers: For each neighbour, the row index of its query.
        sample: Vectors sampled uniformly from the index, to estimate the size of the probed cells.
    """

    queries: np.ndarray
    neighbours: np.ndarray
    askers: np.ndarray
    sample: np.ndarray
    n_vectors: int
    n_queries: int


@dataclass(frozen=True, order=True)
class IndexLayout:
    """Index parameters, with the ``cost`` and inner ``products`` per query estimated in tuning."""

    cost: float
    tables: int
    bits: int
    probes: int
    products: float
    recall: float


def find_cheapest_layout(
    tuning_data: TuningSample, recall: float, least_tables: int
) -> IndexLayout:
    """Add hash bits until the cost stops improving, letting the table count double at each step."""
    if not len(tuning_data.neighbours):
        return IndexLayout(0.0, least_tables, _MIN_BITS, 1, 0.0, 1.0)
    best, bits, tables = None, _MIN_BITS, least_tables
    while best is None or bits <= best.bits + _PATIENCE_BITS:
        candidate = min(
            _generate_layouts(tuning_data, recall, bits, least_tables, 2 * tables),
            default=None,
        )
        if candidate:
            best = min(best or candidate, candidate)
        bits = bits + 1
        tables = candidate.tables if candidate else 2 * tables
    return best


def _generate_layouts(
    tuning_data: TuningSample,
    recall: float,
    bits: int,
    least_tables: int,
    max_tables: int,
) -> Iterator[IndexLayout]:
    """Yield the layout with the fewest probes for each table count that can reach ``recall``."""
    hash_tables = CrossPolytopeTables(tuning_data.queries.shape[1], max_tables, bits)
    max_probes = min(2**bits, max(_MIN_PROBES_TRIED, bits**2 // 2))
    first_hits = np.full(len(tuning_data.neighbours), max_probes)
    products = np.zeros(max_probes)
    by_table = zip(
        hash_tables.cells_by_table(tuning_data.queries, max_probes),
        hash_tables.cells_by_table(tuning_data.neighbours),
        hash_tables.cells_by_table(tuning_data.sample),
    )
    for tables, (probed_cells, neighbour_cells, sample_cells) in enumerate(by_table, 1):
        pairs, probe_ranks = np.nonzero(
            probed_cells[tuning_data.askers] == neighbour_cells
        )
        first_hits[pairs] = np.minimum(first_hits[pairs], probe_ranks)
        products += (
            tuning_data.n_vectors
            * _shares(probed_cells, np.sort(sample_cells.ravel())).cumsum()
        )
        probes = 1 + int(np.sort(first_hits)[ceil(recall * len(first_hits)) - 1])
        if tables >= least_tables and probes <= max_probes:
            visits = tables * (probes + tuning_data.n_vectors / tuning_data.n_queries)
            scanned = float(products[probes - 1])
            achieved_recall = float(np.mean(first_hits < probes))
            yield IndexLayout(
                scanned + VISIT_COST * visits,
                tables,
                bits,
                probes,
                scanned,
                achieved_recall,
            )


def _shares(probed_cells: np.ndarray, sample_cells: np.ndarray) -> np.ndarray:
    """Return the mean fraction of the sample in a query's probed cell, for each probe rank."""
    counts = sample_cells.searchsorted(
        probed_cells, "right"
    ) - sample_cells.searchsorted(probed_cells, "left")
    return counts.mean(axis=0) / len(sample_cells)
