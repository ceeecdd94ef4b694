"""Vectorized Viterbi decoding of many segments of a character lattice, using flat arrays.

All segments advance one character per step, so the number of Python iterations is the length of the
longest one. Active states are stored contiguously by segment, in order of first appearance.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import is_run_start, concat_ranges, run_offsets

# Maps (states, outgoing arcs) to (next states, transition costs).
Transition = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Lattice:
    """A lattice with ``n_arcs`` candidate arcs per character, numbered from ``first_arcs``."""

    first_arcs: np.ndarray
    n_arcs: np.ndarray
    transition: Transition


def find_best_path(
    lattice: Lattice, boundaries: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost path from the first boundary to the last, as one arc per character.

    Ties go to the earlier arc.

    Args:
        boundaries: Ascending positions at which all paths converge to a single state.
        states: The state at each boundary except the last.
    """
    lengths, backpointers = np.diff(boundaries), []
    segments = np.arange(len(lengths))
    costs = np.zeros(len(lengths))
    last_states = np.zeros(len(lengths), np.int64)
    for step in range(lengths.max()):
        runs = run_offsets(segments)
        is_active = lengths[segments[runs[:-1]]] > step
        starts = runs[:-1][is_active]
        n_states = np.diff(runs)[is_active]
        positions = boundaries[segments[starts]] + step
        n_arcs = lattice.n_arcs[positions]
        starts = np.repeat(starts, n_arcs)
        n_states = np.repeat(n_states, n_arcs)
        predecessors = concat_ranges(starts, n_states)
        arcs = np.repeat(concat_ranges(lattice.first_arcs[positions], n_arcs), n_states)

        states, transition_costs = lattice.transition(states[predecessors], arcs)
        segments = segments[predecessors]
        costs = costs[predecessors] + transition_costs
        best = _argmin_by_key(segments << 32 | states, costs)
        segments = segments[best]
        states = states[best]
        costs = costs[best]
        last_states[segments] = np.arange(len(best))
        backpointers.append(
            (predecessors[best].astype(np.int32), arcs[best].astype(np.int32))
        )

    path = np.zeros(lengths.sum(), np.int32)
    for step, (predecessors, arcs) in reversed(list(enumerate(backpointers))):
        active = np.flatnonzero(lengths > step)
        path[boundaries[active] - boundaries[0] + step] = arcs[last_states[active]]
        last_states[active] = predecessors[last_states[active]]
    return path


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's first minimum-cost entry, with keys in order of appearance."""
    order = np.argsort(keys, kind="stable")
    keys, costs = keys[order], costs[order]
    runs = run_offsets(keys)
    minima = np.flatnonzero(
        costs == np.repeat(np.minimum.reduceat(costs, runs[:-1]), np.diff(runs))
    )
    argmins = np.full(len(keys), -1)
    argmins[order[runs[:-1]]] = order[minima[is_run_start(keys[minima])]]
    return argmins[argmins >= 0]
