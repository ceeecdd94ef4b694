"""Minimizer anchors for sliding byte windows.

A window's anchor is the minimum hash of its fixed-length substrings. Identical windows always
share an anchor, and adjacent windows usually do.
"""

from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import is_run_start, run_offsets, mix64

# Small enough for a batch's hashes to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**14
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass
class AnchorRuns:
    """Runs of consecutive windows with the same anchor. Every window is in exactly one run.

    Attributes:
        owners: Index of the string containing the run.
        starts: Offset of the run's first window in the flat byte buffer.
        windows: Window count; at most twice the number of possible anchor positions in a window.
        anchors: The anchor hash.
        recurs: Whether the anchor occurs at multiple positions, so the run may contain repeats.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, slack: int
) -> AnchorRuns:
    """Group each string's windows into runs, anchored on substrings of ``window - slack`` bytes."""
    changes, anchors = _find_anchor_changes(data, window, slack)
    last_starts = offsets[1:] - window
    starts = np.union1d(changes, offsets[:-1][offsets[:-1] <= last_starts])
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts, len(data))[1:], last_starts[string_ids] + 1)
    in_bounds = starts < ends
    starts = starts[in_bounds]
    string_ids = string_ids[in_bounds]
    ends = ends[in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    offset_in_run = starts - np.maximum.accumulate(
        starts * is_run_start(string_ids, anchors)
    )
    run_bounds = run_offsets(string_ids, anchors, offset_in_run // (slack + 1))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    return AnchorRuns(
        string_ids[first],
        starts[first],
        ends[last] - starts[first],
        anchors[first],
        last > first,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows at which the anchor position changes."""
    results = [np.zeros((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[base : base + _WINDOW_BATCH_SIZE + window - 1]
        hashes = _hash_substrings(chunk, window - slack)
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span <= slack:
            step = min(span, slack + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = np.flatnonzero(is_run_start(minima))
        positions = (minima[changes] & _POSITION_MASK).view(np.int64)
        results.append(
            np.array(
                [base + changes, base + positions, hashes[positions].view(np.int64)]
            )
        )
    changes, positions, anchors = np.concatenate(results, axis=1)
    is_new_position = is_run_start(positions)
    return changes[is_new_position], anchors[is_new_position]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    span = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = (
        np.ndarray(len(data) - span + 1, "<u8", padded, strides=(1,)) << 64 - 8 * span
    )
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step], span) + hashes[step:]
        span = span + step
    return mix64(hashes)
