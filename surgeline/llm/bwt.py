"""Burrows-Wheeler transforms (BWT) of string shards, merged by refining their interleave.

Suffixes are sorted only within a shard. The order across shards and the longest common prefix
(LCP) lengths of adjacent suffixes are then derived from the transforms alone (Holt and McMillan,
2014; Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_offsets,
)

SHARD_BYTES = 2**15
# Symbol 0 pads the end of a shard, 1 terminates each string, and byte values start at 2.
END_SYMBOL = 1
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


@dataclass
class Transform:
    """A shard's BWT and suffix array: each sorted suffix's preceding symbol and start position."""

    symbols: np.ndarray
    positions: np.ndarray

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping from each row to the row of the suffix one symbol earlier."""
        rows = np.empty(len(self.symbols), np.int32)
        rows[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(rows), dtype=np.int32
        )
        return rows


@dataclass
class Interleave:
    """The merged sort order of the rows of several transforms, concatenated in shard order.

    Attributes:
        blocks: For each row, the number of smaller suffixes, compared up to the merge depth. Rows
            that tie at that depth have the same value and form a contiguous range in merged order.
        common: The LCP array. For each position in merged order, the length of the prefix shared
            with the previous suffix, capped at the merge depth. Ends with an extra 0.
    """

    blocks: np.ndarray
    common: np.ndarray


def transform(shard: np.ndarray) -> Transform:
    """Compute the BWT of a shard in which every string is terminated by ``END_SYMBOL``."""
    size = len(shard)
    padded = np.concatenate([shard, np.zeros(_SYMBOLS_PER_KEY, shard.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    depth = _SYMBOLS_PER_KEY
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[key_order]]
        is_group_start = is_run_start(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * (size + 1) + ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return Transform(shard[suffix_array - 1], suffix_array)


def merge_transforms(transforms: Sequence[Transform], depth: int) -> Interleave:
    """Interleave transforms by the first ``depth`` symbols of their suffixes.

    After pass h, rows are grouped into blocks that share h leading symbols. The next pass prepends
    each row's symbol using a stable sort. Only rows that just changed block can split another
    block, so each pass visits only those rows and a long repeat costs no more than unique text.
    String terminators are all treated as distinct, so no common prefix extends past one.
    """
    shard_offsets = lengths_to_offsets([len(bwt.symbols) for bwt in transforms])
    symbols = np.concatenate([bwt.symbols for bwt in transforms])
    lf_mapping = np.concatenate(
        [bwt.last_to_first() + offset for bwt, offset in zip(transforms, shard_offsets)]
    )
    first_column = np.concatenate([np.sort(bwt.symbols) for bwt in transforms])

    size = len(symbols)
    active_rows = np.argsort(first_column, kind="stable")
    starts = np.flatnonzero(
        is_run_start(first_column[active_rows])
        | (first_column[active_rows] == END_SYMBOL)
    )
    active_blocks = np.repeat(starts, np.diff(starts, append=size))
    blocks = np.empty(size, np.int32)
    block_ends = np.empty(size, np.int32)
    blocks[active_rows], block_ends[starts] = active_blocks, np.append(starts[1:], size)
    lcp = np.full(size + 1, depth, np.int32)
    lcp[starts] = lcp[size] = 0

    for prefix_length in range(1, depth):
        prev_symbols = symbols[active_rows]
        symbol_order = np.argsort(prev_symbols, kind="stable")[
            np.count_nonzero(prev_symbols == END_SYMBOL) :
        ]
        if not len(symbol_order):
            break
        rows = lf_mapping[active_rows[symbol_order]]
        old_blocks = blocks[rows]
        # Move the visited rows to the end of their block, in runs grouped by source block.
        block_offsets = run_offsets(old_blocks)
        run_bounds = run_offsets(old_blocks, active_blocks[symbol_order])
        split_blocks = old_blocks[block_offsets[:-1]]
        shifts = np.repeat(
            block_ends[split_blocks] - block_offsets[1:], np.diff(block_offsets)
        )
        starts = shifts[run_bounds[:-1]] + run_bounds[:-1]
        lengths = np.diff(run_bounds)
        block_ends[split_blocks] -= np.diff(block_offsets)
        block_ends[starts] = starts + lengths
        lcp[starts] = np.minimum(lcp[starts], prefix_length)
        new_blocks = np.repeat(starts, lengths)
        changed = np.flatnonzero(new_blocks != old_blocks)
        active_rows = rows[changed]
        active_blocks = new_blocks[changed]
        blocks[active_rows] = active_blocks
    return Interleave(blocks, lcp)


def flag_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int = SHARD_BYTES
) -> np.ndarray:
    """Flag each byte position that starts a repeated substring of ``length`` bytes.

    Adjacent strings go to different shards, so their common substrings are compared during the
    merge, where repeats are cheap, rather than during a sort.
    """
    symbols = np.insert(
        data.astype(np.uint16) + END_SYMBOL + 1, offsets[1:], END_SYMBOL
    )
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    sizes = np.diff(offsets) + 1
    n_shards = min(len(starts), 2 + len(data) // shard_bytes)
    shards = [
        concat_ranges(starts[shard::n_shards], sizes[shard::n_shards])
        for shard in range(n_shards)
    ]
    transforms = [transform(symbols[shard]) for shard in shards]
    merged = merge_transforms(transforms, length)

    positions = np.concatenate(
        [shard[bwt.positions] for shard, bwt in zip(shards, transforms)]
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[positions] = merged.common[merged.blocks + 1] == length
    return is_repeated[symbols != END_SYMBOL]
