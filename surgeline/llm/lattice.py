"""Segmentation lattices: every way to split a batch of short strings into vocabulary tokens."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from surgeline.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

STRETCH_BYTES = 2**20
# A lattice takes one step per byte of its longest string, so longer strings are handled separately.
LONG_STRING_BYTES = 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` env var."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass
class Lattice:
    """A graph with a node after every byte and an edge for every token that ends there.

    Nodes are numbered by depth in their string, so dynamic programming can process all strings at
    once, level by level. Node -1 is the start of every string.

    Attributes:
        nodes: The node that follows each input byte.
        levels: The offsets of the nodes at each depth.
        edges: The offsets of each node's incoming edges, which are ordered longest first.
        sources: The source node of each edge.
        spellings: The vocabulary index of each edge's token.
    """

    nodes: np.ndarray
    levels: np.ndarray
    edges: np.ndarray
    sources: np.ndarray
    spellings: np.ndarray

    def by_level(self) -> Iterator[tuple[slice, slice]]:
        """Iterate over the slices of nodes and incoming edges at each level."""
        nodes = self.levels.tolist()
        edges = self.edges[self.levels].tolist()
        return zip(map(slice, nodes, nodes[1:]), map(slice, edges, edges[1:]))


class Vocabulary:
    """A reversed trie of distinct byte strings, which must include every single byte.

    Trie nodes are numbered breadth first, so a child's id is the rank of its bit (the number of
    set bits up to and including it) in a bitmap of all (node, byte) pairs.
    """

    def __init__(self, tokens: Sequence[bytes]):
        suffixes = {token[::-1][:n] for token in tokens for n in range(len(token) + 1)}
        node_ids = {
            suffix: i for i, suffix in enumerate(sorted(sorted(suffixes), key=len))
        }
        pairs = np.array(
            [node_ids[suffix[:-1]] << 8 | suffix[-1] for suffix in node_ids if suffix],
            np.uint64,
        )
        self._bits = np.zeros(4 * len(node_ids), np.uint64)
        np.bitwise_or.at(self._bits, pairs >> 6, 1 << (pairs & 63))
        self._bits_before = lengths_to_offsets(np.bitwise_count(self._bits)).astype(
            np.int32
        )
        self._spelling = np.full(len(node_ids), -1, np.int32)
        self._spelling[[node_ids[token[::-1]] for token in tokens]] = range(len(tokens))
        self.lengths = np.array([len(token) for token in tokens])

    def lattice(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice for a batch of non-empty strings."""
        depths = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        depths = depths.astype(np.min_scalar_type(depths.max()))
        positions = np.argsort(depths, kind="stable")
        nodes = np.empty_like(positions)
        nodes[positions] = np.arange(len(positions))
        prev_nodes = np.where(depths > 0, np.roll(nodes, 1), -1)

        matches = []
        degrees = np.zeros(len(positions), np.int32)
        ends = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        while len(ends):
            byte = data[positions]
            word_index = 4 * states + (byte >> 6)
            bits = self._bits[word_index] << (~byte & 63)
            active = np.flatnonzero(bits.view(np.int64) < 0)
            states = (self._bits_before[word_index] + np.bitwise_count(bits))[
                active
            ].astype(np.int64)
            ends, positions = ends[active], positions[active]
            token_indices = self._spelling[states]
            sources = prev_nodes[positions]
            hits = np.flatnonzero(token_indices >= 0)
            matches.append((ends[hits], sources[hits], token_indices[hits]))
            degrees[ends[hits]] += 1
            active = np.flatnonzero(sources >= 0)
            ends = ends[active]
            positions = positions[active] - 1
            states = states[active]

        edges = lengths_to_offsets(degrees)
        levels = lengths_to_offsets(np.bincount(depths))
        lattice = Lattice(nodes, levels, edges, *np.empty((2, edges[-1]), np.int64))
        next_slots = edges[:-1].copy()
        for ends, sources, token_indices in reversed(matches):
            slots = next_slots[ends]
            lattice.sources[slots], lattice.spellings[slots] = sources, token_indices
            next_slots[ends] = slots + 1
        return lattice


def split_long_strings(boundaries: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Split long strings into short chunks that are cheap to process.

    Returns:
        The updated boundaries, and a slice for each original long string.
    """
    long_spans = [
        slice(*boundaries[i : i + 2])
        for i in np.flatnonzero(np.diff(boundaries) > LONG_STRING_BYTES)
    ]
    split_points = [np.arange(span.start + 1, span.stop, 16) for span in long_spans]
    return (
        np.sort(np.concatenate([boundaries, *split_points]))
        if long_spans
        else boundaries
    ), long_spans


def iter_deduplicated_chunks(
    data: np.ndarray, boundaries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group the strings between ``boundaries`` into bounded-size chunks and deduplicate each chunk.

    Yields:
        The chunk's string boundaries; each string's start offset in the deduplicated bytes; and the
        bytes and offsets of the distinct strings.
    """
    n_chunks = max(1, round(len(data) / STRETCH_BYTES))
    chunk_offsets = run_offsets(boundaries[:-1] * n_chunks // max(len(data), 1))
    for first, last in zip(chunk_offsets, chunk_offsets[1:]):
        chunk_boundaries = boundaries[first : last + 1]
        distinct, ids = dictionary_encode(to_binary_array(data, chunk_boundaries))
        distinct_bytes, offsets = to_flat_bytes(distinct)
        yield chunk_boundaries, offsets[ids], distinct_bytes, offsets
