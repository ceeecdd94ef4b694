"""Sample and decode SentencePiece segmentations (subword regularisation; Kudo, 2018).

Forward filtering sums the weights of all segmentations of every prefix. Backward sampling then
draws pieces from last to first, which yields an exact sample of the full segmentation.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from surgeline.llm import long_texts
from surgeline.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
)
from surgeline.llm.batches import append_computed_columns
from surgeline.llm.frames import text_or_empty
from surgeline.llm.lattice import (
    Lattice,
    Vocabulary,
    iter_deduplicated_chunks,
    split_long_strings,
)

_SPACE_MARK = "▁"
# Probabilities are fixed-point integers, so a sample never depends on the other rows in its batch.
_PROBABILITY_BITS = 30
_LOG_ZERO = -1e6
_RUN_BYTES = 2**16


class PieceModel:
    """The pieces and log probabilities of a SentencePiece model with byte fallback.

    Unigram models provide log probabilities directly. BPE models only rank their pieces, so
    probabilities are assigned by Zipf's law. To keep decoding lossless, text is not normalised,
    and a literal U+2581 (the model's space marker) is encoded with byte fallback.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        surfaces = [_piece_to_bytes(model, piece) for piece in ids]
        fallback_ids = [piece for piece in ids if model.is_byte(piece)]
        if len(fallback_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece) for piece in normal_ids])
        if (scores == scores.round()).all():
            ranks = np.arange(1, len(normal_ids) + 1)
            scores = -np.log(ranks * (1 / ranks).sum())

        surface_to_id = {surfaces[piece]: piece for piece in fallback_ids + normal_ids}
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[normal_ids] = scores
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self._surfaces = pa.array([*surfaces, "�".encode()])
        self._vocabulary = Vocabulary(list(surface_to_id))
        self._ids = np.array(list(surface_to_id.values()), np.int32)
        self._is_wide_character = np.array(
            [len(s) > 1 == len(s.decode()) for s in surface_to_id]
        )
        self._joinable = np.zeros(2**16, bool)
        self._joinable[
            [a << 8 | b for s in surface_to_id for a, b in zip(s, s[1:])]
        ] = True
        self._joinable.reshape(256, 256)[:, 0x80:0xC0] = True

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample piece ids for each text, weighting segmentations by ``probability ** alpha``."""
        data, offsets = to_flat_bytes(texts)
        if self.adds_space:
            nonempty = np.diff(offsets) > 0
            data, offsets = np.insert(
                data, offsets[:-1][nonempty], 32
            ), offsets + lengths_to_offsets(nonempty)
        streams = mix64(seeds).view(np.int64) - offsets[:-1]
        if not long_texts.is_long(texts):
            return self._sample_bytes(data, offsets, streams, alpha)
        ids = pa.concat_arrays(
            self._sample_bytes(
                data[start:end],
                lengths_to_offsets([end - start]),
                streams + start,
                alpha,
            ).flatten()
            for start, end in pairwise(self._sections(data))
        )
        return to_list_array(ids, lengths_to_offsets([len(ids)]))

    def decode(self, pieces: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes."""
        unknown_id = len(self._surfaces) - 1
        ids = pieces.flatten().fill_null(-1).to_numpy()
        data, piece_offsets = to_flat_bytes(
            self._surfaces.take(np.minimum(ids.view(np.uint32), unknown_id))
        )
        offsets = piece_offsets[
            lengths_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
        ]
        if self.adds_space:
            has_prefix = (np.diff(offsets) > 0) & (
                np.append(data, np.uint8(0))[offsets[:-1]] == 32
            )
            data = np.delete(data, offsets[:-1][has_prefix])
            offsets = offsets - lengths_to_offsets(has_prefix)
        return to_binary_array(data, offsets)

    def _is_cut(self, data: np.ndarray) -> np.ndarray:
        """Flag byte boundaries that no piece spans; they split the lattice into independent parts."""
        return ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _sections(self, data: np.ndarray) -> Iterator[int]:
        """Yield offsets that split a long text into sections that can be sampled independently."""
        yield 0
        for start in range(long_texts.PIECE_BYTES, len(data), long_texts.PIECE_BYTES):
            is_boundary = self._is_cut(data[start - 1 : start + long_texts.PIECE_BYTES])
            if is_boundary.any():
                yield start + int(is_boundary.argmax())
        yield len(data)

    def _sample_bytes(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        rng_streams: np.ndarray,
        alpha: float,
    ) -> pa.Array:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut(data)
        is_boundary[offsets] = True

        piece_ids_by_end = np.full(len(data), -1, np.int32)
        all_bounds, long_slices = split_long_strings(np.flatnonzero(is_boundary))
        for bounds, dedup_starts, dedup_data, dedup_offsets in iter_deduplicated_chunks(
            data, all_bounds
        ):
            lattice = self._vocabulary.lattice(dedup_data, dedup_offsets)
            cum_probs = self._filter_forward(lattice, alpha)
            streams = rng_streams[np.searchsorted(offsets, bounds[:-1], "right") - 1]
            positions = bounds[1:] - 1
            nodes = lattice.nodes[dedup_starts + np.diff(bounds) - 1]
            while len(nodes):
                edges = _sample_edges(
                    lattice, cum_probs, nodes, mix64(streams + positions)
                )
                vocab_idx = lattice.spellings[edges]
                nodes = lattice.sources[edges]
                piece_ids_by_end[positions] = self._ids[vocab_idx]
                active = np.flatnonzero(nodes >= 0)
                positions = (positions - self._vocabulary.lengths[vocab_idx])[active]
                nodes, streams = nodes[active], streams[active]
        for span in long_slices:
            stream = (
                rng_streams[np.searchsorted(offsets, [span.start], "right") - 1]
                + span.start
            )
            piece_ids_by_end[span] = self._sample_long(data[span], stream, alpha)
        ends = np.flatnonzero(piece_ids_by_end >= 0)
        return to_list_array(piece_ids_by_end[ends], np.searchsorted(ends, offsets))

    def _filter_forward(self, lattice: Lattice, alpha: float) -> np.ndarray:
        weights = self._weights(lattice, alpha)
        log_totals = np.zeros(len(lattice.nodes) + 1)
        for nodes, edges in lattice.by_level():
            incoming = weights[edges] + log_totals[lattice.sources[edges]]
            log_totals[nodes] = np.logaddexp.reduceat(
                incoming, lattice.edges[nodes] - edges.start
            )
        return _cumulative_edge_probs(lattice, weights, log_totals)

    def _sample_long(
        self, data: np.ndarray, stream: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Sample a long span with no split points; return the piece id ending at each byte, or -1.

        Forward filtering runs in chunks, each initialised with the last log totals of the previous
        one. A random draw depends only on its position, so an edge is sampled for every byte up
        front and the chunk's lattice can be discarded.
        """
        lengths = self._vocabulary.lengths.astype(np.uint16)
        sampled = np.empty(len(data), np.int32)
        prev_totals = np.zeros(0)
        for start in range(0, len(data), _RUN_BYTES):
            chunk = data[start - len(prev_totals) : start + _RUN_BYTES]
            lattice = self._vocabulary.lattice(chunk, np.array([0, len(chunk)]))
            weights = self._weights(lattice, alpha)
            log_totals = _forward_filter_string(lattice, weights, prev_totals)
            cum_probs = _cumulative_edge_probs(lattice, weights, log_totals)
            nodes = lattice.nodes[len(prev_totals) :]
            positions = start + np.arange(len(nodes))
            edges = _sample_edges(lattice, cum_probs, nodes, mix64(stream + positions))
            sampled[positions], prev_totals = (
                lattice.spellings[edges],
                log_totals[-1 - int(lengths.max()) : -1],
            )

        piece_lengths = lengths[sampled].data
        is_end = bytearray(len(data))
        pos = len(data) - 1
        while pos >= 0:
            is_end[pos] = True
            pos -= piece_lengths[pos]
        return np.where(np.frombuffer(is_end, bool), self._ids[sampled], -1)

    def _weights(self, lattice: Lattice, alpha: float) -> np.ndarray:
        weights = (alpha * self.log_probabilities[self._ids])[lattice.spellings]
        # Disable byte fallback (a node's last edge) for characters that have their own piece.
        char_nodes = offsets_to_parent_indices(lattice.edges)[
            self._is_wide_character[lattice.spellings]
        ]
        weights[lattice.edges[char_nodes + 1] - 1] = _LOG_ZERO
        return weights


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample a segmentation per row and append ``piece_ids``, ``n_pieces`` and ``round_trips``.

    The sample depends only on the text, the row's ``key`` and ``seed``; change the seed for each
    epoch. Duplicate rows get the same result, and null keys are valid. Null or empty text produces
    no pieces, long text is never truncated, and empty input produces empty output.

    Args:
        alpha: 0 makes all segmentations equally likely; large values approach the best one.
    """
    inputs = {"text": text_or_empty().cast("binary"), "seed": xxhash64(lit(seed), *key)}
    schema = "piece_ids array<int>, n_pieces long, round_trips boolean"
    return append_computed_columns(
        docs, inputs, schema, partial(_encode_batch, model, alpha)
    )


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` and append the result as ``text``.

    Null or empty lists and control pieces decode to an empty string. Null or unknown ids and
    invalid UTF-8 bytes become U+FFFD.
    """
    inputs = {"ids": col("piece_ids").cast("array<int>")}
    decoded_df = append_computed_columns(
        rows, inputs, "text binary", lambda batch: {"text": model.decode(batch[0])}
    )
    return decoded_df.withColumn("text", text_or_empty())


def _encode_batch(model: PieceModel, alpha: float, rows: pa.RecordBatch) -> dict:
    pieces = model.sample(rows["text"], rows["seed"].to_numpy(), alpha)
    return {
        "piece_ids": pieces,
        "n_pieces": pieces.value_lengths(),
        "round_trips": pc.equal(model.decode(pieces), rows["text"]),
    }


def _forward_filter_string(
    lattice: Lattice, weights: np.ndarray, prev_totals: np.ndarray
) -> np.ndarray:
    """Continue the forward pass over one string, whose levels are too narrow to vectorise."""
    log_totals = prev_totals.tolist() + [0.0] * (
        len(lattice.nodes) - len(prev_totals) + 1
    )
    arcs = list(zip(lattice.sources.tolist(), weights.tolist()))
    edge_offsets = lattice.edges[len(prev_totals) :].tolist()
    for node, (start, end) in enumerate(pairwise(edge_offsets), len(prev_totals)):
        incoming = [log_totals[source] + weight for source, weight in arcs[start:end]]
        max_score = max(incoming)
        log_totals[node] = max_score + log(
            sum([exp(score - max_score) for score in incoming])
        )
    return np.array(log_totals)


def _cumulative_edge_probs(
    lattice: Lattice, weights: np.ndarray, log_totals: np.ndarray
) -> np.ndarray:
    """Return cumulative fixed-point edge probabilities, each conditional on its target node."""
    log_probs = (
        weights
        + log_totals[lattice.sources]
        - np.repeat(log_totals[:-1], np.diff(lattice.edges))
    )
    return lengths_to_offsets(
        (np.exp(log_probs.clip(max=0)) * 2**_PROBABILITY_BITS).astype(np.int64)
    )


def _sample_edges(
    lattice: Lattice, cum_probs: np.ndarray, nodes: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    edges = lattice.edges[nodes]
    low = cum_probs[edges]
    high = cum_probs[lattice.edges[nodes + 1]]
    thresholds = low + ((random_bits >> 32).view(np.int64) * (high - low) >> 32)
    pending = np.flatnonzero(cum_probs[edges + 1] <= thresholds)
    while len(pending):
        edges[pending] += 1
        pending = pending[cum_probs[edges[pending] + 1] <= thresholds[pending]]
    return edges


def _piece_to_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id):
        return b""
    return (
        "�" if model.is_unknown(piece_id) else piece.replace(_SPACE_MARK, " ")
    ).encode()
