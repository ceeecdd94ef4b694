"""Tests for segmentation sampling against enumeration, and round trips through both decoders."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from surgeline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import (
    ODD_TEXTS,
    sorted_by_id,
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(piece_path):
    return PieceModel(piece_path)


@pytest.fixture(scope="module")
def library(piece_path):
    return SentencePieceProcessor(model_file=piece_path)


def segmentations(processor, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefix_ids = {n: processor.piece_to_id(text[:n]) for n in range(1, len(text) + 1)}
    return [
        (piece_id, *tail)
        for n, piece_id in prefix_ids.items()
        if piece_id != processor.unk_id()
        for tail in segmentations(processor, text[n:])
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.1, 0.5])
def test_sampled_segmentations_match_exact_distribution(model, library, alpha):
    candidates = segmentations(library, "▁then▁été")
    n_samples = 100_000
    weights = np.array(
        [math.exp(alpha * model.log_probabilities[[*c]].sum()) for c in candidates]
    )
    sampled = model.sample(
        pa.array(["then été"] * n_samples), np.arange(n_samples), alpha
    )
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert set(observed) <= set(candidates)
    expected = n_samples * weights / weights.sum()
    assert (
        abs([observed[c] for c in candidates] - expected) < 5 * expected**0.5 + 3
    ).all()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" ▁a\né<s>"), min_size=1, max_size=5), st.floats(0, 2)
)
def test_any_text_round_trips_through_both_decoders(model, library, texts, alpha):
    pieces = model.sample(pa.array(texts), np.arange(len(texts)), alpha)
    assert [text.decode() for text in model.decode(pieces).to_pylist()] == texts
    assert [library.decode(ids) for ids in pieces.to_pylist()] == texts


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    docs = create_documents_df(spark, [random_text(random.Random(0), 200)] * 12)

    def sample_piece_ids(df, seed):
        return [
            tuple(row.piece_ids)
            for row in sorted_by_id(encode_pieces(df, model, seed=seed))
        ]

    baseline = sample_piece_ids(docs, 1)
    assert sample_piece_ids(docs.repartition(5), 1) == baseline
    assert len({*baseline, *sample_piece_ids(docs, 2)}) == 24


def test_edge_case_rows_round_trip(spark, model):
    texts = [*ODD_TEXTS, random_text(random.Random(1), 400_000), "e" * 20_000]
    rows = [*enumerate(texts), (50, "twice over"), (50, "twice over"), (None, "no key")]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "result", "piece_ids"
    )
    decoded = sorted_by_id(decode_pieces(encode_pieces(docs, model), model))
    assert [row.text for row in decoded] == [text or "" for _, text in rows]
    assert all(
        row.round_trips and row.n_pieces == len(row.piece_ids) for row in decoded
    )
    assert decoded[0].piece_ids == decoded[1].piece_ids == []
    assert decoded[-2] == decoded[-3] and decoded[0].result == "mine"


def test_decoding_handles_null_control_and_invalid_ids(spark, model, library):
    piece_id = library.piece_to_id("▁the")
    rows = [
        *enumerate(
            [None, [], [1, piece_id, 2], [piece_id, None, -5, 10**6], [3 + 0xFF]]
        )
    ]
    decoded = sorted_by_id(
        decode_pieces(
            create_df(spark, rows, "doc_id long, piece_ids array<int>"), model
        )
    )
    assert [row.text for row in decoded] == ["", "", "the", "the���", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
