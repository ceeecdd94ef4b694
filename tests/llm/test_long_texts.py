"""Tests that chunked and unchunked processing agree on long or whitespace-free texts."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from surgeline.llm import (
    deobfuscation,
    lattice,
    long_texts,
    partenum,
    prefix_bpe,
    sentence_pieces,
)
from surgeline.llm.batches import slice_batches
from surgeline.llm.jaccard_join import _compute_signatures
from surgeline.llm.language import count_ngrams
from surgeline.llm.token_counts import PrefixTokenCounter, count_tokens
from surgeline.llm.toxicity import Lexicon, extract_term_hashes
from surgeline.llm.words import hash_shingles
from tests.llm.corpus import sorted_by_id, create_documents_df, random_text


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return synthetic blobs like those embedded in web pages."""
    rng = random.Random(1)
    blobs = [
        "=" + "-" * 3000,
        "x" + "ha" * 1500,
        "a1*" * 100,
        "".join(rng.choices("acgt", k=3000)),
        "".join(rng.choices(["-", "--", "=", "*", "é", "日"], k=1500)),
        base64.b64encode(rng.randbytes(1500)).decode(),
        rng.randbytes(1000).hex(),
    ]
    page = "".join(
        f"{random_text(rng, 90)} b 4 n e t!ko\n{blob[:700]} e\u0301 " for blob in blobs
    )
    return [*blobs, page]


@pytest.fixture
def whole_and_cut(monkeypatch):
    """Return a helper that runs a computation unchunked, then with very small chunk sizes."""

    def run(compute) -> list:
        results = []
        for chunk_size in (10**6, 101):
            monkeypatch.setattr(long_texts, "PIECE_BYTES", chunk_size)
            monkeypatch.setattr(lattice, "LONG_STRING_BYTES", chunk_size)
            monkeypatch.setattr(sentence_pieces, "_RUN_BYTES", chunk_size)
            monkeypatch.setattr(prefix_bpe, "_WINDOW_BYTES", chunk_size)
            monkeypatch.setattr(deobfuscation, "_BLOCK", chunk_size // 30)
            monkeypatch.setattr(partenum, "_ITEMS_AT_ONCE", chunk_size)
            results.append(compute())
        return results

    return run


def test_slice_batches_isolates_oversized_rows():
    batch = pa.record_batch({"text": ["a", "b", "c" * 5000, "d", "e" * 5000]})
    assert [len(part) for part in slice_batches([batch], slice_bytes=1000)] == [
        2,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("alpha", [0.1, 5.0])
def test_chunking_preserves_sampled_pieces(texts, piece_path, whole_and_cut, alpha):
    model = sentence_pieces.PieceModel(piece_path)
    seeds = np.arange(len(texts))
    unchunked, chunked = whole_and_cut(
        lambda: model.sample(pa.array(texts), seeds, alpha)
    )
    assert (
        unchunked == chunked
        and model.decode(chunked).cast(pa.string()).to_pylist() == texts
    )
    per_text = (
        model.sample(pa.array([text]), seeds[[i]], alpha)
        for i, text in enumerate(texts)
    )
    assert pa.concat_arrays(per_text) == unchunked


def test_chunking_preserves_token_counts(spark, texts, word_path, whole_and_cut):
    counter = PrefixTokenCounter(word_path)
    docs = create_documents_df(spark, texts)
    assert np.array_equal(
        *whole_and_cut(lambda: counter.prefix_counts(pa.array(texts))[0])
    )
    unchunked, chunked = whole_and_cut(
        lambda: sorted_by_id(count_tokens(docs, counter, limit=700))
    )
    assert unchunked == chunked
    encoded = Tokenizer.from_file(word_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.n_tokens for row in chunked] == list(map(len, encoded))


def test_chunking_preserves_ngram_counts(texts, whole_and_cut):
    def compute_ngram_counts() -> list[dict]:
        rows = (count_ngrams(pa.array([text])) for text in texts)
        return [dict(zip(row.columns, row.values)) for row in rows]

    unchunked, chunked = whole_and_cut(compute_ngram_counts)
    assert unchunked == chunked


@pytest.mark.parametrize("length", [1, 4])
def test_chunking_preserves_shingles_and_signatures(texts, whole_and_cut, length):
    scheme, gap = partenum.PartEnum(85), " \n" * 200
    sparse = [
        gap,
        *(gap.join(["One", "two", "one", "TWO", "x"][:n]) + gap for n in range(1, 6)),
    ]
    sparse.append("la " * 500)
    two_band_text = " ".join(map(str, range(scheme.band_tops[10] + length)))

    def hash_text(text: str) -> tuple[list, pa.RecordBatch]:
        batch = pa.record_batch({"id": [1], "text": [text]})
        hashes, _ = hash_shingles(batch["text"], length)
        return sorted(hashes), pa.record_batch(
            _compute_signatures(length, scheme, batch)
        )

    unchunked, chunked = whole_and_cut(
        lambda: list(map(hash_text, [*texts, *sparse, two_band_text]))
    )
    assert unchunked == chunked and {len(bands) for _, bands in chunked} == {1, 2}


def test_chunking_preserves_deobfuscated_text_and_lexicon_features(
    spark, texts, whole_and_cut
):
    terms = np.unique(extract_term_hashes(pa.array(["bane tiko"]))[1][1][1])

    def restore_and_featurize() -> list[tuple]:
        model = deobfuscation.fit_character_model(
            create_documents_df(spark, texts[-1:])
        )
        restored = [model.restore(pa.array([text])) for text in texts]
        return [
            (doc, Lexicon(terms, np.ones(2)).features(doc).tolist()) for doc in restored
        ]

    unchunked, chunked = whole_and_cut(restore_and_featurize)
    assert unchunked == chunked
