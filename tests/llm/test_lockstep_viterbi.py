"""Tests that vectorized Viterbi decoding matches sequential, per-character decoding."""

import random
import string

import pytest

from surgeline.llm import deobfuscation
from surgeline.llm.deobfuscation import LOOKALIKES, SEPARATORS, fit_character_model
from tests.llm.corpus import create_documents_df, random_text

# Alphabets used to generate synthetic test blobs.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base64": string.ascii_letters + string.digits + "+/",
    "bases": "acgt",
    "everything": string.ascii_letters * 2
    + "éßİж"
    + "".join(LOOKALIKES)
    + SEPARATORS
    + "!! ",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_character_model(
        create_documents_df(spark, [random_text(random.Random(1), 3000)])
    )


@pytest.mark.parametrize("alphabet", ALPHABETS.values(), ids=ALPHABETS)
def test_windowed_decoding_matches_sequential_decoding(model, monkeypatch, alphabet):
    blob = "".join(random.Random(2).choices(alphabet, k=30_000))
    span = blob[:25_000] + "a1*" * 700 + blob[25_000:]
    assert model._decode_middle(blob[:12_000])
    monkeypatch.setattr(deobfuscation, "_WINDOW", 12_000)
    windowed = model.decode(span)
    monkeypatch.setattr(deobfuscation, "_WINDOW", len(span))
    monkeypatch.setattr(deobfuscation, "_LEAST_WINDOW", 2 * len(span))
    assert windowed == model.decode(span)


@pytest.mark.parametrize("alphabet", ALPHABETS.values(), ids=ALPHABETS)
def test_batched_decoding_matches_per_span_decoding(model, monkeypatch, alphabet):
    rng = random.Random(3)
    spans = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(600)]
    expected = {span: model.decode(span) for span in spans}
    assert model._decode_together(spans) == expected

    monkeypatch.setattr(deobfuscation, "_BATCH", 3000)
    expected |= {span: model.decode(span) for span in ("", "b*n*", "t1ko" * 300)}
    assert (
        model.decode_all([*expected, *spans]) == expected == model.decode_all(expected)
    )
    assert model.decode_all([]) == {}
