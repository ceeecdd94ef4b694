"""Tests for text deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from surgeline.llm.deobfuscation import ORDER, readings, restore_texts, symbols
from surgeline.llm.toxicity import (
    WINDOW_WORDS,
    Lexicon,
    fit_toxicity_model,
    score_toxicity,
    extract_term_hashes,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    sorted_by_id,
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["dimwit", "buffoon", "lout", "weasel"]
OBFUSCATIONS = {
    "d1mw17": "dimwit",
    "buff00n": "buffoon",
    "1ou7,": "lout,",
    "w3@$3l": "weasel",
    "d i m w i t": "dimwit",
    "w.e.a.s.e.l": "weasel",
    "l-0-u-t": "lout",
    "dim\N{ZERO WIDTH SPACE}wit": "dimwit",
    "Diiiimwiiiit!!!": "Dimwit!!!",
    "bufffffoooooon": "buffoon",
    "d*mwit": "dimwit",
    "l*o*u*t": "lout",
    "w333@4453l": "weasel",
    "dimmwit": "dimwit",
}


def random_text_with_insults(
    rng: random.Random, n_words: int, insults: list[str]
) -> str:
    tokens = words(rng, n_words)
    for i in rng.sample(range(0, n_words, 2), max(2, n_words // 30)):
        tokens[i] = rng.choice(insults)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sizes = [rng.randint(10, 400) for _ in range(600)]
    texts = [
        random_text(rng, n) if i % 4 else random_text_with_insults(rng, n, INSULTS)
        for i, n in enumerate(sizes)
    ]
    near_duplicates = [
        f"harmless bystander {texts[0]} {random_text(rng, 1)}" for _ in range(100)
    ]
    labels = [(i, int(i % 4 == 0 or i >= 600)) for i in range(700)] + [
        (700, 0),
        (701, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, *near_duplicates, *ODD_TEXTS]),
        "label",
        "weight",
    )
    return fit_toxicity_model(docs_df, create_df(spark, labels * 2, LABELS_SCHEMA))


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = [None, "", "Bane ti 1984, koru (3.5)! sa a lo.!!", "日本語 🙂"]
    texts = [*(f"bane {obfuscated} tiko" for obfuscated in OBFUSCATIONS), *plain_texts]
    restored = sorted_by_id(
        restore_texts(create_documents_df(spark, texts), model.characters)
    )
    assert [row.restored for row in restored] == [
        *(f"bane {word} tiko" for word in OBFUSCATIONS.values()),
        *(text or "" for text in plain_texts),
    ]


@pytest.mark.parametrize("span", ["d1mw17", "b.4.n.3", "1o!u7", "sss7*rrr", "k0-ru1"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def path_cost(path) -> float:
        total = sum(cost for _, cost in path)
        for word in "".join(c if c.isalpha() else " " for c, _ in path if c).split():
            for end in range(1, len(word) + 2):
                reversed_ngram = f"{word}\0"[:end][::-1][:ORDER]
                ngram_code = sum(
                    symbols(ord(c)) << 5 * offset
                    for offset, c in enumerate(reversed_ngram)
                )
                total += model.characters.cost(ngram_code)
        return total

    best_path = min(
        itertools.product(*(readings(span, i) for i in range(len(span)))), key=path_cost
    )
    assert model.characters.restore(pa.array([span]))[0].as_py() == "".join(
        c for c, _ in best_path
    )


def test_classifies_unseen_plain_and_obfuscated_texts(spark, model):
    rng = random.Random(1)
    sizes = [rng.randint(10, 400) for _ in range(50)]
    texts = [random_text(rng, n) + " harmless bystander" * 3 for n in sizes]
    texts += [
        random_text_with_insults(rng, n, insults)
        for insults in (INSULTS, list(OBFUSCATIONS))
        for n in sizes
    ]
    scored = sorted_by_id(score_toxicity(create_documents_df(spark, texts), model))
    assert [row.predicted for row in scored] == [0] * 50 + [1] * 100


def test_scores_edge_case_rows_and_long_text_with_toxic_suffix(spark, model):
    rng = random.Random(2)
    long_text = random_text(rng, 300_000)
    toxic_text = random_text_with_insults(rng, 150, INSULTS)
    texts = [*ODD_TEXTS, long_text, f"{long_text} {toxic_text}"]
    rows = [*enumerate(texts), (50, toxic_text), (50, toxic_text), (None, toxic_text)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "score", "result"
    )
    scored = sorted_by_id(score_toxicity(docs_df, model))
    assert [row.predicted for row in scored] == [0] * (len(ODD_TEXTS) + 1) + [1] * 4
    assert all(0 <= row.score <= 1 and row.result == "mine" for row in scored)
    assert scored[-1].score == scored[-2].score == scored[-3].score


def test_clean_padding_does_not_lower_score(spark, model):
    rng = random.Random(3)
    passages = [random_text_with_insults(rng, n, INSULTS) for n in range(10, 200, 10)]
    padding = random_text(rng, 2100)
    texts = [*passages, *(f"{padding} {passage} {padding}" for passage in passages)]
    scores = [
        row.score
        for row in sorted_by_id(
            score_toxicity(create_documents_df(spark, texts), model)
        )
    ]
    assert all(
        0.5 <= unpadded <= padded
        for unpadded, padded in zip(scores, scores[len(passages) :])
    )


def test_max_window_weight_matches_brute_force():
    rng = random.Random(4)
    weights = {"dim": 1.0, "dimwit": 2.5, "lout": 0.75}
    term_hashes = [
        extract_term_hashes(pa.array([stem]))[1][len(stem) - 3][1][0]
        for stem in weights
    ]
    lexicon = Lexicon(np.array(term_hashes), np.array([*weights.values()]))
    texts = [
        random_text_with_insults(rng, n, ["Dimmer", "dimwits", "lout", "clout"])
        for n in (4, 300, 2000)
    ]
    for text, (_, actual) in zip(texts, lexicon.features(pa.array(texts))):
        word_weights = [
            max(weight * word.startswith(stem) for stem, weight in weights.items())
            for word in text.lower().split()
        ]
        windows = (
            word_weights[start : start + WINDOW_WORDS]
            for start in range(len(word_weights))
        )
        assert actual == np.log1p(max(map(sum, windows)))


def test_lexicon_size_is_not_capped(spark):
    rng = random.Random(5)
    vocabulary = [
        "".join(rng.sample(string.ascii_lowercase, k=9)) for _ in range(20_000)
    ]
    texts = [" ".join(rng.sample(vocabulary[i < 10 :: 2], 10_000)) for i in range(30)]
    labels_df = create_df(spark, [(i, int(i < 10)) for i in range(30)], LABELS_SCHEMA)
    assert (
        len(
            fit_toxicity_model(
                create_documents_df(spark, texts), labels_df
            ).lexicon.terms
        )
        > 60_000
    )


def test_model_fit_on_empty_input_flags_nothing(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity_model(empty_df, create_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, ["d1mw17 lout"]), model)
        .first()
        .predicted
        == 0
    )
