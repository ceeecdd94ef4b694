"""Tests for text statistics against brute force, and the monotone trees trained on them."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.llm.boosted_trees import BoostingParams, fit_monotone_trees
from surgeline.llm.frames import sample_labelled_docs
from surgeline.llm.quality import (
    BASE_COUNTS,
    fit_quality_model,
    score_quality,
    compute_text_counts,
)
from surgeline.llm.words import WORD_PATTERN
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


def base_counts(text: str | None) -> tuple[int, ...]:
    tokens = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a\n", "é#", "\n", "\r", "\xa0", "\x0b"]))
    )
)
def test_counts_match_brute_force(parts):
    texts = ["", *map("".join, parts)]
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*map(counts.get, BASE_COUNTS))) == [
        base_counts(text) for text in texts
    ]


def test_monotonic_constraints_hold_regardless_of_labels():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    margins = np.sin(12 * features).sum(axis=1) + 4 * (features[:, 0] - features[:, 1])
    labels = (margins + rng.logistic(size=4000) > 0).astype(int)
    model = fit_monotone_trees(
        features, labels, np.ones(4000), [1, -1, 0], BoostingParams(40, depth=4)
    )
    assert ((model.probabilities(features) > 0.5) == labels).mean() > 0.72

    def compute_score_deltas(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:60], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-1, 2, 50), 60)
        return np.diff(model.probabilities(grid).reshape(60, 50))

    assert compute_score_deltas(0).min() >= 0 and compute_score_deltas(1).max() <= 0
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()


def test_vectorized_scoring_matches_tree_traversal():
    rng = np.random.default_rng(7)
    features = rng.random((300, 3))
    labels = (
        features[:, 0] + features[:, 1] * features[:, 2] > rng.random(300) * 2
    ).astype(float)
    trees = fit_monotone_trees(
        features, labels, np.ones(300), [1, 0, 0], BoostingParams(trees=10)
    )

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        while trees.lefts[node] != node:
            node = trees.lefts[node] + (
                row[trees.features[node]] > trees.thresholds[node]
            )
        return trees.values[node]

    margins = np.array(
        [sum(get_leaf_value(root, row) for root in trees.roots) for row in features]
    )
    assert np.allclose(trees.probabilities(features), 1 / (1 + np.exp(-margins)))
    assert np.ptp(margins) > 1


def test_model_rejects_low_quality_text_that_passes_base_rules(spark):
    rng = random.Random(1)
    corruptions = [
        " | ".join,
        lambda w: " ".join(w).upper(),
        lambda w: " ".join(np.repeat(w, 2)),
    ]
    texts = [
        (" ".join if i % 2 else rng.choice(corruptions))(
            words(rng, rng.randint(30, 200))
        )
        for i in range(400)
    ]
    docs = create_documents_df(spark, texts)
    labels = create_df(
        spark,
        [*((i, i % 2) for i in range(300)), (301, None), (None, 1)],
        LABELS_SCHEMA,
    )
    held_out = sorted_by_id(score_quality(docs, fit_quality_model(docs, labels, 200)))[
        300:
    ]
    assert not any(row.base_failed for row in held_out)
    assert [row.kept for row in held_out] == [i % 2 == 1 for i in range(300, 400)]


def test_edge_case_rows_fall_back_to_base_rules_without_labels(spark):
    ngram = "r1 r2 r3 r4 r5"
    borderline = [f"{ngram} {' '.join(map(str, range(n)))} {ngram}" for n in (39, 40)]
    texts = [
        *ODD_TEXTS,
        *borderline,
        "a b c d e f g h i j",
        random_text(random.Random(2), 300_000),
    ]
    rows = [
        *enumerate(texts),
        (50, borderline[1]),
        (50, borderline[1]),
        (None, borderline[1]),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "label", "kept", "result"
    )
    scored = sorted_by_id(
        score_quality(
            docs, fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
        )
    )
    assert [tuple(map(row.__getitem__, BASE_COUNTS)) for row in scored] == [
        base_counts(text) for _, text in rows
    ]
    assert [row.kept for row in scored] == [False] * (len(ODD_TEXTS) + 1) + [True] * 6
    assert all(row.kept != row.base_failed and row.label == "mine" for row in scored)


def test_training_sample_is_bounded_balanced_and_weighted(spark):
    docs = create_documents_df(spark, ["text"] * 1000)
    labels = create_df(
        spark, [(i, int(i < 10)) for i in range(2000)] * 2, LABELS_SCHEMA
    )
    sample = sorted_by_id(sample_labelled_docs(docs, labels, 60))
    assert Counter((row.label, row.weight) for row in sample) == {
        (1, 1.0): 10,
        (0, 19.8): 50,
    }
    assert (
        sorted_by_id(
            sample_labelled_docs(docs.repartition(7), labels.repartition(5), 60)
        )
        == sample
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    model = fit_quality_model(docs, create_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert score_quality(docs, model).collect() == []
