"""Tests for tree scoring against a reference implementation and for bundle save/load."""

import math
import shutil
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from surgeline.learning.scoring import Forest, score_examples
from surgeline.sources.bundles import (
    IncompleteBundleError,
    load_bundle,
    load_latest_bundle,
    save_bundle,
)
from surgeline.sources.schemas import TREES_SCHEMA
from tests.builders import NAN, create_df, random_tree, sorted_tuples

WIDTH, STATIONS = 4, 3
VECTORS_SCHEMA = "id int, features array<float>, station_idx int, label tinyint"
RANDOM = Random(8)
TREE_ROWS = [
    (
        RANDOM.choice([2, 5]),
        3 * i,
        random_tree(RANDOM, range(WIDTH + STATIONS), depth=4),
    )
    for i in range(14)
]
SPLITS = [
    node["split_value"]
    for *_, nodes in TREE_ROWS
    for node in nodes
    if "leaf" not in node
]
VECTOR_ROWS = [
    (
        row_id,
        RANDOM.choices([*SPLITS, *[None, NAN] * 9], k=WIDTH),
        station,
        RANDOM.randrange(2),
    )
    for row_id, station in enumerate([0, 1, 2, None] * 40)
]


def reference_staged_probs(
    features: list, station: int | None
) -> dict[int, list[float]]:
    """Return each model's probability after each tree, using node-by-node traversal."""
    vector = [*features, *(index == station for index in range(STATIONS))]
    margins = defaultdict(float)
    probs = defaultdict(list)
    for model_no, _, nodes in TREE_ROWS:
        node = nodes[0]
        while "leaf" not in node:
            value = vector[node["feature"]]
            if value is None or math.isnan(value):
                branch = "go_missing"
            else:
                is_less = np.float32(value) < np.float32(node["split_value"])
                branch = "go_less" if is_less else "go_else"
            node = nodes[node[branch]]
        margins[model_no] += node["leaf"]
        probs[model_no].append(1 / (1 + math.exp(-margins[model_no])))
    return probs


@pytest.fixture(params=[1_000_000, 70], ids=["one broadcast", "several slices"])
def forest(spark, request) -> Forest:
    return Forest(
        create_df(spark, TREES_SCHEMA, reversed(TREE_ROWS)),
        WIDTH,
        max_nodes=request.param,
    )


@pytest.fixture
def saved_bundle(spark, awkward_dir, tmp_path):
    save_bundle(load_latest_bundle(spark, awkward_dir), str(tmp_path / "bundle"))
    return tmp_path / "bundle"


def test_scores_match_reference(spark, forest):
    scored = dict(
        forest.score(create_df(spark, VECTORS_SCHEMA, VECTOR_ROWS))
        .select("id", "probs")
        .collect()
    )
    for row_id, features, station, _ in VECTOR_ROWS:
        expected = {
            model: probs[-1]
            for model, probs in reference_staged_probs(features, station).items()
        }
        assert scored[row_id] == pytest.approx(expected, abs=1e-12)


def test_loss_curves_match_reference(spark, forest):
    expected = defaultdict(float)
    for _, features, station, label in VECTOR_ROWS:
        for model, probs in reference_staged_probs(features, station).items():
            for n_trees, prob in enumerate(probs, start=1):
                expected[model, n_trees] -= math.log(prob if label else 1 - prob) / len(
                    VECTOR_ROWS
                )
    curves = sorted_tuples(
        forest.loss_curves(create_df(spark, VECTORS_SCHEMA, VECTOR_ROWS))
    )
    assert {row[:2]: row[2] for row in curves} == pytest.approx(expected, abs=1e-12)


def test_empty_input_returns_no_scores(spark):
    forest = Forest(create_df(spark, TREES_SCHEMA, TREE_ROWS), WIDTH)
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert forest.score(empty_df).isEmpty() and forest.loss_curves(empty_df).isEmpty()


@pytest.mark.parametrize(
    ("link", "problem"), [(0, "never reaches a leaf"), (1, "out of its tree")]
)
def test_malformed_tree_raises(spark, link, problem):
    node = {
        "feature": 0,
        "split_value": 0.5,
        "go_less": link,
        "go_else": link,
        "go_missing": link,
    }
    vectors = create_df(spark, VECTORS_SCHEMA, VECTOR_ROWS[:1])
    trees = create_df(spark, TREES_SCHEMA, [(0, 0, [node])])
    with pytest.raises(PythonException, match=problem):
        score_examples(vectors, trees, WIDTH).collect()


def test_copied_bundle_loads_unchanged(spark, awkward_dir, saved_bundle, tmp_path):
    original = load_latest_bundle(spark, awkward_dir)
    loaded = load_bundle(
        spark, str(shutil.copytree(saved_bundle, tmp_path / "elsewhere"))
    )
    for name, value in vars(original).items():
        if name in ("stations", "trees"):
            assert sorted_tuples(
                getattr(loaded, name), *value.columns
            ) == sorted_tuples(value)
        else:
            assert getattr(loaded, name) == value


def test_save_bundle_rejects_overwrite(spark, awkward_dir, saved_bundle):
    with pytest.raises(FileExistsError):
        save_bundle(load_latest_bundle(spark, awkward_dir), str(saved_bundle))


@pytest.mark.parametrize("lost", ["manifest.json", "trees-*", "stations-*"])
def test_load_bundle_rejects_partial_copy(spark, saved_bundle, tmp_path, lost):
    copy_dir = shutil.copytree(
        saved_bundle, tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(IncompleteBundleError):
        load_bundle(spark, str(copy_dir))


def test_load_bundle_rejects_truncated_file(spark, saved_bundle):
    next(saved_bundle.glob("trees-*/*.parquet")).write_bytes(b"PAR1")
    with pytest.raises(IncompleteBundleError):
        load_bundle(spark, str(saved_bundle))
