"""Tests for gradient boosting: permutation importance, time-based folds and feature binning."""

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from surgeline.learning import binning, importance, validation
from surgeline.learning.importance import permutation_importance
from surgeline.options import TrainingOptions
from surgeline.sources.schemas import TREES_SCHEMA
from surgeline.sources.tables import Table
from tests.builders import column, day, create_df, sorted_tuples

OPTIONS = TrainingOptions(hist_days=1, round_limit=3, max_bins=32)
WIDTH, PEAK, LATITUDE = 24, 1, 22
EXAMPLES_SCHEMA = (
    "station string, hist_start string, future_start string, features array<float>, "
    "station_idx int, label tinyint"
)


def generate_synthetic_rows(seed: int, label_noise: float = 0.0) -> list[tuple]:
    """Generate examples labelled as floods for a high peak, a null latitude or station 4."""
    rng, rows = Random(seed), []
    for station_idx in (0, 1, 2, 4, 5):
        for offset in range(60 + 10 * station_idx):
            features = [rng.random() for _ in range(WIDTH)]
            features[LATITUDE] = None if rng.random() < 0.1 else -80.0
            is_flood = (
                features[PEAK] > 0.8 or features[LATITUDE] is None or station_idx == 4
            )
            label = int(is_flood != (rng.random() < label_noise))
            start_dates = str(day(offset)), str(day(offset + 1))
            rows.append((f"S{station_idx}", *start_dates, features, station_idx, label))
    return rows


@pytest.fixture(scope="module")
def examples(spark):
    return create_df(spark, EXAMPLES_SCHEMA, generate_synthetic_rows(1))


def test_permutation_replaces_only_selected_features(spark):
    vector_schema = "features array<float>, station_idx int"
    schema = f"label tinyint, {vector_schema}, partner struct<{vector_schema}>"
    pairs_df = create_df(spark, schema, [(1, [1.0, 2.0], 7, ([3.0, 4.0], None))])
    permuted_df = importance._permute_features(
        pairs_df, {-1: [], 0: [1], 1: [0, 2]}, width=2
    )
    assert sorted_tuples(permuted_df) == [
        (-1, 1, [1, 2], 7),
        (0, 1, [1, 4], 7),
        (1, 1, [3, 2], None),
    ]


def test_only_split_features_have_nonzero_importance(spark, examples):
    def build_stump(feature: int, split_value: float) -> list[dict]:
        children = {"go_less": 1, "go_else": 2, "go_missing": 1}
        split_node = {"feature": feature, "split_value": split_value, **children}
        return [split_node, {"leaf": -1.0}, {"leaf": 4.0}]

    trees_df = create_df(
        spark,
        TREES_SCHEMA,
        [(0, 0, build_stump(PEAK, 0.8)), (0, 1, build_stump(WIDTH + 4, 0.5))],
    )
    rows = permutation_importance(examples, trees_df, hist_days=1).collect()
    assert len(rows) == 20 + 1 + 5
    nonzero_rows = [row for row in rows if row.logloss_increase]
    assert {(row.kind, row.name, row.rank, row.n_splits) for row in nonzero_rows} == {
        ("daily_feature", "sea_level_max", 1, 1),
        ("history_day", "day_1", 1, 1),
        ("station_value", "station_indicator", 1, 1),
    }


@pytest.mark.parametrize("folds", [3, 4])
def test_assigns_time_folds_without_reading_features(spark, folds):
    lengths = {None: 6, **{f"S{n}": n for n in range(1, 11)}}
    rows = [
        (station, str(day(offset)), str(day(offset + 7)), folds * offset // n)
        for station, n in lengths.items()
        for offset in range(n)
    ]
    keys_df = create_df(
        spark, "station string, hist_start string, future_start string, due int", rows
    )
    examples_df = keys_df.repartition(2).selectExpr(
        "*", "binary(raise_error('read')) AS features"
    )
    assignments = sorted_tuples(
        validation._assign_time_folds(examples_df, folds), "due", "fold"
    )
    assert assignments == sorted((row[-1], row[-1]) for row in rows)


@pytest.mark.parametrize("max_bins", [2, 16, 256, 1000])
def test_bin_finder_matches_searchsorted(max_bins):
    noise = np.random.default_rng(1).normal(size=3000)
    limits = np.finfo(np.float32)
    extremes = [np.nan, -np.inf, np.inf, limits.min, limits.max, limits.tiny, 0.0, -0.0]
    distributions = (
        noise,
        noise**9,
        noise.round(),
        1e6 + noise,
        0 * noise,
        np.nan * noise,
    )
    sample = np.float32([*distributions, np.resize(extremes, len(noise))])
    for edges, values in zip(binning.Binning.fit(sample.T, 0, max_bins).edges, sample):
        values = np.float32([*values, *extremes, *edges, *np.nextafter(edges, 0)])
        expected = np.where(np.isnan(values), 0, edges.searchsorted(values, "right"))
        np.testing.assert_array_equal(binning.BinFinder(edges).bins(values), expected)
