"""Tests for metrics, trial selection and early stopping against hand-computed values."""

from random import Random

import pytest

from surgeline.operators import metrics, trials
from surgeline.options import TrainingOptions
from surgeline.sources.schemas import TREE_PARAMS_SCHEMA
from tests.builders import NAN, reference_auc, column, create_df, sorted_tuples

SCORES_SCHEMA = "label tinyint, prob double"
PROBS = [0.905, 0.705, 0.605, 0.405, 0.355, 0.255, 0.155, 0.055]
SCORE_ROWS = list(zip([1, 1, 0, 1, 1, 0, 0, 0], PROBS))


def test_sweep_covers_all_cutoffs(spark):
    sweep = {
        row[0]: row[1:]
        for row in sorted_tuples(
            metrics.cutoff_sweep(create_df(spark, SCORES_SCHEMA, SCORE_ROWS))
        )
    }
    assert list(sweep) == list(range(2, 99))
    assert sweep[26] == pytest.approx((4, 1, 0, 3, 0.888889, 0.875, 0.774597), abs=1e-6)
    assert sweep[50] == pytest.approx((2, 1, 2, 3, 0.571429, 0.625, 0.258199), abs=1e-6)
    assert sweep[98] == (0, 0, 4, 4, 0, 0.5, 0)


def test_metrics_do_not_overflow_on_large_counts(spark):
    scale = 10**15
    rows = [(3 * scale, scale, scale, 3 * scale)]
    counts_df = create_df(spark, "tp bigint, fp bigint, fn bigint, tn bigint", rows)
    (actual,) = sorted_tuples(metrics.binary_metrics(counts_df), *metrics.METRICS)
    assert actual == pytest.approx((0.75, 0.75, 0.5))


def test_auc_matches_pairwise_reference(spark):
    rng = Random(4)
    samplers = {
        "coarse": lambda: rng.choice([0.0, 0.5, 1.0]),
        "constant": lambda: 0.3,
        "crowded": lambda: 0.5 + rng.random() * 1e-7,
        "spread": rng.random,
    }
    groups = {
        name: [(rng.randrange(2), sampler()) for _ in range(200)]
        for name, sampler in samplers.items()
    }
    rows = [(name, *score) for name, scores in groups.items() for score in scores]
    result_df = metrics.loss_and_auc(
        create_df(spark, f"name string, {SCORES_SCHEMA}", rows), ["name"]
    )
    expected = [reference_auc(scores) for scores in groups.values()]
    assert column(result_df, "auc", "name") == pytest.approx(expected)


def test_top_trials_break_ties_by_lowest_trial_id(spark):
    scores_df = create_df(
        spark, "trial_id bigint, score double", [(2, 0.7), (3, 0.1), (1, 0.9), (0, 0.7)]
    )
    assert sorted_tuples(trials.top_k_trials(scores_df, 2), "model_no", "trial_id") == [
        (0, 1),
        (1, 0),
    ]
    assert trials.get_top_trial_ids(scores_df, 9) == [1, 0, 2, 3]


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        ([], (1, None, 0, False)),
        ([0.5, 0.4, 0.4], (2, 0.4, 3, False)),
        ([0.5, 0.6, 0.4, 0.4, 0.4], (3, 0.4, 5, True)),
        ([0.5, 0.6, 0.5, 0.1], (1, 0.5, 3, True)),
        ([NAN, None, 0.1], (1, None, 2, True)),
    ],
)
def test_early_stopping_ignores_rounds_after_plateau(spark, curve, expected):
    result_df = trials.select_rounds(
        create_df(spark, "val_logloss array<double>", [(curve,)]), patience=2
    )
    assert sorted_tuples(result_df.drop("val_logloss")) == [expected]


def test_refit_plan_adds_rounds_and_assigns_distinct_seeds(spark):
    selected_df = create_df(
        spark,
        f"model_no int, trial_id bigint, best_iter int, params struct<{TREE_PARAMS_SCHEMA}>",
        [(0, 7, None, None), (1, 3, 100, None), (2, 5, 333, None)],
    )
    plan_df = trials.build_refit_plan(selected_df, TrainingOptions())
    assert sorted_tuples(plan_df, "refit_rounds", "refit_seed") == [
        (52, 10041),
        (105, 10142),
        (349, 10243),
    ]
