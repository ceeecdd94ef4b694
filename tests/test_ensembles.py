"""Brute-force checks for ensemble selection and calibration, which have no SQL equivalent."""

from collections import defaultdict

import numpy as np
import pytest
from surgeline.queries import evaluation, evaluation_sql
from surgeline.sources.schemas import TRIAL_SCORES_SCHEMA
from tests.builders import sorted_tuples
from tests.comparison import run_sql


def rate(members: list[dict]) -> tuple[float, float, float]:
    """Return the ensemble score, best cutoff and F1 for trials given as {example: (prob, label)}."""
    examples = sorted(set().union(*members))
    example_scores = [
        [member[example] for member in members if example in member]
        for example in examples
    ]
    mean_probs = np.array(
        [np.mean([prob for prob, _ in scores]) for scores in example_scores]
    )
    is_flood = (
        np.array([max(label for _, label in scores) for scores in example_scores]) == 1
    )

    def f1(cutoff: float) -> float:
        predicted = mean_probs >= cutoff
        return (
            2 * (predicted & is_flood).sum() / max(1, predicted.sum() + is_flood.sum())
        )

    best_cutoff = max((percent / 100 for percent in range(2, 99)), key=f1)
    return (
        f1(best_cutoff) + 0.03 * ((mean_probs >= best_cutoff) == is_flood).mean(),
        best_cutoff,
        f1(best_cutoff),
    )


def reference_calibration(probs: np.ndarray, labels: np.ndarray) -> tuple:
    """Fit the bias by bisection and return it with the log loss before and after calibration."""
    clipped = probs.clip(1e-6, 1 - 1e-6)
    log_odds = np.log(clipped / (1 - clipped))

    def log_loss(bias: float) -> float:
        return np.logaddexp(0, np.where(labels == 1, -1, 1) * (log_odds + bias)).mean()

    if labels.min() == labels.max():
        return None, log_loss(0), None
    low, high = -60, 60
    for _ in range(80):
        mid = (low + high) / 2
        overpredicts = (1 / (1 + np.exp(-log_odds - mid))).sum() > labels.sum()
        low, high = (low, mid) if overpredicts else (mid, high)
    return low, log_loss(0), log_loss(low)


def test_greedy_ensemble_matches_brute_force(spark, data_dir):
    trials = defaultdict(dict)
    for row in run_sql(
        "FROM trial_scores WHERE prob IS NOT NULL", data_dir
    ).to_pylist():
        trials[row["trial_id"]][row["station"], row["future_start"]] = (
            row["prob"],
            row["label"],
        )
    members, expected = [], []
    for step in range(1, 6):
        best_trial_id = max(
            sorted(trials), key=lambda trial_id: rate([*members, trials[trial_id]])[0]
        )
        members.append(trials.pop(best_trial_id))
        expected.append(pytest.approx((step, best_trial_id, *rate(members))))
    assert sorted_tuples(evaluation.greedy_ensemble(spark, data_dir)) == expected


def test_station_biases_minimise_log_loss(spark, data_dir):
    station_groups = (
        run_sql(evaluation_sql.ENSEMBLE_MEANS, data_dir).to_pandas().groupby("station")
    )
    expected = [
        (
            name,
            len(group),
            group.label.sum(),
            *reference_calibration(group.prob.to_numpy(), group.label.to_numpy()),
        )
        for name, group in station_groups
    ]
    actual = sorted_tuples(evaluation.fit_station_bias(spark, data_dir))
    assert actual == [pytest.approx(row, abs=1e-8) for row in expected]
