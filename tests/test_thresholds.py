"""Tests that the fallback median threshold is computed only when a station needs it."""

import pytest

from surgeline.operators import floods
from surgeline.operators.daily import daily_levels
from surgeline.options import TrainingOptions
from surgeline.plans.training_set import build_training_set
from surgeline.sources.schemas import THRESHOLD_LIST_SCHEMA
from tests.builders import daily_readings, create_df, sorted_tuples


@pytest.fixture
def medians(monkeypatch) -> list:
    """Record the result of every ``exact_median`` call."""
    results = []
    original_exact_median = floods.exact_median

    def exact_median_spy(*args):
        results.append(original_exact_median(*args))
        return results[-1]

    monkeypatch.setattr(floods, "exact_median", exact_median_spy)
    return results


@pytest.mark.parametrize(("official", "expected"), [(4.0, []), (None, [1.0, 1.0])])
def test_fallback_median_is_computed_only_when_threshold_is_missing(
    spark, tmp_path, medians, official, expected
):
    readings = daily_readings(spark, Unlisted=[1.0] * 30, Listed=[9.0])
    official_thresholds = create_df(
        spark, THRESHOLD_LIST_SCHEMA, [(1, "Listed", official), (2, "No gauge", None)]
    )
    resolved = floods.resolve_thresholds(daily_levels(readings), official_thresholds)
    assert sorted_tuples(resolved, "thr_used") == [(1.0,), (official or 1.0,)]
    build_training_set(readings, official_thresholds, str(tmp_path), TrainingOptions())
    assert medians == expected


def test_flag_floods_handles_empty_input(spark):
    assert floods.flag_floods(daily_levels(daily_readings(spark)), None).isEmpty()
