"""Tests that incremental moments and trailing days match a full recompute, even after retractions."""

from random import Random
from statistics import mean, stdev

import pytest

from surgeline.operators.daily import daily_rollup
from surgeline.operators.moments import update_moments, station_moments, add_stddev
from surgeline.sources.schemas import READINGS_SCHEMA
from surgeline.streaming.series import RunningSeries
from tests.builders import time_at, day, create_df, sorted_tuples

STATS_COLUMNS = ("station_name", "n_days", "n_known_days", "st_mean", "st_std")


@pytest.fixture
def days(spark):
    """Return a factory that builds a daily rollup from a {(station, day): level} mapping."""
    return lambda levels: daily_rollup(
        create_df(
            spark,
            READINGS_SCHEMA,
            [(time_at(n), name, 0, 0, level) for (name, n), level in levels.items()],
        )
    )


def reference_stats(levels: dict) -> list:
    expected = []
    for station in sorted({name for name, _ in levels}):
        station_levels = [
            level for (name, _), level in levels.items() if name == station
        ]
        non_null = [level for level in station_levels if level is not None]
        moments = mean(non_null) if non_null else None, (
            stdev(non_null) if len(non_null) > 1 else 0
        )
        approx_moments = (value and pytest.approx(value, rel=1e-9) for value in moments)
        expected.append((station, len(station_levels), len(non_null), *approx_moments))
    return expected


def test_update_moments_handles_retractions_and_inserts(days):
    rng = Random(1)
    existing = {("High", n): 5000 + rng.random() for n in range(50)}
    existing |= {("Stuck", n): 0.1 for n in range(7)} | {
        ("Young", 0): 3.0,
        ("Dead", 0): None,
    }
    upserts = {
        ("High", 3): 5002.0,
        ("High", 4): None,
        ("High", 60): 4999.0,
        ("Stuck", 6): 0.1,
    }
    upserts |= {
        ("Young", 0): 0.7,
        ("Dead", 0): None,
        ("Dead", 1): None,
        ("New", 0): 1.0,
    }
    retractions = {key: existing[key] for key in upserts.keys() & existing.keys()}
    updated_df = update_moments(
        station_moments(days(existing)), days(retractions), days(upserts)
    )
    assert sorted_tuples(add_stddev(updated_df), *STATS_COLUMNS) == reference_stats(
        existing | upserts
    )


def test_running_series_handles_late_data_outliers_replays_and_longer_tail(
    spark, days, tmp_path
):
    batches = [
        {("A", n): n % 7 / 3 for n in range(0, 100, 2)}
        | {("A", 10): 1e30, ("B", 5): 1.0},
        {
            ("A", 11): 2.5,
            ("A", 40): None,
            ("A", 98): 0.25,
            ("A", 101): 4.0,
            ("B", 1): 2.0,
        },
        {("A", 10): 0.5, ("A", 11): 1.5, ("A", 97): 9.0, ("B", 5): 3.0},
        {("A", 94): 7.0, ("A", 11): 0.0, ("B", 3): None},
    ]
    levels = {}
    for batch_id, tail_days in ((0, 3), (1, 3), (2, 3), (2, 3), (3, 6)):
        levels |= batches[batch_id]
        series = RunningSeries(spark, str(tmp_path), tail_days)
        stations_df = series.advance(days(batches[batch_id]), batch_id)
        assert sorted_tuples(stations_df, *STATS_COLUMNS) == reference_stats(levels)
        history = sorted(
            (day(n), level) for (name, n), level in levels.items() if name == "A"
        )
        tail_df = stations_df.filter("station_name = 'A'").selectExpr("inline(tail)")
        assert sorted_tuples(tail_df, "date", "sea_level") == history[-tail_days:]
