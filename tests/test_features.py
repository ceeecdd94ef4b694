"""Tests for the daily rollup and daily features against hand-computed values."""

from random import Random
from statistics import stdev

import pytest

from surgeline.operators.daily import (
    daily_rollup,
    compute_daily_partials,
    merge_daily_partials,
)
from surgeline.operators.features import daily_features
from surgeline.queries import daily, daily_sql
from surgeline.sources.schemas import READINGS_SCHEMA, read_input
from tests.builders import NAN, time_at, daily_readings, day, create_df, sorted_tuples
from tests.comparison import assert_same_rows, run_sql


def test_window_frames_count_rows_not_calendar_days(spark):
    levels = [(0, 1.0), (0, 2.0), (0, 3.0), (1, 5.0), (2, None), (4, 9.0)]
    readings_df = create_df(
        spark,
        READINGS_SCHEMA,
        [(time_at(offset), "A", 0.0, 0.0, level) for offset, level in levels],
    )
    columns = [
        "sea_level" + suffix
        for suffix in ("", "_max", "_min", "_std", "_3d_mean", "_diff1")
    ]
    assert sorted_tuples(
        daily_features(daily_rollup(readings_df)), "date", *columns
    ) == [
        (day(0), 2, 3, 1, 1, 2, 0),
        (day(1), 5, 5, 5, 0, 3.5, 3),
        (day(2), None, None, None, 0, 3.5, 0),
        (day(4), 9, 9, 9, 0, 7, 0),
    ]


def test_ramp_features_match_expected_values(spark):
    suffixes = "3d_mean 7d_mean 14d_mean 3d_std 14d_std 14d_range trend7 diff1 diff7 anom".split()
    features_df = daily_features(daily_rollup(daily_readings(spark, A=range(1, 23))))
    rows = sorted_tuples(
        features_df,
        "sea_level",
        *(f"sea_level_{suffix}" for suffix in suffixes),
        "weekday",
    )
    for expected in (
        (1, 1, 1, 1, 0, 0, 0, 0, 0, 0, -1.616980, 0),
        (2, 1.5, 1.5, 1.5, 0.707107, 0.707107, 1, 0, 1, 0, -1.462982, 1),
        (7, 6, 4, 4, 1, 2.160247, 6, 1, 1, 0, -0.692991, 6),
        (8, 7, 5, 4.5, 1, 2.449490, 7, 1, 1, 7, -0.538993, 0),
        (22, 21, 19, 15.5, 1, 4.183300, 13, 1, 1, 7, 1.616980, 0),
    ):
        assert rows[expected[0] - 1] == pytest.approx(expected, abs=1e-6)


def test_rollup_takes_earliest_valid_coordinates_and_minimum_on_ties(spark):
    positions = [
        (0, NAN, None),
        (1, 7.0, None),
        (1, 5.0, NAN),
        (2, 1.0, 9.0),
        (3, 0.0, 0.0),
    ]
    rows = [
        (time_at(0, hour), "A", *coordinates, 1.0) for hour, *coordinates in positions
    ]
    readings_df = create_df(spark, READINGS_SCHEMA, rows)
    assert sorted_tuples(daily_rollup(readings_df), "latitude", "longitude") == [
        (5.0, 9.0)
    ]


def test_partial_aggregates_merge_without_precision_loss(spark):
    rng = Random(2)
    rows = [
        (time_at(0, n / 10), "A", n % 7, 0.0, 1e6 + rng.gauss(0, 0.01))
        for n in range(200)
    ]
    first_df, second_df = (
        compute_daily_partials(create_df(spark, READINGS_SCHEMA, batch))
        for batch in (rows[:33], rows[33:])
    )
    merged = merge_daily_partials(first_df.union(second_df)).first()
    assert merged.n_readings == 200
    assert merged.sea_level_std == pytest.approx(
        stdev(row[-1] for row in rows), rel=1e-6
    )


def test_constant_series_has_exact_mean_and_zero_anomaly(spark):
    times = [
        time_at(offset, hour) for offset in range(24) for hour in range(offset + 1)
    ]
    rows = [(time, "A", 0.0, 0.0, 1234.1) for time in times]
    features_df = daily_features(daily_rollup(create_df(spark, READINGS_SCHEMA, rows)))
    columns = ("sea_level", "sea_level_std", "st_mean", "st_std", "sea_level_anom")
    assert set(sorted_tuples(features_df, *columns)) == {(1234.1, 0, 1234.1, 0, 0)}


def test_all_windows_share_one_shuffle(spark, small_dir, capsys):
    daily.history_windows(spark, small_dir).explain()
    plan = capsys.readouterr().out
    window_plan = plan[: plan.index("Aggregate(")]
    assert (window_plan.count("Exchange"), window_plan.count("+- Sort ")) == (1, 1)


def test_level_queries_prune_coordinate_columns(spark, small_dir, capsys):
    daily.rolling_statistics(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "latitude" not in plan
    assert "PushedFilters: [IsNotNull(station_name), IsNotNull(time)]" in plan


@pytest.mark.parametrize("partitions", [1, 13])
def test_features_do_not_depend_on_row_order_or_partitioning(
    spark, awkward_dir, partitions
):
    readings_df = read_input(spark, awkward_dir, "gauge_readings")
    repartitioned_df = readings_df.repartition(
        partitions, "sea_level"
    ).sortWithinPartitions("longitude")
    features_df = daily_features(daily_rollup(repartitioned_df))
    assert_same_rows(
        features_df.toArrow(), run_sql(daily_sql.DAILY_FEATURES, awkward_dir)
    )
