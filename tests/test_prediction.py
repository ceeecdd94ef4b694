"""Tests for prediction jobs using model bundles from the catalog."""

from dataclasses import replace
from datetime import timedelta

import pytest

from surgeline import cli
from surgeline.learning.forecast import build_feature_vectors, replay_forecasts
from surgeline.operators.daily import daily_rollup
from surgeline.operators.features import attach_station_stats
from surgeline.queries import serving_sql
from surgeline.sources.bundles import load_latest_bundle
from surgeline.sources.schemas import (
    READINGS_SCHEMA,
    REQUESTS_SCHEMA,
    REVISIONS_SCHEMA,
    TABLE_SCHEMAS,
    read_input,
)
from surgeline.sources.tables import Table
from tests.builders import (
    time_at,
    column,
    daily_readings,
    day,
    create_df,
    sorted_tuples,
    wave_rows,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql


def test_replay_uses_only_readings_received_by_1am_next_day(spark, awkward_dir):
    delays = {
        5: timedelta(hours=25),
        6: timedelta(hours=25, microseconds=1),
        7: timedelta(-1),
    }
    delays |= {2: timedelta(days=6, hours=2)}
    rows = wave_rows("A", range(10))
    feed_rows = [
        (time_at(n) + delays.get(n, timedelta(0)), *row) for n, row in enumerate(rows)
    ]
    bundle = load_latest_bundle(spark, awkward_dir)
    replayed_df = replay_forecasts(
        create_df(spark, TABLE_SCHEMAS["reading_feed"], feed_rows), None, bundle
    )
    assert sorted_tuples(replayed_df, "date", "n_known", "hist_start") == [
        *((day(n), n_known, None) for n, n_known in ((0, 1), (1, 2), (3, 3), (4, 4))),
        *(
            (day(n), n_known, day(start))
            for n, n_known, start in ((5, 5, 0), (8, 8, 3), (9, 9, 4))
        ),
    ]


def test_rejected_requests_are_stored_with_status(spark, awkward_dir, tmp_path):
    dir_args = ["--data-dir", awkward_dir, "--out-dir", str(tmp_path)]
    cli.main(["query", "validate_requests", *dir_args, "--save-as", f"{tmp_path}/all"])
    rejected_sql = f"""
        SELECT id, station_name, hist_start, status
        FROM forecast_requests JOIN ({serving_sql.REQUEST_STATUS}) USING (id)
        WHERE status != 'ok'"""
    actual = Table(spark, f"{tmp_path}/rejected_requests").read().toArrow()
    assert_same_rows(actual, run_sql(rejected_sql, awkward_dir))
    assert (
        spark.read.parquet(f"{tmp_path}/all").select("status").distinct().count() == 6
    )


def test_known_stations_use_training_statistics(spark, awkward_dir):
    stations_df = create_df(
        spark,
        "station_name string, station_idx int, st_mean double, st_std double",
        [("A", 0, 1.0, 4.0)],
    )
    overrides = {
        "hist_days": 3,
        "per_day_features": ["sea_level_anom"],
        "stations": stations_df,
    }
    bundle = replace(load_latest_bundle(spark, awkward_dir), **overrides)
    daily_df = attach_station_stats(
        daily_rollup(daily_readings(spark, A=[1, 3, 5], New=[1, 3, 5]))
    )
    known_features, unseen_features = column(
        build_feature_vectors(daily_df, bundle), "features", "station_name"
    )
    assert known_features == pytest.approx([0, 0.5, 1, 1, 4, 10, 20])
    assert unseen_features == pytest.approx([-1, 0, 1, 3, 2, 10, 20])


def test_bundle_with_unknown_feature_raises(spark, awkward_dir):
    bundle = replace(
        load_latest_bundle(spark, awkward_dir), per_day_features=["moon_phase"]
    )
    with pytest.raises(ValueError, match="moon_phase"):
        build_feature_vectors(
            attach_station_stats(daily_rollup(daily_readings(spark, A=[1]))), bundle
        )


def test_supports_bundle_with_only_station_features(spark, awkward_dir):
    bundle = replace(
        load_latest_bundle(spark, awkward_dir), hist_days=3, per_day_features=[]
    )
    daily_df = attach_station_stats(
        daily_rollup(daily_readings(spark, A=[1, 3, 5, None]))
    )
    assert column(build_feature_vectors(daily_df, bundle), "features") == [
        [3, 2, 10, 20]
    ]
