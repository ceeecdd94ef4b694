"""Tests for reports on small inputs with hand-computed results."""

from dataclasses import replace

import pytest

from surgeline.learning.forecast import episode_warnings
from surgeline.operators.arrivals import lateness_sweep
from surgeline.operators.daily import daily_rollup
from surgeline.operators.drift import feature_drift
from surgeline.operators.examples import purged_split
from surgeline.operators.faults import detect_sensor_faults
from surgeline.operators.floods import flag_floods
from surgeline.operators.stations import detect_gauge_moves, find_station_aliases
from surgeline.queries.labels import labels_from_threshold_files
from surgeline.sources.bundles import load_latest_bundle
from surgeline.sources.schemas import (
    READINGS_SCHEMA,
    TABLE_SCHEMAS,
    THRESHOLD_LIST_SCHEMA,
    TREES_SCHEMA,
)
from tests.builders import (
    time_at,
    column,
    daily_readings,
    daily_rows,
    day,
    create_df,
    sorted_tuples,
    write_table,
)


def flagged_above_five(spark, levels: list[float]):
    thresholds_df = create_df(spark, THRESHOLD_LIST_SCHEMA, [(1, "A", 5.0)])
    return flag_floods(daily_rollup(daily_readings(spark, A=levels)), thresholds_df)


def test_detects_sensor_faults_across_day_boundaries_and_gaps(spark):
    levels = {
        **{
            22: 0.0,
            23: 0.1,
            24: 3.0,
            25: 0.2,
        },  # Only the midnight spike exceeds the threshold.
        **{
            50: 2.1,
            51: 3.5,
            52: 2.2,
        },  # The day exceeds the threshold even without the spike.
        **{
            70: 2.5,
            80: 2.5,
            100: 2.5,
            150: 2.5,
            160: 2.4,
        },  # Stuck sensor on four distinct days.
        **{
            200: 0.0,
            203: -2.0,
            207: 0.0,
        },  # Adjacent readings are too far apart in time for a spike.
        **{
            300: 1.0,
            301: 1.0,
            302: 1.0,
            311: 1.0,
        },  # Constant run is too short to count as stuck.
    }
    rows = [
        (time_at(hours=hour), "A", 1.0, 2.0, level) for hour, level in levels.items()
    ]
    readings_df = create_df(
        spark, READINGS_SCHEMA, [*rows, (time_at(1), "A", 1.0, 2.0, 0.0), rows[8]]
    )
    thresholds_df = create_df(
        spark, "station_name string, thr_used double", [("A", 2.0)]
    )
    assert sorted_tuples(
        detect_sensor_faults(readings_df, thresholds_df).drop("station_name")
    ) == [
        (time_at(hours=24), time_at(hours=24), "spike", 1, 3.0, 1),
        (time_at(hours=51), time_at(hours=51), "spike", 1, 3.5, 0),
        (time_at(hours=70), time_at(hours=150), "stuck", 4, 2.5, 2),
    ]


def test_drift_detects_higher_variance_with_same_mean(spark):
    training_df = daily_rollup(
        daily_readings(spark, A=[2, 2, None], B=[1, 3], Gone=[1])
    )
    scoring_df = daily_rollup(
        daily_readings(spark, A=[0, 2, 4], B=[3, 1, 1, 3], New=[7])
    )
    assert sorted_tuples(
        feature_drift(training_df, scoring_df, ["sea_level"]).drop("feature")
    ) == [
        ("A", 2, 3, 2, 2, 0, pytest.approx(4 / 3)),
        ("B", 2, 4, 2, 2, pytest.approx(2**0.5), 0),
        ("New", 0, 1, None, 7, None, None),
    ]


def test_station_aliases_resolve_to_canonical_name_and_threshold(spark):
    canonical = "C\u00e1diz"
    uppercase = "C\u00c1DIZ\u00a0"
    decomposed = "Ca\u0301diz"
    unaccented = "Cadiz"
    readings_df = daily_readings(
        spark, **{canonical: [1, 1], uppercase: [1], decomposed: [1], unaccented: [1]}
    )
    thresholds_df = create_df(
        spark,
        THRESHOLD_LIST_SCHEMA,
        [(1, canonical, 2.0), (2, f" {canonical}", 3.0), (3, None, 4.0)],
    )
    assert sorted_tuples(find_station_aliases(readings_df, thresholds_df)) == [
        (unaccented, 1, unaccented, 1, None, None),
        (decomposed, 1, canonical, 3, canonical, 3.0),
        (uppercase, 1, canonical, 3, canonical, 3.0),
        (canonical, 2, canonical, 3, None, None),
    ]


def test_longitude_sign_flip_is_reported_as_temporary_move(spark):
    longitudes = [179.5, 179.5, -179.5, None, 179.5, 179.5]
    rows = [
        (time_at(offset), "A", 0.0, longitude, 1.0)
        for offset, longitude in enumerate(longitudes)
    ]
    one_degree_km = pytest.approx(111.195, abs=1e-3)
    assert sorted_tuples(
        detect_gauge_moves(daily_rollup(create_df(spark, READINGS_SCHEMA, rows)))
    ) == [
        ("A", day(2), 0, 179.5, 0, -179.5, one_degree_km, 1),
        ("A", day(4), 0, -179.5, 0, 179.5, one_degree_km, 2),
    ]


def test_higher_allowed_lateness_includes_late_peak(spark):
    arrivals = [(1, 1, 1.0), (27, 2, 4.0), (100, 30, 2.0), (3, 900, 9.0)]
    rows = [
        (time_at(hours=arrival_hour), time_at(hours=event_hour), "A", 1.0, 2.0, level)
        for arrival_hour, event_hour, level in arrivals
    ]
    sweep_df = lateness_sweep(
        create_df(spark, TABLE_SCHEMAS["reading_feed"], rows), [2, 3]
    )
    assert sorted_tuples(sweep_df) == [
        ("A", 2, 3, 2, 1, 2, 1, 2),
        ("A", 3, 3, 1, 1, 2, 1, 1),
    ]


def test_purges_examples_whose_horizon_overlaps_validation(spark):
    split_df = purged_split(
        flagged_above_five(spark, [1.0] * 24), hist_days=2, future_days=3
    )
    assert (
        column(split_df, "role", "date")
        == ["train"] * 15 + ["purged"] * 2 + ["val"] * 3
    )


def test_episode_lead_time_uses_earliest_warning_within_horizon(spark, awkward_dir):
    split_node = {
        "feature": 0,
        "split_value": 2.0,
        "go_less": 1,
        "go_else": 2,
        "go_missing": 1,
    }
    trees_df = create_df(
        spark, TREES_SCHEMA, [(0, 0, [split_node, {"leaf": -9.0}, {"leaf": 9.0}])]
    )
    overrides = {"hist_days": 1, "future_days": 3, "per_day_features": ["sea_level"]}
    bundle = replace(
        load_latest_bundle(spark, awkward_dir), **overrides, trees=trees_df
    )
    flagged_df = flagged_above_five(spark, [3, 0, 3, 3, 6, 6, 0, 0, 0, 6])
    assert sorted_tuples(episode_warnings(flagged_df, bundle)) == [
        ("A", day(4), 3, 2, 2),
        ("A", day(9), 3, 0, None),
    ]


def test_labels_use_latest_threshold_file(spark, tmp_path):
    write_table(tmp_path, "gauge_readings", daily_rows(A=[1.0] * 21 + [3.0]))
    fields = [(1, "name", "A"), (1, "thr", "0.5"), (2, "name", "A"), (2, "thr", "2")]
    rows = [
        (n, file_id, name, [[cell]], None)
        for n, (file_id, name, cell) in enumerate(fields)
    ]
    write_table(tmp_path, "threshold_fields", rows)
    assert sorted_tuples(labels_from_threshold_files(spark, str(tmp_path))) == [
        ("A", "2024-01-01", "2024-01-08", 0, "official"),
        ("A", "2024-01-02", "2024-01-09", 1, "official"),
    ]
