"""Tests for the watermark bounds used to close days, checked against a brute-force reference."""

from collections import defaultdict
from datetime import timedelta
from functools import reduce
from random import Random

import pytest
from pyspark.sql import DataFrame

from surgeline.operators.readings import valid_readings_with_date
from surgeline.operators.witnesses import (
    _drop_interior_times,
    compute_watermark_bounds,
    filter_closed_days,
    merge_watermark_bounds,
)
from surgeline.sources.schemas import READINGS_SCHEMA, read_input
from tests.builders import time_at, create_df, sorted_tuples

ALLOWED_LATENESS = timedelta(hours=30)


def expected_closed_days(
    events: list[tuple], lateness: timedelta = ALLOWED_LATENESS
) -> list[tuple]:
    """Return the station-days that should be closed, given (station, event time) pairs."""
    watermarks_by_station = defaultdict(list)
    for name, time in set(events):
        watermarks_by_station[name].append((time - lateness).toordinal())
    station_days = {(name, time.date()) for name, time in events}
    closed_days = []
    for date in {date for _, date in station_days}:
        day = date.toordinal()
        later_counts = {
            name: sum(day < watermark <= day + 30 for watermark in watermarks)
            for name, watermarks in watermarks_by_station.items()
        }
        n_stations_ahead = sum(map(bool, later_counts.values()))
        n_stations_active = sum(
            any(day - 30 < watermark <= day for watermark in watermarks)
            for watermarks in watermarks_by_station.values()
        )
        has_quorum = n_stations_ahead >= 3 and 2 * n_stations_ahead > n_stations_active
        closed_days += [
            (name, date) for name, n in later_counts.items() if n > 1 or has_quorum
        ]
    return sorted(station_days.intersection(closed_days))


@pytest.mark.parametrize("n_batches", [1, 7])
def test_four_timestamps_per_span_close_same_days_as_all_readings(spark, n_batches):
    rng = Random(1)
    events = [
        (
            name,
            time_at(
                rng.choice([-20_000, 0, 9000]) + rng.randrange(200), rng.choice([0, 6])
            ),
        )
        for name, count in zip("ABCDEFGH", [4, 6, 9, 12, 15, 20, 25, 400])
        for _ in range(count)
    ]
    rows = [(time, name, 0, 0, rng.randrange(n_batches)) for name, time in events * 2]
    readings = create_df(spark, READINGS_SCHEMA, rows)
    batches = (
        readings.filter(f"sea_level = {batch_index}")
        for batch_index in range(n_batches)
    )
    batch_bounds = (
        compute_watermark_bounds(batch, ALLOWED_LATENESS) for batch in batches
    )
    merged_bounds = merge_watermark_bounds(reduce(DataFrame.union, batch_bounds))
    closed_days = sorted_tuples(
        filter_closed_days(valid_readings_with_date(readings), merged_bounds)
    )
    assert closed_days == expected_closed_days(events) and len(closed_days) < len(
        {(n, t.date()) for n, t in events}
    )
    assert merged_bounds.filter("size(times) > 4").isEmpty()


def test_closed_days_for_full_feed_match_reference(spark, small_dir):
    feed = valid_readings_with_date(read_input(spark, small_dir, "reading_feed"))
    closed_days = filter_closed_days(
        feed, compute_watermark_bounds(feed, ALLOWED_LATENESS)
    )
    assert (
        sorted_tuples(closed_days)
        == expected_closed_days(sorted_tuples(feed, "station_name", "time"))
        != []
    )


def test_drop_interior_times_keeps_first_two_and_last_two_per_span(spark):
    rows = [(name, time_at(0, hour)) for hour in range(20) for name in "AABB"]
    events = create_df(spark, "station_name string, time timestamp_ntz", rows).coalesce(
        1
    )
    expected = [(name, time_at(0, hour)) for name in "AB" for hour in (0, 1, 18, 19)]
    assert sorted_tuples(_drop_interior_times(events)) == expected
