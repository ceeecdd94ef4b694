"""Measure late-arriving readings and the impact of different allowed-lateness thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from surgeline.operators.grouping import summarize
from surgeline.operators.readings import DAY_KEY, valid_readings_with_date


def lateness_sweep(feed: DataFrame, wait_hours: Sequence[int]) -> DataFrame:
    """Summarize late data per station and cutoff, given in hours after the end of the day.

    ``n_late`` counts readings that arrive after the cutoff. ``n_missed_days`` counts days on which
    every reading is late, and ``n_revised_peaks`` counts days on which late readings raise the peak
    level that flood flags depend on. ``n_ahead`` counts readings timestamped more than an hour
    after they were received. These are caused by clock skew and are excluded from all other counts.

    Args:
        feed: Readings with a ``received_at`` timestamp.
    """
    readings = valid_readings_with_date(feed).selectExpr(
        "*",
        "time > received_at + INTERVAL 1 HOUR AS is_ahead",
        "received_at - CAST(date + 1 AS timestamp_ntz) AS delay",
    )
    outcomes_sql = ", ".join(
        f"""struct({hours} AS wait_hours,
                   count_if(NOT is_ahead AND delay > INTERVAL {hours} HOURS) AS n_late,
                   max(if(is_ahead OR delay > INTERVAL {hours} HOURS, NULL, sea_level)) AS seen)"""
        for hours in wait_hours
    )
    daily_stats = summarize(
        readings,
        DAY_KEY,
        "count_if(NOT is_ahead) AS n",
        "count_if(is_ahead) AS n_ahead",
        "max(if(is_ahead, NULL, sea_level)) AS peak",
        f"array({outcomes_sql}) AS outcomes",
    )
    return summarize(
        daily_stats.selectExpr("*", "inline(outcomes)"),
        ["station_name", "wait_hours"],
        "sum(n) AS n_readings",
        "sum(n_late) AS n_late",
        "sum(n_ahead) AS n_ahead",
        "count_if(n > 0) AS n_days",
        "count_if(n > 0 AND n_late = n) AS n_missed_days",
        "count_if(NOT seen <=> peak) AS n_revised_peaks",
    )
