"""Point-in-time reconstruction of station-days as of each daily forecast, based on arrival times.

A day gets a new version for each forecast at which more of its readings became available. Station
statistics are running sums of the deltas between a day's consecutive versions. Each version is
replicated only to the few forecasts whose lookback window can include it, so the cost is linear
rather than quadratic in the number of days.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from surgeline.functions.dates import interval_sql
from surgeline.operators.daily import (
    ROLLUP_COLUMNS,
    compute_daily_partials,
    merge_partials_sql,
)
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.series import repartition_by_station
from surgeline.session import materialize

# A date's forecast is issued this long after the date has ended.
ISSUE_DELAY = timedelta(hours=1)
FORECAST_KEY = ["station_name", "issue_date"]

_VERSION_WINDOW = "(PARTITION BY station_name, date ORDER BY known_on)"
_AS_OF_WINDOW = "(PARTITION BY station_name ORDER BY known_on)"


def drop_future_dated_readings(feed: DataFrame) -> DataFrame:
    """Drop readings timestamped after their arrival time, which clock skew can cause."""
    return feed.filter("time <= received_at")


def build_daily_versions(
    readings: DataFrame, issue_delay: timedelta = ISSUE_DELAY
) -> DataFrame:
    """Compute each day's rollup and ``n_readings`` as of every ``known_on`` date with new data."""
    adjusted_arrival = (
        f"received_at - {interval_sql(issue_delay)} - INTERVAL 1 MICROSECOND"
    )
    with_known_on = readings.selectExpr(
        "*", f"greatest(date(time), date({adjusted_arrival})) AS known_on"
    )
    partials = repartition_by_station(
        compute_daily_partials(with_known_on, apart=["known_on"])
    )
    versions = partials.selectExpr(
        *DAY_KEY, "known_on", *merge_partials_sql(f"OVER {_VERSION_WINDOW}")
    )
    return versions.dropDuplicates([*DAY_KEY, "known_on"])


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each daily rollup, which covers all of that day's readings."""
    flagged = versions.selectExpr(
        "*", f"lead(known_on) OVER {_VERSION_WINDOW} IS NULL AS is_final"
    )
    return flagged.filter("is_final").select(*ROLLUP_COLUMNS)


def get_point_in_time_days(versions: DataFrame, n_days: int) -> DataFrame:
    """Return at least the station's last ``n_days`` per ``FORECAST_KEY``, as of the issue time.

    A forecast exists for each date with a reading that arrived by its issue time. Its rows include
    ``st_mean`` and ``st_std`` over all data available then, and the reading count ``n_known``.
    """
    versions = materialize(_add_forecast_numbers(_add_running_stats(versions)))
    last_forecast_sql = f"least(first_no + {n_days - 1}, lead(forecast_no) OVER {_VERSION_WINDOW} - 1) AS last_no"
    replicated = (
        versions.selectExpr("*", last_forecast_sql)
        .filter("forecast_no <= last_no")
        .selectExpr(
            *ROLLUP_COLUMNS, "explode(sequence(forecast_no, last_no)) AS forecast_no"
        )
    )
    forecasts = versions.filter("date = known_on").selectExpr(
        "station_name",
        "forecast_no",
        "date AS issue_date",
        "n_known",
        "st_mean",
        "st_std",
    )
    return replicated.join(forecasts, ["station_name", "forecast_no"]).drop(
        "forecast_no"
    )


def _add_running_stats(versions: DataFrame) -> DataFrame:
    """Add each station's running reading count, mean and standard deviation.

    Levels are summed as offsets from the station's first level to avoid catastrophic cancellation.
    """

    def running_sum_sql(value: str) -> str:
        return f"sum(nvl({value}, 0) - nvl(lag({value}) OVER {_VERSION_WINDOW}, 0)) OVER {_AS_OF_WINDOW}"

    first_level_sql = "min(nvl2(sea_level, struct(known_on, date, sea_level), NULL))"
    offsets = versions.selectExpr(
        "*", f"({first_level_sql} OVER {_AS_OF_WINDOW}).sea_level AS origin"
    ).selectExpr("*", "sea_level - origin AS offset")
    sums = offsets.selectExpr(
        "*",
        f"{running_sum_sql('n_readings')} AS n_known",
        f"{running_sum_sql('nvl2(offset, 1, 0)')} AS n",
        f"{running_sum_sql('offset')} AS total",
        f"{running_sum_sql('offset * offset')} AS squares",
    )
    return sums.selectExpr(
        *versions.columns,
        "n_known",
        "origin + try_divide(total, n) AS st_mean",
        "if(n > 1, sqrt(greatest(squares - total * total / n, 0) / (n - 1)), 0) AS st_std",
    )


def _add_forecast_numbers(versions: DataFrame) -> DataFrame:
    """Add per-station forecast indexes to each version.

    ``forecast_no`` is the first forecast for which the version is available. ``first_no`` is the
    first forecast on or after the version's ``date``.
    """

    def count_prior_forecasts_sql(date_col: str) -> str:
        frame = f"ORDER BY unix_date({date_col}) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"count_if(date = known_on) OVER (PARTITION BY station_name {frame})"

    return versions.selectExpr(
        "*",
        f"{count_prior_forecasts_sql('known_on')} AS forecast_no",
        f"{count_prior_forecasts_sql('date')} AS first_no",
    )
