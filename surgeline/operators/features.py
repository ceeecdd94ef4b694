"""Daily features per station, all derived from the daily mean level and the date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from surgeline.operators.grouping import clamp_mean_sql, summarize
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.series import (
    SERIES_WINDOW,
    FULL_SERIES_WINDOW,
    repartition_by_station,
    trailing_window,
)

# The features of one history day, in feature vector order.
DAY_FEATURES = (
    "sea_level",
    "sea_level_max",
    "sea_level_min",
    "sea_level_std",
    "sea_level_3d_mean",
    "sea_level_7d_mean",
    "sea_level_14d_mean",
    "sea_level_3d_std",
    "sea_level_14d_std",
    "sea_level_14d_max",
    "sea_level_14d_min",
    "sea_level_14d_range",
    "sea_level_trend7",
    "sea_level_anom",
    "sea_level_diff1",
    "sea_level_diff7",
    "doy_sin",
    "doy_cos",
    "weekday",
    "month",
)
# Station-level features, appended to the feature vector after the history in this order.
STATION_FEATURES = ("st_mean", "st_std", "latitude", "longitude")
FEATURE_COLUMNS = (*DAY_KEY, *DAY_FEATURES, *STATION_FEATURES)

# Maximum lookback of any feature, excluding station statistics.
MAX_LOOKBACK_DAYS = 13
DAYS_PER_YEAR = 365.25
# Avoids division by zero in the anomaly when a station's level is constant.
ANOMALY_EPSILON = 1e-9


def daily_features(daily: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` from a daily rollup."""
    return derive_features(attach_station_stats(daily)).select(*FEATURE_COLUMNS)


def derive_features(days: DataFrame) -> DataFrame:
    """Add all ``DAY_FEATURES`` to daily rows that already have st_mean and st_std."""
    return (
        days.transform(rolling_statistics)
        .transform(lag_diff)
        .transform(trend)
        .transform(station_anomaly)
        .transform(calendar_features)
    )


def rolling_statistics(daily: DataFrame) -> DataFrame:
    """Add the rolling means, standard deviations and extrema that the model uses."""
    return (
        daily.transform(rolling_mean).transform(rolling_std).transform(rolling_extrema)
    )


def rolling_mean(daily: DataFrame, sizes: Sequence[int] = (3, 7, 14)) -> DataFrame:
    """Add trailing means, allowing partial windows and ignoring null levels."""
    return daily.selectExpr(
        "*",
        *(
            f"avg(sea_level) OVER {trailing_window(n)} AS sea_level_{n}d_mean"
            for n in sizes
        ),
    )


def rolling_std(daily: DataFrame, sizes: Sequence[int] = (3, 14)) -> DataFrame:
    """Add trailing sample standard deviations, or 0 for windows with fewer than two values."""
    stddev_exprs = (
        f"coalesce(stddev_samp(sea_level) OVER {trailing_window(n)}, 0) AS sea_level_{n}d_std"
        for n in sizes
    )
    return daily.selectExpr("*", *stddev_exprs)


def rolling_extrema(daily: DataFrame, size: int = 14) -> DataFrame:
    """Add the trailing maximum, minimum and range of the daily means."""
    prefix = f"sea_level_{size}d"
    return daily.selectExpr(
        "*",
        f"max(sea_level) OVER {trailing_window(size)} AS {prefix}_max",
        f"min(sea_level) OVER {trailing_window(size)} AS {prefix}_min",
    ).selectExpr("*", f"{prefix}_max - {prefix}_min AS {prefix}_range")


def lag_diff(daily: DataFrame, lags: Sequence[int] = (1, 7)) -> DataFrame:
    """Add the level difference at each lag, or 0 where either level is null."""
    return daily.selectExpr(
        "*", *(f"{_lag_diff_sql(n)} AS sea_level_diff{n}" for n in lags)
    )


def trend(daily: DataFrame, span: int = 7) -> DataFrame:
    """Add the daily slope between the endpoints of the last ``span`` days, 0 if either is null."""
    return daily.selectExpr(
        "*", f"{_lag_diff_sql(span - 1)} / {span - 1} AS sea_level_trend{span}"
    )


def calendar_features(daily: DataFrame) -> DataFrame:
    """Add the day of the year, its sine and cosine, the month and the weekday (Monday is 0)."""
    angle = f"2 * pi() * dayofyear(date) / {DAYS_PER_YEAR}D"
    return daily.selectExpr(
        "*",
        "dayofyear(date) AS doy",
        f"sin({angle}) AS doy_sin",
        f"cos({angle}) AS doy_cos",
        "month(date) AS month",
        "weekday(date) AS weekday",
    )


def station_stats(daily: DataFrame) -> DataFrame:
    """Compute total and non-null day counts and the mean and stddev of daily means per station."""
    return summarize(
        daily, ["station_name"], "count(*) AS n_days", *_station_aggregates_sql()
    )


def attach_station_stats(daily: DataFrame) -> DataFrame:
    """Add n_known_days, st_mean and st_std to each day, using the shuffle shared by all windows."""
    return repartition_by_station(daily).selectExpr(
        "*", *_station_aggregates_sql(f"OVER {FULL_SERIES_WINDOW}")
    )


def station_anomaly(days: DataFrame) -> DataFrame:
    """Add the z-score of the daily mean relative to st_mean and st_std."""
    return days.selectExpr(
        "*", f"(sea_level - st_mean) / (st_std + {ANOMALY_EPSILON}D) AS sea_level_anom"
    )


def _lag_diff_sql(lag_days: int) -> str:
    return f"coalesce(sea_level - lag(sea_level, {lag_days}) OVER {SERIES_WINDOW}, 0)"


def _station_aggregates_sql(over: str = "") -> tuple[str, ...]:
    count, mean, min_level, max_level, stddev = (
        f"{func}(sea_level) {over}"
        for func in ("count", "avg", "min", "max", "stddev_samp")
    )
    return (
        f"{count} AS n_known_days",
        f"{clamp_mean_sql(mean, min_level, max_level)} AS st_mean",
        f"coalesce({stddev}, 0) AS st_std",
    )
