"""DuckDB reference SQL for ``queries.daily``."""

from surgeline.queries.ingest_sql import valid_readings_sql

DAY_FEATURES = """
    sea_level, sea_level_max, sea_level_min, sea_level_std,
    sea_level_3d_mean, sea_level_7d_mean, sea_level_14d_mean, sea_level_3d_std, sea_level_14d_std,
    sea_level_14d_max, sea_level_14d_min, sea_level_14d_range, sea_level_trend7, sea_level_anom,
    sea_level_diff1, sea_level_diff7, doy_sin, doy_cos, weekday, month"""


def daily_rollup_sql(readings: str) -> str:
    """Return SQL for the daily rollup of a readings relation.

    If all levels in a day are equal, the mean is exactly that level, with no rounding error.
    """
    return f"""
        SELECT station_name, time::DATE AS date,
               if(min(sea_level) = max(sea_level), min(sea_level), avg(sea_level)) AS sea_level,
               max(sea_level) AS sea_level_max, min(sea_level) AS sea_level_min,
               coalesce(stddev_samp(sea_level), 0) AS sea_level_std,
               first(latitude ORDER BY time, latitude) FILTER (latitude IS NOT NULL) AS latitude,
               first(longitude ORDER BY time, longitude) FILTER (longitude IS NOT NULL) AS longitude
        FROM ({valid_readings_sql(readings)}) GROUP BY station_name, date"""


def daily_features_sql(readings: str) -> str:
    """Return SQL that computes daily features from a readings relation."""
    return f"""
        SELECT station_name, date, {DAY_FEATURES}, st_mean, st_std, latitude, longitude
        FROM (
            SELECT *, avg(sea_level) OVER last3 AS sea_level_3d_mean,
                   avg(sea_level) OVER last7 AS sea_level_7d_mean,
                   avg(sea_level) OVER last14 AS sea_level_14d_mean,
                   coalesce(stddev_samp(sea_level) OVER last3, 0) AS sea_level_3d_std,
                   coalesce(stddev_samp(sea_level) OVER last14, 0) AS sea_level_14d_std,
                   max(sea_level) OVER last14 AS sea_level_14d_max,
                   min(sea_level) OVER last14 AS sea_level_14d_min,
                   sea_level_14d_max - sea_level_14d_min AS sea_level_14d_range,
                   coalesce((sea_level - lag(sea_level, 6) OVER series) / 6, 0) AS sea_level_trend7,
                   coalesce(sea_level - lag(sea_level, 1) OVER series, 0) AS sea_level_diff1,
                   coalesce(sea_level - lag(sea_level, 7) OVER series, 0) AS sea_level_diff7,
                   sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
                   cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
                   (isodow(date) - 1)::INT AS weekday, month(date)::INT AS month,
                   coalesce(stddev_samp(sea_level) OVER station, 0) AS st_std,
                   if(st_std = 0, min(sea_level) OVER station, avg(sea_level) OVER station)
                       AS st_mean,
                   (sea_level - st_mean) / (st_std + 1e-9) AS sea_level_anom
            FROM ({daily_rollup_sql(readings)})
            WINDOW station AS (PARTITION BY station_name),
                   series AS (PARTITION BY station_name ORDER BY date),
                   last3 AS (series ROWS 2 PRECEDING), last7 AS (series ROWS 6 PRECEDING),
                   last14 AS (series ROWS 13 PRECEDING))"""


def station_baselines_sql(daily_means: str) -> str:
    """Return SQL that computes per-station statistics from a relation of daily means."""
    return f"""
        SELECT station_name, count(*) AS n_days, count(sea_level) AS n_known_days,
               if(min(sea_level) = max(sea_level), min(sea_level), avg(sea_level)) AS st_mean,
               coalesce(stddev_samp(sea_level), 0) AS st_std,
               st_mean + 1.5 * stddev_samp(sea_level) AS fallback_threshold
        FROM {daily_means} GROUP BY station_name"""


def history_windows_sql(readings: str) -> str:
    """Return SQL that builds seven-day history windows and station attributes from readings."""
    return f"""
        SELECT station_name AS station, date::VARCHAR AS hist_start,
               (max(date) OVER week)::VARCHAR AS hist_end,
               (lead(date, 7) OVER series)::VARCHAR AS future_start,
               flatten(list([{DAY_FEATURES}]::FLOAT[]) OVER week) AS history,
               [st_mean, st_std, latitude, longitude]::FLOAT[] AS station_values
        FROM ({daily_features_sql(readings)})
        WINDOW series AS (PARTITION BY station_name ORDER BY date),
               week AS (series ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
        QUALIFY count(sea_level) OVER week = 7"""


def station_vocabulary_sql(readings: str) -> str:
    """Return SQL that assigns an index to each station in a readings relation."""
    return f"""
        SELECT station_name, (row_number() OVER (ORDER BY station_name) - 1)::INT AS station_idx
        FROM ({valid_readings_sql(readings)}) GROUP BY station_name"""


DAILY_ROLLUP = daily_rollup_sql("gauge_readings")
DAILY_FEATURES = daily_features_sql("gauge_readings")
STATION_BASELINES = station_baselines_sql(f"({DAILY_ROLLUP})")
STATION_VOCABULARY = station_vocabulary_sql("gauge_readings")
HISTORY_WINDOWS = (
    f"SELECT * EXCLUDE (station_values) FROM ({history_windows_sql('gauge_readings')})"
)

ROLLING_STATISTICS = f"""
    SELECT station_name, date, sea_level_3d_mean, sea_level_7d_mean, sea_level_14d_mean,
           sea_level_3d_std, sea_level_14d_std,
           sea_level_14d_max, sea_level_14d_min, sea_level_14d_range
    FROM ({DAILY_FEATURES})"""

LAG_CHANGES = f"""
    SELECT station_name, date, sea_level_diff1, sea_level_diff7, sea_level_trend7
    FROM ({DAILY_FEATURES})"""

CALENDAR_FEATURES = f"""
    SELECT station_name, date, dayofyear(date)::INT AS doy, doy_sin, doy_cos, month, weekday
    FROM ({DAILY_FEATURES})"""

STATION_ANOMALIES = f"""
    SELECT station_name, date, sea_level, st_mean, st_std, sea_level_anom FROM ({DAILY_FEATURES})"""


def _unpivot_features_sql(readings: str) -> str:
    return f"""
        UNPIVOT (SELECT station_name, COLUMNS(* EXCLUDE (station_name))::DOUBLE
                 FROM (SELECT station_name, {DAY_FEATURES} FROM ({daily_features_sql(readings)})
                       WHERE sea_level IS NOT NULL))
        ON {DAY_FEATURES} INTO NAME feature VALUE x"""


FEATURE_DRIFT = f"""
    WITH levels AS (
        SELECT *, x AS old FROM ({_unpivot_features_sql("gauge_readings")})
        UNION ALL BY NAME SELECT *, x AS new FROM ({_unpivot_features_sql("scoring_readings")})),
    areas AS (
        SELECT *, (lead(x, 1, x) OVER rising - x) * abs(
                      count(old) OVER rising / nullif(count(old) OVER own, 0)
                      - count(new) OVER rising / count(new) OVER own) AS area
        FROM levels WINDOW own AS (PARTITION BY station_name, feature), rising AS (own ORDER BY x))
    SELECT station_name, feature, count(old) AS n_train, count(new) AS n_scoring,
           avg(old) AS mean_train, avg(new) AS mean_scoring,
           if(n_train = 1, 0, stddev_samp(old)) AS std_train, sum(area) AS distance
    FROM areas GROUP BY station_name, feature HAVING n_scoring > 0"""

GAUGE_MOVES = f"""
    WITH days AS (
        SELECT station_name, date, lag(latitude) OVER series AS from_latitude,
               lag(longitude) OVER series AS from_longitude, latitude, longitude,
               latitude != from_latitude OR longitude != from_longitude AS moves
        FROM ({daily_rollup_sql("gauge_readings")}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        WINDOW series AS (PARTITION BY station_name ORDER BY date)),
    stays AS (
        SELECT *, sum(moves::INT) OVER (PARTITION BY station_name ORDER BY date) AS stay FROM days)
    SELECT * EXCLUDE (moves, stay),
           2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
               sin(radians(latitude - from_latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(from_latitude))
                 * sin(radians(longitude - from_longitude) / 2) ^ 2)))) AS distance_km,
           count(*) OVER (PARTITION BY station_name, stay) AS n_days
    FROM stays QUALIFY moves"""
