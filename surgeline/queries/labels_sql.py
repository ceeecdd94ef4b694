"""DuckDB SQL equivalents of ``queries.labels``."""

from surgeline.queries.daily_sql import (
    STATION_BASELINES,
    station_baselines_sql,
    history_windows_sql,
    daily_rollup_sql,
    station_vocabulary_sql,
)
from surgeline.queries.evaluation_sql import binary_metrics_sql
from surgeline.queries.ingest_sql import (
    FILE_THRESHOLDS,
    FILLED_MATRIX_READINGS,
    nan_to_null_sql,
    valid_readings_sql,
    strip_sql,
)


def build_flood_flags_sql(readings: str, thresholds: str = "flood_thresholds") -> str:
    """Build SQL that aggregates readings by station and day and adds thr_used, source and flood."""
    return f"""
        WITH days AS ({daily_rollup_sql(readings)}),
        official AS (
            SELECT {strip_sql("station_name")} AS listed,
                   last({nan_to_null_sql("threshold")} ORDER BY entry_id) AS threshold
            FROM {thresholds} GROUP BY listed),
        stations AS (
            SELECT station_name, listed, if(listed IS NULL, fallback_threshold, threshold) AS own
            FROM ({station_baselines_sql("days")}) LEFT JOIN official ON listed = station_name),
        chosen AS (
            SELECT station_name, coalesce(own, (SELECT median(sea_level) FROM days)) AS thr_used,
                   CASE WHEN own IS NULL THEN 'median' WHEN listed IS NULL THEN 'fallback'
                        ELSE 'official' END AS source
            FROM stations)
        SELECT *, coalesce(sea_level_max > thr_used, false)::TINYINT AS flood
        FROM days JOIN chosen USING (station_name)"""


def build_examples_sql(
    flags: str,
    hist_days: int | str = 7,
    future_days: int | str = 14,
    partition_cols: str = "",
) -> str:
    """Build SQL for labelled examples from flood flags, per station and ``partition_cols``."""
    return f"""
        SELECT {partition_cols} station_name AS station, date::VARCHAR AS hist_start,
               (min(date) OVER horizon)::VARCHAR AS future_start, max(flood) OVER horizon AS label
        FROM ({flags})
        WINDOW series AS (PARTITION BY {partition_cols} station_name ORDER BY date),
               history AS (series ROWS BETWEEN CURRENT ROW AND {hist_days} - 1 FOLLOWING),
               horizon AS (series ROWS BETWEEN {hist_days} FOLLOWING AND {hist_days} + {future_days} - 1 FOLLOWING)
        QUALIFY count(sea_level) OVER history = {hist_days} AND count(*) OVER horizon = {future_days}"""


def build_split_sql(examples: str, partition_cols: str = "") -> str:
    """Build SQL that splits labelled examples chronologically, adding example_no and is_val."""
    return f"""
        SELECT *, (row_number() OVER (own ORDER BY future_start))::INT AS example_no,
               count(*) OVER own >= 10 AND example_no > floor(0.85 * count(*) OVER own) AS is_val
        FROM ({examples}) WINDOW own AS (PARTITION BY {partition_cols} station)"""


def _build_training_set_sql(readings: str) -> str:
    return f"""
        WITH readings AS ({readings})
        SELECT station, hist_start, future_start, history || station_values AS features,
               station_idx, label, is_val
        FROM ({build_split_sql(build_examples_sql(build_flood_flags_sql("readings")))})
        JOIN ({history_windows_sql("readings")}) USING (station, hist_start, future_start)
        JOIN ({station_vocabulary_sql("readings")}) ON station = station_name"""


_FLAGS = build_flood_flags_sql("gauge_readings")

STATION_THRESHOLDS = f"SELECT DISTINCT station_name, thr_used, source FROM ({_FLAGS})"
FLOOD_DAYS = (
    f"SELECT station_name, date, sea_level_max, thr_used, flood FROM ({_FLAGS})"
)
LABELLED_EXAMPLES = build_examples_sql(_FLAGS)
FALLBACK_LABELS = build_examples_sql(
    build_flood_flags_sql("gauge_readings", "(FROM flood_thresholds WHERE false)")
)
SPLIT_EXAMPLES = build_split_sql(LABELLED_EXAMPLES)
GAUGE_TRAINING_SET = _build_training_set_sql("FROM gauge_readings")
MATRIX_TRAINING_SET = _build_training_set_sql(FILLED_MATRIX_READINGS)

_FILE_THRESHOLD_ENTRIES = f"(SELECT *, file_id AS entry_id FROM ({FILE_THRESHOLDS}))"
_FILE_FLAGS = build_flood_flags_sql("gauge_readings", _FILE_THRESHOLD_ENTRIES)

FILE_THRESHOLD_LABELS = f"""
    SELECT examples.*, source
    FROM ({build_examples_sql(_FILE_FLAGS)}) examples
    JOIN ({_FILE_FLAGS}) ON station = station_name AND hist_start::DATE = date"""

PURGED_SPLIT = f"""
    WITH days AS (
        SELECT station_name AS station, date::VARCHAR AS future_start,
               row_number() OVER (PARTITION BY station_name ORDER BY date) AS day_no
        FROM ({_FLAGS})),
    examples AS (FROM ({SPLIT_EXAMPLES}) JOIN days USING (station, future_start))
    SELECT station, hist_start, future_start, label,
           CASE WHEN is_val THEN 'val'
                WHEN EXISTS (FROM examples v
                             WHERE v.is_val AND v.station = e.station AND v.day_no < e.day_no + 14)
                    THEN 'purged'
                ELSE 'train' END AS role
    FROM examples e"""

FLOOD_EPISODES = f"""
    WITH floods AS (
        SELECT *, date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY station_name ORDER BY date)
                      AS opens
        FROM ({_FLAGS}) WHERE flood = 1)
    SELECT station_name, start_date, max(date) AS end_date, count(*)::INT AS n_days,
           max(sea_level_max) AS peak_level,
           first(date ORDER BY sea_level_max DESC, date) AS peak_date,
           any_value(thr_used) AS thr_used
    FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY station_name ORDER BY date)
                        AS start_date
          FROM floods)
    GROUP BY station_name, start_date"""

THRESHOLD_SENSITIVITY = f"""
    SELECT station_name, k, thr_used AS official, st_mean + k * st_std AS fallback,
           count(sea_level) AS n_days, count(*) FILTER (flood = 1) AS n_official,
           count(*) FILTER (sea_level_max > st_mean + k * st_std) AS n_fallback,
           count(*) FILTER (flood = 1 AND sea_level_max > st_mean + k * st_std) AS n_both
    FROM ({_FLAGS})
    JOIN (SELECT *, unnest([1, 1.5, 2, 3, 5]::DOUBLE[]) AS k FROM ({STATION_BASELINES}))
        USING (station_name)
    WHERE source = 'official' AND n_known_days > 1
    GROUP BY station_name, k, thr_used, st_mean, st_std"""

EXAMPLE_YIELD = f"""
    SELECT station_name, n_days, n_days < 21 AS too_short, greatest(0, n_days - 20) AS n_candidates,
           n_candidates - count(label) AS n_dropped, count(label) AS n_examples
    FROM ({STATION_BASELINES}) LEFT JOIN ({LABELLED_EXAMPLES}) ON station = station_name
    GROUP BY station_name, n_days"""

CLASS_BALANCE = f"""
    SELECT subset, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
           n_pos / greatest(1, n_pos + n_neg) AS pos_rate,
           greatest(1, n_neg) / greatest(1, n_pos) AS pos_weight
    FROM (VALUES ('train'), ('val'), ('all')) subsets(subset)
    LEFT JOIN ({SPLIT_EXAMPLES}) ON subset IN ('all', if(is_val, 'val', 'train'))
    GROUP BY subset"""

_SETTING_COLUMNS = "hist_days, future_days,"
_EXAMPLES_PER_SETTING = build_examples_sql(
    f"FROM ({_FLAGS}), settings", "hist_days", "future_days", _SETTING_COLUMNS
)

WINDOW_SETTING_SWEEP = f"""
    WITH settings AS (
        SELECT hist_days, unnest([3, 7, 14]) AS future_days
        FROM (SELECT unnest([3, 7, 14]) AS hist_days))
    SELECT {_SETTING_COLUMNS} count(DISTINCT station) AS n_stations, count(label) AS n_examples,
           count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (is_val) AS n_val,
           count(*) FILTER (is_val AND label = 1) AS n_val_positive
    FROM settings LEFT JOIN ({build_split_sql(_EXAMPLES_PER_SETTING, _SETTING_COLUMNS)})
        USING (hist_days, future_days)
    GROUP BY hist_days, future_days"""

BASELINE_METRICS = f"""
    WITH held_out AS (
        SELECT label, max(flood) = 1 AS flooded
        FROM ({SPLIT_EXAMPLES}) JOIN ({_FLAGS})
            ON station = station_name AND date >= hist_start::DATE AND date < future_start::DATE
        WHERE is_val GROUP BY station, hist_start, label)
    SELECT 'always' AS baseline, {binary_metrics_sql("true")} FROM held_out
    UNION ALL SELECT 'persistence', {binary_metrics_sql("flooded")} FROM held_out"""

SENSOR_FAULTS = f"""
    WITH points AS (
        SELECT station_name, time, max(sea_level) AS sea_level
        FROM ({valid_readings_sql("gauge_readings")}) WHERE sea_level IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT *, sea_level - lag(sea_level) OVER series AS rise,
               sea_level - lead(sea_level) OVER series AS fall,
               lead(time) OVER series <= lag(time) OVER series + INTERVAL 6 HOUR AS is_brief
        FROM points WINDOW series AS (PARTITION BY station_name ORDER BY time)),
    runs AS (
        SELECT *, count(*) FILTER (rise IS DISTINCT FROM 0)
                      OVER (PARTITION BY station_name ORDER BY time) AS run
        FROM steps),
    judged AS (
        SELECT *, sea_level > thr_used AS floods,
               CASE WHEN is_brief AND (least(rise, fall) > 1 OR greatest(rise, fall) < -1)
                        THEN 'spike'
                    WHEN count(*) OVER own >= 4
                         AND max(time) OVER own >= min(time) OVER own + INTERVAL 12 HOUR
                        THEN 'stuck' END AS kind
        FROM runs JOIN ({STATION_THRESHOLDS}) USING (station_name)
        WINDOW own AS (PARTITION BY station_name, run))
    SELECT station_name, min(time) AS start_time, max(time) AS end_time, kind, count(*) AS n_points,
           sea_level, count(DISTINCT time::DATE) FILTER (floods AND NOT truly) AS n_false_flood_days
    FROM (SELECT *, bool_or(floods AND kind IS NULL)
                        OVER (PARTITION BY station_name, time::DATE) AS truly
          FROM judged)
    WHERE kind IS NOT NULL GROUP BY station_name, run, kind, sea_level"""

STATION_ALIASES = f"""
    WITH names AS (
        SELECT station_name, count(*) AS n_readings,
               lower(nfc_normalize({strip_sql("station_name")})) AS gauge
        FROM ({valid_readings_sql("gauge_readings")}) GROUP BY station_name),
    entries AS (
        SELECT entry_id, {strip_sql("station_name")} AS listed_name,
               {nan_to_null_sql("threshold")} AS missed_threshold, lower(nfc_normalize(listed_name)) AS gauge
        FROM flood_thresholds WHERE station_name IS NOT NULL),
    latest AS (FROM entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY gauge))
    SELECT station_name, n_readings,
           first(station_name) OVER (alike ORDER BY n_readings DESC, station_name) AS usual_name,
           count(*) OVER alike AS n_spellings, listed_name, missed_threshold
    FROM names LEFT JOIN (
        SELECT station_name, listed_name, missed_threshold FROM names JOIN latest USING (gauge)
        WHERE station_name NOT IN (SELECT listed_name FROM entries)) USING (station_name)
    WINDOW alike AS (PARTITION BY gauge)"""
