"""DuckDB SQL equivalents of ``queries.updates``, recomputed in full rather than incrementally."""

from surgeline.queries.daily_sql import daily_features_sql
from surgeline.queries.ingest_sql import valid_readings_sql
from surgeline.queries.labels_sql import (
    LABELLED_EXAMPLES,
    build_examples_sql,
    build_flood_flags_sql,
    build_split_sql,
)
from surgeline.queries.serving_sql import build_predictions_sql

_ALL_READINGS = "(FROM gauge_readings UNION ALL FROM scoring_readings)"


def _build_merge_sql(readings: str) -> str:
    return f"""
        WITH winners AS (
            FROM ({valid_readings_sql("reading_revisions")})
            QUALIFY 1 = row_number()
                OVER (PARTITION BY station_name, time ORDER BY revision_id DESC))
        FROM ({valid_readings_sql(readings)}) ANTI JOIN winners USING (station_name, time)
        UNION ALL BY NAME FROM winners"""


MERGED_READINGS = _build_merge_sql("gauge_readings")
MERGED_PERIODS = _build_merge_sql(_ALL_READINGS)

CHANGED_STATIONS = f"""
    SELECT station_name, if(sum(was) = 0, 'added', 'revised') AS change,
           sum(was)::BIGINT AS n_before, sum(now)::BIGINT AS n_after
    FROM (SELECT station_name, count(is_old) AS was, count(is_new) AS now
          FROM (SELECT *, true AS is_old FROM ({valid_readings_sql("gauge_readings")})
                UNION ALL BY NAME SELECT *, true AS is_new FROM ({MERGED_PERIODS}))
          GROUP BY station_name, time, latitude, longitude, sea_level)
    GROUP BY station_name HAVING bool_or(was != now)"""

REFRESHED_PREDICTIONS = f"""
    SELECT id, was.y_prob AS old_prob, fresh.y_prob
    FROM ({build_predictions_sql(_ALL_READINGS)}) was
    JOIN ({build_predictions_sql(f"({MERGED_PERIODS})")}) fresh USING (id)"""

REFRESHED_FEATURES = f"""
    SELECT *, EXISTS (FROM reading_revisions r
                      WHERE r.station_name = f.station_name AND r.time::DATE = f.date) AS revised
    FROM ({daily_features_sql(f"({MERGED_READINGS})")}) f"""

LABEL_CHANGES = f"""
    SELECT station, hist_start,
           CASE WHEN was.label IS NULL THEN 'added' WHEN fresh.label IS NULL THEN 'removed'
                ELSE 'relabelled' END AS change,
           was.label AS old_label, fresh.label AS new_label
    FROM ({LABELLED_EXAMPLES}) was
    FULL JOIN ({build_examples_sql(build_flood_flags_sql(f"({MERGED_READINGS})"))}) fresh USING (station, hist_start)
    WHERE was.label IS DISTINCT FROM fresh.label"""

EXTENDED_EXAMPLES = f"""
    SELECT fresh.* EXCLUDE (example_no), was.label IS NULL AS is_new
    FROM ({build_split_sql(build_examples_sql(build_flood_flags_sql(_ALL_READINGS)))}) fresh
    LEFT JOIN ({LABELLED_EXAMPLES}) was USING (station, hist_start)"""
