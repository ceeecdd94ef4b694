"""DuckDB SQL equivalents of ``queries.serving``. Trees are traversed with a recursive CTE."""

from surgeline.queries.daily_sql import (
    DAY_FEATURES,
    daily_features_sql,
    daily_rollup_sql,
)
from surgeline.queries.evaluation_sql import (
    mean_log_loss_sql,
    binary_metrics_sql,
    shift_log_odds_sql,
)
from surgeline.queries.ingest_sql import FILLED_MATRIX_READINGS
from surgeline.queries.labels_sql import build_examples_sql, build_flood_flags_sql

LATEST_BUNDLE = "(FROM model_bundles ORDER BY bundle_id DESC LIMIT 1)"
_FEATURE_NAMES = str([name.strip() for name in DAY_FEATURES.split(",")])
_VECTOR_KEY = "bundle_id, station, hist_start"
_REQUESTS = "(SELECT id, station_name AS station, hist_start FROM forecast_requests)"


def _build_vectors_sql(
    readings: str, bundles: str = LATEST_BUNDLE, name: str = "station_name"
) -> str:
    return f"""
        SELECT bundle_id, station_name AS station, date::VARCHAR AS hist_start,
               (flatten(list(block) OVER history) || [st_mean, st_std, latitude, longitude]
                || [(known = {name})::DOUBLE FOR known IN station_names])::FLOAT[] AS features
        FROM (SELECT *, [[{DAY_FEATURES}][list_position({_FEATURE_NAMES}, name)]
                         FOR name IN per_day_features] AS block
              FROM ({daily_features_sql(readings)}), {bundles})
        WINDOW history AS (PARTITION BY bundle_id, station_name ORDER BY date
                           ROWS BETWEEN CURRENT ROW AND hist_days - 1 FOLLOWING)
        QUALIFY count(sea_level) OVER history = hist_days"""


def _leaves(vectors: str) -> str:
    """Build SQL that finds the leaf each feature vector reaches in every tree of its bundle."""
    return f"""
        WITH RECURSIVE vectors AS MATERIALIZED (
            SELECT *, row_number() OVER () AS vector_no FROM ({vectors})),
        cells AS MATERIALIZED (
            SELECT vector_no, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x
            FROM vectors),
        flat AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place,
                   unnest(nodes, recursive := true)
            FROM bundle_trees),
        walk AS (
            SELECT vector_no, tree_id, 0 AS place FROM vectors JOIN bundle_trees USING (bundle_id)
            UNION ALL
            SELECT vector_no, tree_id,
                   CASE WHEN x IS NULL THEN go_missing WHEN x < split_value THEN go_less
                        ELSE go_else END
            FROM walk JOIN flat USING (tree_id, place) LEFT JOIN cells USING (vector_no, feature)
            WHERE leaf IS NULL)
        SELECT {_VECTOR_KEY}, model_no, n_trees, leaf
        FROM walk JOIN flat USING (tree_id, place) JOIN vectors USING (vector_no)
        JOIN (SELECT tree_id, model_no,
                     (row_number() OVER (PARTITION BY bundle_id, model_no ORDER BY tree_id))::INT
                         AS n_trees
              FROM bundle_trees) USING (tree_id)
        WHERE leaf IS NOT NULL"""


def build_forecasts_sql(readings: str, bundles: str = LATEST_BUNDLE) -> str:
    """Build SQL that scores every complete history window in the ``readings`` relation."""
    return _build_scoring_sql(_build_vectors_sql(readings, bundles))


def _build_scoring_sql(vectors: str) -> str:
    return f"""
        SELECT {_VECTOR_KEY}, {shift_log_odds_sql("avg(prob)", "calib_bias")} AS y_prob,
               min(prob) AS min_prob, max(prob) AS max_prob
        FROM (SELECT {_VECTOR_KEY}, 1 / (1 + exp(-sum(leaf))) AS prob
              FROM ({_leaves(vectors)}) GROUP BY {_VECTOR_KEY}, model_no)
        JOIN model_bundles USING (bundle_id) GROUP BY {_VECTOR_KEY}, calib_bias"""


def build_predictions_sql(readings: str) -> str:
    """Build SQL that returns one prediction row per request from the ``readings`` relation."""
    return f"""
        SELECT id, y_prob
        FROM {_REQUESTS} LEFT JOIN ({build_forecasts_sql(readings)}) USING (station, hist_start)"""


_SCORING_EXAMPLES = build_examples_sql(
    f"FROM ({build_flood_flags_sql('scoring_readings')}), model_bundles",
    "hist_days",
    "future_days",
    "bundle_id,",
)

MATRIX_PREDICTIONS = build_predictions_sql(f"({FILLED_MATRIX_READINGS})")
HINDCAST = (
    f"SELECT * EXCLUDE (bundle_id) FROM ({build_forecasts_sql('gauge_readings')})"
)

REQUEST_STATUS = f"""
    WITH days AS (
        SELECT station_name, date, hist_days, count(*) OVER history AS n_days,
               count(sea_level) OVER history AS n_known, max(date) OVER history AS last_day
        FROM ({daily_rollup_sql("scoring_readings")}), {LATEST_BUNDLE}
        WINDOW history AS (PARTITION BY station_name ORDER BY date
                           ROWS BETWEEN CURRENT ROW AND hist_days - 1 FOLLOWING))
    SELECT id,
           CASE WHEN asked IS NULL OR len(hist_start) != 10 OR asked::VARCHAR != hist_start
                    THEN 'bad_date'
                WHEN known_station IS NOT TRUE THEN 'unknown_station'
                WHEN date IS NULL THEN 'no_start_day'
                WHEN n_days < hist_days THEN 'short_history'
                WHEN n_known < hist_days THEN 'missing_level' ELSE 'ok' END AS status,
           if(status = 'ok', last_day, NULL) AS hist_end
    FROM (SELECT *, TRY_CAST(hist_start AS DATE) AS asked,
                 station IN (SELECT station_name FROM days) AS known_station FROM {_REQUESTS})
    LEFT JOIN days ON station = station_name AND asked = date"""

REQUEST_INDICATORS = f"""
    SELECT id, (list_position(station_names, station_name) - 1)::INT AS station_idx,
           [(name IS NOT DISTINCT FROM station_name)::FLOAT FOR name IN station_names] AS one_hot
    FROM forecast_requests, {LATEST_BUNDLE}"""

REQUEST_VECTORS = f"""
    SELECT id, features
    FROM {_REQUESTS} JOIN ({_build_vectors_sql("scoring_readings")}) USING (station, hist_start)"""

PREFIX_SCORES = f"""
    SELECT id, model_no, unnest([10, 25, 50]) AS n_trees, 1 / (1 + exp(-unnest(margins))) AS prob
    FROM (SELECT station, hist_start, model_no,
                 [sum(leaf) FILTER (n_trees <= 10), sum(leaf) FILTER (n_trees <= 25),
                  sum(leaf) FILTER (n_trees <= 50)] AS margins
          FROM ({_leaves(_build_vectors_sql("scoring_readings"))}) GROUP BY station, hist_start, model_no)
    JOIN {_REQUESTS} USING (station, hist_start)"""

BACKTEST_METRICS = f"""
    SELECT bundle_id, {binary_metrics_sql("y_prob >= 0.5")}
    FROM model_bundles LEFT JOIN (
        FROM ({_SCORING_EXAMPLES})
        JOIN ({build_forecasts_sql("scoring_readings", "model_bundles")}) USING ({_VECTOR_KEY}))
        USING (bundle_id)
    GROUP BY bundle_id"""

EPISODE_WARNINGS = f"""
    WITH days AS (
        SELECT *, row_number() OVER series AS day_no, lead(date, hist_days - 1) OVER series AS seen
        FROM ({build_flood_flags_sql("scoring_readings")}), {LATEST_BUNDLE}
        WINDOW series AS (PARTITION BY station_name ORDER BY date)),
    forecasts AS (
        FROM days JOIN ({build_forecasts_sql("scoring_readings")})
            ON station = station_name AND hist_start::DATE = date)
    SELECT d.station_name, d.date AS start_date, count(y_prob) AS n_forecasts,
           count(*) FILTER (y_prob >= 0.5) AS n_warnings,
           (max(d.date - f.seen) FILTER (y_prob >= 0.5))::INT AS lead_days
    FROM days d
    ANTI JOIN days e ON e.station_name = d.station_name AND e.date = d.date - 1 AND e.flood = 1
    LEFT JOIN forecasts f ON f.station = d.station_name
        AND d.day_no - f.day_no BETWEEN f.hist_days AND f.hist_days + f.future_days - 1
    WHERE d.flood = 1 GROUP BY d.station_name, d.date"""

_RECEIVED_READINGS = (
    "(FROM reading_feed WHERE time <= received_at AND station_name IS NOT NULL)"
)
_RECEIVED_EXAMPLES = build_examples_sql(
    f"FROM ({build_flood_flags_sql(_RECEIVED_READINGS)}), {LATEST_BUNDLE}",
    "hist_days",
    "future_days",
    "bundle_id,",
)

# Each forecast gets a point-in-time snapshot of its readings, treated as a separate station by
# prefixing the station name with the issue date.
REPLAYED_FORECASTS = f"""
    WITH issues AS (
        SELECT DISTINCT station_name, time::DATE AS issue_date FROM {_RECEIVED_READINGS}
        WHERE received_at <= issue_date + INTERVAL 25 HOUR),
    copies AS MATERIALIZED (
        SELECT * REPLACE (issue_date || station_name AS station_name)
        FROM issues JOIN {_RECEIVED_READINGS} USING (station_name)
        WHERE time::DATE <= issue_date AND received_at <= issue_date + INTERVAL 25 HOUR),
    periods AS MATERIALIZED (
        SELECT station_name AS station, issue_date, count(*) AS n_known,
               list_reverse_sort(list(DISTINCT time::DATE))[hist_days]::VARCHAR AS hist_start
        FROM copies, {LATEST_BUNDLE} GROUP BY station_name, issue_date, hist_days),
    latest AS (
        FROM ({_build_vectors_sql("copies", name="station_name[11:]")})
        SEMI JOIN periods USING (station, hist_start)),
    hindsight AS (
        SELECT hist_end || station AS station, y_prob AS hindsight_prob, label
        FROM (SELECT station_name AS station, date::VARCHAR AS hist_start, lead(date, hist_days - 1)
                         OVER (PARTITION BY station_name ORDER BY date) AS hist_end
              FROM ({daily_rollup_sql(_RECEIVED_READINGS)}), {LATEST_BUNDLE})
        JOIN ({build_forecasts_sql(_RECEIVED_READINGS)}) USING (station, hist_start)
        LEFT JOIN ({_RECEIVED_EXAMPLES}) USING (station, hist_start))
    SELECT station[11:] AS station_name, issue_date AS date, n_known,
           hist_start::DATE AS hist_start, y_prob, hindsight_prob, label
    FROM periods LEFT JOIN ({_build_scoring_sql("FROM latest")}) USING (station, hist_start)
    LEFT JOIN hindsight USING (station)"""

LIVE_SKILL = f"""
    SELECT view, {binary_metrics_sql("prob >= 0.5")}
    FROM (SELECT view, label, if(view = 'live', y_prob, hindsight_prob) AS prob
          FROM unnest(['live', 'hindsight']) AS views(view)
          LEFT JOIN ({REPLAYED_FORECASTS}) ON y_prob IS NOT NULL AND label IS NOT NULL)
    GROUP BY view"""

LOSS_CURVES = f"""
    SELECT model_no, n_trees, {mean_log_loss_sql("prob")} AS logloss,
           row_number() OVER (PARTITION BY model_no ORDER BY round(logloss, 13), n_trees) = 1
               AS is_best
    FROM (SELECT *, 1 / (1 + exp(-sum(leaf) OVER (
                        PARTITION BY {_VECTOR_KEY}, model_no ORDER BY n_trees))) AS prob
          FROM ({_leaves(_build_vectors_sql("scoring_readings"))}))
    JOIN ({_SCORING_EXAMPLES}) USING ({_VECTOR_KEY})
    GROUP BY model_no, n_trees"""

BUNDLE_CONTENTS = """
    SELECT bundle_id, model_no, count(*)::INT AS n_trees, sum(len(nodes))::BIGINT AS n_nodes,
           sum(list_sum([node.leaf FOR node IN nodes])) AS leaf_sum,
           model_type, hist_days, future_days, calib_bias, per_day_features, station_names
    FROM bundle_trees JOIN model_bundles USING (bundle_id) GROUP BY ALL"""
