"""DuckDB reference SQL for ``queries.evaluation``."""


def binary_metrics_sql(predicted_positive: str) -> str:
    """Return SQL for a group's confusion counts and metrics, given a condition for predicting 1."""
    return f"""
        count(*) FILTER (({predicted_positive}) AND label = 1) AS tp,
        count(*) FILTER (({predicted_positive}) AND label = 0) AS fp,
        count(*) FILTER (NOT ({predicted_positive}) AND label = 1) AS fn,
        count(*) FILTER (NOT ({predicted_positive}) AND label = 0) AS tn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS acc,
        coalesce((tp * tn - fp * fn)
                 / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0),
                 0) AS mcc"""


def clip_probability_sql(prob: str) -> str:
    """Return SQL that clips a probability to [1e-6, 1 - 1e-6]."""
    return f"least(greatest({prob}, 1e-6), 1 - 1e-6)"


def shift_log_odds_sql(prob: str, bias: str) -> str:
    """Return SQL that adjusts a probability by adding a bias to its log odds."""
    return f"1 / (1 + exp(-(ln({clip_probability_sql(prob)} / (1 - {clip_probability_sql(prob)})) + {bias})))"


def mean_log_loss_sql(prob: str) -> str:
    """Return SQL for a group's mean log loss."""
    return f"avg(-ln(if(label = 1, {clip_probability_sql(prob)}, 1 - {clip_probability_sql(prob)})))"


def _cutoff_sweep_sql(scores: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, cutoff_pct, {binary_metrics_sql("prob >= cutoff_pct / 100")}
        FROM (SELECT *, unnest(range(2, 99))::INT AS cutoff_pct FROM ({scores}))
        GROUP BY {group_by}, cutoff_pct"""


def _scorecard_sql(scores: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, tp + fp + fn + tn AS n, f1 + 0.03::DOUBLE * acc AS score,
               cutoff_pct / 100 AS thr_best, f1 AS f1_best, acc AS acc_best, mcc AS mcc_best,
               max(f1) FILTER (cutoff_pct = 50) OVER own AS f1_05,
               max(acc) FILTER (cutoff_pct = 50) OVER own AS acc_05,
               max(mcc) FILTER (cutoff_pct = 50) OVER own AS mcc_05
        FROM ({_cutoff_sweep_sql(scores, group_by)})
        WINDOW own AS (PARTITION BY {group_by})
        QUALIFY row_number() OVER (own ORDER BY f1 DESC, cutoff_pct) = 1"""


_DISTINCT_SCORES = "SELECT DISTINCT * FROM trial_scores WHERE prob IS NOT NULL"
_ENSEMBLE_AGGREGATES = """
    max(label) AS label, count(*)::INT AS n_models,
    least(greatest(sum(prob ORDER BY model_no) / count(*), min(prob)), max(prob)) AS prob"""

TRIAL_METRICS = f"""
    SELECT trial_id, {binary_metrics_sql("prob >= 0.5")} FROM ({_DISTINCT_SCORES}) GROUP BY trial_id"""

CUTOFF_SWEEP = _cutoff_sweep_sql(_DISTINCT_SCORES, "trial_id")
TRIAL_SCORECARDS = (
    f"SELECT * EXCLUDE (mcc_best) FROM ({_scorecard_sql(_DISTINCT_SCORES, 'trial_id')})"
)

RANKED_TRIALS = f"""
    SELECT (row_number() OVER (ORDER BY score DESC, trial_id) - 1)::INT AS model_no, *
    FROM ({TRIAL_SCORECARDS})"""

TOP_TRIALS = f"""
    SELECT model_no, trial_id, score, f1_best, thr_best FROM ({RANKED_TRIALS}) WHERE model_no < 5"""

TRIAL_LOSS_AND_AUC = f"""
    SELECT trial_id, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
           {mean_log_loss_sql("prob")} AS logloss,
           (sum(label * mean_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank FROM ({_DISTINCT_SCORES})
          WINDOW rising AS (PARTITION BY trial_id ORDER BY prob))
    GROUP BY trial_id"""

EARLY_STOPPING = """
    WITH losses AS (
        SELECT trial_id, generate_subscripts(val_logloss, 1) AS step, unnest(val_logloss) AS loss
        FROM search_trials),
    records AS (
        SELECT * FROM losses WHERE isfinite(loss)
        QUALIFY coalesce(loss < min(loss) OVER (
            PARTITION BY trial_id ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        UNION ALL SELECT trial_id, 0, NULL FROM search_trials),
    unbeaten AS (
        SELECT * FROM records
        QUALIFY coalesce(lead(step) OVER (PARTITION BY trial_id ORDER BY step) - step > 350, true))
    SELECT trial_id, greatest(step, 1)::INT AS best_iter, loss AS best_loss,
           least(step + 350, len(val_logloss))::INT AS rounds_read,
           step + 350 <= len(val_logloss) AS stopped_early
    FROM unbeaten JOIN search_trials USING (trial_id)
    QUALIFY step = min(step) OVER (PARTITION BY trial_id)"""

REFIT_PLAN = f"""
    SELECT model_no, trial_id, coalesce(best_iter, 1) AS best_iter,
           floor(1.05 * greatest(50, best_iter))::INT AS refit_rounds,
           42::BIGINT + 9999 + 101 * model_no AS refit_seed, params.*
    FROM ({TOP_TRIALS}) LEFT JOIN ({EARLY_STOPPING}) USING (trial_id)
    LEFT JOIN search_trials USING (trial_id)"""

PARAMETER_EFFECTS = f"""
    WITH settings AS (
        FROM (SELECT trial_id, params.* FROM search_trials)
        UNPIVOT INCLUDE NULLS (setting FOR parameter IN (COLUMNS(* EXCLUDE trial_id)))),
    ranked AS (
        SELECT *, rank() OVER by_setting + count(*) OVER by_setting AS setting_rank,
               rank() OVER by_score + count(*) OVER by_score AS score_rank
        FROM settings JOIN ({TRIAL_SCORECARDS}) USING (trial_id) WHERE isfinite(setting)
        WINDOW by_setting AS (PARTITION BY parameter ORDER BY setting),
               by_score AS (PARTITION BY parameter ORDER BY score))
    SELECT parameter, count(setting) AS n,
           nullif(corr(setting_rank, score_rank), 'NaN'::DOUBLE) AS rank_corr,
           first(setting ORDER BY score DESC, trial_id) AS best_value
    FROM (SELECT DISTINCT parameter FROM settings) LEFT JOIN ranked USING (parameter)
    GROUP BY parameter"""

ENSEMBLE_MEANS = f"""
    SELECT station, future_start, {_ENSEMBLE_AGGREGATES}
    FROM ({_DISTINCT_SCORES}) JOIN ({TOP_TRIALS}) USING (trial_id) GROUP BY station, future_start"""

_TOP_K_ENSEMBLES = f"""
    WITH ranked AS (SELECT model_no, trial_id FROM ({RANKED_TRIALS}) WHERE model_no < 15),
    sizes AS (SELECT model_no + 1 AS keep, trial_id AS added_trial_id FROM ranked)
    SELECT keep, added_trial_id, {_ENSEMBLE_AGGREGATES}
    FROM ({_DISTINCT_SCORES}) JOIN ranked USING (trial_id) JOIN sizes ON model_no < keep
    GROUP BY keep, added_trial_id, station, future_start"""

ENSEMBLE_SIZE_SWEEP = f"""
    SELECT keep, added_trial_id, n, thr_best, f1_best, acc_best, score
    FROM ({_scorecard_sql(_TOP_K_ENSEMBLES, "keep, added_trial_id")})"""

# Add a placeholder row so an empty ensemble still returns one result row. Its probability is null,
# so it does not affect any counts.
_GLOBAL_ENSEMBLE_SCORES = (
    f"SELECT *, 0 AS whole FROM ({ENSEMBLE_MEANS}) UNION ALL BY NAME SELECT 0 whole"
)

ENSEMBLE_CALIBRATION = f"""
    SELECT n, thr_best, -ln(thr_best / (1 - thr_best)) AS calib_bias,
           f1_05 AS f1_raw, acc_05 AS acc_raw, mcc_05 AS mcc_raw,
           f1_best AS f1_cal, acc_best AS acc_cal, mcc_best AS mcc_cal
    FROM ({_scorecard_sql(_GLOBAL_ENSEMBLE_SCORES, "whole")})"""

SHIFTED_PROBABILITIES = f"""
    WITH calibration AS ({ENSEMBLE_CALIBRATION})
    SELECT station, future_start, label, prob,
           {shift_log_odds_sql("prob", "(SELECT calib_bias FROM calibration)")} AS y_prob,
           (prob >= (SELECT thr_best FROM calibration))::TINYINT AS predicted
    FROM ({ENSEMBLE_MEANS})"""

RELIABILITY_BINS = f"""
    SELECT stage, least(9, floor(10 * p))::INT AS bin, count(*) AS n,
           count(*) FILTER (label = 1) AS n_pos, avg(p) AS mean_prob, n_pos / n AS pos_rate
    FROM (SELECT label, unnest(['raw', 'shifted']) AS stage, unnest([prob, y_prob]) AS p
          FROM ({SHIFTED_PROBABILITIES}))
    GROUP BY stage, bin"""

STATION_SCORECARDS = f"""
    SELECT overall.*, thr_best AS own_thr, f1_best AS own_f1
    FROM (SELECT station, {binary_metrics_sql("predicted = 1")}
          FROM ({SHIFTED_PROBABILITIES}) GROUP BY station) overall
    JOIN ({_scorecard_sql(ENSEMBLE_MEANS, "station")}) USING (station)"""
