"""Scoring, ranking and loss curve analysis for hyperparameter search trials.

Validation scores grow with the data, so they are aggregated first. Later steps have one row per
trial.
"""

from pyspark.sql import DataFrame

from surgeline.operators.grouping import summarize
from surgeline.operators.metrics import cutoff_sweep, build_scorecard
from surgeline.options import TrainingOptions

TRIAL_KEY = ["trial_id"]
SCORE_KEY = [*TRIAL_KEY, "station", "future_start"]
# A refit trains on more examples than its trial, so its tree count is scaled by this factor.
REFIT_ROUNDS_MULTIPLIER = 1.05
# Model number i is refitted with the seed: run seed + REFIT_SEED_OFFSET + REFIT_SEED_STEP * i.
REFIT_SEED_OFFSET, REFIT_SEED_STEP = 9999, 101


def drop_missing_scores(scores: DataFrame) -> DataFrame:
    """Drop logged validation scores whose probability is null or NaN."""
    return scores.filter("prob IS NOT NULL AND NOT isnan(prob)")


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Drop missing scores and deduplicate by ``SCORE_KEY``. Also supports streaming input."""
    return drop_missing_scores(scores).dropDuplicates(SCORE_KEY)


def trial_scorecard(scores: DataFrame) -> DataFrame:
    """Build a scorecard for every trial that has at least one score."""
    return build_scorecard(
        cutoff_sweep(deduplicate_scores(scores), TRIAL_KEY), TRIAL_KEY
    )


def sort_by_score(scorecards: DataFrame) -> DataFrame:
    """Sort by descending score, breaking ties by ascending trial ID."""
    return scorecards.orderBy(["score", "trial_id"], ascending=[False, True])


def rank_trials(scorecards: DataFrame) -> DataFrame:
    """Add ``model_no``, the zero-based rank in ``sort_by_score`` order."""
    ranking_sql = "sort_array(collect_list(struct(-score, trial_id, struct(*) AS card))) AS ranking"
    return (
        scorecards.selectExpr(ranking_sql)
        .selectExpr("posexplode(ranking.card) AS (model_no, card)")
        .select("model_no", "card.*")
    )


def top_k_trials(scorecards: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` trials as ranked by ``rank_trials``."""
    return rank_trials(sort_by_score(scorecards).limit(k))


def get_top_trial_ids(scorecards: DataFrame, k: int) -> list[int]:
    """Return the IDs of the top ``k`` trials, best first."""
    return [
        row.trial_id for row in sort_by_score(scorecards).select("trial_id").take(k)
    ]


def select_rounds(curves: DataFrame, patience: int) -> DataFrame:
    """Add the early stopping round and the best iteration up to it for each ``val_logloss`` curve.

    Only a loss strictly below all earlier ones counts as an improvement. Evaluation stops after
    ``patience`` consecutive rounds without improvement, even if a lower loss follows.
    """
    early_stopping_sql = f"""
        aggregate(
            val_logloss,
            named_struct('read', 0, 'best', 0, 'loss', double(NULL)),
            (at, loss) -> CASE
                WHEN at.read - at.best >= {patience} THEN at
                WHEN loss < coalesce(at.loss, double('inf'))
                    THEN named_struct('read', at.read + 1, 'best', at.read + 1, 'loss', loss)
                ELSE named_struct('read', at.read + 1, 'best', at.best, 'loss', at.loss)
            END)"""
    return curves.selectExpr("*", f"{early_stopping_sql} AS stop").selectExpr(
        *curves.columns,
        "greatest(stop.best, 1) AS best_iter",
        "stop.loss AS best_loss",
        "stop.read AS rounds_read",
        f"stop.read - stop.best >= {patience} AS stopped_early",
    )


def build_refit_plan(selected_trials: DataFrame, options: TrainingOptions) -> DataFrame:
    """Return the tree count, seed and hyperparameters for refitting each selected trial.

    Args:
        selected_trials: Has model_no, trial_id, best_iter and params; the last two are nullable.
    """
    rounds_sql = f"floor({REFIT_ROUNDS_MULTIPLIER}D * greatest({options.round_floor}, best_iter))"
    return selected_trials.selectExpr(
        "model_no",
        "trial_id",
        "coalesce(best_iter, 1) AS best_iter",
        f"int({rounds_sql}) AS refit_rounds",
        f"{options.seed + REFIT_SEED_OFFSET}L + {REFIT_SEED_STEP} * model_no AS refit_seed",
        "params.*",
    )


def parameter_effects(trials: DataFrame) -> DataFrame:
    """Compute each ``params`` field's Spearman correlation with ``score``, and its best value."""
    param_names = trials.schema["params"].dataType.names
    stack_args = ", ".join(f"'{name}', double(params.{name})" for name in param_names)
    unpivoted = trials.selectExpr(
        "trial_id",
        "score",
        f"stack({len(param_names)}, {stack_args}) AS (parameter, value)",
    ).dropna()
    ranked = unpivoted.selectExpr("*", _mean_rank_sql("value"), _mean_rank_sql("score"))
    all_params = trials.sparkSession.sql(
        "SELECT explode(?) AS parameter", [param_names]
    )
    stddev_product = "stddev_pop(value_rank) * stddev_pop(score_rank)"
    return summarize(
        ranked.unionByName(all_params, allowMissingColumns=True),
        ["parameter"],
        "count(value) AS n",
        f"try_divide(covar_pop(value_rank, score_rank), {stddev_product}) AS rank_corr",
        "max_by(value, struct(score, -trial_id)) AS best_value",
    )


def _mean_rank_sql(column: str) -> str:
    """Return SQL that ranks a column, assigning tied values their average rank."""
    window = f"(PARTITION BY parameter ORDER BY {column})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2 AS {column}_rank"
