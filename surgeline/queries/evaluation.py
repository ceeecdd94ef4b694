"""Trial, ensemble and calibration reports for a logged hyperparameter search."""

from pyspark.sql import DataFrame, SparkSession

from surgeline.operators import calibration, ensembles, metrics, trials
from surgeline.operators.trials import TRIAL_KEY
from surgeline.options import TrainingOptions
from surgeline.sources.schemas import read_input

# The options that the logged search ran with.
LOGGED_TRIAL_OPTIONS = TrainingOptions()
MAX_ENSEMBLE_SIZE = 15


def trial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion counts, F1, accuracy and MCC at a cutoff of 0.5."""
    scores = trials.deduplicate_scores(_load_scores(spark, data_dir))
    return metrics.binary_metrics(metrics.confusion_counts(scores, by=TRIAL_KEY))


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's confusion counts and metrics at every cutoff from 2 to 98 percent."""
    return metrics.cutoff_sweep(
        trials.deduplicate_scores(_load_scores(spark, data_dir)), TRIAL_KEY
    )


def trial_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's F1-optimal cutoff and ranking score."""
    return trials.trial_scorecard(_load_scores(spark, data_dir))


def trial_loss_and_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's cutoff-independent metrics: log loss and ROC AUC."""
    return metrics.loss_and_auc(
        trials.deduplicate_scores(_load_scores(spark, data_dir)), TRIAL_KEY
    )


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trials with their model numbers in the ensemble."""
    selected = trials.top_k_trials(
        trial_scorecard(spark, data_dir), LOGGED_TRIAL_OPTIONS.keep
    )
    return selected.select("model_no", "trial_id", "score", "f1_best", "thr_best")


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree count selected by early stopping on each trial's loss curve."""
    return _load_early_stopped_trials(spark, data_dir).drop("params", "val_logloss")


def refit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree count, seed and hyperparameters for refitting each top trial."""
    trials_df = _load_early_stopped_trials(spark, data_dir)
    return trials.build_refit_plan(
        top_trials(spark, data_dir).join(trials_df, TRIAL_KEY, "left"),
        LOGGED_TRIAL_OPTIONS,
    )


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between each hyperparameter and the trial scores."""
    trials_df = read_input(spark, data_dir, "search_trials")
    return trials.parameter_effects(
        trials_df.join(trial_scorecard(spark, data_dir), TRIAL_KEY)
    )


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the top five trials' predicted probabilities for each validation example."""
    top_trial_ids = trials.get_top_trial_ids(
        trial_scorecard(spark, data_dir), LOGGED_TRIAL_OPTIONS.keep
    )
    return ensembles.ensemble_mean(_load_scores(spark, data_dir), top_trial_ids)


def ensemble_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ensembles of the top k trials for k from 1 to 15."""
    top_trial_ids = trials.get_top_trial_ids(
        trial_scorecard(spark, data_dir), MAX_ENSEMBLE_SIZE
    )
    return ensembles.ensemble_size_sweep(_load_scores(spark, data_dir), top_trial_ids)


def greedy_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ensemble of five trials by greedy forward selection."""
    return ensembles.greedy_ensemble(
        _load_scores(spark, data_dir), LOGGED_TRIAL_OPTIONS.keep
    )


def calibrate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ensemble's optimal cutoff and the log-odds bias that maps it to 0.5.

    The result includes metrics before and after calibration.
    """
    return calibration.calibrate_ensemble(ensemble_mean(spark, data_dir))


def shift_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ensemble probability before and after calibration."""
    return calibration.shift_probabilities(ensemble_mean(spark, data_dir)).drop(
        "n_models"
    )


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare binned probabilities with observed flood rates, before and after calibration."""
    return calibration.reliability_bins(shift_probabilities(spark, data_dir))


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibrated ensemble per station and compare with a station-specific cutoff."""
    return calibration.station_scorecard(ensemble_mean(spark, data_dir))


def fit_station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-station bias so the ensemble matches each station's observed flood rate."""
    return calibration.fit_station_bias(ensemble_mean(spark, data_dir))


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trial_scores")


def _load_early_stopped_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.select_rounds(
        read_input(spark, data_dir, "search_trials"), LOGGED_TRIAL_OPTIONS.patience
    )
