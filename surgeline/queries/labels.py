"""Queries for flood thresholds, flood flags and labelled training examples."""

from pyspark.sql import DataFrame, SparkSession

from surgeline.operators import examples, faults, floods, stations
from surgeline.operators.daily import daily_levels
from surgeline.operators.features import attach_station_stats
from surgeline.operators.metrics import compare_forecasts
from surgeline.operators.threshold_files import threshold_list
from surgeline.options import TrainingOptions
from surgeline.plans.inputs import read_matrix_readings
from surgeline.plans.training_set import build_training_set
from surgeline.session import create_scratch_dir
from surgeline.sources.schemas import read_input

WINDOW_LENGTHS = (3, 7, 14)
FALLBACK_STD_MULTIPLIERS = (1, 1.5, 2, 3, 5)


def resolve_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's official threshold, falling back to its statistics, then the median."""
    return floods.resolve_thresholds(
        _daily_levels(spark, data_dir), _read_thresholds(spark, data_dir)
    )


def flag_flood_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each station-day whose maximum reading exceeds the station's threshold."""
    flagged = _flagged_days(spark, data_dir)
    return flagged.select("station_name", "date", "sea_level_max", "thr_used", "flood")


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flood days into episodes, the distinct events behind positive labels."""
    return floods.find_flood_episodes(_flagged_days(spark, data_dir))


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and stuck gauge readings, and count the flood days caused solely by them."""
    readings = read_input(spark, data_dir, "gauge_readings")
    return faults.detect_sensor_faults(readings, resolve_thresholds(spark, data_dir))


def station_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a gauge's readings or fail to match its official threshold."""
    readings = read_input(spark, data_dir, "gauge_readings")
    return stations.find_station_aliases(readings, _read_thresholds(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flood days flagged by fallback thresholds with those flagged by official ones."""
    daily = _daily_levels(spark, data_dir)
    thresholds = _read_thresholds(spark, data_dir)
    return floods.threshold_sensitivity(daily, thresholds, FALLBACK_STD_MULTIPLIERS)


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each 7-day history window by whether the station floods in the next 14 days."""
    return examples.format_examples(
        examples.build_labelled_examples(_flagged_days(spark, data_dir)), "label"
    )


def labels_without_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples using only fallback thresholds derived from station statistics."""
    # The median fallback only applies to stations with fewer than two daily means, which have no
    # complete history window.
    daily = attach_station_stats(_daily_levels(spark, data_dir))
    flagged = floods.flag_exceedance(floods.add_station_thresholds(daily, entries=None))
    return examples.format_examples(examples.build_labelled_examples(flagged), "label")


def labels_from_threshold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples using raw threshold files, giving precedence to the latest file."""
    thresholds = threshold_list(read_input(spark, data_dir, "threshold_fields"))
    flagged = floods.flag_floods(_daily_levels(spark, data_dir), thresholds)
    return examples.format_examples(
        examples.build_labelled_examples(flagged), "label", "source"
    )


def example_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples generated per station and those dropped for incomplete history."""
    return examples.example_yield(_daily_levels(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled examples, holding out each station's last 15 percent for validation."""
    return examples.format_examples(
        _split_examples(spark, data_dir), "label", "example_no", "is_val"
    )


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples, marking training rows whose horizon overlaps validation as purged."""
    split = examples.purged_split(_flagged_days(spark, data_dir))
    return examples.format_examples(split, "label", "role")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and positive class weight for the training, validation and full sets."""
    return examples.class_balance_by_split(_split_examples(spark, data_dir))


def window_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute example counts and class balance for each pair of history and horizon lengths."""
    return examples.window_setting_sweep(_flagged_days(spark, data_dir), WINDOW_LENGTHS)


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for the always-positive and persistence baselines."""
    forecasts = examples.baseline_forecasts(_flagged_days(spark, data_dir))
    return compare_forecasts(forecasts, ["always", "persistence"], "baseline")


def training_set_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Build and write the training set from long-format gauge readings, without filling gaps."""
    readings = read_input(spark, data_dir, "gauge_readings")
    path = out_dir or create_scratch_dir(spark)
    return build_training_set(
        readings, _read_thresholds(spark, data_dir), path, options
    ).examples


def training_set_from_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Build and write the training set from gap-filled matrix readings."""
    readings = read_matrix_readings(spark, data_dir)
    path = out_dir or create_scratch_dir(spark)
    return build_training_set(
        readings, _read_thresholds(spark, data_dir), path, options
    ).examples


def _read_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "flood_thresholds")


def _daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_input(spark, data_dir, "gauge_readings")
    return daily_levels(readings).select(floods.FLAG_INPUT_COLUMNS)


def _flagged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return floods.flag_floods(
        _daily_levels(spark, data_dir), _read_thresholds(spark, data_dir)
    )


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.chronological_split(
        examples.build_labelled_examples(_flagged_days(spark, data_dir))
    )
