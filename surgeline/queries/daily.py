"""Daily aggregates of gauge readings per station, and the features derived from them."""

from pyspark.sql import DataFrame, SparkSession

from surgeline.operators import daily, drift, features, quantiles, stations, vectors
from surgeline.operators.examples import format_examples
from surgeline.operators.floods import fallback_threshold
from surgeline.operators.readings import DAY_KEY, filter_valid_readings
from surgeline.operators.series import SERIES_WINDOW, repartition_by_station
from surgeline.options import HIST_DAYS, TrainingOptions
from surgeline.plans.ingest import store_daily_features
from surgeline.session import create_scratch_dir
from surgeline.sources.schemas import read_input
from surgeline.sources.tables import Table


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, max, standard deviation and coordinates for each station-day."""
    return daily.daily_rollup(read_input(spark, data_dir, "gauge_readings"))


def station_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's long-term mean, standard deviation and fallback flood threshold."""
    return fallback_threshold(
        features.station_stats(_load_daily_means(spark, data_dir))
    )


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics of the daily mean over trailing 3, 7 and 14-day windows."""
    daily_means = repartition_by_station(_load_daily_means(spark, data_dir))
    return features.rolling_statistics(daily_means).drop("sea_level")


def lag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day and seven-day differences and weekly trend of the daily mean."""
    daily_means = repartition_by_station(_load_daily_means(spark, data_dir))
    return features.trend(features.lag_diff(daily_means)).drop("sea_level")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal and day-of-week features for each station-day."""
    return features.calendar_features(
        _load_daily_means(spark, data_dir).select(DAY_KEY)
    )


def station_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each daily mean relative to its station's full history."""
    daily_with_stats = features.attach_station_stats(_load_daily_means(spark, data_dir))
    return features.station_anomaly(daily_with_stats).drop("n_known_days")


def daily_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 20 model features and four station attributes for each station-day."""
    table = Table(spark, f"{out_dir or create_scratch_dir(spark)}/daily_features")
    return store_daily_features(read_input(spark, data_dir, "gauge_readings"), table)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per station between the training and scoring periods."""
    period_dfs = (
        read_input(spark, data_dir, name)
        for name in ("gauge_readings", "scoring_readings")
    )
    return drift.feature_drift(
        *(features.daily_features(daily.daily_rollup(df)) for df in period_dfs)
    )


def gauge_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station location changes, with the distance moved and days at the new location."""
    return stations.detect_gauge_moves(daily_rollup(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantile bin edges used to discretize each daily feature for tree training."""
    features_df = features.daily_features(daily_rollup(spark, data_dir)).filter(
        "sea_level IS NOT NULL"
    )
    return quantiles.feature_bin_edges(
        features_df, features.DAY_FEATURES, TrainingOptions.max_bins
    )


def station_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station its one-hot index, in order of station name."""
    readings = filter_valid_readings(read_input(spark, data_dir, "gauge_readings"))
    return vectors.build_station_vocabulary(readings.select("station_name").distinct())


def history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each complete seven-day window, even if it has no future data."""
    features_df = features.daily_features(daily_rollup(spark, data_dir)).selectExpr(
        "*", f"lead(date, {HIST_DAYS}) OVER {SERIES_WINDOW} AS future_start"
    )
    windows = vectors.drop_nonfinite_windows(vectors.add_history_windows(features_df))
    return format_examples(windows, "string(hist_end) AS hist_end", "history").select(
        "station", "hist_start", "hist_end", "future_start", "history"
    )


def _load_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_input(spark, data_dir, "gauge_readings")
    return daily.daily_levels(readings).select(*DAY_KEY, "sea_level")
