"""Serving queries for model bundles: request validation, features, scoring and backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from surgeline.functions.numbers import one_hot
from surgeline.learning import forecast
from surgeline.learning.scoring import score_prefixes
from surgeline.operators.daily import daily_rollup
from surgeline.operators.features import attach_station_stats
from surgeline.operators.floods import flag_floods
from surgeline.operators.metrics import compare_forecasts
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.requests import requested_days
from surgeline.operators.skew import lookup_join
from surgeline.operators.vectors import one_hot_encode_station
from surgeline.plans import prediction
from surgeline.plans.bundle_export import describe_bundles, export_bundles
from surgeline.session import materialize, create_scratch_dir
from surgeline.sources.bundles import load_catalog_bundles, load_latest_bundle
from surgeline.sources.schemas import read_input
from surgeline.sources.tables import Table

PREFIX_LENGTHS = (10, 25, 50)


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each request's validation status and write the rejected requests to a table."""
    return prediction.screen_requests(
        read_input(spark, data_dir, "scoring_readings"),
        _read_requests(spark, data_dir),
        load_latest_bundle(spark, data_dir).hist_days,
        Table(spark, f"{out_dir or create_scratch_dir(spark)}/rejected_requests"),
    )


def one_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's station using the latest bundle's vocabulary."""
    bundle = load_latest_bundle(spark, data_dir)
    encoded = one_hot_encode_station(
        _read_requests(spark, data_dir), bundle.stations, bundle.n_stations
    )
    return encoded.select("id", "station_idx", "one_hot")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature vector for each valid request, in the latest bundle's layout."""
    bundle = load_latest_bundle(spark, data_dir)
    vectors = forecast.build_feature_vectors(
        attach_station_stats(_scoring_daily_rollup(spark, data_dir)), bundle
    )
    valid_requests = lookup_join(
        requested_days(_read_requests(spark, data_dir)), vectors, DAY_KEY
    )
    full_vector = concat("features", one_hot("station_idx", bundle.n_stations))
    return valid_requests.select("id", full_vector.alias("features"))


def score_tree_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request using the first 10, 25 and 50 trees of each model."""
    bundle = load_latest_bundle(spark, data_dir)
    request_days = requested_days(_read_requests(spark, data_dir))
    vectors = forecast.build_requested_vectors(
        _scoring_daily_rollup(spark, data_dir), request_days, bundle
    )
    scored = score_prefixes(
        vectors, bundle.trees, forecast.get_feature_width(bundle), PREFIX_LENGTHS
    )
    return lookup_join(request_days, scored, DAY_KEY).select(
        "id", "model_no", "n_trees", "prob"
    )


def predict_from_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all requests from matrix readings with the latest bundle and write them as CSV."""
    bundle = load_latest_bundle(spark, data_dir)
    return prediction.predict(
        spark, data_dir, bundle, out_dir or create_scratch_dir(spark)
    )


def hindcast_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest bundle's forecast for every complete history window of gauge readings."""
    return prediction.hindcast(
        read_input(spark, data_dir, "gauge_readings"),
        load_latest_bundle(spark, data_dir),
        Table(spark, f"{out_dir or create_scratch_dir(spark)}/hindcast"),
    )


def backtest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every bundle against the floods observed in the scoring period."""
    bundles = load_catalog_bundles(spark, data_dir)
    return prediction.backtest_bundles(_scoring_flood_flags(spark, data_dir), bundles)


def replay_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily forecasts from point-in-time feed data, alongside their hindsight forecasts."""
    feed, thresholds = (
        read_input(spark, data_dir, table)
        for table in ("reading_feed", "flood_thresholds")
    )
    return forecast.replay_forecasts(
        feed, thresholds, load_latest_bundle(spark, data_dir)
    )


def live_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 'live' and 'hindsight' metrics to measure the impact of late-arriving readings.

    Both are evaluated on the same dates: those with both probabilities and a label.
    """
    replayed = replay_forecasts(spark, data_dir)
    predictions = replayed.selectExpr(
        "label", "y_prob AS live", "hindsight_prob AS hindsight"
    )
    return compare_forecasts(predictions.dropna(), ["live", "hindsight"], "view")


def episode_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest bundle's warning count and lead time per flood in the scoring period."""
    flagged = materialize(_scoring_flood_flags(spark, data_dir))
    return forecast.episode_warnings(flagged, load_latest_bundle(spark, data_dir))


def bundle_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest models' scoring-period log loss by tree count and flag each minimum."""
    return forecast.loss_curves(
        _scoring_flood_flags(spark, data_dir), load_latest_bundle(spark, data_dir)
    )


def bundle_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each bundle to a portable directory and summarize the reloaded copies."""
    bundles = load_catalog_bundles(spark, data_dir)
    return describe_bundles(
        export_bundles(bundles, out_dir or create_scratch_dir(spark))
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "forecast_requests")


def _scoring_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rollup(read_input(spark, data_dir, "scoring_readings"))


def _scoring_flood_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    thresholds = read_input(spark, data_dir, "flood_thresholds")
    return flag_floods(_scoring_daily_rollup(spark, data_dir), thresholds)
