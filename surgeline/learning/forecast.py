"""Forecasting with a model bundle: feature vectors, calibrated probabilities and backtests."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, nvl2, struct

from surgeline.functions.probability import shift_probability
from surgeline.learning.scoring import Forest
from surgeline.operators.examples import add_horizon_label
from surgeline.operators.features import (
    MAX_LOOKBACK_DAYS,
    attach_station_stats,
    derive_features,
)
from surgeline.operators.floods import flag_floods
from surgeline.operators.grouping import summarize
from surgeline.operators.metrics import (
    DECISION_CUTOFF,
    binary_metrics,
    confusion_counts,
)
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.replay import (
    FORECAST_KEY,
    build_daily_versions,
    get_point_in_time_days,
    get_latest_versions,
    drop_future_dated_readings,
)
from surgeline.operators.requests import requested_days
from surgeline.operators.series import (
    SERIES_WINDOW,
    FULL_SERIES_WINDOW,
    lookback_window,
    repartition_by_station,
)
from surgeline.operators.skew import lookup_join
from surgeline.operators.vectors import (
    assemble_features,
    feature_width,
    add_history_windows,
)
from surgeline.session import materialize
from surgeline.sources.bundles import Bundle


def get_feature_width(bundle: Bundle) -> int:
    """Return the length of the ``features`` vector expected by a bundle's models."""
    return feature_width(bundle.hist_days, bundle.per_day_features)


@lru_cache(maxsize=4)
def bundle_forest(bundle: Bundle) -> Forest:
    """Return a bundle's forest, cached so that it is broadcast only once across micro-batches."""
    return Forest(bundle.trees, get_feature_width(bundle))


def get_required_days(bundle: Bundle) -> int:
    """Return the number of days needed for one feature vector, excluding station statistics."""
    return bundle.hist_days + MAX_LOOKBACK_DAYS


def apply_training_stats(daily: DataFrame, bundle: Bundle) -> DataFrame:
    """Join ``station_idx`` and training statistics onto daily rows that have station statistics.

    The training st_mean and st_std take precedence where the bundle has them: statistics from a
    short scoring period would shift the baseline from the one the models were trained on.
    """
    stations = bundle.stations.selectExpr(
        "station_name",
        "station_idx",
        "st_mean AS trained_mean",
        "st_std AS trained_std",
    )
    return daily.join(stations, "station_name", "left").withColumns(
        {
            "st_mean": coalesce("trained_mean", "st_mean"),
            "st_std": nvl2("trained_mean", "trained_std", "st_std"),
        }
    )


def build_feature_vectors(daily: DataFrame, bundle: Bundle, *columns: str) -> DataFrame:
    """Build a feature vector in the bundle's layout for each day starting a valid history window.

    Args:
        daily: A daily rollup with its own station statistics attached.
        columns: Additional columns of ``daily`` to keep.
    """
    return _assemble_vectors(apply_training_stats(daily, bundle), bundle, *columns)


def forecast(vectors: DataFrame, bundle: Bundle) -> DataFrame:
    """Replace ``features`` with per-model ``probs`` and their calibrated mean ``y_prob``."""
    scored = bundle_forest(bundle).score(vectors)
    mean_expr = "aggregate(map_values(probs), 0D, (total, prob) -> total + prob) / size(probs) AS mean"
    return (
        scored.selectExpr("*", mean_expr)
        .withColumn("y_prob", shift_probability("mean", bundle.calib_bias))
        .drop("mean", "station_idx")
    )


def forecast_days(daily: DataFrame, bundle: Bundle) -> DataFrame:
    """Run ``forecast`` on every valid history window in a daily rollup."""
    return forecast(build_feature_vectors(attach_station_stats(daily), bundle), bundle)


def build_requested_vectors(
    daily: DataFrame, requested: DataFrame, bundle: Bundle
) -> DataFrame:
    """Build one feature vector per distinct station and date in ``requested``.

    Requested days are flagged while the rows are still narrow. Joining afterwards would shuffle and
    sort every day's vector once the requests are too large to broadcast.
    """
    requested_keys = (
        requested.select(DAY_KEY).distinct().selectExpr("*", "true AS is_asked")
    )
    days = attach_station_stats(daily.join(requested_keys, DAY_KEY, "left"))
    return (
        build_feature_vectors(days, bundle, "is_asked")
        .filter("is_asked")
        .drop("is_asked")
    )


def predict_exceedance(
    daily: DataFrame, requests: DataFrame, bundle: Bundle
) -> DataFrame:
    """Return each request's ``id`` and ``y_prob``, which is null without a valid history window."""
    requested = requested_days(requests)
    forecasts = forecast(build_requested_vectors(daily, requested, bundle), bundle)
    return lookup_join(requested, forecasts, DAY_KEY, "left").select("id", "y_prob")


def latest_forecast(recent: DataFrame, bundle: Bundle) -> DataFrame:
    """Return ``hist_start``, ``hist_end`` and ``y_prob`` for each station's latest history window.

    Args:
        recent: Output of ``apply_training_stats`` covering at least the last
            ``get_required_days`` days of each station.
    """
    age_expr = (
        f"count(*) OVER {FULL_SERIES_WINDOW} - row_number() OVER {SERIES_WINDOW} AS age"
    )
    recent = repartition_by_station(recent).selectExpr("*", age_expr)
    is_hist_start = f"age = {bundle.hist_days - 1}"
    periods = summarize(
        recent,
        ["station_name"],
        f"max(date) FILTER (WHERE {is_hist_start}) AS hist_start",
        "max(date) AS hist_end",
    )
    forecasts = forecast(
        _assemble_vectors(recent, bundle, "age").filter(is_hist_start), bundle
    )
    return periods.join(
        forecasts.select("station_name", "y_prob"), "station_name", "left"
    )


def replay_forecasts(
    feed: DataFrame, thresholds: DataFrame | None, bundle: Bundle
) -> DataFrame:
    """Compute the point-in-time forecast and actual outcome for each station and date.

    ``n_known``, ``hist_start`` and ``y_prob`` use only readings received by the issue time, so
    late-arriving data does not change them. ``hindsight_prob`` and ``label`` use all readings for
    the history window ending on that date, and are null if there is no such window.

    Args:
        feed: Readings with a ``received_at`` timestamp.
        thresholds: The list of official thresholds.
    """
    versions = materialize(build_daily_versions(drop_future_dated_readings(feed)))
    as_of_days = apply_training_stats(
        get_point_in_time_days(versions, get_required_days(bundle)), bundle
    )
    # Rekey so that each forecast's days form a separate window partition.
    rekeyed = as_of_days.withColumn("station_name", struct(*FORECAST_KEY, "n_known"))
    as_of_forecasts = latest_forecast(rekeyed, bundle).select(
        "station_name.*", "hist_start", "y_prob"
    )

    flagged = flag_floods(get_latest_versions(versions), thresholds)
    labelled = add_horizon_label(flagged, bundle.hist_days, bundle.future_days)
    hindsight = forecast(
        build_feature_vectors(labelled, bundle, "hist_end", "label"), bundle
    ).selectExpr(
        "station_name", "hist_end AS issue_date", "y_prob AS hindsight_prob", "label"
    )
    return as_of_forecasts.join(hindsight, FORECAST_KEY, "left").withColumnRenamed(
        "issue_date", "date"
    )


def build_labelled_examples(flagged: DataFrame, bundle: Bundle) -> DataFrame:
    """Build labelled feature vectors from days with flood flags, using the bundle's window sizes."""
    labelled = add_horizon_label(
        repartition_by_station(flagged), bundle.hist_days, bundle.future_days
    )
    return build_feature_vectors(labelled, bundle, "label").filter("label IS NOT NULL")


def backtest(flagged: DataFrame, bundle: Bundle) -> DataFrame:
    """Evaluate a bundle on days with flood flags. Return one row of confusion counts and metrics."""
    forecasts = forecast(
        build_labelled_examples(flagged, bundle).drop(*DAY_KEY), bundle
    )
    return binary_metrics(
        confusion_counts(forecasts.withColumnRenamed("y_prob", "prob"))
    )


def loss_curves(flagged: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute each model's log loss after every tree; ``is_best`` marks the earliest minimum."""
    curves = bundle_forest(bundle).loss_curves(build_labelled_examples(flagged, bundle))
    is_best = "row_number() OVER (PARTITION BY model_no ORDER BY logloss, n_trees) = 1 AS is_best"
    return curves.selectExpr("*", is_best)


def episode_warnings(flagged: DataFrame, bundle: Bundle) -> DataFrame:
    """Count the forecasts and warnings whose horizon covers the first day of each flood episode.

    ``lead_days`` runs from the last history day of the earliest warning to the flood, and is null
    if there was no warning. ``flagged`` is read twice, so it should be materialized.
    """
    forecasts = forecast(
        build_feature_vectors(flagged, bundle, "hist_end"), bundle
    ).selectExpr(
        *DAY_KEY,
        "y_prob",
        f"if(y_prob >= {DECISION_CUTOFF} / 100, hist_end, NULL) AS warned_on",
    )
    forecast_window = lookback_window(bundle.hist_days, bundle.future_days)
    days = flagged.join(forecasts, DAY_KEY, "left").selectExpr(
        "*",
        f"lag(if(flood = 1, date + 1, NULL)) OVER {SERIES_WINDOW} <=> date AS follows_flood",
        f"count(y_prob) OVER {forecast_window} AS n_forecasts",
        f"count(warned_on) OVER {forecast_window} AS n_warnings",
        f"datediff(date, min(warned_on) OVER {forecast_window}) AS lead_days",
    )
    return days.filter("flood = 1 AND NOT follows_flood").selectExpr(
        "station_name", "date AS start_date", "n_forecasts", "n_warnings", "lead_days"
    )


def _assemble_vectors(daily: DataFrame, bundle: Bundle, *columns: str) -> DataFrame:
    windows = add_history_windows(
        derive_features(daily), bundle.hist_days, bundle.per_day_features
    )
    return assemble_features(windows).select(
        *DAY_KEY, "features", "station_idx", *columns
    )
