"""Measure per-station feature drift between two periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from surgeline.operators.features import DAY_FEATURES
from surgeline.operators.grouping import summarize


def feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str] = DAY_FEATURES
) -> DataFrame:
    """Compute both periods' means and the drift ``distance`` per scored station and feature.

    ``distance`` is the first Wasserstein distance: the area between the two empirical CDFs, in the
    feature's own unit. It is null for stations absent from training. Days with a null level are
    excluded. Each window partition is one station and feature, so it has one row per input day.

    Args:
        training: The daily features that the model was trained on.
        scoring: The daily features to be scored.
    """
    days = training.selectExpr("*", "true AS trained").union(
        scoring.selectExpr("*", "false")
    )
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    unpivoted = days.filter("sea_level IS NOT NULL").selectExpr(
        "station_name",
        "trained",
        f"stack({len(features)}, {stack_args}) AS (feature, value)",
    )
    window_spec = "PARTITION BY station_name, feature ORDER BY value"

    def ecdf_sql(period_filter: str) -> str:
        count_prefix = f"count_if({period_filter}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        return f"try_divide({count_prefix} CURRENT ROW), {count_prefix} UNBOUNDED FOLLOWING))"

    cdf_steps = unpivoted.selectExpr(
        "*",
        f"abs({ecdf_sql('trained')} - {ecdf_sql('NOT trained')}) AS height",
        f"coalesce(lead(value) OVER ({window_spec}) - value, 0) AS width",
    )
    return summarize(
        cdf_steps,
        ["station_name", "feature"],
        "count_if(trained) AS n_train",
        "count_if(NOT trained) AS n_scoring",
        "avg(value) FILTER (WHERE trained) AS mean_train",
        "avg(value) FILTER (WHERE NOT trained) AS mean_scoring",
        "if(count_if(trained) = 1, 0, stddev_samp(value) FILTER (WHERE trained)) AS std_train",
        "sum(height * width) AS distance",
    ).filter("n_scoring > 0")
