"""Streaming jobs that update each station's latest forecast and serve forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from surgeline.learning.forecast import (
    apply_training_stats,
    get_required_days,
    forecast_days,
    latest_forecast,
)
from surgeline.operators.daily import daily_rollup
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.requests import answer_requests, history_status
from surgeline.session import materialize
from surgeline.sources.bundles import Bundle
from surgeline.sources.tables import Table
from surgeline.streaming.rollup import running_rollup
from surgeline.streaming.runner import checkpointed_writer, foreach_batch_writer
from surgeline.streaming.series import STATION_KEY, RunningSeries

PREDICTIONS_SCHEMA = "id bigint, status string, y_prob double"


def upsert_latest_forecasts(
    readings_df: DataFrame, bundle: Bundle, out_dir: str
) -> DataStreamWriter:
    """Upsert the latest forecast for each station in a micro-batch into the ``forecasts`` table.

    A ``RunningSeries`` maintains the station statistics and recent days that a forecast requires.
    """
    spark = readings_df.sparkSession
    series = RunningSeries(spark, out_dir, get_required_days(bundle))
    forecasts_table = Table(spark, f"{out_dir}/forecasts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stations_df = series.advance(batch_df, batch_id)
        recent_days_df = stations_df.selectExpr(
            *STATION_KEY, "st_mean", "st_std", "inline(tail)"
        )
        forecasts_table.upsert(
            latest_forecast(apply_training_stats(recent_days_df, bundle), bundle),
            STATION_KEY,
        )

    return foreach_batch_writer(
        running_rollup(readings_df), out_dir, "update", process_batch
    )


def precompute_predictions(
    readings_df: DataFrame, bundle: Bundle, predictions_table: Table
) -> DataFrame:
    """Compute and store the request status and y_prob for each station-day of static readings."""
    daily_df = materialize(daily_rollup(readings_df))
    forecasts_df = forecast_days(daily_df, bundle).select(*DAY_KEY, "y_prob")
    return predictions_table.replace(
        history_status(daily_df, bundle.hist_days).join(forecasts_df, DAY_KEY, "left")
    )


def serve_request_stream(
    requests_df: DataFrame, predictions_df: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Append each request's id, status and y_prob to the ``predictions`` Parquet directory.

    Each micro-batch is only a lookup against the output of ``precompute_predictions``. Spark's
    file sink provides exactly-once output.
    """
    responses_df = answer_requests(requests_df, predictions_df).select(
        "id", "status", "y_prob"
    )
    writer = checkpointed_writer(responses_df, out_dir).format("parquet")
    return writer.option("path", f"{out_dir}/predictions")
