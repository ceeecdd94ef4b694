"""Explicit schemas for all input tables, and helpers to read them from a data directory."""

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "time timestamp_ntz, station_name string, latitude double, longitude double, sea_level double"
REVISIONS_SCHEMA = f"revision_id bigint, {READINGS_SCHEMA}"
REQUESTS_SCHEMA = "id bigint, station_name string, hist_start string"
MATRIX_FILES_SCHEMA = (
    "file_id bigint, sname array<string>, lattg array<double>, lontg array<double>"
)
MATRIX_ROWS_SCHEMA = "file_id bigint, t double, sltg array<double>"
THRESHOLD_LIST_SCHEMA = "entry_id bigint, station_name string, threshold double"
THRESHOLD_FIELDS_SCHEMA = (
    "field_id bigint, file_id bigint, field_name string, "
    "cells array<array<string>>, codes array<array<int>>"
)
TREE_PARAMS_SCHEMA = (
    "max_depth int, min_child_weight double, subsample double, colsample_bytree double, "
    "eta double, gamma double, reg_lambda double, reg_alpha double, max_delta_step double"
)
SEARCH_TRIALS_SCHEMA = (
    f"trial_id bigint, params struct<{TREE_PARAMS_SCHEMA}>, val_logloss array<double>"
)
TRIAL_SCORES_SCHEMA = (
    "trial_id bigint, station string, future_start string, label tinyint, prob double"
)
MODEL_BUNDLES_SCHEMA = (
    "bundle_id bigint, model_type string, hist_days int, future_days int, "
    "per_day_features array<string>, station_names array<string>, calib_bias double"
)
TREES_SCHEMA = (
    "model_no int, tree_id bigint, nodes array<struct<"
    "feature int, split_value float, go_less int, go_else int, go_missing int, leaf double>>"
)

TABLE_SCHEMAS = {
    "gauge_readings": READINGS_SCHEMA,
    "scoring_readings": READINGS_SCHEMA,
    "reading_revisions": REVISIONS_SCHEMA,
    "reading_feed": f"received_at timestamp_ntz, {READINGS_SCHEMA}",
    "forecast_requests": REQUESTS_SCHEMA,
    "matrix_files": MATRIX_FILES_SCHEMA,
    "matrix_rows": MATRIX_ROWS_SCHEMA,
    "flood_thresholds": THRESHOLD_LIST_SCHEMA,
    "threshold_fields": THRESHOLD_FIELDS_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "trial_scores": TRIAL_SCORES_SCHEMA,
    "model_bundles": MODEL_BUNDLES_SCHEMA,
    "bundle_trees": f"bundle_id bigint, {TREES_SCHEMA}",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
