"""Jobs that ingest raw inputs into tables and export the archive. Reruns overwrite the output."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from surgeline import files
from surgeline.operators.daily import daily_rollup
from surgeline.operators.features import daily_features
from surgeline.operators.grouping import summarize
from surgeline.operators.ordering import order_series
from surgeline.operators.readings import (
    READING_COLUMNS,
    filter_valid_readings,
    filter_invalid_readings,
)
from surgeline.operators.threshold_files import extract_thresholds
from surgeline.plans.inputs import read_matrix_readings
from surgeline.session import scratch_scope
from surgeline.sources.csv_files import load_csv
from surgeline.sources.schemas import READINGS_SCHEMA
from surgeline.sources.tables import Table

log = logging.getLogger(__name__)

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
FILES_PER_FOLDER = 100_000


def ingest_csv(
    spark: SparkSession, path: str, out_dir: str, multiline: bool = False
) -> DataFrame:
    """Load CSV readings into the ``readings`` table without gap filling, and return it.

    Malformed records and rows without a station or a parseable timestamp go to the ``quarantine``
    table, along with their source. The ``faulty_readings`` table lists all parse failures,
    including unparseable sea levels.
    """
    with scratch_scope(spark):
        raw_readings = load_csv(
            path, READINGS_SCHEMA, multiline, Table(spark, f"{out_dir}/faulty_readings")
        )
        Table(spark, f"{out_dir}/quarantine").replace(
            filter_invalid_readings(raw_readings)
        )
        valid_readings = filter_valid_readings(raw_readings).select(*READING_COLUMNS)
        return Table(spark, f"{out_dir}/readings").replace(valid_readings)


def ingest_matrix(spark: SparkSession, matrix_dir: str, out_dir: str) -> DataFrame:
    """Load all matrix files into the gap-filled ``readings`` table, and return it."""
    with scratch_scope(spark):
        filled = read_matrix_readings(spark, matrix_dir).select(
            *READING_COLUMNS, "source"
        )
        return Table(spark, f"{out_dir}/readings", dense=True).replace(filled)


def ingest_thresholds(fields: DataFrame, out_dir: str) -> DataFrame:
    """Extract threshold files into the ``thresholds`` table, and return it.

    The ``stations_per_file`` table records the number of stations loaded from each file, or 0 if
    the file had no usable pair of fields.
    """
    spark = fields.sparkSession
    thresholds = Table(spark, f"{out_dir}/thresholds").replace(
        extract_thresholds(fields)
    )
    all_files = thresholds.unionByName(
        fields.select("file_id"), allowMissingColumns=True
    )
    report = Table(spark, f"{out_dir}/stations_per_file")
    report.replace(
        summarize(all_files, ["file_id"], "count(station_name) AS n_stations")
    )
    log.info("The number of stations loaded from each file is in %s", report.path)
    return thresholds


def store_daily_features(readings: DataFrame, features: Table) -> DataFrame:
    """Compute daily features per station, overwrite the ``features`` table, and return it."""
    return features.replace(daily_features(daily_rollup(readings)))


def export_ordered_series(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet files whose names sort in station and time order."""
    ordered = order_series(readings)
    writer = ordered.write
    if ordered.rdd.getNumPartitions() > FILES_PER_FOLDER:
        folder_sql = f"format_string('%04d', spark_partition_id() DIV {FILES_PER_FOLDER}) AS folder"
        with_folder = ordered.selectExpr("*", folder_sql).sortWithinPartitions(
            "folder", "position"
        )
        writer = with_folder.write.partitionBy("folder")
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    writer.option("maxRecordsPerFile", 0).parquet(staging_path)
    files.replace_with_backup(readings.sparkSession, staging_path, path)
    return (
        readings.sparkSession.read.schema(ordered.schema).parquet(path).drop("folder")
    )
