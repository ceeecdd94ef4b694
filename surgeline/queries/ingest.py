"""Ingestion, cleaning and profiling of the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from surgeline.operators import (
    arrivals,
    coverage,
    gaps,
    matrix,
    quantiles,
    threshold_files,
)
from surgeline.operators.daily import daily_levels
from surgeline.plans import ingest
from surgeline.session import create_scratch_dir
from surgeline.sources.schemas import read_input

HIGH_WATER_PERMILLES = (500, 900, 990, 999)
ALLOWED_LATENESS_HOURS = (1, 6, 24, 48, 168)


def audit_matrix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each matrix file's time range and counts of timestamp and row-length errors."""
    return matrix.audit_files(*_load_matrices(spark, data_dir))


def unpivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matrices into long-format readings with coordinates, keeping missing values."""
    return matrix.unpivot_stations(*_load_matrices(spark, data_dir))


def ingest_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the gap-filled readings from all matrix files."""
    return ingest.ingest_matrix(spark, data_dir, out_dir or create_scratch_dir(spark))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sea levels in the gauge readings and record the source of each value."""
    readings = read_input(spark, data_dir, "gauge_readings")
    return gaps.fill_gaps(readings).select(
        "station_name", "time", "sea_level", "source"
    )


def export_ordered_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the gauge readings sorted by station and time, with global row numbers."""
    readings = read_input(spark, data_dir, "gauge_readings")
    return ingest.export_ordered_series(
        readings, f"{out_dir or create_scratch_dir(spark)}/series"
    )


def normalize_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and trim the threshold files' name fields, returning one row per entry."""
    fields = threshold_files.name_fields(
        read_input(spark, data_dir, "threshold_fields")
    )
    return fields.selectExpr(
        "field_id", "file_id", "posexplode(names) AS (position, station_name)"
    )


def normalize_threshold_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each threshold value field into a numeric array, empty if any cell fails to parse."""
    fields = threshold_files.value_fields(
        read_input(spark, data_dir, "threshold_fields")
    )
    return fields.select("field_id", "file_id", "thresholds")


def extract_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and write the threshold for each file and station, with its source field names."""
    fields = read_input(spark, data_dir, "threshold_fields")
    return ingest.ingest_thresholds(fields, out_dir or create_scratch_dir(spark))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's date range, duplicates, missing levels and days, and longest gap."""
    return coverage.station_coverage(read_input(spark, data_dir, "gauge_readings"))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data each station would drop at an allowed lateness of an hour to a week."""
    return arrivals.lateness_sweep(
        read_input(spark, data_dir, "reading_feed"), ALLOWED_LATENESS_HOURS
    )


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median and high-water quantiles as candidate thresholds."""
    readings = read_input(spark, data_dir, "gauge_readings")
    return quantiles.station_quantiles(readings, HIGH_WATER_PERMILLES)


def approx_fallback_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-pass estimates of the fallback medians for missing levels and thresholds."""
    readings = read_input(spark, data_dir, "gauge_readings")

    def estimate_median(population: str, levels: DataFrame) -> DataFrame:
        median = quantiles.approx_median(levels, "sea_level")
        return median.selectExpr(f"'{population}' AS population", "*")

    return estimate_median(
        "filled_readings", gaps.fill_gaps(readings, use_median=False)
    ).union(estimate_median("daily_means", daily_levels(readings)))


def _load_matrices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "matrix_files"), read_input(
        spark, data_dir, "matrix_rows"
    )
