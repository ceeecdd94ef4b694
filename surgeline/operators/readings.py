"""The long-format readings schema shared by all jobs: one row per station and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_date

from surgeline.functions.numbers import as_column, known

MEASURES = ("latitude", "longitude", "sea_level")
READING_COLUMNS = ("time", "station_name", *MEASURES)
DAY_KEY = ["station_name", "date"]
READING_KEY = ["station_name", "time"]

# A reading with a null station or timestamp cannot be assigned to a time series.
HAS_STATION_AND_TIME = "station_name IS NOT NULL AND time IS NOT NULL"


def as_readings(
    series: DataFrame,
    key: Column | str,
    time: Column | str,
    value: Column | str,
    latitude: Column | str | None = None,
    longitude: Column | str | None = None,
) -> DataFrame:
    """Convert any keyed time series to the readings schema so that all operators can use it."""
    measures = (
        lit(None) if column is None else column
        for column in (latitude, longitude, value)
    )
    return series.select(
        as_column(time).cast("timestamp_ntz"),
        as_column(key).cast("string"),
        *(as_column(measure).cast("double") for measure in measures),
    ).toDF(*READING_COLUMNS)


def nan_to_null(readings: DataFrame) -> DataFrame:
    """Replace NaN sea levels and coordinates with null."""
    return readings.withColumns({name: known(name) for name in MEASURES})


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a station and a timestamp, with NaN measures replaced by null."""
    return nan_to_null(readings.filter(HAS_STATION_AND_TIME))


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a null station or timestamp, which ``filter_valid_readings`` drops."""
    return readings.filter(f"NOT ({HAS_STATION_AND_TIME})")


def valid_readings_with_date(readings: DataFrame) -> DataFrame:
    """Return valid readings with a calendar ``date`` column added."""
    return filter_valid_readings(readings).withColumn("date", to_date("time"))
