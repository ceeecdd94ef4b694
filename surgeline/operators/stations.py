"""Data quality checks on the station names and coordinates that identify gauges to the model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collate

from surgeline.functions.numbers import known
from surgeline.functions.text import strip
from surgeline.operators.floods import get_official_thresholds
from surgeline.operators.grouping import summarize
from surgeline.operators.readings import filter_valid_readings
from surgeline.operators.series import SERIES_WINDOW, FULL_SERIES_WINDOW
from surgeline.session import scratch_table

EARTH_RADIUS_KM = 6371.0088


def find_station_aliases(
    readings: DataFrame, threshold_entries: DataFrame
) -> DataFrame:
    """Report aliases of the same gauge and missed threshold matches for each station name.

    All jobs match names exactly. This check treats names as aliases if they differ only in padding,
    case or Unicode form. ``usual_name`` is the one of ``n_spellings`` aliases with the most
    readings, with ties going to the first in sort order. If the threshold list matches an alias but
    not the exact name, ``listed_name`` and ``missed_threshold`` come from the last such entry.
    """
    name_counts = summarize(
        filter_valid_readings(readings), ["station_name"], "count(*) AS n_readings"
    )
    name_counts = scratch_table(name_counts).withColumn(
        "gauge", _normalize_name("station_name")
    )
    gauges = summarize(
        name_counts,
        ["gauge"],
        "min(struct(-n_readings, station_name)).station_name AS usual_name",
        "count(*) AS n_spellings",
    )
    latest_entries = summarize(
        threshold_entries.withColumns(
            {"name": strip("station_name"), "threshold": known("threshold")}
        ),
        [_normalize_name("station_name").alias("gauge")],
        "max_by(struct(name, threshold), entry_id) AS entry",
    )
    listed_names = get_official_thresholds(threshold_entries).selectExpr(
        "station_name", "true AS is_listed"
    )
    return (
        name_counts.join(gauges, "gauge")
        .join(latest_entries, "gauge", "left")
        .join(listed_names, "station_name", "left")
        .selectExpr(
            "station_name",
            "n_readings",
            "usual_name",
            "n_spellings",
            "if(is_listed, NULL, entry.name) AS listed_name",
            "if(is_listed, NULL, entry.threshold) AS missed_threshold",
        )
    )


def detect_gauge_moves(daily: DataFrame) -> DataFrame:
    """Return the days on which a station's coordinates differ from its last known position.

    Coordinates are model inputs, so a data error affects forecasts as much as a real relocation.
    The great-circle ``distance_km`` and the new position's duration ``n_days`` help distinguish
    the two. Days with a missing coordinate are skipped.
    """
    positions = daily.dropna(subset=["latitude", "longitude"]).selectExpr(
        "station_name",
        "date",
        f"lag(latitude) OVER {SERIES_WINDOW} AS from_latitude",
        f"lag(longitude) OVER {SERIES_WINDOW} AS from_longitude",
        "latitude",
        "longitude",
        f"count(*) OVER {FULL_SERIES_WINDOW} - row_number() OVER {SERIES_WINDOW} + 1 AS days_left",
    )
    haversine = """
        pow(sin(radians(latitude - from_latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(from_latitude))
          * pow(sin(radians(longitude - from_longitude) / 2), 2)"""
    return positions.filter(
        "latitude != from_latitude OR longitude != from_longitude"
    ).selectExpr(
        "* EXCEPT (days_left)",
        f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(greatest({haversine}, 0), 1))) AS distance_km",
        f"days_left - lead(days_left, 1, 0) OVER {SERIES_WINDOW} AS n_days",
    )


def _normalize_name(column: str) -> Column:
    return collate(strip(column), "UNICODE_CI")
