"""Profile each station's raw readings to check data quality before training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from surgeline.operators.grouping import summarize
from surgeline.operators.readings import DAY_KEY, READING_KEY, nan_to_null
from surgeline.operators.series import PRECEDING_DAYS_WINDOW, INTRADAY_WINDOW


def station_coverage(readings: DataFrame) -> DataFrame:
    """Report date range, duplicates, missing levels, absent/empty days and longest gap by station.

    Gaps within a day and gaps between days are computed separately, so no task has to process a
    station's full history of readings.
    """
    timestamp_stats = summarize(
        nan_to_null(readings.filter("station_name IS NOT NULL")),
        READING_KEY,
        "count(*) AS n_rows",
        "count(sea_level) AS n_levels",
        "if(count(sea_level) > 0, time, NULL) AS observed",
    ).withColumn("date", to_date("time"))
    intraday_gap = (
        f"observed - lag(observed) IGNORE NULLS OVER {INTRADAY_WINDOW} AS gap"
    )
    daily_stats = summarize(
        timestamp_stats.selectExpr("*", intraday_gap),
        DAY_KEY,
        "sum(n_rows) AS n_rows",
        "sum(n_levels) AS n_levels",
        "count(*) AS n_times",
        "min(observed) AS first_observed",
        "max(observed) AS last_observed",
        "max(gap) AS gap",
    )
    cross_day_gap = f"first_observed - max(last_observed) OVER {PRECEDING_DAYS_WINDOW} AS gap_before"
    longest_gap_seconds = (
        "double(CAST(max(greatest(gap, gap_before)) AS DECIMAL(20, 6)))"
    )
    return summarize(
        daily_stats.selectExpr("*", cross_day_gap),
        ["station_name"],
        "sum(n_rows) AS n_rows",
        "sum(if(date IS NULL, n_rows, 0)) AS n_untimed",
        "sum(if(date IS NULL, 0, n_rows - n_levels)) AS n_missing",
        "sum(if(date IS NULL, 0, n_rows - n_times)) AS n_repeats",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "count(date) AS n_days",
        "coalesce(datediff(max(date), min(date)) + 1 - count(date), 0) AS n_absent_days",
        "count_if(date IS NOT NULL AND n_levels = 0) AS n_empty_days",
        f"{longest_gap_seconds} / 3600 AS longest_gap_hours",
    )
