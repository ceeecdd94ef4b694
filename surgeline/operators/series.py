"""SQL window specifications for a station's daily series, plus one for intraday readings.

Frames are row-based, so a missing date extends a frame's date range instead of reducing its size.
All daily windows use the same partitioning and ordering, so they share one shuffle and one sort.
"""

from pyspark.sql import DataFrame

from surgeline.session import get_parallelism

_SERIES_WINDOW_SPEC = "PARTITION BY station_name ORDER BY date"

SERIES_WINDOW = f"({_SERIES_WINDOW_SPEC})"
FULL_SERIES_WINDOW = (
    f"({_SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
PRECEDING_DAYS_WINDOW = (
    f"({_SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
INTRADAY_WINDOW = "(PARTITION BY station_name, date ORDER BY time)"


def repartition_by_station(days: DataFrame) -> DataFrame:
    """Repartition by station into a fixed number of partitions, which the windows then reuse.

    Otherwise Spark would coalesce these narrow rows into a few partitions, even though the features
    and histories derived from them are many times larger.
    """
    return days.repartition(get_parallelism(days.sparkSession), "station_name")


def trailing_window(size: int) -> str:
    """Return a window over the current day and the preceding ``size - 1`` days."""
    return lookback_window(0, size)


def lookahead_window(offset: int, size: int) -> str:
    """Return a window of ``size`` days starting ``offset`` days after the current day."""
    return f"({_SERIES_WINDOW_SPEC} ROWS BETWEEN {offset} FOLLOWING AND {offset + size - 1} FOLLOWING)"


def lookback_window(offset: int, size: int) -> str:
    """Return a window of ``size`` days ending ``offset`` days before the current day."""
    return f"({_SERIES_WINDOW_SPEC} ROWS BETWEEN {offset + size - 1} PRECEDING AND {offset} PRECEDING)"
