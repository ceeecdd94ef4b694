"""Detect spikes and stuck gauges, and count the false flood days they cause.

A window over a station's full series would put a high-volume gauge into a single task. Instead,
each day is split into constant-level segments independently, and only its first and last segments
go through a per-station window to be linked to their neighbours across day boundaries.
"""

from pyspark.sql import DataFrame

from surgeline.operators.grouping import summarize
from surgeline.operators.readings import DAY_KEY, READING_KEY, filter_valid_readings
from surgeline.operators.series import INTRADAY_WINDOW
from surgeline.session import materialize

# A spike is over SPIKE_METRES above or below both neighbours, which are at most SPIKE_HOURS apart.
SPIKE_METRES, SPIKE_HOURS = 1, 6
# Minimum number of consecutive equal levels, and minimum duration, for a gauge to count as stuck.
STUCK_POINTS, STUCK_HOURS = 4, 12

_SEGMENT_WINDOW_SPEC = "PARTITION BY station_name ORDER BY start_time"
_FAULT_KIND_SQL = f"""
    CASE WHEN n_points >= {STUCK_POINTS} AND end_time - start_time >= INTERVAL {STUCK_HOURS} HOURS
             THEN 'stuck'
         WHEN n_points = 1 AND next_time - last_time <= INTERVAL {SPIKE_HOURS} HOURS
             AND (least(sea_level - last_level, sea_level - next_level) > {SPIKE_METRES}
                  OR least(last_level - sea_level, next_level - sea_level) > {SPIKE_METRES})
             THEN 'spike' END AS kind"""
_RUN_COLUMNS = ("start_time", "end_time", "n_points", "sea_level")
_NEIGHBOUR_COLUMNS = ("last_time", "last_level", "next_time", "next_level")


def detect_sensor_faults(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per 'spike' or 'stuck' run in each station's points.

    A point is a timestamp with its maximum non-null level. ``n_false_flood_days`` counts the dates
    on which the fault exceeds the station's threshold and no valid point does. These false floods
    corrupt the labels of the preceding two weeks.

    Args:
        thresholds: Each station's ``thr_used``.
    """
    segments = materialize(_find_candidate_segments(readings))
    columns = (*DAY_KEY, *_RUN_COLUMNS, "kind", "inner_peak")
    edge_segments = _link_segments_across_days(segments.filter("is_edge")).selectExpr(
        "*", _FAULT_KIND_SQL
    )
    classified = (
        segments.filter("NOT is_edge")
        .select(*columns)
        .union(edge_segments.select(*columns))
    )
    valid_peak_sql = (
        "max(if(kind IS NULL, sea_level, NULL)) OVER (PARTITION BY station_name, date)"
    )
    faults = (
        classified.selectExpr(
            "*", f"greatest(inner_peak, {valid_peak_sql}) AS sound_peak"
        )
        .filter("kind IS NOT NULL")
        .join(thresholds, "station_name")
    )
    return summarize(
        faults,
        ["station_name", "start_time", "end_time", "kind", "n_points", "sea_level"],
        "count_if(sea_level > thr_used AND (sound_peak > thr_used) IS NOT TRUE)"
        " AS n_false_flood_days",
    )


def _find_candidate_segments(readings: DataFrame) -> DataFrame:
    """Return each day's edge segments and interior faults, with the ``inner_peak`` of the rest."""
    non_null_readings = filter_valid_readings(readings).filter("sea_level IS NOT NULL")
    points = (
        summarize(non_null_readings, READING_KEY, "max(sea_level) AS sea_level")
        .selectExpr("*", "date(time) AS date")
        .selectExpr("*", *_neighbours_sql(INTRADAY_WINDOW, "time", "time"))
        .selectExpr(
            "*",
            f"count_if(NOT sea_level <=> last_level) OVER {INTRADAY_WINDOW} AS number",
        )
    )
    segments = summarize(
        points,
        [*DAY_KEY, "number", "sea_level"],
        "min(time) AS start_time",
        "max(time) AS end_time",
        "count(*) AS n_points",
        "bool_or(last_time IS NULL OR next_time IS NULL) AS is_edge",
        *(f"max({name}) AS {name}" for name in _NEIGHBOUR_COLUMNS),
    ).selectExpr("*", _FAULT_KIND_SQL)
    is_candidate = "is_edge OR kind IS NOT NULL"
    peak_sql = f"max(if({is_candidate}, NULL, sea_level)) OVER (PARTITION BY station_name, date)"
    return segments.selectExpr("*", f"{peak_sql} AS inner_peak").filter(is_candidate)


def _link_segments_across_days(edge_segments: DataFrame) -> DataFrame:
    """Return each edge segment with its neighbours and the extent of the run it belongs to."""
    linked = edge_segments.selectExpr(
        "*",
        *_neighbours_sql(
            f"({_SEGMENT_WINDOW_SPEC})", "end_time", "start_time", "edge_"
        ),
    )
    continues_run = "number = 1 AND sea_level <=> edge_last_level"
    over_run = "OVER (PARTITION BY station_name, run)"
    runs = linked.selectExpr(
        "*", f"count_if(NOT ({continues_run})) OVER ({_SEGMENT_WINDOW_SPEC}) AS run"
    )
    return runs.selectExpr(
        *DAY_KEY,
        "sea_level",
        "inner_peak",
        f"min(start_time) {over_run} AS start_time",
        f"max(end_time) {over_run} AS end_time",
        f"sum(n_points) {over_run} AS n_points",
        *(f"coalesce({name}, edge_{name}) AS {name}" for name in _NEIGHBOUR_COLUMNS),
    )


def _neighbours_sql(
    window: str, end_column: str, start_column: str, prefix: str = ""
) -> list[str]:
    return [
        f"lag({end_column}) OVER {window} AS {prefix}last_time",
        f"lag(sea_level) OVER {window} AS {prefix}last_level",
        f"lead({start_column}) OVER {window} AS {prefix}next_time",
        f"lead(sea_level) OVER {window} AS {prefix}next_level",
    ]
