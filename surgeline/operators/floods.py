"""Resolve flood thresholds and find the days and episodes that exceed them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, isnull

from surgeline.functions.numbers import known
from surgeline.functions.text import strip
from surgeline.operators.features import attach_station_stats, station_stats
from surgeline.operators.grouping import summarize
from surgeline.operators.quantiles import exact_median
from surgeline.operators.series import SERIES_WINDOW
from surgeline.session import materialize, scratch_table

# Stations without an official threshold use their mean plus this many standard deviations.
FALLBACK_STD_MULTIPLIER = 1.5
# The daily columns required to compute thresholds and flood flags.
FLAG_INPUT_COLUMNS = ["station_name", "date", "sea_level", "sea_level_max"]


def get_official_thresholds(entries: DataFrame) -> DataFrame:
    """Return the last entry's ``threshold`` per trimmed station name, even if it is null."""
    cleaned = entries.withColumns(
        {"station_name": strip("station_name"), "threshold": known("threshold")}
    )
    return summarize(
        cleaned, ["station_name"], "max_by(threshold, entry_id) AS threshold"
    )


def fallback_threshold(
    stats: DataFrame, std_multiplier: float = FALLBACK_STD_MULTIPLIER
) -> DataFrame:
    """Add a threshold derived from station statistics; null with fewer than two daily means."""
    return stats.selectExpr(
        "*",
        f"if(n_known_days > 1, st_mean + {std_multiplier}D * st_std, NULL) AS fallback_threshold",
    )


def resolve_thresholds(daily: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Return each station's threshold ``thr_used`` and its ``source``.

    Stations in ``entries`` use their 'official' threshold and all others use their 'fallback'. If
    the selected threshold is null, the 'median' of all stations' daily means is used instead.
    """
    thresholds = resolve_thresholds_with_stats(materialize(daily), entries)
    return thresholds.select("station_name", "thr_used", "source")


def resolve_thresholds_with_stats(
    daily: DataFrame,
    entries: DataFrame | None,
    store: Callable[[DataFrame], DataFrame] = scratch_table,
) -> DataFrame:
    """Return the columns of ``resolve_thresholds`` together with the ``station_stats``.

    ``daily`` should be cheap to rescan, as the exact median takes several passes over it. The
    median is skipped if a metric observed while writing the stations shows that none needs it.

    Args:
        store: Writes the stations before the median is filled in, and returns the stored DataFrame.
    """
    null_count_observation = Observation()
    thresholds = add_station_thresholds(station_stats(daily), entries)
    stations = store(
        thresholds.observe(
            null_count_observation, count_if(isnull("thr_used")).alias("n")
        )
    )
    median = (
        exact_median(daily, "sea_level")
        if null_count_observation.get.get("n", 1)
        else None
    )
    return stations if median is None else stations.fillna(median, "thr_used")


def add_station_thresholds(stats: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Add ``thr_used`` (null where the median is needed) and ``source`` to station statistics."""
    threshold_sql = "if(listed, threshold, fallback_threshold)"
    source_sql = (
        f"if({threshold_sql} IS NULL, 'median', if(listed, 'official', 'fallback'))"
    )
    candidates = fallback_threshold(_join_official_thresholds(stats, entries))
    return candidates.selectExpr(
        *stats.columns, f"{threshold_sql} AS thr_used", f"{source_sql} AS source"
    )


def flag_floods(daily: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Add station statistics, the columns of ``resolve_thresholds`` and ``flood`` to each day."""
    daily = materialize(daily)
    thresholds = resolve_thresholds_with_stats(daily, entries).select(
        "station_name", "thr_used", "source"
    )
    return flag_exceedance(attach_station_stats(daily.join(thresholds, "station_name")))


def flag_exceedance(days: DataFrame) -> DataFrame:
    """Add ``flood``, which is 1 if the day's maximum level is strictly above its ``thr_used``."""
    return days.selectExpr("*", "if(sea_level_max > thr_used, 1Y, 0Y) AS flood")


def find_flood_episodes(flagged: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive flood dates, with its peak."""
    runs = flagged.filter("flood = 1").selectExpr(
        "*", f"unix_date(date) - row_number() OVER {SERIES_WINDOW} AS run"
    )
    return summarize(
        runs,
        ["station_name", "run"],
        "min(date) AS start_date",
        "max(date) AS end_date",
        "int(count(*)) AS n_days",
        "max(sea_level_max) AS peak_level",
        "min(struct(-sea_level_max, date)).date AS peak_date",
        "max(thr_used) AS thr_used",
    ).drop("run")


def threshold_sensitivity(
    daily: DataFrame, entries: DataFrame, std_multipliers: Sequence[float]
) -> DataFrame:
    """Compare fallback and official flood days for each listed station and multiplier ``k``."""
    official = (
        get_official_thresholds(entries)
        .dropna()
        .withColumnRenamed("threshold", "official")
    )
    days = attach_station_stats(daily.join(official, "station_name"))
    multipliers_sql = ", ".join(f"{k}D" for k in std_multipliers)
    comparison = (
        days.filter("n_known_days > 1 AND sea_level IS NOT NULL")
        .selectExpr("*", f"explode(array({multipliers_sql})) AS k")
        .selectExpr("*", "st_mean + k * st_std AS fallback")
    )
    return summarize(
        comparison,
        ["station_name", "k"],
        "max(official) AS official",
        "max(fallback) AS fallback",
        "count(*) AS n_days",
        "count_if(sea_level_max > official) AS n_official",
        "count_if(sea_level_max > fallback) AS n_fallback",
        "count_if(sea_level_max > greatest(official, fallback)) AS n_both",
    )


def _join_official_thresholds(df: DataFrame, entries: DataFrame | None) -> DataFrame:
    if entries is None:
        return df.selectExpr("*", "double(NULL) AS threshold", "false AS listed")
    official = get_official_thresholds(entries).selectExpr("*", "true AS listed")
    return df.join(official, "station_name", "left")
