"""Aggregate readings to one row per station and day. Days without readings get no row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from surgeline.operators.grouping import clamp_mean_sql, summarize
from surgeline.operators.readings import DAY_KEY, valid_readings_with_date, nan_to_null

LEVEL_STATISTICS = ("sea_level", "sea_level_max", "sea_level_min", "sea_level_std")
ROLLUP_COLUMNS = (*DAY_KEY, *LEVEL_STATISTICS, "latitude", "longitude")

LEVEL_AGGREGATES = (
    "count(sea_level) AS n_levels",
    f"{clamp_mean_sql('avg(sea_level)', 'min(sea_level)', 'max(sea_level)')} AS sea_level",
    "max(sea_level) AS sea_level_max",
    "min(sea_level) AS sea_level_min",
    "coalesce(stddev_samp(sea_level), 0) AS sea_level_std",
)


def position_aggregates_sql(over: str = "") -> tuple[str, ...]:
    """Return SQL for each coordinate's earliest non-null value, taking the smallest on ties."""
    return tuple(
        f"(min(if({name} IS NULL, NULL, struct(time, {name}))) {over}).{name} AS {name}"
        for name in ("latitude", "longitude")
    )


def daily_levels(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, max, min and stddev of non-null levels per station and day."""
    return summarize(valid_readings_with_date(readings), DAY_KEY, *LEVEL_AGGREGATES)


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Compute the ``daily_levels`` statistics and the earliest position per station and day."""
    return merge_daily_partials(compute_daily_partials(readings)).select(
        *ROLLUP_COLUMNS
    )


def compute_daily_partials(
    readings: DataFrame,
    per_time: bool = False,
    apart: Sequence[str] = (),
    keep_null_keys: bool = False,
) -> DataFrame:
    """Compute partial aggregates per station, day and position for ``merge_daily_partials``.

    Selecting the earliest position requires a sort-based aggregate. Gauges rarely move, so grouping
    by position first lets a hash aggregate do most of the work and leaves about one row per day
    to sort. Partials from separate batches of readings can also be merged.

    Args:
        per_time: Also group by timestamp, so that individual timestamps can be replaced.
        apart: Additional columns of the readings to group by.
        keep_null_keys: Keep readings with a null station or time, in partials with the same nulls.
    """
    if keep_null_keys:
        dated_readings = nan_to_null(readings).withColumn("date", to_date("time"))
    else:
        dated_readings = valid_readings_with_date(readings)
    time_key = [expr("time AS moment")] if per_time else []
    return summarize(
        dated_readings,
        [*DAY_KEY, "latitude", "longitude", *time_key, *apart],
        "min(time) AS time",
        "count(*) AS n_rows",
        "count(sea_level) AS n",
        "sum(sea_level) AS total",
        "min(sea_level) AS lowest",
        "max(sea_level) AS highest",
        "var_pop(sea_level) AS variance",
    ).drop("moment")


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Merge each day's partial aggregates into the ``daily_rollup`` columns and ``n_readings``."""
    return summarize(partials, DAY_KEY, *merge_partials_sql())


def merge_partials_sql(over: str = "") -> tuple[str, ...]:
    """Return SQL for the ``merge_daily_partials`` aggregates, optionally ``over`` a window."""
    n = f"sum(n) {over}"
    min_level = f"min(lowest) {over}"
    max_level = f"max(highest) {over}"
    mean = f"try_divide(sum(total) {over}, {n})"
    partial_mean = "try_divide(total, n)"
    # Sum n * (partial_mean - mean)^2 using co-moments to avoid cancellation at large levels.
    between_squares = f"regr_sxy(total, {partial_mean}) {over} - {mean} * regr_sxy(n, {partial_mean}) {over}"
    sum_squares = f"greatest(sum(n * variance) {over} + {between_squares}, 0)"
    return (
        f"sum(n_rows) {over} AS n_readings",
        f"{clamp_mean_sql(mean, min_level, max_level)} AS sea_level",
        f"{max_level} AS sea_level_max",
        f"{min_level} AS sea_level_min",
        f"if({max_level} > {min_level}, sqrt({sum_squares} / ({n} - 1)), 0) AS sea_level_std",
        *position_aggregates_sql(over),
    )
