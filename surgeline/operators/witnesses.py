"""Event-time watermarks that determine when a station-day is closed.

A reading's watermark is its timestamp minus the allowed lateness. It counts toward closing only the
last ``BUCKET_DAYS`` days that ended by then, so a clock that is years ahead cannot close the current
day. Watermark state is monotonic and independent of input order, duplicates and batching.
"""

from collections.abc import Iterator
from datetime import timedelta
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from surgeline.functions.dates import interval_sql
from surgeline.operators.grouping import summarize
from surgeline.operators.readings import DAY_KEY

BUCKET_DAYS = 30
# Minimum number of stations needed to outvote one with clock skew.
QUORUM = 3
BUCKET_KEY = ["station_name", "span"]
BUCKET_START_SQL = f"date_from_unix_date(span * {BUCKET_DAYS})"
_BATCHES_PER_CHUNK = 32


def compute_watermark_bounds(readings: DataFrame, lateness: timedelta) -> DataFrame:
    """Return the first two and last two distinct watermark ``times`` per station and bucket.

    Watermarks are timestamps minus ``lateness``, and each bucket (``span``) covers ``BUCKET_DAYS``.
    The watermarks that can close a day lie at the end of one bucket and the start of the next, so
    these four bounds determine exactly whether the day has zero, one or several of them.
    """
    watermarks = readings.selectExpr(
        "station_name", f"time - {interval_sql(lateness)} AS time"
    )
    # Pre-aggregate by hour to bound task memory, even for the highest-frequency gauge.
    hourly = _aggregate_boundary_times(
        _drop_interior_times(watermarks), "unix_date(date(time)) * 24L + hour(time)"
    )
    return merge_watermark_bounds(hourly)


def merge_watermark_bounds(bounds: DataFrame) -> DataFrame:
    """Merge partial watermark bounds, as if they had been computed over all readings at once."""
    watermarks = bounds.selectExpr("station_name", "explode(times) AS time")
    return _aggregate_boundary_times(watermarks, _bucket_sql("date(time)"))


def get_required_buckets(days: DataFrame) -> DataFrame:
    """Return the buckets (``span``) that ``filter_closed_days`` needs for each input ``date``."""
    bucket = _bucket_sql("date")
    return days.selectExpr(f"explode(sequence({bucket} - 1, {bucket} + 1)) AS span")


def filter_closed_days(days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the keys of the station-days that are closed.

    A day closes once its station has two watermarks in the following ``BUCKET_DAYS``. For a gauge
    that has stopped reporting, a network quorum applies: at least ``QUORUM`` stations must have
    such a watermark, and their count must exceed half the number of stations active in the
    ``BUCKET_DAYS`` up to that day.
    """
    watermarks = bounds.selectExpr("station_name", "explode(times) AS time").selectExpr(
        "station_name", "date(time) AS date", "true AS is_witness"
    )
    window_spec = "PARTITION BY station_name ORDER BY unix_date(date)"
    lookahead = f"({window_spec} RANGE BETWEEN 1 FOLLOWING AND {BUCKET_DAYS} FOLLOWING)"
    candidates = days.selectExpr(*DAY_KEY, "false AS is_witness").distinct()
    station_counts = candidates.union(watermarks).selectExpr(
        "*", f"count_if(is_witness) OVER {lookahead} AS n_witnesses"
    )

    range_start = f"greatest(lag(date) OVER ({window_spec}), date - {BUCKET_DAYS})"
    votes = (
        watermarks.selectExpr("date", f"datediff(date, {range_start}) AS n_days")
        .filter("n_days > 0")
        .selectExpr("date", "explode(sequence(1, n_days)) AS back")
        .selectExpr(f"stack(2, date - back, true, date - back + {BUCKET_DAYS}, false)")
        .toDF("date", "is_past")
    )
    network_counts = summarize(
        votes,
        ["date"],
        "count_if(is_past) AS n_past",
        "count_if(NOT is_past) AS n_heard",
    )
    is_closed = f"n_witnesses > 1 OR (n_past >= {QUORUM} AND 2 * n_past > n_heard)"
    # Safe to broadcast: the network counts have only one row per date.
    day_counts = station_counts.filter("NOT is_witness").join(
        broadcast(network_counts), "date", "left"
    )
    return day_counts.filter(is_closed).select(DAY_KEY)


def _bucket_sql(date_sql: str) -> str:
    return f"int(floor(unix_date({date_sql}) / {BUCKET_DAYS}))"


def _drop_interior_times(watermarks: DataFrame) -> DataFrame:
    """Drop timestamps that cannot be bucket bounds on the map side, before any shuffle."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, batched(filter(len, batches), _BATCHES_PER_CHUNK)
        ):
            station_indices = batch["station_name"].dictionary_encode("encode").indices
            station, bucket, time = (
                values.cast(pa.int64()).fill_null(-(2**31)).to_numpy()
                for values in (station_indices, batch["span"], batch["time"])
            )
            group_key = (station << 32) + bucket
            order = np.lexsort((time, group_key))
            order = order[
                np.append(True, (np.diff(group_key[order]) | np.diff(time[order])) != 0)
            ]
            is_interior = np.zeros(len(order), bool)
            is_interior[2:-2] = group_key[order[:-4]] == group_key[order[4:]]
            yield batch.take(order[~is_interior]).drop_columns("span")

    bucketed = watermarks.selectExpr("*", f"{_bucket_sql('date(time)')} AS span")
    return bucketed.mapInArrow(prune_batches, watermarks.schema)


def _aggregate_boundary_times(watermarks: DataFrame, bucket: str) -> DataFrame:
    group_cols = ["station_name", expr(f"{bucket} AS span")]
    times = summarize(watermarks, group_cols, "sort_array(collect_set(time)) AS times")
    bounds_sql = (
        "filter(times, (time, place) -> place < 2 OR place >= size(times) - 2) AS times"
    )
    return times.selectExpr(*BUCKET_KEY, bounds_sql)
