"""Unpivot a stream of matrix rows into long-format readings, forward-filled per station.

A late row must update every reading that it would have filled, regardless of age. That would put
the full history in the state store, so the stored tables serve as the state instead.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from surgeline.operators.grouping import summarize
from surgeline.operators.matrix import spread_rows, unpivot_stations
from surgeline.operators.readings import DAY_KEY, READING_KEY
from surgeline.operators.series import PRECEDING_DAYS_WINDOW
from surgeline.session import materialize
from surgeline.sources.tables import Table, month_partition_expr
from surgeline.streaming.runner import foreach_batch_writer, is_batch_pending

# Approximate limit on the readings that one task aggregates or sorts, regardless of batch size.
READINGS_PER_TASK = 500_000
# The key includes the date so that date filters are pushed down to the file scan.
_KEY = [*DAY_KEY, "time"]
_CLOSING_AGGS = (
    "max_by(sea_level, observed_time) AS sea_level",
    "max(observed_time) AS observed_time",
)
_STATION_SUMMARY_AGGS = (
    "max(last_time) AS last_time",
    "max(latest) AS latest",
    "array_distinct(flatten(collect_list(months))) AS months",
)


def upsert_forward_filled_readings(
    matrix_rows: DataFrame, matrix_files: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Upsert one forward-filled row per station and timestamp into the ``readings`` table.

    Each row holds the station's latest ``sea_level`` as of that timestamp and its
    ``observed_time``. In-order rows need only their station's summary row in the ``heads`` table.
    For late rows, the ``closings`` table stores each day's last observation, so only their own
    days and the days forward-filled from them are recomputed. Only the surrounding months are
    read, regardless of history length. Replaying a batch is idempotent.
    """
    spark = matrix_files.sparkSession
    readings_table = Table(spark, f"{out_dir}/readings", month_partition_expr("date"))
    closings_table = Table(spark, f"{out_dir}/closings", month_partition_expr("date"))
    state_table = Table(spark, f"{out_dir}/heads")

    def forward_fill(
        incoming_df: DataFrame, new_closings_df: DataFrame, state_df: DataFrame
    ) -> DataFrame:
        late_stations_df = state_df.filter("is_late")
        adjacent_closings_df = closings_table.read(
            near=_find_adjacent_months(
                new_closings_df.join(late_stations_df, "station_name")
            )
        )
        closings_df = adjacent_closings_df.join(
            late_stations_df, "station_name", "left_semi"
        ).unionByName(
            state_df.filter("NOT is_late").selectExpr(
                "station_name", "date(last_time) - 1 AS date", "latest.*"
            )
        )
        affected_days_df = materialize(
            _find_affected_days(closings_df, new_closings_df)
        )
        readings_df = incoming_df.selectExpr("*", "false AS is_stored")
        n_rows = incoming_df.count()
        if not late_stations_df.isEmpty():
            recompute_days_df = affected_days_df.join(
                late_stations_df, "station_name", "left_semi"
            )
            existing_df = _filter_to_dates(
                recompute_days_df, readings_table.read(near=recompute_days_df)
            )
            n_rows += existing_df.count()
            existing_df = existing_df.join(
                recompute_days_df, DAY_KEY, "left_semi"
            ).selectExpr("*", "true AS is_stored")
            readings_df = readings_df.unionByName(existing_df)
        return materialize(
            _compute_changed_readings(affected_days_df, readings_df, n_rows)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            _aggregate_observations(_cells(matrix_files, batch_df))
        )
        batch_summary_df = materialize(_summarize_stations(incoming_df))
        state_df = (
            state_table.read()
            if state_table.exists()
            else batch_summary_df.drop("first_time").limit(0)
        )
        state_df = state_df.join(
            batch_summary_df.select("station_name", "first_time"), "station_name"
        )
        state_df = materialize(
            state_df.selectExpr("*", "first_time <= last_time AS is_late")
        )
        if is_batch_pending(readings_table, batch_id):
            changed_df = forward_fill(
                incoming_df,
                closings_table.append(summarize(incoming_df, DAY_KEY, *_CLOSING_AGGS)),
                state_df,
            )
            readings_table.upsert(changed_df.filter("replaces").drop("replaces"), _KEY)
            readings_table.append(
                changed_df.filter("NOT replaces").drop("replaces"), batch_id=batch_id
            )
        combined_df = state_df.drop("is_late").unionByName(batch_summary_df)
        state_table.upsert(
            summarize(combined_df, ["station_name"], *_STATION_SUMMARY_AGGS),
            ["station_name"],
        )

    return foreach_batch_writer(matrix_rows, out_dir, "append", process_batch)


def _cells(matrix_files: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Unpivot matrix rows, sizing tasks by cell count because a small file can hold many cells."""
    n_partitions = ceil(
        unpivot_stations(matrix_files, batch_df).count() / READINGS_PER_TASK
    )
    if n_partitions <= batch_df.sparkSession.sparkContext.defaultParallelism:
        return unpivot_stations(matrix_files, spread_rows(batch_df))
    return unpivot_stations(matrix_files, batch_df, n_partitions)


def _aggregate_observations(cells: DataFrame) -> DataFrame:
    return summarize(cells, READING_KEY, "max(sea_level) AS sea_level").selectExpr(
        "*", "nvl2(sea_level, time, NULL) AS observed_time", "date(time) AS date"
    )


def _summarize_stations(readings_df: DataFrame) -> DataFrame:
    """Return each station's time range, latest observation and months with observations."""
    return summarize(
        readings_df,
        ["station_name"],
        "min(time) AS first_time",
        "max(time) AS last_time",
        "max(struct(observed_time, sea_level)) AS latest",
        "collect_set(trunc(date(observed_time), 'MM')) AS months",
    )


def _find_adjacent_months(days: DataFrame) -> DataFrame:
    """Return a ``date`` in each month that the given days forward-fill from or into.

    ``days`` must already be joined to the station summaries in the ``heads`` table.
    """
    month = "trunc(date, 'MM')"
    end_month = f"coalesce(array_min(filter(months, m -> m > {month})), trunc(date(last_time), 'MM'))"
    month_offsets = (
        f"sequence(0, greatest(int(months_between({end_month}, {month})), 0))"
    )
    source_month = f"array_max(filter(months, m -> m < {month}))"
    required_months = f"array_append(transform({month_offsets}, ahead -> add_months({month}, ahead)), {source_month})"
    return days.selectExpr(f"explode({required_months}) AS date").dropna()


def _find_affected_days(
    closings_df: DataFrame, new_closings_df: DataFrame
) -> DataFrame:
    """Return the updated days and days filled from them, each with its ``opening`` observation."""
    flagged_df = closings_df.selectExpr("*", "false AS touched").union(
        new_closings_df.selectExpr("*", "true")
    )
    days_df = summarize(
        flagged_df.repartition("station_name"),
        DAY_KEY,
        "max(struct(observed_time, sea_level)) AS closing",
        "bool_or(touched) AS touched",
    )
    return (
        days_df.selectExpr(
            "*", f"max(struct(closing, touched)) OVER {PRECEDING_DAYS_WINDOW} AS donor"
        )
        .filter("touched OR (donor.touched AND donor.closing.sea_level IS NOT NULL)")
        .selectExpr(*DAY_KEY, "donor.closing AS opening")
    )


def _filter_to_dates(days: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter the scan to the dates in ``days``. Distinct dates are few enough to collect."""
    date_literals = ", ".join(
        f"DATE'{row.date}'" for row in days.select("date").distinct().collect()
    )
    return existing_df.filter(f"date IN ({date_literals or 'NULL'})")


def _compute_changed_readings(
    days: DataFrame, readings_df: DataFrame, n_rows: int
) -> DataFrame:
    """Forward-fill observations within the given days and return the new or changed rows.

    Each station and timestamp has at most one incoming and one existing row. The row with the
    higher observed (not filled) level sorts last and takes precedence; ties go to the existing
    row. ``replaces`` is true for updates and false for inserts. Each day's opening observation is
    added with a null timestamp, so it sorts before that day's readings.
    """
    day_window = "PARTITION BY station_name, date ORDER BY time, own_level, is_stored"
    running_window = f"({day_window} ROWS UNBOUNDED PRECEDING)"
    readings_df = readings_df.selectExpr(
        "*", "if(observed_time = time, sea_level, NULL) AS own_level"
    )
    openings_df = days.selectExpr(
        *DAY_KEY, "opening.sea_level AS own_level", "opening.observed_time"
    )
    n_partitions = max(
        ceil(n_rows / READINGS_PER_TASK),
        readings_df.sparkSession.sparkContext.defaultParallelism,
    )
    combined_df = readings_df.unionByName(
        openings_df, allowMissingColumns=True
    ).repartition(n_partitions, *DAY_KEY)
    filled_df = combined_df.selectExpr(
        "*",
        f"last(own_level, true) OVER {running_window} AS level",
        f"max(observed_time) OVER {running_window} AS since",
        f"lead(time) OVER ({day_window}) <=> time AS is_spoken_for",
        f"is_stored OR lag(time) OVER ({day_window}) <=> time AS replaces",
    )
    is_unchanged = "is_stored AND sea_level <=> level AND observed_time <=> since"
    changed_df = filled_df.filter(
        f"time IS NOT NULL AND NOT is_spoken_for AND NOT ({is_unchanged})"
    )
    return changed_df.selectExpr(
        *_KEY, "level AS sea_level", "since AS observed_time", "replaces"
    )
