"""Daily aggregates of a stream of readings, either updated indefinitely or finalized once."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from surgeline.functions.dates import interval_sql
from surgeline.operators.daily import (
    LEVEL_AGGREGATES,
    compute_daily_partials,
    merge_daily_partials,
    position_aggregates_sql,
)
from surgeline.operators.grouping import summarize
from surgeline.operators.ordering import SERIES_ORDER, add_row_numbers
from surgeline.operators.readings import (
    DAY_KEY,
    READING_COLUMNS,
    valid_readings_with_date,
    filter_valid_readings,
)
from surgeline.operators.skew import size_aware_join
from surgeline.operators.witnesses import (
    BUCKET_KEY,
    BUCKET_START_SQL,
    compute_watermark_bounds,
    filter_closed_days,
    merge_watermark_bounds,
    get_required_buckets,
)
from surgeline.session import materialize
from surgeline.sources.tables import Table, month_partition_expr
from surgeline.streaming.runner import (
    append_idempotent,
    foreach_batch_writer,
    is_batch_pending,
)

ALLOWED_LATENESS = timedelta(days=2)


def running_rollup(readings_df: DataFrame) -> DataFrame:
    """Compute the daily rollup, including ``n_levels``, as a single streaming aggregation.

    There is no watermark, because readings are included however late they arrive. The state is one
    small row per station and day.
    """
    return summarize(
        valid_readings_with_date(readings_df),
        DAY_KEY,
        *LEVEL_AGGREGATES,
        *position_aggregates_sql(),
    )


def upsert_daily_rollup(readings_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert the daily aggregates changed by each micro-batch into the ``days`` table."""
    days_table = Table(
        readings_df.sparkSession, f"{out_dir}/days", month_partition_expr("date")
    )
    return foreach_batch_writer(
        running_rollup(readings_df),
        out_dir,
        "update",
        lambda batch_df, _: days_table.upsert(batch_df, DAY_KEY),
    )


def close_days(
    readings_df: DataFrame, out_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataStreamWriter:
    """Finalize each station-day by event time and append it to the ``closed`` table exactly once.

    A day closes when the readings seen so far show that ``lateness`` has elapsed since it ended;
    see ``operators.witnesses``. The watermark bounds are stored in the ``witnesses`` table, so the
    same days close regardless of batch boundaries. Readings for an already closed day go to the
    ``late`` table, whereas Spark's built-in watermark would drop them. A far-future reading does
    not block progress: its day stays in the ``open`` table with the others that are not yet due.
    """
    bounds_table = Table(
        readings_df.sparkSession,
        f"{out_dir}/witnesses",
        month_partition_expr(BUCKET_START_SQL),
    )

    def find_due_days(open_days_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        bounds_df = materialize(
            compute_watermark_bounds(filter_valid_readings(batch_df), lateness)
        )
        if bounds_table.exists():
            bounds_df = merge_watermark_bounds(
                bounds_df.union(bounds_table.read(near=bounds_df))
            )
        bounds_table.upsert(bounds_df, BUCKET_KEY)
        return filter_closed_days(
            open_days_df, bounds_table.read(near=get_required_buckets(open_days_df))
        )

    return _close_when_due(readings_df, out_dir, find_due_days, is_overdue="false")


def close_received_days(
    feed_df: DataFrame, out_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataStreamWriter:
    """Finalize days like ``close_days``, but by ingestion time (``received_at``).

    A reading is late if it was received more than ``lateness`` after its day ended, and a day
    closes once any reading is received after that deadline. Gauge clocks do not advance the
    watermark. If the feed is ordered by ingestion time, no table depends on batch boundaries.
    """
    deadline = f"CAST(date + 1 AS timestamp_ntz) + {interval_sql(lateness)}"

    def find_due_days(open_days_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        (max_received_at,) = batch_df.selectExpr("string(max(received_at))").first()
        return open_days_df.filter(
            expr(deadline) < lit(max_received_at).cast("timestamp_ntz")
        ).select(DAY_KEY)

    return _close_when_due(
        feed_df, out_dir, find_due_days, f"(received_at > {deadline}) IS TRUE"
    )


def late_revisions(spark: SparkSession, out_dir: str, first_id: int = 1) -> DataFrame:
    """Return the late readings from ``close_days`` as revisions, numbered in arrival order."""
    late_df = Table(spark, f"{out_dir}/late").read()
    revisions_df = add_row_numbers(
        late_df, ["batch_id", *SERIES_ORDER], "revision_id", first_id
    )
    return revisions_df.select("revision_id", *READING_COLUMNS)


def day_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each station-day's status and its on-time (``n_readings``) and ``n_late`` counts.

    ``status`` is 'closed', 'open', or 'missed' if no reading arrived on time. The statistics cover
    only on-time readings.
    """
    closed_df, late_df, open_df = (
        table.read() for table in _day_tables(spark, out_dir)
    )
    on_time_df = closed_df.drop("batch_id").withColumn("status", lit("closed"))
    on_time_df = on_time_df.union(
        merge_daily_partials(open_df).withColumn("status", lit("open"))
    )
    days_df = on_time_df.join(
        summarize(late_df, DAY_KEY, "count(*) AS n_late"), DAY_KEY, "full"
    )
    return days_df.fillna({"status": "missed", "n_readings": 0, "n_late": 0})


def _close_when_due(
    readings_df: DataFrame,
    out_dir: str,
    find_due_days: Callable[[DataFrame, DataFrame], DataFrame],
    is_overdue: str,
) -> DataStreamWriter:
    """Build a writer that finalizes due days and routes late readings to the ``late`` table.

    ``open`` is committed last, so a replayed batch gives the same result without duplicate appends.

    Args:
        find_due_days: Takes the open days and the micro-batch, and returns the days to close.
        is_overdue: SQL predicate for readings that are late even if their day is not closed.
    """
    closed_table, late_table, open_table = _day_tables(
        readings_df.sparkSession, out_dir
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(open_table, batch_id):
            return
        valid_df = valid_readings_with_date(batch_df).selectExpr(
            "*", f"{is_overdue} AS is_overdue"
        )
        on_time_df = valid_df.filter("NOT is_overdue")
        partials_df = materialize(compute_daily_partials(on_time_df))
        late_df = valid_df.filter("is_overdue")
        if closed_table.exists():
            closed_df = closed_table.read(near=partials_df).filter(
                f"batch_id < {batch_id}"
            )
            closed_df = materialize(
                closed_df.select(DAY_KEY).join(partials_df, DAY_KEY, "left_semi")
            )
            after_close_df = size_aware_join(
                on_time_df, closed_df, closed_df.count(), DAY_KEY, "left_semi"
            )
            partials_df = partials_df.join(closed_df, DAY_KEY, "left_anti")
            late_df = late_df.unionByName(after_close_df)
        partials_df = materialize(
            open_table.read().unionByName(partials_df)
            if open_table.exists()
            else partials_df
        )
        due_days_df = materialize(find_due_days(partials_df, batch_df))

        non_key_columns = valid_df.drop(*DAY_KEY, "is_overdue").columns
        append_idempotent(
            late_table, late_df.select(*DAY_KEY, *non_key_columns), batch_id
        )
        append_idempotent(
            closed_table,
            merge_daily_partials(partials_df.join(due_days_df, DAY_KEY, "left_semi")),
            batch_id,
        )
        open_table.replace(
            partials_df.join(due_days_df, DAY_KEY, "left_anti"), batch_id=batch_id
        )

    return foreach_batch_writer(readings_df, out_dir, "append", process_batch)


def _day_tables(spark: SparkSession, out_dir: str) -> list[Table]:
    closed_table = Table(spark, f"{out_dir}/closed", month_partition_expr("date"))
    return [
        closed_table,
        Table(spark, f"{out_dir}/late"),
        Table(spark, f"{out_dir}/open"),
    ]
