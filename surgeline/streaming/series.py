"""Incrementally maintain each station's statistics and recent days without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from surgeline.operators.daily import ROLLUP_COLUMNS
from surgeline.operators.floods import fallback_threshold
from surgeline.operators.grouping import summarize
from surgeline.operators.moments import (
    HAS_PRECISION_LOSS,
    update_moments,
    station_moments,
    add_stddev,
)
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.revisions import replace_days
from surgeline.session import materialize
from surgeline.sources.tables import Table, month_partition_expr
from surgeline.streaming.rollup import running_rollup
from surgeline.streaming.runner import (
    append_idempotent,
    foreach_batch_writer,
    is_batch_pending,
)

STATION_KEY = ["station_name"]
_DAY_STRUCT = (
    f"struct({', '.join(name for name in ROLLUP_COLUMNS if name not in STATION_KEY)})"
)


class RunningSeries:
    """State for a stream of daily rollup updates, stored in two tables under ``out_dir``.

    ``stations`` has one row per station: its running moments, and its last ``tail_days`` days in
    ``tail``. A batch normally needs only this table. If it updates a day older than the tail, the
    previous value is read from that month's partition of ``older_days`` and retracted.
    """

    def __init__(self, spark: SparkSession, out_dir: str, tail_days: int):
        self.tail_days = tail_days
        self.stations = Table(spark, f"{out_dir}/stations")
        self.older = Table(spark, f"{out_dir}/older_days", month_partition_expr("date"))

    def advance(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently apply updated daily rollups and return the affected station rows."""
        updates = materialize(updates.select(*ROLLUP_COLUMNS))
        if is_batch_pending(self.stations, batch_id):
            self._prepare(updates, batch_id)
            self.stations.upsert(
                self._revised(updates, batch_id), STATION_KEY, batch_id=batch_id
            )
        return add_stddev(self.stations.read().join(updates, STATION_KEY, "left_semi"))

    def _prepare(self, updates: DataFrame, batch_id: int) -> None:
        """Create the tables, or extend the tails if ``tail_days`` increased since the last run."""
        if self.stations.notes().get("tail_days", 0) >= self.tail_days:
            self.tail_days = self.stations.notes()["tail_days"]
            return
        if self.stations.exists():
            days = self._days(self.stations.read(), self.older.read(), batch_id)
        else:
            days = self.older.replace(
                updates.limit(0).selectExpr("*", "0L AS batch_id")
            )
        stations = self._with_tails(station_moments(days), days)
        self.stations.replace(stations, tail_days=self.tail_days)

    def _revised(self, updates: DataFrame, batch_id: int) -> DataFrame:
        prev_state = materialize(
            self.stations.read().join(updates, STATION_KEY, "left_semi")
        )
        tail_starts = prev_state.selectExpr(*STATION_KEY, "tail[0].date AS tail_start")
        late_updates = updates.join(tail_starts, STATION_KEY).filter(
            "date < tail_start"
        )
        existing_days = self._days(
            prev_state, self.older.read(near=late_updates), batch_id
        )
        outdated_days = existing_days.join(updates, DAY_KEY, "left_semi")
        moments = materialize(update_moments(prev_state, outdated_days, updates))
        if not (imprecise_moments := moments.filter(HAS_PRECISION_LOSS)).isEmpty():
            days = replace_days(
                self._days(prev_state, self.older.read(), batch_id), updates
            )
            recomputed = station_moments(
                days.join(imprecise_moments, STATION_KEY, "left_semi")
            )
            moments = moments.filter(f"NOT ({HAS_PRECISION_LOSS})").unionByName(
                recomputed
            )

        recent = materialize(
            replace_days(prev_state.selectExpr(*STATION_KEY, "inline(tail)"), updates)
        )
        append_idempotent(self.older, self._in_tail(recent, False), batch_id)
        return self._with_tails(moments, recent)

    def _with_tails(self, moments: DataFrame, days: DataFrame) -> DataFrame:
        tail_expr = f"sort_array(collect_list({_DAY_STRUCT})) AS tail"
        return moments.join(
            summarize(self._in_tail(days, True), STATION_KEY, tail_expr), STATION_KEY
        )

    def _in_tail(self, days: DataFrame, in_tail: bool) -> DataFrame:
        age_expr = (
            "row_number() OVER (PARTITION BY station_name ORDER BY date DESC) AS age"
        )
        return (
            days.selectExpr("*", age_expr)
            .filter(f"(age <= {self.tail_days}) = {in_tail}")
            .drop("age")
        )

    @staticmethod
    def _days(stations: DataFrame, older_days: DataFrame, batch_id: int) -> DataFrame:
        """Merge tails with older days, returning each day's latest version before ``batch_id``."""
        tails = stations.selectExpr(
            *STATION_KEY, "inline(tail)", f"{batch_id}L AS batch_id"
        )
        versions = older_days.filter(f"batch_id < {batch_id}").unionByName(tails)
        latest = summarize(versions, DAY_KEY, f"max_by({_DAY_STRUCT}, batch_id) AS day")
        return latest.select(*STATION_KEY, "day.*")


def maintain_station_baselines(
    readings: DataFrame, out_dir: str, tail_days: int = 7
) -> DataStreamWriter:
    """Maintain the state read by ``read_current_baselines``. Late readings are never dropped.

    Args:
        tail_days: Number of recent days per station that can be updated without a history lookup.
    """
    series = RunningSeries(readings.sparkSession, out_dir, tail_days)
    return foreach_batch_writer(
        running_rollup(readings), out_dir, "update", series.advance
    )


def read_current_baselines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the ``station_stats`` columns and the fallback threshold for each station."""
    stations = add_stddev(Table(spark, f"{out_dir}/stations").read())
    return fallback_threshold(stations.drop("squares", "peak_squares", "tail"))
