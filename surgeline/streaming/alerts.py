"""Flood alerts from a stream of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from surgeline.operators.floods import get_official_thresholds
from surgeline.operators.grouping import summarize
from surgeline.operators.readings import DAY_KEY, READING_KEY, valid_readings_with_date
from surgeline.operators.skew import lookup_join
from surgeline.session import materialize
from surgeline.sources.tables import Table, month_partition_expr
from surgeline.streaming.runner import foreach_batch_writer


def upsert_flood_alerts(
    readings_df: DataFrame, threshold_entries_df: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Upsert one alert per station and day into the ``alerts`` table; late readings update it.

    Only readings above their station's official threshold enter the state store. Streaming does
    not support distinct counts, so each reading also emits a marker row with a null level. After
    deduplication, one marker per timestamp remains to be counted.
    """
    alerts_table = Table(
        readings_df.sparkSession, f"{out_dir}/alerts", month_partition_expr("date")
    )
    thresholds_df = materialize(get_official_thresholds(threshold_entries_df).dropna())
    joined_df = lookup_join(
        valid_readings_with_date(readings_df), thresholds_df, ["station_name"]
    )
    exceedances_df = joined_df.filter("sea_level > threshold")
    with_markers_df = exceedances_df.selectExpr(
        *DAY_KEY, "time", "threshold", "explode(array(sea_level, NULL)) AS level"
    ).dropDuplicates([*READING_KEY, "level"])
    alerts_df = summarize(
        with_markers_df,
        DAY_KEY,
        "max(threshold) AS threshold",
        "min(time) AS first_time",
        "max(time) AS last_time",
        "count_if(level IS NULL) AS n_times",
        "max(level) AS peak_level",
    )
    return foreach_batch_writer(
        alerts_df,
        out_dir,
        "update",
        lambda batch_df, _: alerts_table.upsert(batch_df, DAY_KEY),
    )
