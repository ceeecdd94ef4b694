"""Global sorting and consecutive row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from surgeline.operators.readings import READING_COLUMNS, filter_valid_readings
from surgeline.session import materialize

SERIES_ORDER = ("station_name", "time", "sea_level", "latitude", "longitude")
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 0
) -> DataFrame:
    """Sort rows ascending, nulls last, and number them from ``start`` in ``output_column``.

    Each range partition numbers its own rows, offset by the sizes of preceding partitions; only
    these sizes are collected. The input partition ID is the last sort key, so that a skewed key
    can span several ranges. The sorted rows are materialized because range boundaries are sampled
    and could otherwise change between the two passes.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*map(asc_nulls_last, order_by), "_origin")
        .drop("_origin")
    )
    sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number_sql = f"array({offsets})[spark_partition_id()] + {_ROW_IN_PARTITION}"
    return sorted_df.selectExpr(f"{row_number_sql} AS {output_column}", "*")


def order_series(readings: DataFrame) -> DataFrame:
    """Sort valid readings by station and time, and add a 1-based ``position``."""
    valid_readings = filter_valid_readings(readings).select(*READING_COLUMNS)
    return add_row_numbers(valid_readings, SERIES_ORDER, "position", start=1)
