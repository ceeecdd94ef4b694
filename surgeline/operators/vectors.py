"""Feature vectors: a history of daily features, four station features and a one-hot station vector.

The one-hot encoding grows with the number of stations, so jobs represent a vector as fixed-width
``features`` plus a ``station_idx``. ``one_hot_encode_station`` expands the encoding where needed.

Spark writes, reads and transfers arrays element by element. Features that only models read can
therefore be ``packed``: the same floats stored as one binary value, which is copied in bulk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, when

from surgeline.functions.numbers import one_hot, pack_floats
from surgeline.operators.features import DAY_FEATURES, STATION_FEATURES
from surgeline.operators.ordering import add_row_numbers
from surgeline.operators.series import SERIES_WINDOW, repartition_by_station
from surgeline.operators.skew import lookup_join
from surgeline.options import HIST_DAYS


def feature_width(hist_days: int, features: Sequence[str] = DAY_FEATURES) -> int:
    """Return the length of the ``features`` vector, which is also the one-hot encoding's offset."""
    return hist_days * len(features) + len(STATION_FEATURES)


def build_station_vocabulary(stations: DataFrame) -> DataFrame:
    """Add a zero-based ``station_idx`` in code point order of names. Expects one row per station."""
    numbered = add_row_numbers(stations, ["station_name"], "station_idx")
    return numbered.selectExpr(*stations.columns, "int(station_idx) AS station_idx")


def one_hot_encode_station(
    df: DataFrame, vocabulary: DataFrame, size: int
) -> DataFrame:
    """Add ``station_idx`` and ``one_hot``. Unseen stations get a null index and a zero vector."""
    indexes = vocabulary.select("station_name", "station_idx")
    indexed = lookup_join(df, indexes, ["station_name"], "left")
    return indexed.withColumn("one_hot", one_hot("station_idx", size))


def add_history_windows(
    days: DataFrame,
    hist_days: int = HIST_DAYS,
    features: Sequence[str] = DAY_FEATURES,
    packed: bool = False,
) -> DataFrame:
    """Add the ``history`` window starting on each day, oldest first, and its end date ``hist_end``.

    The history is null unless all its days exist, have a sea level and have finite float32
    features. This is validated once per day rather than once per window containing that day.

    Args:
        packed: Pack the history as binary, and the day's ``STATION_FEATURES`` as ``station_block``.
    """
    if unknown := set(features) - set(days.columns):
        raise ValueError(f"Unknown daily features: {', '.join(sorted(unknown))}")
    float_exprs = [f"float({name})" for name in features]
    # Null, NaN and infinity propagate through a sum, and finite floats cannot overflow a double sum.
    sum_sql = " + ".join(["0D", *float_exprs])
    is_valid = f"sea_level IS NOT NULL AND abs({sum_sql}) < double('inf')"
    blocks_sql = ", ".join(
        f"lead(block, {offset}) OVER {SERIES_WINDOW}" for offset in range(hist_days)
    )
    block = pack_floats(features) if packed else array(*map(expr, float_exprs))
    days = days.withColumn("block", when(expr(is_valid), block))
    if packed:
        days = repartition_by_station(
            days.withColumn("station_block", pack_floats(STATION_FEATURES))
        )
    return days.selectExpr(
        "*",
        f"concat({blocks_sql}) AS history",
        f"lead(date, {hist_days - 1}) OVER {SERIES_WINDOW} AS hist_end",
    ).drop("block")


def drop_nonfinite_windows(windows: DataFrame) -> DataFrame:
    """Drop windows whose history is incomplete or contains non-finite values."""
    return windows.filter("history IS NOT NULL")


def assemble_features(windows: DataFrame) -> DataFrame:
    """Build ``features`` from each valid history by appending its first day's station features."""
    values_sql = ", ".join(f"float({name})" for name in STATION_FEATURES)
    station_sql = (
        "station_block"
        if "station_block" in windows.columns
        else f"array({values_sql})"
    )
    return (
        drop_nonfinite_windows(windows)
        .selectExpr("*", f"concat(history, {station_sql}) AS features")
        .drop("history", "station_block")
    )
