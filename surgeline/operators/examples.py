"""Build labelled examples: a history window and whether the station floods in the horizon after it.

An example is represented by the row of its first history day, keyed by station_name and date, until
``format_examples`` converts it to the storage schema.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from surgeline.operators.features import derive_features
from surgeline.operators.grouping import summarize
from surgeline.operators.readings import DAY_KEY
from surgeline.operators.series import (
    SERIES_WINDOW,
    FULL_SERIES_WINDOW,
    lookahead_window,
    repartition_by_station,
)
from surgeline.operators.vectors import assemble_features, add_history_windows
from surgeline.options import FUTURE_DAYS, HIST_DAYS, VAL_FRAC

EXAMPLE_KEY = ["station", "hist_start"]
# Stations with fewer examples than this get no validation split.
MIN_EXAMPLES_TO_SPLIT = 10


def drop_short_series(days: DataFrame, min_days: int) -> DataFrame:
    """Keep the stations that have at least ``min_days`` days."""
    with_length_flag = days.selectExpr(
        "*", f"count(*) OVER {FULL_SERIES_WINDOW} >= {min_days} AS long_enough"
    )
    return with_length_flag.filter("long_enough").drop("long_enough")


def add_horizon_label(
    flagged: DataFrame, hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS
) -> DataFrame:
    """Add ``future_start`` and ``label`` for the history window that starts on each day.

    The label is 1 if any horizon day floods. It is null if the horizon is incomplete or a history
    day has a null level. Horizon days with a null level count as non-flood days.
    """
    return flagged.selectExpr(
        "*",
        f"lead(date, {hist_days}) OVER {SERIES_WINDOW} AS future_start",
        f"{_label_sql(hist_days, future_days)} AS label",
    )


def build_labelled_examples(
    flagged: DataFrame, hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS
) -> DataFrame:
    """Return the days that start a complete example, with its ``future_start`` and ``label``."""
    return add_horizon_label(flagged, hist_days, future_days).filter(
        "label IS NOT NULL"
    )


def build_labelled_vectors(
    flagged: DataFrame,
    hist_days: int = HIST_DAYS,
    future_days: int = FUTURE_DAYS,
    packed: bool = False,
) -> DataFrame:
    """Build examples from a flagged daily rollup, with ``features`` as arrays or ``packed``."""
    days = derive_features(drop_short_series(flagged, hist_days + future_days))
    windows = add_history_windows(
        add_horizon_label(days, hist_days, future_days), hist_days, packed=packed
    )
    return assemble_features(windows.filter("label IS NOT NULL"))


def chronological_split(
    examples: DataFrame, val_frac: float = VAL_FRAC, within: Sequence[str] = ()
) -> DataFrame:
    """Number each station's examples in time order and mark the last ``val_frac`` as ``is_val``.

    Args:
        within: Additional partition columns. Each partition is split independently.
    """
    partition_clause = f"PARTITION BY {', '.join(['station_name', *within])}"
    numbered = examples.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY date) AS example_no",
        f"count(*) OVER ({partition_clause} ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n",
    )
    is_val = (
        f"n >= {MIN_EXAMPLES_TO_SPLIT} AND example_no > floor({1 - val_frac!r}D * n)"
    )
    return numbered.selectExpr("*", f"{is_val} AS is_val").drop("n")


def purged_split(
    flagged: DataFrame, hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS
) -> DataFrame:
    """Build examples from flagged days and assign each a ``role``: 'train', 'purged' or 'val'.

    A chronological split leaves no gap, so one flood can label both the last training examples and
    the first validation ones. Training examples whose horizon overlaps a validation horizon are
    purged to prevent this leakage.
    """
    horizon_end = (
        f"lead(date, {hist_days + future_days - 1}) OVER {SERIES_WINDOW} AS future_end"
    )
    examples = build_labelled_examples(
        flagged.selectExpr("*", horizon_end), hist_days, future_days
    )
    role_sql = f"""
        CASE WHEN is_val THEN 'val'
             WHEN future_end >= min(if(is_val, future_start, NULL)) OVER {FULL_SERIES_WINDOW}
                 THEN 'purged'
             ELSE 'train' END AS role"""
    return chronological_split(examples).selectExpr("*", role_sql)


def format_examples(examples: DataFrame, *columns: str) -> DataFrame:
    """Select station, hist_start and future_start (dates as yyyy-MM-dd), plus ``columns``."""
    return examples.selectExpr(
        "station_name AS station",
        "string(date) AS hist_start",
        "string(future_start) AS future_start",
        *columns,
    )


def class_balance(examples: DataFrame, **subsets: str) -> DataFrame:
    """Compute the class counts, positive rate and positive class weight of each subset.

    Subsets are given as named SQL conditions. An empty subset still produces a row.
    """
    stack_args = ", ".join(
        f"'{name}', count_if(label = 1 AND ({condition})), count_if(label = 0 AND ({condition}))"
        for name, condition in subsets.items()
    )
    return examples.selectExpr(
        f"stack({len(subsets)}, {stack_args}) AS (subset, n_pos, n_neg)"
    ).selectExpr(
        "*",
        "n_pos / greatest(1, n_pos + n_neg) AS pos_rate",
        "greatest(1, n_neg) / greatest(1, n_pos) AS pos_weight",
    )


def class_balance_by_split(examples: DataFrame) -> DataFrame:
    """Compute the class balance of the 'train', 'val' and 'all' subsets."""
    return class_balance(examples, train="NOT is_val", val="is_val", all="true")


def example_yield(
    daily: DataFrame, hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS
) -> DataFrame:
    """Count each station's candidate examples and those dropped for null levels in the history."""
    start_days = repartition_by_station(daily).selectExpr(
        "station_name",
        f"{_has_horizon_sql(hist_days, future_days)} AS is_candidate",
        f"{has_history_sql(hist_days)} AS has_history",
    )
    return summarize(
        start_days,
        ["station_name"],
        "count(*) AS n_days",
        f"count(*) < {hist_days + future_days} AS too_short",
        "count_if(is_candidate) AS n_candidates",
        "count_if(is_candidate AND NOT has_history) AS n_dropped",
        "count_if(is_candidate AND has_history) AS n_examples",
    )


def window_setting_sweep(flagged: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Compute example counts and class balance for each pair of history and horizon lengths.

    Labels for all pairs are computed in one pass over the sorted days.
    """
    setting_columns = ["hist_days", "future_days"]
    pairs = list(product(lengths, repeat=2))
    labels = ", ".join(
        f"({hist}, {future}, {_label_sql(hist, future)})" for hist, future in pairs
    )
    examples = flagged.selectExpr(*DAY_KEY, f"array({labels}) AS labels").selectExpr(
        *DAY_KEY, "inline(labels) AS (hist_days, future_days, label)"
    )
    split = chronological_split(
        examples.filter("label IS NOT NULL"), within=setting_columns
    )
    all_settings = flagged.sparkSession.sql(
        f"VALUES {', '.join(map(str, pairs))}"
    ).toDF(*setting_columns)
    return summarize(
        split.unionByName(all_settings, allowMissingColumns=True),
        setting_columns,
        "count_if(example_no = 1) AS n_stations",
        "count(label) AS n_examples",
        "count_if(label = 1) AS n_positive",
        "count_if(is_val) AS n_val",
        "count_if(is_val AND label = 1) AS n_val_positive",
    )


def baseline_forecasts(
    flagged: DataFrame, hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS
) -> DataFrame:
    """Return the validation examples with two naive baseline forecasts.

    ``always`` predicts a flood every time, ``persistence`` only if the history contains a flood.
    """
    forecasts = flagged.selectExpr(
        "*",
        "1D AS always",
        f"double(max(flood) OVER {lookahead_window(0, hist_days)}) AS persistence",
    )
    examples = chronological_split(
        build_labelled_examples(forecasts, hist_days, future_days)
    )
    return format_examples(examples.filter("is_val"), "label", "always", "persistence")


def has_history_sql(hist_days: int) -> str:
    """Return SQL that checks whether a row starts ``hist_days`` days with non-null levels."""
    return f"count(sea_level) OVER {lookahead_window(0, hist_days)} = {hist_days}"


def _has_horizon_sql(hist_days: int, future_days: int) -> str:
    return f"lead(date, {hist_days + future_days - 1}) OVER {SERIES_WINDOW} IS NOT NULL"


def _label_sql(hist_days: int, future_days: int) -> str:
    is_complete = (
        f"{has_history_sql(hist_days)} AND {_has_horizon_sql(hist_days, future_days)}"
    )
    return f"if({is_complete}, max(flood) OVER {lookahead_window(hist_days, future_days)}, NULL)"
