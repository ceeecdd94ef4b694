"""Exact multi-pass medians and approximate single-pass quantiles."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from surgeline.operators.grouping import summarize
from surgeline.operators.readings import filter_valid_readings
from surgeline.session import get_parallelism

HISTOGRAM_BINS = 4096
# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def exact_median(
    rows: DataFrame, value: str, weight: str = "1", cells: int = HISTOGRAM_BINS
) -> float | None:
    """Return the exact median of a NaN-free column, or None if it has no non-null values.

    Spark's built-in ``median`` collects every distinct value in one task. This function refines a
    histogram instead: it bins by order of magnitude, then repeatedly splits the bin containing the
    median into ``cells`` equal-width bins. Only histograms are collected. It typically takes two or
    three passes, so ``rows`` should be cheap to rescan.

    Args:
        weight: SQL expression for each row's frequency weight.
    """
    values = rows.selectExpr(f"{value} AS value", f"{weight} AS n").filter(
        "value IS NOT NULL"
    )
    bin_sql = "signum(value) * floor(16 * (log2(abs(value)) + 1075))"
    while True:
        histogram = summarize(
            values.selectExpr("*", f"{bin_sql} AS cell"),
            ["cell"],
            "min(value) AS low",
            "max(value) AS high",
            "sum(n) AS n",
            "count(*) AS n_rows",
        ).collect()
        if not histogram:
            return None
        histogram.sort(key=lambda row: row.low)
        ranks = list(accumulate(row.n for row in histogram))
        lower = histogram[bisect_left(ranks, (ranks[-1] + 1) // 2)]
        upper = histogram[bisect_left(ranks, ranks[-1] // 2 + 1)]
        if lower is not upper or lower.low == lower.high:
            return (lower.high + upper.low) / 2
        low, high = f"{lower.low!r}D", f"{lower.high!r}D"
        sub_bin_sql = (
            "value"
            if lower.n_rows <= cells
            else f"width_bucket(value, {low}, {high}, {cells})"
        )
        bin_sql = (
            f"CASE WHEN value < {low} THEN double('-inf') "
            f"WHEN value > {high} THEN double('inf') ELSE {sub_bin_sql} END"
        )


def approx_median(rows: DataFrame, value: str) -> DataFrame:
    """Return one row with the non-null count ``n`` and the approximate ``median``."""
    return _sketch_quantiles(rows, [], value, [0.5]).selectExpr(
        "n", "quantiles[0] AS median"
    )


def approx_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return a ``quantile`` per group and probability, with its ``position`` and group size ``n``."""
    quantiles = _sketch_quantiles(rows, group_cols, value, probabilities)
    return quantiles.selectExpr(
        *group_cols, "n", "posexplode(quantiles) AS (position, quantile)"
    )


def station_quantiles(readings: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Compute approximate sea level quantiles per station as candidate flood thresholds."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = approx_quantiles(
        filter_valid_readings(readings), ["station_name"], "sea_level", probabilities
    )
    permille_sql = f"array({', '.join(map(str, permilles))})[position] AS permille"
    return quantiles.selectExpr("station_name", permille_sql, "n", "quantile AS level")


def feature_bin_edges(
    days: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute approximate edges that split each feature into ``n_bins`` equal-frequency bins."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    unpivoted = days.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    edges = approx_quantiles(
        unpivoted, ["feature"], "value", [edge / n_bins for edge in range(1, n_bins)]
    )
    return edges.selectExpr(
        "feature", "position + 1 AS edge_no", "n", "quantile AS edge"
    )


def _sketch_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Estimate quantiles, shuffling one bounded sketch per task and group for any split count."""
    probabilities_sql = ", ".join(f"{probability!r}D" for probability in probabilities)
    return summarize(
        rows.coalesce(get_parallelism(rows.sparkSession)),
        group_cols,
        f"count({value}) AS n",
        f"percentile_approx({value}, array({probabilities_sql}), {SKETCH_ACCURACY}) AS quantiles",
    )
