"""Maintain station statistics as running moments that support adding and removing days.

Moments are combined by the pairwise update of Chan, Golub and LeVeque (1979). Removing days uses
the same update with their count and sum of squares negated.
"""

from pyspark.sql import DataFrame

from surgeline.operators.features import station_stats

MOMENT_COLUMNS = ("n_days", "n_known_days", "st_mean", "squares", "peak_squares")
# Removing an outlier causes catastrophic cancellation. Recompute after losing over seven digits.
HAS_PRECISION_LOSS = "squares < 1e-7 * peak_squares"


def station_moments(daily: DataFrame) -> DataFrame:
    """Compute the ``MOMENT_COLUMNS`` for each station.

    ``squares`` is the sum of squared deviations of the daily means, and ``peak_squares`` is its
    maximum since the station's last full recomputation.
    """
    return station_stats(daily).selectExpr(
        "* EXCEPT (st_std)",
        "st_std * st_std * greatest(n_known_days - 1, 0) AS squares",
        "squares AS peak_squares",
    )


def update_moments(
    moments: DataFrame, old_days: DataFrame, new_days: DataFrame
) -> DataFrame:
    """Remove ``old_days`` from the moments, which must include them, and add ``new_days``."""
    return _combine_moments(
        _combine_moments(moments, old_days, sign=-1), new_days, sign=1
    )


def add_stddev(moments: DataFrame) -> DataFrame:
    """Add ``st_std``, so that the result has all the columns of ``station_stats``."""
    stddev = "sqrt(greatest(squares, 0) / (n_known_days - 1))"
    return moments.selectExpr("*", f"if(n_known_days > 1, {stddev}, 0) AS st_std")


def _combine_moments(moments: DataFrame, days: DataFrame, sign: int) -> DataFrame:
    current, delta = (
        df.selectExpr("station_name", f"struct({', '.join(MOMENT_COLUMNS)}) AS {alias}")
        for alias, df in (("held", moments), ("other", station_moments(days)))
    )
    joined = current.join(delta, "station_name", "full").selectExpr(
        "*",
        "nvl(held.n_known_days, 0) AS m",
        f"{sign} * nvl(other.n_known_days, 0) AS n",
        "nvl(other.st_mean - held.st_mean, 0) AS gap",
        f"nvl(held.squares, 0) + {sign} * nvl(other.squares, 0) AS within",
    )
    delta_weight = "try_divide(n, m + n)"
    return joined.selectExpr(
        "station_name",
        f"nvl(held.n_days, 0) + {sign} * nvl(other.n_days, 0) AS n_days",
        "m + n AS n_known_days",
        f"coalesce(held.st_mean, other.st_mean) + gap * {delta_weight} AS st_mean",
        f"nvl(within + gap * gap * m * {delta_weight}, 0) AS squares",
        "if(m + n = 0, 0, greatest(held.peak_squares, squares)) AS peak_squares",
    )
