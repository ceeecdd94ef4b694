"""Helpers for aggregations written as SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def summarize(df: DataFrame, by: Sequence[Column | str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expression strings, as in ``selectExpr``."""
    return df.groupBy(*by).agg(*map(expr, aggregates))


def clamp_mean_sql(mean: str, min_value: str, max_value: str) -> str:
    """Return SQL that clamps a mean to the range of its input values.

    This makes the mean of a stuck gauge exactly equal to its level, so floating-point error cannot
    make the gauge exceed a threshold derived from that mean.
    """
    return f"least(greatest({mean}, {min_value}), {max_value})"
