"""Helpers for building small DataFrames and tables. All test stations and levels are synthetic."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surgeline.sources.schemas import READINGS_SCHEMA, TABLE_SCHEMAS, input_path

NAN = float("nan")
START = datetime(2024, 1, 1)


def time_at(days: float = 0, hours: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, hours=hours)


def day(days: int) -> date:
    """Return the date at the given offset from ``START``."""
    return time_at(days).date()


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_table(data_dir, name: str, rows: Iterable[Sequence]) -> str:
    """Write an input table to ``data_dir`` as Parquet and return its path."""
    path = input_path(str(data_dir), name)
    pq.write_table(arrow_table(TABLE_SCHEMAS[name], rows), path)
    return path


def daily_rows(**stations: Iterable[float | None]) -> list[tuple]:
    """Build one reading per station per day, starting at ``START``."""
    return [
        (time_at(offset), name, 10.0, 20.0, level)
        for name, levels in stations.items()
        for offset, level in enumerate(levels)
    ]


def daily_readings(
    spark: SparkSession, **stations: Iterable[float | None]
) -> DataFrame:
    return create_df(spark, READINGS_SCHEMA, daily_rows(**stations))


def wave_rows(names: Sequence[str], days: range) -> list[tuple]:
    """Build a 60-day unit sine wave per station. The first station has null coordinates."""
    return [
        (
            time_at(offset),
            name,
            index or None,
            index or None,
            math.sin(math.tau * offset / 60 + index),
        )
        for index, name in enumerate(names)
        for offset in days
    ]


def random_tree(rng: Random, feature_indices: Sequence[int], depth: int) -> list[dict]:
    """Return the nodes of a random decision tree that splits on the given feature indices."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf": rng.uniform(-0.5, 0.5)})
        if remaining_depth and rng.random() < 0.85:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature": rng.choice(feature_indices),
                "split_value": rng.uniform(-0.3, 1.3),
                "go_less": left,
                "go_else": right,
                "go_missing": rng.choice([left, right]),
            }
        return node_index

    build_subtree(depth)
    return nodes


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    collected = (
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
    return sorted(collected, key=nulls_last)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [row[-1] for row in sorted_tuples(df, *order_by, name)]


def nulls_last(row: Sequence) -> list:
    return [(value is None, value) for value in row]


def reference_auc(scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, prob) tuples by comparing all positive-negative pairs."""
    scores = list(scores)
    positives, negatives = (
        [prob for label, prob in scores if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
