"""Column helpers for missing values, one-hot encoding and packed floats."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nanvl,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return col(value) if isinstance(value, str) else value


def known(value: Column | str) -> Column:
    """Replace NaN with null.

    Spark orders NaN above every number and propagates it through aggregates, so water levels and
    thresholds are normalized here before any computation.
    """
    return nanvl(value, lit(None))


def one_hot(index: Column | str, size: int) -> Column:
    """One-hot encode ``index`` as an array of ``size`` floats. A null index gives all zeros."""
    index, zero = as_column(index), expr("0F")
    before = array_repeat(zero, index)
    after = array_repeat(zero, size - 1 - index)
    return coalesce(concat(before, expr("array(1F)"), after), array_repeat(zero, size))


def pack_floats(values: Sequence[Column | str]) -> Column:
    """Pack columns into one binary value of little-endian 32-bit floats, with NaN for null."""

    @arrow_udf("binary")
    def pack(*columns: pa.Array) -> pa.Array:
        arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
        rows = np.stack(arrays, axis=1, dtype="<f4")
        buffers = [None, pa.py_buffer(rows.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(4 * len(columns)), len(rows), buffers)
        return packed.cast(pa.binary())

    return pack(*(as_column(value).cast("float") for value in values))
