"""Shuffle very small items efficiently by packing those for the same bucket into one row (a packet).

The bucket count scales with the number of items, so that a bucket fits in memory at any scale.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from surgeline.llm.arrays import to_binary_array, to_flat_bytes
from surgeline.llm.batches import (
    SLICE_BYTES,
    ComputeFunction,
    slice_batches_by_key,
    map_partitions,
)
from surgeline.session import get_parallelism

BUCKET_ITEMS = 2**18
_BUCKETS_PER_TASK = 8


def choose_bucket_count(
    spark: SparkSession, n_items: float, items_per_bucket: int = BUCKET_ITEMS
) -> int:
    """Return a bucket count targeting ``items_per_bucket``, with at least one bucket per task."""
    return max(get_parallelism(spark), math.ceil(n_items / items_per_bucket))


def pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each sequence of fixed-width items as one binary value."""
    return to_binary_array(items.view(np.uint8), offsets * items.itemsize)


def unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack`` into items and offsets."""
    data, offsets = to_flat_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def map_buckets(
    packets: DataFrame, n_buckets: int, schema: str, compute: ComputeFunction
) -> DataFrame:
    """Repartition packets by bucket and apply ``compute`` to one or a few whole buckets at a time."""
    n_partitions = max(
        get_parallelism(packets.sparkSession), math.ceil(n_buckets / _BUCKETS_PER_TASK)
    )
    partitioned = packets.repartitionById(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return map_partitions(
        partitioned,
        schema,
        lambda batches: map(
            compute, slice_batches_by_key(batches, "bucket", SLICE_BYTES)
        ),
    )
