"""Reduce shuffle size for narrow, repetitive rows by serializing them as compressed Parquet."""

from collections.abc import Iterator, Mapping
from itertools import accumulate, batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Keep tasks small enough to sort in memory, but large enough to avoid small output files.
MAX_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 200_000
_BATCHES_PER_CHUNK = 64


def gather_parts(df: DataFrame, part: str, sizes: Mapping[int, int]) -> DataFrame:
    """Repartition by ``part`` into evenly sized tasks, splitting large keys across several tasks.

    Args:
        part: The partition key, a non-null, low-cardinality integer column.
        sizes: Estimated row count per key. Only affects which task a row is assigned to.
    """
    total_rows = sum(sizes.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        ceil(total_rows / MAX_ROWS_PER_TASK),
        min(parallelism, total_rows // MIN_ROWS_PER_TASK),
    )
    if n_tasks < 2:
        return df.hint("rebalance", part)

    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    write_options = {
        "use_dictionary": [
            name for name in df.columns if name not in timestamp_columns
        ],
        "column_encoding": dict.fromkeys(timestamp_columns, "DELTA_BINARY_PACKED"),
        "compression": "zstd",
        "write_statistics": False,
    }

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, batched(filter(len, batches), _BATCHES_PER_CHUNK)
        ):
            keys = batch[part].to_numpy()
            order = keys.argsort(kind="stable")
            for row_indices in np.split(
                order, np.flatnonzero(np.diff(keys[order])) + 1
            ):
                sink = pa.BufferOutputStream()
                pq.write_table(pa.table(batch.take(row_indices)), sink, **write_options)
                payload = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"part": [int(keys[row_indices[0]])], "packet": [payload]}
                )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["packet"]:
                yield from pq.ParquetFile(payload.as_buffer()).iter_batches(
                    use_threads=False
                )

    key_offsets = zip(
        sorted(sizes), accumulate(map(sizes.get, sorted(sizes)), initial=0)
    )
    map_args = ", ".join(
        f"{key}L, array({offset}L, {sizes[key]}L)" for key, offset in key_offsets
    )
    position_sql = "nvl(span[0] + pmod(xxhash64(packet), span[1]), 0)"
    return (
        df.mapInArrow(serialize, "part bigint, packet binary")
        .selectExpr("packet", f"try_element_at(map({map_args}), part) AS span")
        .repartitionById(
            n_tasks, expr(f"int({position_sql} DIV {ceil(total_rows / n_tasks)})")
        )
        .mapInArrow(deserialize, df.schema)
    )
