"""Running NumPy code over the rows of a DataFrame, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surgeline.llm.arrays import lengths_to_offsets, run_offsets
from surgeline.llm.frames import unique_column_name

ComputeFunction = Callable[[pa.RecordBatch], Mapping[str, object]]

# The work arrays for a slice are up to a hundred times its size.
SLICE_BYTES = 2**20
_ROW_OVERHEAD = 64


def append_computed_columns(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    schema: str,
    compute: ComputeFunction,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns of ``schema``, which ``compute`` derives from slices of ``inputs``.

    Only the inputs and the results cross into Python. Columns named like a result are replaced.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield pa.record_batch(compute(part), layout).to_struct_array()
        _release_buffers()

    arguments = struct(*(column.alias(name) for name, column in inputs.items()))
    result = unique_column_name(rows, "result")
    # The generator keeps a later filter from being pushed down, which would compute twice.
    computed = explode(array(arrow_udf(annotations, fields)(arguments))).alias(result)
    columns = {name: col(result)[name] for name in fields.names}
    return rows.select("*", computed).withColumns(columns).drop(result)


def map_slices(
    rows: DataFrame,
    schema: str,
    compute: ComputeFunction,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows, however many, that ``compute`` derives from each slice of ``rows``."""
    return map_partitions(
        rows, schema, lambda batches: map(compute, slice_batches(batches, slice_bytes))
    )


def map_partitions(
    rows: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, object]]],
) -> DataFrame:
    """``mapInArrow`` for a function that yields mappings from column name to values."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(filter(len, batches)):
            yield pa.record_batch(columns, layout)
        _release_buffers()

    return rows.mapInArrow(results, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty slices of about ``slice_bytes``. A longer row is alone in one."""
    for batch in batches:
        for part in _split_batch(batch, np.arange(len(batch)), slice_bytes):
            is_long = len(part) > 1 and part[-1:].nbytes > slice_bytes
            yield from (part[:-1], part[-1:]) if is_long else (part,)


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slices`` for batches sorted by ``key``, but keeping the rows of a key together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        *whole, last = _split_batch(
            rows, run_offsets(rows[key].to_numpy())[:-1], slice_bytes
        )
        yield from whole
        pending = [last]
    yield from pending


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _release_buffers() -> None:
    """Workers outlive their tasks, and an idle one would keep all that Arrow has freed."""
    pa.default_memory_pool().release_unused()


def _split_batch(
    batch: pa.RecordBatch, allowed: np.ndarray, slice_bytes: int
) -> list[pa.RecordBatch]:
    sizes = np.full(len(batch), _ROW_OVERHEAD)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    starts = allowed[
        run_offsets(lengths_to_offsets(sizes)[allowed] // slice_bytes)[:-1]
    ]
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]
