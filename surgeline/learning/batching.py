"""Output buffering for Arrow batches returned from Python workers to Spark."""

from collections.abc import Callable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

MAX_BUFFER_BYTES = 2**28


def buffer_output(
    batch_fn: BatchFunction, max_bytes: int = MAX_BUFFER_BYTES
) -> BatchFunction:
    """Wrap a ``mapInArrow`` function to buffer its output until it reaches ``max_bytes``.

    Spark sends packed examples faster than a task consumes them. If the task writes output at the
    same time, the socket fills up in both directions, which deadlocks on some systems.
    """

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batch_fn(batches):
            # Copy the batch: a zero-copy column would keep its entire input batch in memory.
            buffer.append(pa.ipc.read_record_batch(batch.serialize(), batch.schema))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= max_bytes:
                yield from buffer
                buffer, buffered_bytes = [], 0
        yield from buffer

    return buffer_batches
