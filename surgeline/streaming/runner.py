"""Shared helpers for streaming jobs: file source, checkpointing and query execution."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from surgeline.sources.tables import Table


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def checkpointed_writer(stream_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints its progress and state under ``out_dir``."""
    return stream_df.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")


def foreach_batch_writer(
    stream_df: DataFrame,
    out_dir: str,
    mode: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``batch_fn``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(batch_df, batch_id)

    return (
        checkpointed_writer(stream_df, out_dir)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether ``batch_id`` is newer than the last one recorded in the table's metadata."""
    return table.notes().get("batch_id", -1) < batch_id


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append rows tagged with ``batch_id``, unless the batch has already been committed."""
    if is_batch_pending(table, batch_id):
        table.append(df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id=batch_id)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()
