"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surgeline import files
from surgeline.parquet import compact_parquet_writer

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 5
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds one row per station and day, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single feature plan generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. The defaults do not affect results."""
    builder = SparkSession.builder.appName("surgeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = files.create_temp_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when its ``scratch_scope`` or application exits."""
    return files.create_temp_dir(spark, _SCOPE_FOLDER.get() or get_shared_dir(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and tables this thread created inside the block.

    Scratch data can be as large as the input, so a multi-step job should not retain it for all
    steps at once. The block must write its result outside the scratch directory.
    """
    with files.short_lived_folder(spark, get_shared_dir(spark)) as scope_dir:
        token = _SCOPE_FOLDER.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet so joins are planned with accurate size statistics.

    Args:
        dense: Write with ``compact_parquet_writer``, which suits a full copy of the readings.
    """
    path = f"{create_scratch_dir(frame.sparkSession)}/rows"
    writer = compact_parquet_writer(frame) if dense else frame.write
    writer.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the number of shuffle partitions, at least one per core.

    A local session with no configured partition count uses one task per core. A cluster never
    relies on core count alone, because few executors may have registered yet.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(conf_key, None) if _is_local(spark) else spark.conf.get(conf_key)
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or 0),
        int(shuffle_partitions or 0),
    )


def repartition_if_needed(frame: DataFrame, *partition_exprs: str) -> DataFrame:
    """Repartition by the given SQL expressions if there are fewer partitions than cores.

    Intended for small inputs with expensive per-row processing. Large inputs are left unchanged.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= n_cores:
        return frame
    return frame.repartition(n_cores, *map(expr, partition_exprs))


def create_summary_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small summary DataFrame as a local relation, so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item with bounded concurrency and return the results in input order.

    Iterative jobs leave executors idle between stages, so overlapping them improves utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
