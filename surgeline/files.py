"""Utilities for small files and directories on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def digest(spark: SparkSession, *paths: str) -> list:
    """Fingerprint all files under ``paths`` by path, size and modification time."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(listing.selectExpr("count(*)", hash_expr).first())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of an optionally compressed UTF-8 file. Return None if it is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = _java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    with closing(codec.createInputStream(stream) if codec else stream) as input_stream:
        reader = _java_class(spark, "java.io.InputStreamReader")(input_stream, "UTF-8")
        return _java_class(spark, "java.io.BufferedReader")(reader).readLine()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_json_atomic``."""
    return json.loads(read_first_line(spark, path))


def write_json_atomic(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write a single-line JSON file. Never overwrites an existing file."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(document).encode())
    commit_path(spark, staging_path, path)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, failing if that path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def replace_with_backup(spark: SparkSession, staging_path: str, path: str) -> None:
    """Commit like ``commit_path``, moving any existing version to a ``_superseded`` directory.

    Directories cannot be swapped atomically, so the staged data first moves to ``<path>.next``. If
    the job is interrupted at any point, ``resolve_current_path`` still finds a complete version,
    and the next call finishes the swap.
    """
    _promote_pending(spark, path)
    commit_path(spark, staging_path, _pending_path(path))
    _promote_pending(spark, path)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path to read for data written by ``replace_with_backup``, even mid-swap."""
    is_mid_swap = not exists(spark, path) and exists(spark, _pending_path(path))
    return _pending_path(path) if is_mid_swap else path


def _pending_path(path: str) -> str:
    return f"{path.rstrip('/')}.next"


def _promote_pending(spark: SparkSession, path: str) -> None:
    if not exists(spark, _pending_path(path)):
        return
    if exists(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        backup_dir = posixpath.join(parent, "_superseded")
        fs, hadoop_path = _get_fs_and_path(spark, backup_dir)
        fs.mkdirs(hadoop_path)
        commit_path(spark, path, f"{backup_dir}/{name}.{uuid.uuid4().hex}")
    commit_path(spark, _pending_path(path), path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/surgeline-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a directory from ``create_temp_dir`` and delete it when the context exits."""
    path = create_temp_dir(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
