"""Read and write sharded WARC archives that are byte-for-byte reproducible from their pages.

Pages are range-partitioned into shards and sorted by id. Each task writes its shard as size-limited
gzip files under temporary names, renaming each file once complete. Writing the manifest commits the
archive, and readers only open files listed in it. Tasks are idempotent: a retry writes identical
files, so executor loss does not affect the result.
"""

import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    when,
)

from surgeline import files
from surgeline.llm.batches import SLICE_BYTES, map_partitions, slice_batches
from surgeline.llm.frames import join_groups, materialize
from surgeline.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from surgeline.session import get_parallelism

MANIFEST_SCHEMA = (
    "file string, n_records long, n_bytes long, sha256 string, "
    "first_page_id long, last_page_id long"
)
MAX_SHARDS = 50_000

_PAGE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, url string, file string"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings that, together with the pages, fully determine an archive's bytes.

    Attributes:
        captured_at: Timestamp for all records. Never taken from the system clock.
        file_bytes: Maximum compressed file size. Only a single-page file can exceed it.
        shard_bytes: Approximate uncompressed bytes written per task. Defaults to 1/64 of the
            total size, clamped between 4 MiB and 4 GiB.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are stored again.
    """

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    file_bytes: int = 10**9
    shard_bytes: int | None = None
    min_revisit_bytes: int = 100
    gzip_level: int = 6

    @property
    def date(self) -> str:
        timestamp = self.captured_at.replace(tzinfo=self.captured_at.tzinfo or UTC)
        return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``); return the manifest.

    Among pages with identical payloads, the one with the lowest id is written as a response and the
    rest as revisits, including the second of two duplicate rows. Null html becomes an empty payload
    and a null url becomes about:blank. Pages without an id are always responses. Pages are never
    split, regardless of size. Other columns are ignored, and empty input gives an empty manifest.

    Raises:
        FileExistsError: If the folder already contains an archive.
    """
    spark = pages.sparkSession
    manifest_path = f"{folder}/manifest"
    if files.exists(spark, manifest_path):
        raise FileExistsError(manifest_path)
    payload = coalesce(col("html").cast("string").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    page_metadata = materialize(
        pages.withColumn("size", length("payload")).drop("payload")
    )
    total_bytes, fingerprint = page_metadata.agg(
        coalesce(F.sum(col("size") + _HEADER_BYTES), lit(0)),
        F.hex(F.hash(F.sum(F.hash("page_id", "url", "digest")), lit(repr(layout)))),
    ).first()
    boundaries = _compute_shard_boundaries(page_metadata, total_bytes, layout)

    # A reference to a page's original sorts just before the page, so payloads are shuffled only once.
    rows = pages.unionByName(
        _find_original_pages(page_metadata, layout), allowMissingColumns=True
    )
    rows = (
        rows.withColumn("shard", _shard_index(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", isnotnull("payload"), "url")
    )
    temp_path = f"{manifest_path}.{uuid.uuid4().hex}.draft"
    write_partition = partial(
        _write_shards, files.qualify_path(spark, folder), f"pages-{fingerprint}", layout
    )
    map_partitions(rows, MANIFEST_SCHEMA, write_partition).hint(
        "rebalance"
    ).write.parquet(temp_path)
    files.commit_path(spark, temp_path, manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which lists each archive file's size, digest and page id range."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page, failing on any corrupt record or file.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url``, ``file`` and, if ``payloads`` is true, ``payload`` (null for revisits).
    """
    manifest = read_manifest(spark, folder).select("file", "sha256")
    schema = f"{_PAGE_SCHEMA}, payload binary" if payloads else _PAGE_SCHEMA
    read_partition = partial(_read_files, files.qualify_path(spark, folder))
    return map_partitions(
        manifest.repartition(get_parallelism(spark), "file"), schema, read_partition
    )


def _find_original_pages(page_metadata: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each page with a duplicated payload to the first page that has that payload."""
    eligible = page_metadata.filter(
        f"size >= {layout.min_revisit_bytes} AND page_id IS NOT NULL"
    )
    originals = eligible.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(struct("page_id", "url")).alias("first")
    )
    return join_groups(
        eligible, materialize(originals.filter("n > 1")), "digest"
    ).selectExpr(
        "page_id", "digest", "first.page_id AS first_id", "first.url AS first_url"
    )


def _compute_shard_boundaries(
    page_metadata: DataFrame, total_bytes: int, layout: ArchiveLayout
) -> list[int]:
    """Return the page ids at which shards start, up to roughly ``MAX_SHARDS`` of them.

    Spark's own range boundaries depend on the input partitioning, so sample deterministically
    instead: select a page if its id hash modulo the sampling interval is less than its size. Every
    16th sampled id becomes a boundary.
    """
    shard_bytes = layout.shard_bytes or min(max(total_bytes // 64, 2**22), 2**32)
    sample_interval = math.ceil(
        max(shard_bytes, total_bytes / MAX_SHARDS) / _SAMPLES_PER_SHARD
    )
    samples = page_metadata.filter(
        f"pmod(xxhash64(page_id), {sample_interval}) < size + {_HEADER_BYTES}"
    )
    samples = samples.select("page_id").dropna().distinct().toArrow().sort_by("page_id")
    return (
        samples["page_id"].to_numpy()[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].tolist()
    )


def _shard_index(boundaries: list[int]) -> Column:
    """Count boundaries <= ``page_id`` by binary search. Rows with null ids are hash-partitioned."""
    boundary_array = from_json(lit(str(boundaries)), "array<long>")
    steps = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        should_advance = get(boundary_array, index + step - 1) <= col("page_id")
        return when(should_advance, index + step).otherwise(index)

    fallback_shard = pmod(F.hash("url", "digest"), lit(len(boundaries) + 1))
    return when(isnull("page_id"), fallback_shard).otherwise(
        aggregate(steps, lit(0), advance)
    )


def _write_shards(
    folder: str, prefix: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    compress = partial(
        zlib.compress, level=layout.gzip_level, wbits=16 + zlib.MAX_WBITS
    )
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        records = (
            (page_id, compress(record))
            for page_id, record in _build_records(shard_rows, layout.date)
        )
        pending = next(records, None)
        file_numbers = count()
        while pending:
            name = f"{prefix}-{shard:05}-{next(file_numbers):05}.warc.gz"
            temp_path = f"{root}/{name}.{uuid.uuid4().hex}.open"
            first_page_id = pending[0]
            n_records = 0
            with _HashingStream(
                filesystem.open_output_stream(temp_path, buffer_size=SLICE_BYTES)
            ) as file:
                remaining_bytes = layout.file_bytes - file.write(
                    compress(build_warcinfo_record(name, layout.date))
                )
                while pending and (len(pending[1]) <= remaining_bytes or not n_records):
                    remaining_bytes -= file.write(pending[1])
                    last_page_id, n_records, pending = (
                        pending[0],
                        n_records + 1,
                        next(records, None),
                    )
            _commit_file(filesystem, temp_path, f"{root}/{name}")
            yield {
                "file": [name],
                "n_records": [n_records],
                "n_bytes": [file.size],
                "sha256": [file.digest.hexdigest()],
                "first_page_id": [first_page_id],
                "last_page_id": [last_page_id],
            }


def _build_records(
    rows: Iterator[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for (page_id, digest), captures in groupby(rows, itemgetter("page_id", "digest")):
        original, repeat_counter = None, count()
        for row in captures:
            if row["payload"] is None:
                original = Capture(row["first_id"], row["first_url"], digest.hex())
                continue
            page = Capture(page_id, row["url"], digest.hex(), next(repeat_counter))
            refers_to = None if page == original else original
            yield page_id, build_page_record(page, row["payload"], date, refers_to)


def _commit_file(filesystem: fs.FileSystem, temp_path: str, path: str) -> None:
    """Move a temporary file into place, or delete it if another attempt has already committed.

    File names are tied to their content, so an existing file is safe to keep.
    """
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        filesystem.move(temp_path, path)
    else:
        filesystem.delete_file(temp_path)


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with _HashingStream(
            filesystem.open_input_stream(f"{root}/{entry['file']}", None)
        ) as file:
            reader = io.BufferedReader(
                pa.CompressedInputStream(file, "gzip"), SLICE_BYTES
            )
            yield from _batch_pages(
                {**page, "file": entry["file"]} for page in read_pages(reader)
            )
        if file.digest.hexdigest() != entry["sha256"]:
            raise ValueError(f"{entry['file']} does not match the manifest")


def _batch_pages(pages: Iterator[dict]) -> Iterator[dict]:
    for first_page in pages:
        batch, batch_bytes = [first_page], len(first_page["payload"] or b"")
        while batch_bytes < 4 * SLICE_BYTES and (page := next(pages, None)):
            batch.append(page)
            batch_bytes += _HEADER_BYTES + len(page["payload"] or b"")
        yield {name: [page[name] for page in batch] for name in first_page}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping ``s3a://`` to ``s3://``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _HashingStream(io.RawIOBase):
    """Stream wrapper that tracks the size and SHA-256 digest of the bytes read or written."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.size = 0
        self.digest = hashlib.sha256()

    def readable(self) -> bool:
        return self._stream.readable()

    def read(self, size: int = -1) -> bytes:
        return self._noted(self._stream.read(None if size < 0 else size))

    def write(self, content: bytes) -> int:
        return self._stream.write(self._noted(content))

    def close(self) -> None:
        self._stream.close()
        super().close()

    def _noted(self, content: bytes) -> bytes:
        self.size += len(content)
        self.digest.update(content)
        return content
