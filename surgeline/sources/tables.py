"""Parquet tables with atomic commits.

Plain Parquet supports neither atomic overwrites nor upserts. Each write therefore creates new
directories, called segments (``pieces`` in the API), and then commits a small numbered JSON file
listing the active segments. A read is a plain scan of those segments. Output from a failed write
is never committed, so it is never read. This module does not delete table data;
``Table.superseded`` lists the paths that can be expired.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from surgeline import files
from surgeline.operators.packing import gather_parts
from surgeline.operators.skew import size_aware_join
from surgeline.parquet import compact_parquet_writer
from surgeline.session import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
    get_parallelism,
)

MAX_PIECES = 12
MAX_BUCKETS = 1024
# At or above this size, rewriting a partition in a separate job is cheaper than shuffling its rows.
MIN_BYTES_TO_REWRITE_ALONE = 2**19


def segment_expr(file_path: str) -> str:
    """Return a SQL expression that extracts the segment from a file path."""
    return f"regexp_extract({file_path}, '(rows-[0-9a-f]+(/_part=[^/]+)?)/[^/]+$')"


def month_partition_expr(column: str) -> str:
    """Return a monthly partition expression, with two overflow partitions outside 1900-2099."""
    return f"least(greatest(year({column}) * 100 + month({column}), 190000), 210000)"


def station_bucket_expr(spark: SparkSession) -> str:
    """Return a SQL expression that hashes stations into one bucket per task, up to MAX_BUCKETS."""
    return f"pmod(hash(station_name), {min(get_parallelism(spark), MAX_BUCKETS)})"


class CommitLog:
    """A directory of numbered JSON commits, the latest of which defines the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_seen = 0

    def latest(self) -> dict:
        """Return the latest commit with its 1-based ``number``, or an empty dict if there is none.

        The directory is listed only once. Later calls probe forward from the last commit seen.
        """
        if not files.exists(self.spark, self._file(self._last_seen)):
            path = files.find_last_match(self.spark, f"{self.path}/*.json")
            if not path:
                return {}
            self._last_seen = int(path.rpartition("/")[2].removesuffix(".json"))
        while files.exists(self.spark, self._file(self._last_seen + 1)):
            self._last_seen += 1
        return files.read_json(self.spark, self._file(self._last_seen))

    def add(self, previous: dict, **changes) -> dict:
        """Write the commit that follows ``previous``; fail if another writer already has."""
        commit = {**previous, **changes, "number": previous.get("number", 0) + 1}
        files.write_json_atomic(self.spark, self._file(commit["number"]), commit)
        return commit

    def files_before(self, commit: dict) -> list[str]:
        """Return the paths of the commit files preceding ``commit``, oldest first."""
        paths = (
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        )
        return [path for path in paths if path < self._file(commit["number"])]

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:012d}.json"


class Table:
    """A single-writer table that supports overwrite, append and upsert.

    Each write can include ``notes``, JSON metadata that is committed atomically with its rows.
    Jobs use this metadata to track what they have already applied.

    Args:
        partition: SQL partition expression yielding a low-cardinality integer derived from the
            row's key. Upserts then rewrite only the affected partitions, and ``read`` can prune
            partitions. It is set by the write that creates or overwrites the table.
        packed: Shuffle rows to their partitions as compressed columns. This needs an extra pass
            to count them, so it suits many narrow rows that are cheap to read twice. Upserts do
            not shuffle the existing rows of large partitions.
        placed: The input is already partitioned to match the table, so skip the shuffle.
        dense: Write with ``compact_parquet_writer``, which suits tables of readings or vectors.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        packed: bool = False,
        placed: bool = False,
        dense: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._partition = partition
        self._packed = packed
        self._placed = placed
        self._dense = dense
        self._journal = CommitLog(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._journal.latest())

    def notes(self) -> dict:
        """Return the commit metadata, with the latest value for each key."""
        return self._journal.latest().get("notes", {})

    def pieces(self) -> list[str]:
        """Return the active segment directories. Segments are immutable."""
        return self._entry()["pieces"]

    def scan(self, pieces: Sequence[str]) -> DataFrame:
        """Read the given segments."""
        return self._scan(self._entry(), pieces)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        Args:
            near: Prune the scan to the partitions that these rows map to.
        """
        commit = self._entry()
        segments = (
            commit["pieces"]
            if near is None
            else _segments_in_partitions(commit, _count_rows_by_partition(commit, near))
        )
        return self._scan(commit, segments)

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        empty_state = {
            "schema": df.schema.jsonValue(),
            "partition": self._partition,
            "pieces": [],
        }
        return self._scan(*self._write(self._journal.latest() | empty_state, df, notes))

    def append(self, df: DataFrame, **notes) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage."""
        if not self.exists():
            return self.replace(df, **notes)
        commit = self._entry()
        if small_segments := self._small_pieces(commit):
            commit, _ = self._write(
                commit,
                self._scan(commit, small_segments),
                {},
                instead_of=small_segments,
            )
        return self._scan(*self._write(commit, df, notes))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        whole: Sequence[str] = (),
        **notes,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching key, and return its rows.

        Affected partitions are rewritten once (copy-on-write), so readers need no join. If there
        are no upserts or deletes, nothing is committed, including ``notes``.

        Args:
            key: Non-null columns that uniquely identify each row of ``df``.
            removed: Keys of the rows to delete.
            whole: A subset of the key columns. If given, ``df`` replaces all existing rows that
                match on these columns.
        """
        if not self.exists():
            return self.replace(df, **notes)
        commit, df = self._entry(), materialize(df)
        changes_df = df.selectExpr("*", "true AS _stays")
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*key), allowMissingColumns=True
            )
        if change_counts := _count_rows_by_partition(commit, changes_df):
            if (
                self._packed
                and not whole
                and (large_partitions := self._large_parts(commit, change_counts))
            ):
                is_large = f"int({commit['partition']}) IN ({', '.join(map(str, large_partitions))})"
                commit = self._rewrite_alone(
                    commit, changes_df.filter(is_large), key, change_counts
                )
                changes_df = changes_df.filter(f"NOT {is_large}")
                change_counts = {
                    partition_id: change_counts[partition_id]
                    for partition_id in change_counts.keys() - large_partitions
                }
            affected_segments = _segments_in_partitions(commit, change_counts)
            keys_df = changes_df.select(*key)
            existing_df = self._scan(commit, affected_segments)
            delete_keys_df = (
                materialize(keys_df.select(*whole).distinct()) if whole else keys_df
            )
            n_delete_keys = (
                delete_keys_df.count() if whole else sum(change_counts.values())
            )
            unchanged_df = size_aware_join(
                existing_df, delete_keys_df, n_delete_keys, whole or key, "left_anti"
            )
            all_keys_df = existing_df.select(*key).union(keys_df)
            merged_df = unchanged_df.unionByName(_filter_upserts(changes_df))
            self._write(
                commit, merged_df, notes, affected_segments, sized_like=all_keys_df
            )
        return df

    def superseded(self) -> list[str]:
        """List obsolete commit files and data directories, in the order they should be expired.

        Wait for readers of older snapshots to finish, and do not call this during a write.
        """
        commit = self._journal.latest()
        if not commit:
            return []
        active_folders = {segment.partition("/")[0] for segment in commit["pieces"]}
        candidates = set()
        for name in files.list_names(self.spark, self.path):
            if name.startswith("rows-"):
                candidates.update(
                    self._pieces_of(commit, name) if name in active_folders else [name]
                )
        obsolete_folders = sorted(
            f"{self.path}/{name}" for name in candidates - set(commit["pieces"])
        )
        return self._journal.files_before(commit) + obsolete_folders

    def _entry(self) -> dict:
        if commit := self._journal.latest():
            return commit
        raise FileNotFoundError(f"No complete table at {self.path}")

    def _scan(self, commit: dict, pieces: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*(f"{self.path}/{segment}" for segment in pieces))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return compact_parquet_writer(df) if self._dense else df.write

    def _write(
        self,
        commit: dict,
        df: DataFrame,
        notes: dict,
        instead_of: Collection[str] = (),
        sized_like: DataFrame | None = None,
    ) -> tuple[dict, list[str]]:
        """Write and commit ``df``. Return the new commit and the added segments."""
        folder = f"rows-{uuid.uuid4().hex}"
        writer = self._writer(df)
        replaced_segments = set(instead_of)
        if commit["partition"]:
            partitioned_df = df.selectExpr("*", _part(commit))
            if self._packed:
                row_counts = _count_rows_by_partition(
                    commit, df if sized_like is None else sized_like
                )
                partitioned_df = gather_parts(partitioned_df, "_part", row_counts)
            elif not self._placed or commit["partition"] != self._partition:
                partitioned_df = partitioned_df.hint("rebalance", "_part")
            writer = self._writer(partitioned_df).partitionBy("_part")
        writer.parquet(f"{self.path}/{folder}")
        new_segments = self._pieces_of(commit, folder)
        segments = [
            segment for segment in commit["pieces"] if segment not in replaced_segments
        ] + new_segments
        return (
            self._journal.add(
                commit, pieces=segments, notes=commit.get("notes", {}) | notes
            ),
            new_segments,
        )

    def _large_parts(self, commit: dict, parts: Collection[int]) -> set[int]:
        def get_partition_bytes(partition_id: int) -> int:
            paths = (
                f"{self.path}/{segment}"
                for segment in _segments_in_partitions(commit, [partition_id])
            )
            return sum(files.size_in_bytes(self.spark, path) for path in paths)

        if not commit["partition"]:
            return set()
        return {
            partition_id
            for partition_id in parts
            if get_partition_bytes(partition_id) >= MIN_BYTES_TO_REWRITE_ALONE
        }

    def _rewrite_alone(
        self,
        commit: dict,
        changes_df: DataFrame,
        key: Sequence[str],
        sizes: Mapping[int, int],
    ) -> dict:
        """Rewrite each changed partition in a separate job and return the pending commit.

        A job that writes a single partition needs no shuffle or sort to separate partitions.

        Args:
            sizes: The number of changes per partition.
        """
        folder = f"rows-{uuid.uuid4().hex}"

        def rewrite_partition(piece: str) -> list[str]:
            partition_id = int(_parse_partition(piece))
            staged_df = staging_table.scan([piece])
            old_segments = _segments_in_partitions(commit, [partition_id])
            existing_df = self._scan(commit, old_segments)
            unchanged_df = size_aware_join(
                existing_df,
                staged_df.select(*key),
                sizes[partition_id],
                key,
                "left_anti",
            )
            merged_df = unchanged_df.unionByName(_filter_upserts(staged_df)).coalesce(
                existing_df.rdd.getNumPartitions()
            )
            self._writer(merged_df).parquet(
                f"{self.path}/{folder}/_part={partition_id}"
            )
            return old_segments

        with scratch_scope(self.spark):
            staging_table = Table(
                self.spark, create_scratch_dir(self.spark), commit["partition"]
            )
            staging_table.replace(changes_df)
            replaced_segments = set().union(
                *run_concurrently(self.spark, rewrite_partition, staging_table.pieces())
            )
        retained_segments = [
            segment for segment in commit["pieces"] if segment not in replaced_segments
        ]
        return commit | {"pieces": retained_segments + self._pieces_of(commit, folder)}

    def _pieces_of(self, commit: dict, folder: str) -> list[str]:
        if not commit["partition"]:
            return [folder]
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [f"{folder}/{name}" for name in names if _parse_partition(name)]

    def _small_pieces(self, commit: dict) -> list[str]:
        """Select the newest segments for compaction in partitions too fragmented to read quickly.

        An older segment is included only once the newer ones add up to its size. This limits write
        amplification when a large table receives many small appends.
        """
        small_segments = []
        for _, (*segments,) in groupby(
            sorted(commit["pieces"], key=_parse_partition), _parse_partition
        ):
            if len(segments) >= MAX_PIECES:
                sizes = [
                    files.size_in_bytes(self.spark, f"{self.path}/{segment}")
                    for segment in segments
                ]
                start_indices = (
                    i
                    for i, size in enumerate(sizes[:-1])
                    if size <= sum(sizes[i + 1 :])
                )
                small_segments += segments[next(start_indices, len(segments) - 2) :]
        return small_segments


def station_bucketed_table(spark: SparkSession, path: str) -> Table:
    """Return a table bucketed by ``station_bucket_expr``, for ``repartition_by_station`` output."""
    return Table(
        spark,
        path,
        station_bucket_expr(spark),
        placed=get_parallelism(spark) <= MAX_BUCKETS,
    )


def _filter_upserts(changes_df: DataFrame) -> DataFrame:
    """Return the upserts in a change set, excluding the deletes."""
    return changes_df.filter("_stays").drop("_stays")


def _part(commit: dict) -> str:
    return f"int({commit['partition'] or 0}) AS _part"


def _parse_partition(piece: str) -> str:
    return piece.partition("_part=")[2]


def _count_rows_by_partition(commit: dict, df: DataFrame) -> dict[int, int]:
    return dict(df.selectExpr(_part(commit)).groupBy("_part").count().collect())


def _segments_in_partitions(commit: dict, parts: Collection[int]) -> list[str]:
    return [
        segment
        for segment in commit["pieces"]
        if int(_parse_partition(segment) or 0) in parts
    ]
