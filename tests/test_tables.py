"""Tests for table storage and the shared directory."""

import os
import shutil
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from surgeline.operators import packing
from surgeline.operators.series import repartition_by_station
from surgeline.options import TrainingOptions
from surgeline.session import run_concurrently, create_scratch_dir, get_shared_dir
from surgeline.sources import tables
from surgeline.sources.tables import CommitLog, Table
from tests.builders import create_df, sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id int, value string", rows)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_earlier_snapshot(table, pairs):
    snapshot = table.replace(pairs((1, "a")))
    table.replace(pairs((2, "b")))
    assert (sorted_tuples(snapshot), sorted_tuples(table.read())) == (
        [(1, "a")],
        [(2, "b")],
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(table, pairs):
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")))
    table.upsert(pairs((1, "x"), (4, None)), ["id"], removed=pairs((3, "d")))
    assert sorted_tuples(table.read()) == [(1, "x"), (2, "c"), (2, "c"), (4, None)]


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.append(pairs((1, "a")), batch_id=0)
    with pytest.raises(PySparkException):
        table.append(
            table.read().selectExpr("id", "string(raise_error('lost')) value"),
            batch_id=1,
        )
    assert (sorted_tuples(table.read()), table.notes()) == ([(1, "a")], {"batch_id": 0})


@pytest.mark.parametrize("partition", [None, "id DIV 40"])
def test_repeated_upserts_keep_all_changes_in_one_dir_per_partition(
    spark, pairs, tmp_path, partition
):
    table = Table(spark, str(tmp_path), partition)
    rng = Random(6)
    expected = {key: f"first {key}" for key in range(150)}
    table.replace(pairs(*expected.items()))
    for step in range(8):
        deleted_key, *upserted_keys = rng.sample(range(160), 30)
        table.upsert(
            pairs(*((key, f"step {step}") for key in upserted_keys)),
            ["id"],
            pairs((deleted_key, "")),
        )
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, f"step {step}"))
    assert sorted_tuples(table.read()) == sorted(expected.items())
    assert len(table.pieces()) == (4 if partition else 1)


def test_compaction_preserves_appended_rows(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    for _ in range(6):
        table.append(pairs((1, "same")))
    assert table.read().count() == 6 and len(table.pieces()) <= 3


def test_empty_upsert_does_not_commit(table, pairs):
    table.replace(pairs((1, "a")))
    table.upsert(pairs(), ["id"], removed=pairs())
    assert table.superseded() == []


def test_small_appends_and_upserts_do_not_rewrite_large_partition(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    table = Table(spark, str(tmp_path), "int(id >= 0)")
    table.replace(
        spark.range(-5000, 0).selectExpr("int(id) AS id", "md5(string(id)) AS value")
    )
    (large_dir,), expected = table.pieces(), []
    for step in range(5):
        table.upsert(pairs((step, "changed")), ["id"])
        table.append(
            pairs((-1, ""), (step + 1, "new"), *[(step + 100, "twice")] * 2), step=step
        )
        expected += [(step, "changed"), *[(step + 100, "twice")] * 2]
    assert sorted_tuples(table.read().filter("id >= 0")) == sorted(
        [*expected, (5, "new")]
    )
    assert (table.read().filter("id < 0").count(), table.notes()) == (5005, {"step": 4})
    assert table.pieces()[0] == large_dir and len(table.pieces()) <= 5


def test_read_prunes_partitions(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), partition="id DIV 10")
    table.replace(pairs((1, "a"), (2, "a"), (11, "a"), (21, "a")))
    for changes in ([(1, "b"), (31, "b")], [], [(11, "c")], [(1, "d")]):
        table.upsert(pairs(*changes), ["id"])
    reopened = Table(spark, str(tmp_path))
    assert sorted_tuples(reopened.read()) == [
        (1, "d"),
        (2, "a"),
        (11, "c"),
        (21, "a"),
        (31, "b"),
    ]
    pruned = reopened.read(near=pairs((5, "")))
    for file in tmp_path.glob("*/_part=[123]/*.parquet"):
        file.write_text("Corrupted on purpose: reading this part would fail.")
    assert sorted_tuples(pruned) == [(1, "d"), (2, "a")]
    assert reopened.read(near=pairs((99, ""))).isEmpty()


@pytest.mark.parametrize("partition", [None, "id % 2"])
def test_table_is_readable_after_deleting_superseded_files(
    spark, pairs, tmp_path, partition
):
    table = Table(spark, str(tmp_path), partition)
    table.replace(pairs((1, "a")))
    table.replace(pairs((2, "b"), (3, "b")))
    table.upsert(pairs((3, "c")), ["id"])
    superseded = table.superseded()
    assert len(superseded) == 4
    for commit_file in superseded[:2]:
        os.remove(commit_file)
    for data_dir in superseded[2:]:
        shutil.rmtree(data_dir)
    assert (
        sorted_tuples(table.read())
        == sorted_tuples(Table(spark, table.path).read())
        == [(2, "b"), (3, "c")]
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles())


def test_packed_write_preserves_rows_and_splits_large_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_ROWS_PER_TASK", 500)
    df = spark.range(0, 3000, numPartitions=12).selectExpr(
        "id",
        "timestampadd(MICROSECOND, id * 999, TIMESTAMP_NTZ'1500-01-01') AS time",
        "if(id % 7 = 0, NULL, hex(id)) AS name",
        "if(id % 5 = 0, NULL, id / 3) AS level",
    )
    table = Table(spark, str(tmp_path), "least(id DIV 100, 3)", packed=True)
    table.replace(df)
    table.upsert(df.filter("id % 50 = 0"), ["id"], removed=df.filter("id = 1"))
    assert sorted_tuples(table.read()) == sorted_tuples(df.filter("id != 1"))
    file_counts = [
        len(list((tmp_path / data_dir).glob("*.parquet")))
        for data_dir in table.pieces()
    ]
    assert file_counts[:3] == [1, 1, 1] and file_counts[3] > 1


def test_upsert_replaces_entire_station_in_bucketed_table(spark, tmp_path):
    def make_days_df(*rows: tuple):
        return repartition_by_station(
            create_df(spark, "station_name string, day int", rows)
        )

    table = tables.station_bucketed_table(spark, str(tmp_path))
    table.replace(make_days_df(("A", 1), ("A", 2), ("B", 1)))
    table.upsert(
        make_days_df(("A", 2), ("A", 3)),
        ["station_name", "day"],
        whole=["station_name"],
    )
    assert sorted_tuples(table.read()) == [("A", 2), ("A", 3), ("B", 1)]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_commit = commit_log.latest()
    commit_log.add(base_commit, writer="first")
    with pytest.raises(FileExistsError):
        commit_log.add(base_commit, writer="second")
    assert commit_log.latest()["writer"] == "first"


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second and first.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("wrong", [{"val_frac": 1.0}, {"hist_days": 0}, {"keep": 0}])
def test_invalid_training_options_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TrainingOptions(**wrong)


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
@pytest.mark.parametrize("changed", ["id % 50 = 0", "id = 2000"])
def test_upsert_does_not_shuffle_large_partition(
    spark, tmp_path, monkeypatch, broadcast_rows, changed
):
    shuffled_partitions = set()

    def gather_parts_spy(df, partition_col, sizes):
        shuffled_partitions.update(row[partition_col] for row in df.collect())
        return packing.gather_parts(df, partition_col, sizes)

    df = spark.range(3000).selectExpr("id", "md5(string(id)) AS value")
    table = Table(spark, str(tmp_path), "least(id DIV 100, 3)", packed=True)
    table.replace(df.filter("id >= 100"))
    monkeypatch.setattr(tables, "gather_parts", gather_parts_spy)
    monkeypatch.setattr(tables, "MIN_BYTES_TO_REWRITE_ALONE", 30_000)
    monkeypatch.setattr("surgeline.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    updates = df.filter(changed).selectExpr("id", "'new' AS value")
    table.upsert(updates, ["id"], removed=df.filter("id = 1001"), merged=True)
    unchanged = df.filter(f"id >= 100 AND id != 1001 AND NOT {changed}")
    assert sorted_tuples(table.read()) == sorted_tuples(unchanged.union(updates))
    assert 3 not in shuffled_partitions and table.notes() == {"merged": True}
    assert CommitLog(spark, f"{tmp_path}/_journal").latest()["number"] == 2
