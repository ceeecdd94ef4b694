"""Tests that skew-aware joins handle hot keys separately without changing the results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from surgeline.operators import skew
from surgeline.streaming.runner import (
    run_available_now,
    foreach_batch_writer,
    read_stream,
)
from tests.builders import arrow_table, create_df, sorted_tuples

ROWS_SCHEMA = "name string, n int"
SKEWED_ROWS = (
    [("hot", 0)] * 400
    + [(None, 1)] * 300
    + [(f"cold {n % 200}", n) for n in range(500)]
)


@pytest.fixture(autouse=True)
def large_by_comparison(spark, monkeypatch):
    """Lower the size thresholds so small test inputs use the large-table join strategies."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, "name string, found int", [("hot", 1), ("cold 7", 2), ("unused", 3)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, lookup, how):
    df = create_df(spark, ROWS_SCHEMA, SKEWED_ROWS)
    assert len(skew.estimate_hot_keys(df, ["name"])) == 2
    joined = skew.lookup_join(df, lookup, ["name"], how)
    assert sorted_tuples(joined) == sorted_tuples(df.join(lookup, "name", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_size_aware_join_matches_standard_join(spark, lookup, how):
    df = create_df(spark, ROWS_SCHEMA, SKEWED_ROWS).select("n", "name")
    joined = skew.size_aware_join(df, lookup, 3, ["name"], how)
    assert sorted_tuples(joined) == sorted_tuples(df.join(lookup, "name", how))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    candidates, unmatched = skew.split_by_possible_match(
        spark.range(20_000), keys, 1000, ["id"]
    )
    assert candidates.filter("id % 20 = 0").count() == 1000
    assert 20_000 - unmatched.count() == candidates.count() < 1500


def test_hot_key_is_spread_across_partitions(spark, lookup):
    df = spark.range(0, 9000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 'hot', hex(id)) name"
    )
    partition_sizes = (
        skew.lookup_join(df, lookup, ["name"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 1000


def test_stream_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, lookup, tmp_path
):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table(ROWS_SCHEMA, SKEWED_ROWS), tmp_path / "inbox" / "rows.parquet"
    )
    stream_df = read_stream(spark, f"{tmp_path}/inbox", ROWS_SCHEMA)
    actual = []
    joined = skew.lookup_join(stream_df, lookup, ["name"], "left")
    run_available_now(
        foreach_batch_writer(
            joined,
            str(tmp_path),
            "append",
            lambda batch_df, _: actual.extend(sorted_tuples(batch_df)),
        )
    )
    assert actual == sorted_tuples(
        create_df(spark, ROWS_SCHEMA, SKEWED_ROWS).join(lookup, "name", "left")
    )
