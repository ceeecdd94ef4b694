"""Tests for DataFrame materialization and key prefiltering."""

from surgeline.llm import frames
from surgeline.llm.frames import materialize


def test_materialize_limits_small_files_without_adaptive_coalescing(spark):
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    df = materialize(
        session.range(3000).selectExpr("id % 1000 AS key").groupBy("key").count()
    )
    assert dict(df.collect()) == dict.fromkeys(range(1000), 3)
    assert len(df.inputFiles()) <= cores


def test_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("id", "0 AS bits")
    keys = spark.range(0, 20_000, 10)
    candidate_ids = {
        row.id for row in frames.prefilter_by_keys(df, keys, "id").collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 10)) and len(candidate_ids) < 2600
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", 2)
    assert frames.prefilter_by_keys(df, keys, "id").count() == 20_000
