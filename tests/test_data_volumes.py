"""Tests for the shuffle volume and storage size of jobs."""

from pathlib import Path
from random import Random

import pytest

from surgeline.learning.forecast import build_feature_vectors, build_requested_vectors
from surgeline.operators.daily import daily_rollup
from surgeline.operators.features import DAY_FEATURES, attach_station_stats
from surgeline.options import TrainingOptions
from surgeline.plans.training_set import build_training_set
from surgeline.session import create_scratch_dir, scratch_scope
from surgeline.sources import tables
from surgeline.sources.bundles import load_latest_bundle
from surgeline.sources.schemas import READINGS_SCHEMA, REVISIONS_SCHEMA
from tests.builders import (
    time_at,
    column,
    daily_readings,
    day,
    create_df,
    sorted_tuples,
)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def scratch(spark):
    """Yield the root directory of the test's scratch tables."""
    with scratch_scope(spark):
        yield Path(create_scratch_dir(spark).removeprefix("file:")).parent


def parquet_bytes(directory) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*.parquet"))


def minutely_rows(n_rows: int) -> list[tuple]:
    return [
        (time_at(0, minute / 60), "A", 1.0, 2.0, minute % 9 / 4)
        for minute in range(n_rows)
    ]


def get_plan_shuffles(df, capsys) -> list[str]:
    """Return each Exchange node of the formatted physical plan, including its columns."""
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return [node for node in nodes if ") Exchange\n" in node]


@pytest.mark.usefixtures("no_broadcasts")
def test_request_join_does_not_shuffle_feature_vectors(spark, awkward_dir, capsys):
    bundle = load_latest_bundle(spark, awkward_dir)
    daily_df = daily_rollup(daily_readings(spark, A=range(30), B=range(30)))
    request_keys = [
        ("A", day(3)),
        ("A", day(3)),
        ("B", day(9)),
        ("B", day(29)),
        ("A", None),
        (None, None),
    ]
    requested_df = build_requested_vectors(
        daily_df,
        create_df(spark, "station_name string, date date", request_keys),
        bundle,
    )
    shuffles = get_plan_shuffles(requested_df, capsys)
    assert shuffles and not any("features#" in shuffle for shuffle in shuffles)

    all_vectors = sorted_tuples(
        build_feature_vectors(attach_station_stats(daily_df), bundle)
    )
    expected = [vector for vector in all_vectors if vector[:2] in request_keys]
    assert sorted_tuples(requested_df) == expected and len(expected) == 2


def test_storage_per_example_is_below_one_day_of_features(spark, tmp_path):
    rng = Random(1)
    readings_df = daily_readings(spark, A=[rng.random() for _ in range(2020)])
    training_set = build_training_set(
        readings_df, None, str(tmp_path), TrainingOptions()
    )
    assert training_set.size("all") == 2000
    assert 0 < parquet_bytes(tmp_path / "examples") < 2000 * 4 * len(DAY_FEATURES)
