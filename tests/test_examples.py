"""Tests for thresholds, flood flags, labels, feature vectors and the train/validation split."""

import pytest

from surgeline.operators import examples, floods
from surgeline.operators.daily import daily_levels, daily_rollup
from surgeline.operators.readings import as_readings
from surgeline.sources.schemas import THRESHOLD_LIST_SCHEMA
from tests.builders import NAN, column, daily_readings, day, create_df, sorted_tuples

RAMP = list(range(1, 23))


def collect_labelled_vectors(spark, levels, threshold=None):
    thresholds_df = (
        None
        if threshold is None
        else create_df(spark, THRESHOLD_LIST_SCHEMA, [(1, "A", threshold)])
    )
    flagged_df = floods.flag_floods(
        daily_rollup(daily_readings(spark, A=levels)), thresholds_df
    )
    return sorted_tuples(
        examples.format_examples(
            examples.build_labelled_vectors(flagged_df), "label", "features"
        )
    )


def test_nan_official_threshold_uses_median_instead_of_fallback(spark):
    daily_df = daily_levels(
        daily_readings(spark, A=[1, 2, 3], B=[1, 2, 3], C=[10], D=[1, 2, 3])
    )
    thresholds_df = create_df(
        spark, THRESHOLD_LIST_SCHEMA, [(2, " A", 2.5), (1, "A", 0.0), (3, "D", NAN)]
    )
    assert sorted_tuples(floods.resolve_thresholds(daily_df, thresholds_df)) == [
        ("A", 2.5, "official"),
        ("B", 3.5, "fallback"),
        ("C", 2.0, "median"),
        ("D", 2.0, "median"),
    ]
    flags = column(
        floods.flag_floods(daily_df, thresholds_df), "flood", "station_name", "date"
    )
    assert flags == [0, 0, 1, 0, 0, 0, 1, 0, 0, 1]


def test_null_level_ends_flood_episode(spark):
    daily_df = daily_levels(daily_readings(spark, A=[3, 4, 4, None, 5, 1, 2]))
    flagged_df = floods.flag_floods(
        daily_df, create_df(spark, THRESHOLD_LIST_SCHEMA, [(1, "A", 2.0)])
    )
    assert sorted_tuples(floods.find_flood_episodes(flagged_df)) == [
        ("A", day(0), day(2), 3, 4.0, day(1), 2.0),
        ("A", day(4), day(4), 1, 5.0, day(4), 2.0),
    ]


def test_ramp_yields_negative_then_positive_example(spark):
    first, second = collect_labelled_vectors(spark, RAMP)
    assert first[:4] == ("A", "2024-01-01", "2024-01-08", 0)
    assert second[:4] == ("A", "2024-01-02", "2024-01-09", 1)
    assert second[4][:140:20] == [2, 3, 4, 5, 6, 7, 8]
    assert second[4][140:] == pytest.approx([11.5, 6.493587, 10, 20])


def test_level_equal_to_threshold_is_not_a_flood(spark):
    assert [
        row[3] for row in collect_labelled_vectors(spark, RAMP, threshold=22.0)
    ] == [0, 0]


@pytest.mark.parametrize(
    ("levels", "starts"),
    [
        (RAMP[:20], []),
        ([None, *RAMP[1:]], ["2024-01-02"]),
        ([*RAMP[:15], None, *RAMP[16:]], ["2024-01-01", "2024-01-02"]),
        ([*RAMP[:6], 3e38, -3e38, *RAMP[8:]], ["2024-01-01"]),
    ],
    ids=["too short", "gap in history", "gap in horizon", "beyond 32-bit floats"],
)
def test_filters_out_invalid_examples(spark, levels, starts):
    assert [row[1] for row in collect_labelled_vectors(spark, levels)] == starts


@pytest.mark.parametrize(
    ("n", "val_frac", "n_val"),
    [(9, 0.15, 0), (10, 0.15, 2), (20, 0.15, 3), (90, 0.3, 28)],
)
def test_chronological_split_holds_out_latest_examples(spark, n, val_frac, n_val):
    days_df = create_df(
        spark, "station_name string, date date", [("A", day(-i)) for i in range(n)]
    )
    split_df = examples.chronological_split(days_df, val_frac)
    assert column(split_df, "is_val", "date") == [False] * (n - n_val) + [True] * n_val


def test_class_weights_for_imbalanced_and_empty_subsets(spark):
    labels_df = create_df(spark, "label tinyint", [(0,)] * 8 + [(1,)] * 2)
    balance_df = examples.class_balance(
        labels_df, both="true", dry="label = 0", empty="false"
    )
    assert sorted_tuples(balance_df) == [
        ("both", 2, 8, 0.2, 4),
        ("dry", 0, 8, 0, 8),
        ("empty", 0, 0, 0, 1),
    ]


def test_labels_generic_keyed_time_series(spark, small_dir):
    shipments_df = spark.read.parquet(f"{small_dir}/lineitem.parquet")
    readings_df = as_readings(
        shipments_df, key="l_suppkey", time="l_shipdate", value="l_extendedprice"
    )
    labelled_df = examples.build_labelled_examples(
        floods.flag_floods(daily_levels(readings_df), None)
    )
    balance = sorted_tuples(
        examples.class_balance_by_split(examples.chronological_split(labelled_df))
    )
    sizes = {subset: (n_pos + n_neg, n_pos) for subset, n_pos, n_neg, *_ in balance}
    assert sizes["all"] == (5134, 3723)
    assert sizes["val"][0] == 775


def test_complete_series_yields_one_example_per_sliding_window(spark):
    lengths = range(1, 12)
    daily_df = daily_levels(
        daily_readings(spark, **{f"S{n:02d}": [1.0] * n for n in lengths})
    )
    labelled_df = examples.build_labelled_examples(
        floods.flag_floods(daily_df, None), 3, 2
    )
    expected = [(f"S{n:02d}", n - 3 - 2 + 1) for n in lengths if n >= 3 + 2]
    assert sorted_tuples(labelled_df.groupBy("station_name").count()) == expected
