"""Tests for equivalence of packed and array features, and for task output buffering."""

import numpy as np
import pyarrow as pa
import pytest

from surgeline.learning.batching import buffer_output
from surgeline.options import TrainingOptions
from surgeline.plans.training_set import build_training_set
from surgeline.sources.schemas import READINGS_SCHEMA, THRESHOLD_LIST_SCHEMA
from tests.builders import time_at, create_df, sorted_tuples, wave_rows

OPTIONS = TrainingOptions(hist_days=3, future_days=4, max_bins=16)
KEY_COLUMNS = (
    "station",
    "hist_start",
    "future_start",
    "station_idx",
    "label",
    "is_val",
)


@pytest.fixture(scope="module")
def both_layouts(spark, tmp_path_factory):
    invalid_rows = [(time_at(90), "B", 1, 1, None), (time_at(90), "C", 2, 2, 1e300)]
    rows = [
        *wave_rows("AB", range(90)),
        *invalid_rows,
        *wave_rows("ABC", range(91, 150)),
    ]
    readings_df = create_df(spark, READINGS_SCHEMA, rows)
    output_dir = tmp_path_factory.mktemp("layouts")
    thresholds_df = create_df(
        spark, THRESHOLD_LIST_SCHEMA, [(1, "A", 0.9), (2, "B", 0.9)]
    )
    return [
        build_training_set(
            readings_df, thresholds_df, f"{output_dir}/{packed}", OPTIONS, packed
        ).examples
        for packed in (False, True)
    ]


def test_packed_features_match_array_features(both_layouts):
    array_rows, packed_rows = (
        sorted_tuples(examples_df, *KEY_COLUMNS, "features")
        for examples_df in both_layouts
    )
    assert array_rows and [row[:-1] for row in array_rows] == [
        row[:-1] for row in packed_rows
    ]
    unpacked = [np.frombuffer(row[-1], "<f4") for row in packed_rows]
    np.testing.assert_array_equal(
        unpacked, np.array([row[-1] for row in array_rows], np.float32)
    )


@pytest.mark.parametrize(
    ("max_bytes", "unread"), [(1000, [0] * 5), (16, [3, 3, 1, 1, 0])]
)
def test_buffer_output_reads_ahead_up_to_max_bytes(max_bytes, unread):
    input_batches = iter([pa.record_batch({"n": [n]}) for n in range(5)])
    output_batches = buffer_output(iter, max_bytes)(input_batches)
    actual = [
        (batch["n"][0].as_py(), input_batches.__length_hint__())
        for batch in output_batches
    ]
    assert actual == list(enumerate(unread))
