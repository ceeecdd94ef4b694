"""Tests for repeated substring removal and the underlying Burrows-Wheeler transform merge."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.llm import bwt
from surgeline.llm.anchors import find_anchor_runs
from surgeline.llm.arrays import to_flat_bytes
from surgeline.llm.repeats import remove_repeats
from tests.llm.corpus import (
    ODD_TEXTS,
    sorted_by_id,
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=6,
)


def window_counts(contents: list[bytes], window: int) -> Counter:
    return Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    """Return (byte length, removed byte count, removed spans, remaining bytes) for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = window_counts(contents, window)
    results = []
    for content in contents:
        removed = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                removed[i : i + window] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        remaining = np.frombuffer(content, np.uint8)[~removed].tobytes()
        results.append(
            (
                len(content),
                removed.sum(),
                list(zip(bounds[::2], bounds[1::2])),
                remaining,
            )
        )
    return results


def assert_matches_brute_force(result, window: int, n_rows: int) -> None:
    rows = result.collect()
    actual = [
        (row.n_bytes, row.n_removed, [*map(tuple, row.spans)], row.kept) for row in rows
    ]
    assert len(rows) == n_rows
    assert actual == brute_force([row.text for row in rows], window)


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(1, 12))
def test_bwt_merge_matches_order_and_lcp_of_full_sort(strings, depth):
    shards = [
        np.array([byte + 2 for byte in string] + [bwt.END_SYMBOL], np.uint16)
        for string in strings
    ]
    transforms = [bwt.transform(shard) for shard in shards]
    merged = bwt.merge_transforms(transforms, depth)

    prefixes = [
        s[i : i + depth] for s, part in zip(strings, transforms) for i in part.positions
    ]
    ordered = [prefixes[row] for row in np.argsort(merged.blocks)]
    assert ordered == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths, 0]


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(1, 9))
def test_repeat_start_flags_match_window_counts(strings, window):
    counts = window_counts(strings, window)
    expected = [counts[s[i : i + window]] > 1 for s in strings for i in range(len(s))]
    assert (
        bwt.flag_repeat_starts(*to_flat_bytes(pa.array(strings)), window, 16).tolist()
        == expected
    )


def test_every_window_is_in_one_run_and_equal_windows_share_an_anchor():
    text = random_text(random.Random(0), 9000).encode()
    strings = [text, b"", b"short", text[777:], b"ab" * 500]
    data, offsets = to_flat_bytes(pa.array(strings))
    runs = find_anchor_runs(data, offsets, 60, 40)
    anchors = {}
    seen = Counter()
    for start, n_windows, anchor in zip(runs.starts, runs.windows, runs.anchors):
        for i in range(start, start + n_windows):
            window = data[i : i + 60].tobytes()
            seen[window] += 1
            assert anchors.setdefault(window, anchor) == anchor
    assert seen == window_counts(strings, 60)
    assert runs.windows.max() <= 2 * 41


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    passage = random_text(rng, 90)
    split_text = random_text(rng, 70)
    long_text = random_text(rng, 40_000)
    window_sized = random_text(rng, 60)[:200]
    too_short = random_text(rng, 60)[:199]
    texts = [
        *ODD_TEXTS,
        *(f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}" for _ in range(3)),
        *(f"{sep}{body}{sep}" for body in (window_sized, too_short) for sep in "12"),
        *(split_text, split_text[:150], split_text[150:300]),
        *(f"{long_text} {long_text[5000:5400]}", "z" * 200, "y" * 201, "ab" * 30_000),
    ]
    duplicate_row = (100, random_text(rng, 80))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (100, random_text(rng, 80)),
        (None, passage),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "match", "doc", "KEPT"
    )

    result = remove_repeats(docs)
    assert_matches_brute_force(result, 200, len(rows))
    assert result.select("match", "doc", "`a.b`").first() == ("mine",) * 3


def test_splitting_skewed_anchors_preserves_result(spark):
    rng = random.Random(2)
    passage = random_text(rng, 25)
    texts = [
        f"{random_text(rng, 12)} {passage} {random_text(rng, 12)}" for _ in range(120)
    ]
    texts += [texts[0]] * 30
    result = remove_repeats(
        create_documents_df(spark, texts), window=48, rare_anchor_runs=1
    )
    assert_matches_brute_force(result, 48, len(texts))


def test_spans_can_be_expanded_to_character_boundaries(spark):
    docs = create_documents_df(spark, ["1ä shared middle é2", "3Ĥ shared middle è4"])
    rows = sorted_by_id(remove_repeats(docs, window=10, whole_characters=True))
    assert [row.kept.decode() for row in rows] == ["12", "34"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError):
        remove_repeats(create_documents_df(spark, []), window=0)
