"""Test the filter chain audit against a reference that runs every ordering on each document."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from surgeline.llm.filter_audit import (
    COMMON_FILTER_FLAGS,
    audit_filters,
    flag_filter_failures,
    count_passing_by_subset,
)
from tests.llm.corpus import (
    sorted_by_id,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)

FILTER_NAMES = ["short", "rude", "spam", "copy"]
FILTER_RESULTS_SCHEMA = (
    "site string, good boolean, short boolean, rude boolean, spam boolean, copy boolean"
)


def run_audit(docs):
    failures = {name: col(name) for name in FILTER_NAMES}
    return audit_filters(docs, failures, col("site"), {"good_lost": col("good")}, ">")


def reference_audit(group: str, rows: list[tuple]) -> list[tuple]:
    docs = [
        (bool(good), {n for n, failed in zip(FILTER_NAMES, flags) if failed})
        for _, good, *flags in rows
    ]
    steps, shapley = [], Counter()
    for order in permutations(FILTER_NAMES):
        remaining, already_removed = docs, []
        for step, name in enumerate(order, 1):
            removed = [doc for doc in remaining if name in doc[1]]
            remaining = [doc for doc in remaining if name not in doc[1]]
            redundant = sum(name in failures for _, failures in already_removed)
            unique = sum(failures == {name} for _, failures in docs)
            counts = (
                len(remaining),
                len(removed),
                redundant,
                unique,
                sum(good for good, _ in removed),
            )
            steps.append(((group, ">".join(order), step, *counts), name))
            already_removed += removed
            shapley[name] += len(removed)
    return [(*row, shapley[name], name) for row, name in steps]


@pytest.mark.parametrize("n_filters", [1, 5, 7])
def test_counts_passing_documents_for_every_filter_subset(n_filters):
    counts_by_mask = np.random.default_rng(1).integers(10**15, size=(2**n_filters, 3))
    masks = np.arange(len(counts_by_mask))
    expected = [counts_by_mask[masks & subset == 0].sum(axis=0) for subset in masks]
    assert np.array_equal(count_passing_by_subset(counts_by_mask), expected)


def test_audit_steps_match_reference(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "b", "", None]),
            *rng.choices([True, False, None], [2, 3, 1], k=5),
        )
        for _ in range(200)
    ]
    rows += [*rows[:30], ("spotless", True, False, False, False, False)]
    docs = with_conflicting_columns(
        create_df(spark, rows, FILTER_RESULTS_SCHEMA), "part", "mask", "counts", "kept"
    )
    expected = [
        step
        for group in ("", "a", "b", "spotless")
        for step in reference_audit(
            group, [row for row in rows if (row[0] or "") == group]
        )
    ]
    assert sorted(map(tuple, run_audit(docs).collect())) == sorted(expected)


def test_filter_flags_at_threshold_boundaries(spark):
    vocabulary = [f"w{i}" for i in range(400_000)]
    cases = [
        (" ".join(vocabulary[:200]), set()),
        ("\x0b".join(vocabulary[:199]) + " \t", {"is_short"}),
        (" ".join(vocabulary[:100] * 2), set()),
        (" ".join(vocabulary[:100] * 2) + " w0", {"is_repetitive"}),
        ("a A " + "é" * 30, {"is_short"}),
        ("ABC" + "🙂" * 97, {"is_short"}),
        ("ABC" + "É" * 96, {"is_short", "is_shouting"}),
        (" ".join(vocabulary) + "|", {"has_symbols"}),
        (" ".join(vocabulary[:200]), {"is_copy"}),
        (None, {"is_short"}),
        ("", {"is_short", "is_copy"}),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [text for text, _ in cases]), "words", "n", "digest"
    )
    flagged = sorted_by_id(flag_filter_failures(docs, "words", "n"))
    assert [{name for name in COMMON_FILTER_FLAGS if row[name]} for row in flagged] == [
        expected_flags for _, expected_flags in cases
    ]
    assert {(row.words, row.n) for row in flagged} == {("mine", "mine")}


def test_duplicate_flag_requires_match_with_smaller_id(spark):
    docs = create_df(
        spark, [(2, "x"), (1, "x"), (1, "x"), (None, "x")], "doc_id long, text string"
    )
    assert [row.is_copy for row in sorted_by_id(flag_filter_failures(docs))] == [
        False,
        False,
        True,
        False,
    ]


def test_empty_input_returns_no_rows(spark):
    assert flag_filter_failures(create_documents_df(spark, [])).collect() == []
    assert run_audit(create_df(spark, [], FILTER_RESULTS_SCHEMA)).collect() == []
