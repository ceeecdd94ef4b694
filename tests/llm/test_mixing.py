"""Tests for source mixing: targets against brute force, and rate and copy count invariants."""

import math
import random
from collections import defaultdict

import pytest

from surgeline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    with_word_counts,
)
from tests.llm.corpus import sorted_by_id, create_df, with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def capped_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while uncapped := {
        source: w for source, w in weights.items() if source not in capped
    }:
        scale = (total - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap
    return capped


def group_by_source(rows: list) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    counts = {"hot": 3000, "B": 700, "a": 350, "é": 450, "": 40, "tiny": 1, None: 500}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, int(rng.lognormvariate(4, 1.4))) for i, source in enumerate(sources)
    ]
    rows += [(-1, "blank", 0), (-2, "blank", None), (None, "a", 12), (-3, "B", 90_000)]
    return create_df(spark, rows, DOC_SIZES_SCHEMA)


@pytest.fixture(scope="module")
def mixed(skewed):
    return sorted_by_id(mix_sources(skewed, assign_cyclic_weights(skewed)))


def test_targets_are_proportional_to_weights_until_capped(mixed):
    sizes = {
        s: sum(row.size or 0 for row in rows)
        for s, rows in group_by_source(mixed).items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = capped_targets(sizes, weights, sum(sizes.values()))
    assert {row.source: row.source_size for row in mixed} == sizes
    assert {row.source: row.target for row in mixed} == pytest.approx(
        targets, rel=1e-12
    )


def test_rates_use_one_exponential_tilt_per_source_and_meet_target(mixed):
    for rows in group_by_source(mixed).values():
        rows = [row for row in rows if row.size]
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            abs(sum(r.rate * r.size for r in rows) - row.target) < 0.3
            for row in rows[:1]
        )


def test_copies_are_rounded_rates_and_meet_target_within_half_a_document(mixed):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in mixed
    )
    for rows in group_by_source(mixed).values():
        sampled_size = sum(row.copies * (row.size or 0) for row in rows)
        assert (
            abs(sampled_size - rows[0].target) <= max(row.size or 0 for row in rows) / 2
        )
    for low in (0, 0.25, 0.5, 0.75):
        errors = [
            row.copies - row.rate for row in mixed if low < row.rate % 1 <= low + 0.25
        ]
        assert abs(sum(errors) / len(errors)) < 0.08


def test_result_is_independent_of_partitioning_and_broadcast(skewed, mixed):
    result = mix_sources(
        skewed.repartition(7), assign_cyclic_weights(skewed), max_broadcast_sources=0
    )
    assert sorted_by_id(result) == mixed


def test_handles_edge_case_rows_without_python_udfs(spark, capsys):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (3, "a", " "),
        (4, "b", "z " * 10**5),
    ]
    docs = create_df(
        spark, [*rows, (5, "c", "w")], "doc_id long, source string, text string"
    )
    docs = with_word_counts(with_conflicting_columns(docs, "key", "plan", "n", "rate"))
    exploded = explode_copies(
        mix_sources(docs, create_df(spark, [("a", 1.0), ("b", None)], WEIGHTS_SCHEMA))
    )
    assert sorted(
        (r.doc_id, r.copy, r.key, r.plan, r.n) for r in exploded.collect()
    ) == [(1, copy, "mine", "mine", "mine") for copy in (0, 0, 1, 1, 2, 2)]
    exploded.explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], DOC_SIZES_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs)).collect() == []
