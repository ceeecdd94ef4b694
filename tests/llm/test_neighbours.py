"""Tests for LSH nearest-neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from surgeline.llm import neighbours
from surgeline.llm.cross_polytope import CrossPolytopeTables, hadamard
from surgeline.llm.index_tuning import TuningSample, find_cheapest_layout
from surgeline.llm.neighbours import nearest_neighbours
from tests.llm.corpus import create_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
    return [
        (i, scores[i]) for i in np.argsort(-scores, kind="stable") if i != query_id
    ][:k]


def collect_neighbours(result) -> dict[int, list[tuple[int, float]]]:
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        hits_by_query[query_id].append((vec_id, score))
        assert rank == len(hits_by_query[query_id])
    return hits_by_query


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert np.allclose(hadamard(np.eye(16)), signs / 4)


def test_cells_are_scale_invariant_and_multiprobe_finds_nearby_vectors():
    rng = np.random.default_rng(0)
    tables = CrossPolytopeTables(50, tables=2, bits=12)
    vectors = rng.normal(size=(2000, 50))
    probes = tables.cells(vectors, 8)
    assert (tables.cells(vectors * 1e30) == probes[:, :, :1]).all()
    assert (probes >> 12 == [[0], [1]]).all() and (np.diff(np.sort(probes)) > 0).all()
    collisions = probes == tables.cells(vectors + 0.4 * rng.normal(size=vectors.shape))
    assert 0.2 < collisions[:, :, 0].mean() < 0.65 < collisions.any(axis=2).mean()


def test_adding_tables_and_probes_preserves_existing_cells():
    vectors = np.random.default_rng(3).normal(size=(50, 20))
    all_cells = CrossPolytopeTables(20, tables=5, bits=10).cells(vectors, 2**10)
    assert (
        CrossPolytopeTables(20, tables=2, bits=10).cells(vectors, 9)
        == all_cells[:, :2, :9]
    ).all()


def test_larger_index_scans_smaller_fraction_and_keeps_held_out_recall():
    rng, scan_fractions = np.random.default_rng(4), []
    for size in (5_000, 100_000):
        vectors, queries = (
            rng.normal(size=(n, 32)).astype(np.float32) for n in (size, 200)
        )
        nearest = np.argpartition(queries @ vectors.T, -10)[:, -10:]
        true_neighbours = vectors[nearest[:100].ravel()]
        query_ids = np.arange(1000) // 10
        sample = TuningSample(
            queries[:100], true_neighbours, query_ids, vectors[:1000], size, size // 20
        )
        layout = find_cheapest_layout(sample, recall=0.97, least_tables=4)

        tables = CrossPolytopeTables(32, layout.tables, layout.bits)
        cells = tables.cells(vectors)
        probed = tables.cells(queries[100:], layout.probes)
        assert (cells[nearest[100:]] == probed[:, None]).any(axis=(2, 3)).mean() > 0.93
        cell_sizes = np.bincount(cells.ravel(), minlength=layout.tables << layout.bits)
        assert cell_sizes[probed].sum() / 100 == pytest.approx(layout.products, rel=0.1)
        scan_fractions.append(layout.products / size)
    assert scan_fractions[1] < 0.5 * scan_fractions[0]


def test_recall_with_unequal_norms_dense_cluster_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 200)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4000, 48)) * rng.lognormal(0, 0.3, (4000, 1))).astype(
        np.float32
    )
    vectors[1::5] = vectors[1] + 0.01 * vectors[1::5]
    vectors[::6] = vectors[0] * 2
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = collect_neighbours(
        nearest_neighbours(df, df.filter("vec_id % 8 = 0"), k=10, trial_queries=60)
    )

    assert {query: len(hits) for query, hits in actual.items()} == dict.fromkeys(
        range(0, 4000, 8), 10
    )
    n_correct = sum(
        len({*hits} & {*brute_force_neighbours(vectors, query, 10)})
        for query, hits in actual.items()
    )
    assert n_correct >= 0.9 * 10 * len(actual)
    assert all(
        hits == sorted(hits, key=lambda hit: (-hit[1], hit[0]))
        for hits in actual.values()
    )
    assert actual[3000] == brute_force_neighbours(vectors, 3000, 10)


def test_result_is_independent_of_table_batching_and_broadcast(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 50)
    # Restrict components to -1, 0 and 1 to produce many ties with a query's k-th neighbour.
    vectors = np.random.default_rng(2).integers(-1, 2, (800, 12)).astype(float)
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)

    def search() -> dict:
        return collect_neighbours(
            nearest_neighbours(df, df.filter("vec_id < 60"), 5, 0.8, tables=3)
        )

    baseline = search()
    monkeypatch.setattr(neighbours, "TABLES_PER_WAVE", 3)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_ROWS", 0)
    assert search() == baseline and len(baseline) == 60


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, -2.0]),
        (4, [1.0, 1.0, 9.0]),
    ]
    df = create_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0])],
        VECTORS_SCHEMA,
    )
    df = with_conflicting_columns(df, "id", "vector", "cells")
    assert collect_neighbours(
        nearest_neighbours(df, df.filter("vec_id != 4"), recall=0.01)
    ) == {
        1: [(2, 3.0), (4, 3.0), (3, -5.0)],
        2: [(1, 3.0), (4, 3.0), (3, -3.0)],
        3: [(2, -3.0), (4, -3.0), (1, -5.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = create_df(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(df, df).collect() == []
