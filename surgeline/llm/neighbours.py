"""Approximate maximum inner product search: LSH candidate generation with exact reranking.

Vectors and query probes are matched on the cells of cross-polytope hash tables. The numbers of
cells, tables and probes grow with the data, so each query scans a shrinking fraction of it. Skewed
cells are split into tiles to bound the number of vectors and queries a task holds. Tables are
searched in waves, so only a few copies of the vectors are on disk at once, and later waves emit
only candidates that can improve on the current top k.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    explode,
    expr,
    lit,
    size,
    xxhash64,
)

from surgeline.llm.arrays import (
    to_list_array,
    is_run_start,
    run_offsets,
    matrix_to_list_array,
)
from surgeline.llm.batches import (
    SLICE_BYTES,
    append_computed_columns,
    slice_batches_by_key,
    map_partitions,
    columns_to_numpy,
    slice_batches,
)
from surgeline.llm.cross_polytope import CrossPolytopeTables
from surgeline.llm.frames import join_groups, materialize
from surgeline.llm.index_tuning import TuningSample, find_cheapest_layout
from surgeline.operators.skew import MAX_BROADCAST_ROWS
from surgeline.session import create_summary_df, get_parallelism

log = logging.getLogger(__name__)

TILE_VECTORS = 2048
TILE_QUERIES = 1024
TABLES_PER_WAVE = 2
# Tuning samples about this many vectors to estimate cell occupancy. All vectors are still indexed.
TUNING_SAMPLE_SIZE = 1000
_MATCHES_PER_TASK = 200_000
_MATCH_LISTS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_MATCHES_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Query ids, vector ids and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class NeighbourIndex:
    """An LSH index: hashed vectors and the number of cells a query must probe per table.

    Attributes:
        rows: ``id``, ``vector`` and the ``cells`` the vector hashes to.
        recall: The recall measured on the trial queries with this number of probes.
    """

    rows: DataFrame
    tables: CrossPolytopeTables
    probes: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    tables: int = 8,
    trial_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, excluding self-matches.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact inner product in double precision. Ties go to the smaller
    id. A query with too few candidates falls back to a brute-force search, so it gets k results
    whenever k are available.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite value. Shorter vectors are zero-padded. Matches are deduplicated by id, keeping the
    best score. Other columns are ignored, and an empty input gives an empty result.

    Args:
        recall: The target recall, measured by ``build_index`` on at most ``trial_queries`` queries.
        tables: The minimum number of hash tables; a large index uses more.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    queries = materialize(filter_valid_vectors(queries))
    index = build_index(
        filter_valid_vectors(vectors), queries, k, recall, tables, trial_queries
    )
    n_partitions = max(
        get_parallelism(vectors.sparkSession), queries.count() * k // _MATCHES_PER_TASK
    )
    hashed_queries = materialize(_hash_vectors(queries, index.tables, index.probes))
    top_matches = create_summary_df(vectors.sparkSession, [], _MATCHES_SCHEMA)
    for table in range(0, index.tables.tables, TABLES_PER_WAVE):
        wave_inputs = _select_table_cells(index.rows, table, 1), _select_table_cells(
            hashed_queries, table, index.probes
        )
        top_matches = materialize(_search(*wave_inputs, top_matches, k, n_partitions))

    complete_ids = top_matches.filter(col("rank") == k).selectExpr("query_id AS id")
    incomplete_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if incomplete_queries.isEmpty():
        return top_matches
    brute_force_inputs = (
        df.withColumn("cells", array(lit(0))) for df in (index.rows, incomplete_queries)
    )
    return _search(*brute_force_inputs, top_matches, k, n_partitions)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    return df.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def build_index(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    tables: int,
    trial_queries: int,
) -> NeighbourIndex:
    """Index the output of ``filter_valid_vectors`` in the cheapest layout that reaches ``recall``.

    Recall is measured against a brute-force search for at most ``trial_queries`` of the queries.
    Duplicate vectors keep only their k + 1 smallest ids, as no others could ever be returned.
    """
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    vectors = materialize(
        vectors.withColumn("place", id_rank).filter(f"place <= {k + 1}").drop("place")
    )
    dimension = vectors.union(queries).agg(F.max(size("vector"))).first()[0] or 1
    layout = find_cheapest_layout(
        _build_tuning_sample(vectors, queries, k, dimension, trial_queries),
        recall,
        tables,
    )
    log.info("Indexing as %s", layout)
    hash_tables = CrossPolytopeTables(dimension, layout.tables, layout.bits)
    hashed_vectors = materialize(_hash_vectors(vectors, hash_tables, 1))
    return NeighbourIndex(hashed_vectors, hash_tables, layout.probes, layout.recall)


def _build_tuning_sample(
    vectors: DataFrame, queries: DataFrame, k: int, dimension: int, count: int
) -> TuningSample:
    query_vectors, true_neighbours = _find_ground_truth_pairs(
        vectors, queries, k, dimension, count
    )
    unique_queries, query_indices = np.unique(
        query_vectors, axis=0, return_inverse=True
    )
    sample_df = vectors.orderBy(xxhash64(lit("sample"), "id"), "vector").limit(
        TUNING_SAMPLE_SIZE
    )
    sample = _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), dimension)
    return TuningSample(
        unique_queries,
        true_neighbours,
        query_indices.ravel(),
        sample,
        vectors.count(),
        queries.count(),
    )


def _find_ground_truth_pairs(
    vectors: DataFrame, queries: DataFrame, k: int, dimension: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of sampled queries and their exact nearest neighbours, one row per pair."""
    query_sample = materialize(queries.orderBy(xxhash64("id"), "vector").limit(count))
    query_table = query_sample.toArrow()
    query_ids = query_table["id"].to_numpy()
    query_matrix = _to_matrix(query_table["vector"].combine_chunks(), dimension)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        candidates = (
            _rerank(
                query_ids,
                query_matrix,
                batch["id"].to_numpy(),
                _to_matrix(batch["vector"], dimension),
                k,
            )
            for batch in slice_batches(batches)
        )
        yield _to_match_lists(_streaming_top_k(candidates, k))

    top_matches = _merge_top_k(
        map_partitions(vectors, _MATCH_LISTS_SCHEMA, scan_partition), k, 1 + count // 32
    )
    pairs = broadcast(
        materialize(
            top_matches.join(
                broadcast(query_sample.toDF("query_id", "asking")), "query_id"
            )
        )
    )
    pairs = vectors.toDF("vec_id", "wanted").join(pairs, "vec_id").toArrow()
    return tuple(
        _to_matrix(pairs[column].combine_chunks(), dimension)
        for column in ("asking", "wanted")
    )


def _hash_vectors(
    df: DataFrame, hash_tables: CrossPolytopeTables, probes: int
) -> DataFrame:
    def assign_cells(batch: pa.RecordBatch) -> dict:
        cells = hash_tables.cells(
            _to_matrix(batch["vector"], hash_tables.dimension), probes
        )
        return {"cells": matrix_to_list_array(cells.reshape(len(batch), -1))}

    inputs = {"vector": col("vector")}
    return append_computed_columns(
        df, inputs, "cells array<long>", assign_cells, SLICE_BYTES // 4
    )


def _select_table_cells(
    hashed_df: DataFrame, first_table: int, probes: int
) -> DataFrame:
    cells = F.slice("cells", 1 + first_table * probes, TABLES_PER_WAVE * probes)
    return hashed_df.withColumn("cells", cells)


def _explode_cells(hashed_vectors: DataFrame, hashed_queries: DataFrame) -> DataFrame:
    """Union vectors and queries and explode each to one row per cell. ``asks`` flags queries."""
    sides = hashed_vectors.withColumn("asks", lit(False)), hashed_queries.withColumn(
        "asks", lit(True)
    )
    combined = DataFrame.unionByName(*sides, allowMissingColumns=True)
    return combined.withColumn("cell", explode("cells")).drop("cells")


def _with_tiling(cell_rows: DataFrame, rows_to_count: DataFrame) -> DataFrame:
    """Keep rows in cells with both vectors and queries, and add each cell's split counts.

    ``parts`` is the number of vector splits and ``lots`` the number of query splits. If there are
    too many such cells to broadcast, only cells that are not exactly one tile are joined.
    """
    cell_stats = rows_to_count.groupBy("cell").agg(
        F.count("*").alias("n"),
        ceil(count_if(~col("asks")) / TILE_VECTORS).alias("parts"),
        ceil(count_if("asks") / TILE_QUERIES).alias("lots"),
    )
    cell_stats = materialize(cell_stats)
    has_both_sides = "parts > 0 AND lots > 0"
    if cell_stats.filter(has_both_sides).count() <= MAX_BROADCAST_ROWS:
        return cell_rows.join(broadcast(cell_stats.filter(has_both_sides)), "cell")
    tiled = join_groups(
        cell_rows,
        materialize(cell_stats.filter("parts != 1 OR lots != 1")),
        "cell",
        how="left",
    )
    return tiled.fillna(1, ["parts", "lots"]).filter(has_both_sides)


def _search(
    hashed_vectors: DataFrame,
    hashed_queries: DataFrame,
    previous_matches: DataFrame,
    k: int,
    n_partitions: int,
) -> DataFrame:
    """Return each query's top k among ``previous_matches`` and the vectors in its probed cells."""
    min_scores = previous_matches.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS to_beat"
    )
    cell_rows = _explode_cells(
        hashed_vectors, hashed_queries.join(min_scores, "id", "left")
    ).fillna(-math.inf, "to_beat")
    # Salt both sides: hash each row to one split of its cell and replicate it across the other
    # side's splits.
    tiles = (
        _with_tiling(cell_rows, _explode_cells(hashed_vectors, hashed_queries))
        .withColumn("own", expr("pmod(xxhash64(id), if(asks, lots, parts))"))
        .withColumn("other", expr("explode(sequence(0L, if(asks, parts, lots) - 1))"))
        .withColumn(
            "tile", expr("xxhash64(cell, if(asks, own, other), if(asks, other, own))")
        )
        .select("tile", "asks", "id", "vector", "to_beat")
        .repartition(get_parallelism(hashed_vectors.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    match_lists = map_partitions(tiles, _MATCH_LISTS_SCHEMA, partial(_search_tiles, k))
    previous_lists = previous_matches.selectExpr(
        "query_id", "array(vec_id)", "array(score)"
    )
    return _merge_top_k(match_lists.union(previous_lists), k, n_partitions)


def _search_tiles(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches_by_key(batches, "tile", 4 * SLICE_BYTES):
        tiles, is_query, ids, min_scores = columns_to_numpy(
            batch, "tile", "asks", "id", "to_beat"
        )
        matrix = _to_matrix(
            batch["vector"], batch["vector"].value_lengths().to_numpy().max()
        )
        rows_by_tile = np.split(np.arange(len(batch)), run_offsets(tiles)[1:-1])
        sides = ((rows[is_query[rows]], rows[~is_query[rows]]) for rows in rows_by_tile)
        candidates = (
            _rerank(ids[q], matrix[q], ids[v], matrix[v], k, min_scores[q])
            for q, v in sides
            if len(v)
        )
        yield _to_match_lists(_streaming_top_k(candidates, k))


def _merge_top_k(match_lists: DataFrame, k: int, n_partitions: int) -> DataFrame:
    """Merge match lists into each query's top k. Tasks stream their input and keep k per query."""

    def flatten_matches(batch: pa.RecordBatch) -> Matches:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        return (
            query_ids,
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        query_ids, ids, scores = _streaming_top_k(map(flatten_matches, batches), k)
        yield {
            "query_id": query_ids,
            "rank": _ranks(query_ids),
            "vec_id": ids,
            "score": scores,
        }

    return map_partitions(
        match_lists.repartition(n_partitions, "query_id"),
        _MATCHES_SCHEMA,
        merge_partition,
    )


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    min_scores: np.ndarray | float = -math.inf,
) -> Matches:
    """Return a superset of each query's top k matches that reach ``min_scores``, scored exactly.

    Matrix multiplication rounds differently from tile to tile, so it is only used to select
    candidates. Their scores are then summed in component order, which keeps ties exact.
    """
    approx_scores = queries @ vectors.T
    is_not_self = query_ids[:, None] != ids
    n_candidates = min(len(ids), k + 1 + len(ids) - len(np.unique(ids)))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    thresholds = np.full(len(queries), min_scores)
    needs_pruning = (
        np.count_nonzero(approx_scores >= thresholds[:, None], axis=1) > n_candidates
    )
    thresholds[needs_pruning] = np.partition(
        approx_scores[needs_pruning], -n_candidates, axis=1
    )[:, -n_candidates]
    rows, columns = np.nonzero(
        is_not_self & ~(approx_scores < (thresholds - tolerance)[:, None])
    )
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[rows] * vector_component[columns]
    return query_ids[rows], ids[columns], scores


def _streaming_top_k(candidates: Iterator[Matches], k: int) -> Matches:
    buffer = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    n_pending = 0
    for matches in candidates:
        buffer.append(matches)
        n_pending += len(matches[0])
        if n_pending > _MATCHES_PER_TASK:
            buffer, n_pending = [_top_k(buffer, k)], 0
    return _top_k(buffer, k)


def _top_k(candidates: list[Matches], k: int) -> Matches:
    query_ids, ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids, query_ids))
    pair_starts = np.flatnonzero(is_run_start(query_ids[order], ids[order]))
    scores = np.maximum.reduceat(scores[order], pair_starts)
    query_ids = query_ids[order[pair_starts]]
    ids = ids[order[pair_starts]]
    top_indices = np.lexsort((-scores, query_ids))[_ranks(query_ids) <= k]
    return query_ids[top_indices], ids[top_indices], scores[top_indices]


def _ranks(query_ids: np.ndarray) -> np.ndarray:
    positions = np.arange(len(query_ids))
    return positions - np.maximum.accumulate(positions * is_run_start(query_ids)) + 1


def _to_match_lists(matches: Matches) -> dict:
    query_ids, ids, scores = matches
    offsets = run_offsets(query_ids)
    return {
        "query_id": query_ids[offsets[:-1]],
        "ids": to_list_array(ids, offsets),
        "scores": to_list_array(scores, offsets),
    }


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
