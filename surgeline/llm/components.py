"""Distributed connected components for graphs too large for a single machine."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from surgeline.llm.arrays import mix64
from surgeline.llm.batches import map_partitions, columns_to_numpy
from surgeline.llm.frames import join_groups, materialize
from surgeline.operators.skew import lookup_join

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest node in its ``component``.

    Edges are partitioned evenly, regardless of node degree. Each task finds its local components,
    every node is mapped to the lowest-ranked root that any task found for it, and the edges are
    contracted onto those roots. Ranks are randomized on each iteration, so the graph shrinks by a
    constant factor per iteration even if it is one long chain (Bögeholz, Brand and Todor, 2020).
    Self-loops are ignored.
    """
    labels = None
    for iteration in itertools.count():
        edges = materialize(edges.filter("a != b"))
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        local_roots = map_partitions(
            (
                edges.repartition(n_partitions, "a", "b")
                if n_partitions > 1
                else edges.coalesce(1)
            ),
            "node long, root long, rank long",
            partial(_find_local_roots, iteration),
        )
        roots = materialize(
            local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))
        )
        labels = (
            roots
            if labels is None
            else materialize(_map_to_roots(labels, "root", roots))
        )
        if n_partitions == 1:
            break
        contracted = _map_to_roots(
            materialize(_map_to_roots(edges, "a", roots)), "b", roots
        )
        edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
    component_ids = labels.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("n")
    )
    return join_groups(labels, materialize(component_ids), "root").select(
        "node", "component"
    )


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), col("root").alias("moved"))
    joined = lookup_join(df, root_lookup, [column], "left")
    return joined.withColumn(column, coalesce("moved", column)).select(*df.columns)


def _find_local_roots(seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    endpoints = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *(columns_to_numpy(batch, "a", "b") for batch in batches),
        ]
    )
    ranks, first_indices, inverse_indices = np.unique(
        mix64(endpoints.ravel(), seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints.ravel()[first_indices]
    edges = inverse_indices.reshape(2, -1)
    parents = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
