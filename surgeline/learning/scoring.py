"""Score feature vectors (``features`` and ``station_idx``) with a table of portable trees.

Trees are broadcast to avoid shuffling the vectors. They are split into chunks with a bounded node
count, and a typical ensemble fits in one chunk. Larger ensembles take one pass per chunk, with each
model's margin (its running sum of leaf values) accumulated across passes.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, get, lit, map_from_arrays, transform

from surgeline.functions.probability import CLIP_EPSILON, sigmoid
from surgeline.learning.batching import buffer_output
from surgeline.learning.tree_walk import PackedTrees
from surgeline.operators.grouping import summarize
from surgeline.session import materialize

# About 60 MB of nodes.
MAX_BROADCAST_NODES = 2_000_000
_LOSS_INPUTS = ("features", "station_idx", "label", "margins")


class Forest:
    """Broadcasts the models in a table of trees and scores vectors with ``width`` features."""

    def __init__(
        self, trees: DataFrame, width: int, max_nodes: int = MAX_BROADCAST_NODES
    ):
        tree_sizes = sorted(
            trees.selectExpr("model_no", "tree_id", "size(nodes) AS n").collect()
        )
        if not tree_sizes:
            raise ValueError("There are no trees to score with")
        counts = Counter(tree.model_no for tree in tree_sizes)
        prefix_lengths = [np.arange(1, n + 1, dtype=np.int32) for n in counts.values()]
        metadata = pa.table(
            {
                "slot": np.repeat(
                    np.arange(len(counts), dtype=np.int32), list(counts.values())
                ),
                "n_trees": np.concatenate(prefix_lengths),
            }
        )
        broadcast = trees.sparkSession.sparkContext.broadcast
        self.width = width
        self.model_nos = list(counts)
        self._slices = [
            broadcast(
                metadata[chunk].append_column(
                    "nodes", _fetch_nodes(trees, tree_sizes[chunk])
                )
            )
            for chunk in _chunk_trees(tree_sizes, max_nodes)
        ]

    def margins(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with ``margins``, the log odds for each model in ``model_nos``."""
        *_, (partial_df, last_chunk) = self._passes(vectors)
        return _add_margins(partial_df, last_chunk, self.width, drop=["features"])

    def add_margins(self, vectors: DataFrame) -> DataFrame:
        """Add ``margins`` but keep ``features``, so that scoring can resume with more trees."""
        *_, (partial_df, last_chunk) = self._passes(vectors)
        return _add_margins(partial_df, last_chunk, self.width, drop=[])

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with ``probs``, a map from model_no to that model's probability."""
        scored = self.margins(vectors)
        probs = map_from_arrays(lit(self.model_nos), transform("margins", sigmoid))
        return scored.withColumn("probs", probs).drop("margins")

    def loss_curves(self, examples: DataFrame) -> DataFrame:
        """Compute each model's mean ``logloss`` after every boosting round (``n_trees``).

        Tasks emit one partial sum per tree rather than a row per example and tree. The sums are
        aggregated as decimals, so that equal losses stay equal regardless of summation order.
        """
        vectors = examples.select(
            [name for name in examples.columns if name in _LOSS_INPUTS]
        )
        loss_sums = (
            _sum_losses(df, chunk, self.width) for df, chunk in self._passes(vectors)
        )
        return summarize(
            reduce(DataFrame.union, loss_sums),
            ["slot", "n_trees"],
            "double(sum(CAST(loss AS DECIMAL(32, 15)))) / sum(n) AS logloss",
        ).select(
            get(lit(self.model_nos), "slot").alias("model_no"), "n_trees", "logloss"
        )

    def _passes(self, vectors: DataFrame) -> Iterator[tuple[DataFrame, Broadcast]]:
        """Yield (vectors, tree chunk) pairs, with margins accumulated from all earlier chunks."""
        zeros = f"array_repeat(0D, {len(self.model_nos)}) AS margins"
        partial_df = (
            vectors if "margins" in vectors.columns else vectors.selectExpr("*", zeros)
        )
        for chunk in self._slices[:-1]:
            yield partial_df, chunk
            partial_df = materialize(
                _add_margins(partial_df, chunk, self.width, drop=[])
            )
            chunk.unpersist()
        yield partial_df, self._slices[-1]


def score_examples(vectors: DataFrame, trees: DataFrame, width: int) -> DataFrame:
    """Return one row per vector and model, with ``model_no`` and the predicted ``prob``."""
    forest = Forest(trees, width)
    scored = forest.margins(vectors).selectExpr(
        "*", "posexplode(margins) AS (_slot, _margin)"
    )
    cols = {
        "model_no": get(lit(forest.model_nos), "_slot"),
        "prob": sigmoid(col("_margin")),
    }
    return scored.withColumns(cols).drop("margins", "_slot", "_margin")


def score_prefixes(
    vectors: DataFrame, trees: DataFrame, width: int, lengths: Sequence[int]
) -> DataFrame:
    """Score vectors with the first ``n_trees`` trees of each model, for each value in ``lengths``.

    Returns one ``prob`` row per vector, model and length. Each segment of trees between consecutive
    lengths is scored as a separate model and the margins are summed, so no tree is traversed twice.
    """
    lengths = sorted(set(lengths))
    segment_expr = " + ".join(f"int(place > {length})" for length in lengths)
    forest = Forest(
        trees.selectExpr(
            "*", "row_number() OVER (PARTITION BY model_no ORDER BY tree_id) AS place"
        )
        .filter(f"place <= {lengths[-1]}")
        .selectExpr(
            f"model_no * {len(lengths)} + {segment_expr} AS model_no",
            "tree_id",
            "nodes",
        ),
        width,
    )
    slots = {
        divmod(model_no, len(lengths)): slot
        for slot, model_no in enumerate(forest.model_nos)
    }
    prefixes = []
    for model, last_segment in product(
        sorted({model for model, _ in slots}), range(len(lengths))
    ):
        prefix_slots = (
            slots[model, i] for i in range(last_segment + 1) if (model, i) in slots
        )
        margin_expr = " + ".join(f"margins[{slot}]" for slot in prefix_slots)
        prefixes.append(f"{model}, {lengths[last_segment]}, {margin_expr}")
    stack_expr = (
        f"stack({len(prefixes)}, {', '.join(prefixes)}) AS (model_no, n_trees, margin)"
    )
    scored = forest.margins(vectors).selectExpr("*", stack_expr)
    return scored.withColumn("prob", sigmoid(col("margin"))).drop("margins", "margin")


def _chunk_trees(tree_sizes: list[Row], max_nodes: int) -> Iterator[slice]:
    """Split trees into chunks of at most ``max_nodes`` nodes. A larger tree gets its own chunk."""
    start, n_nodes = 0, 0
    for i, tree in enumerate(tree_sizes):
        if n_nodes and n_nodes + tree.n > max_nodes:
            yield slice(start, i)
            start, n_nodes = i, 0
        n_nodes += tree.n
    yield slice(start, len(tree_sizes))


def _fetch_nodes(trees: DataFrame, chunk: list[Row]) -> pa.ChunkedArray:
    first_key, last_key = (
        f"({tree.model_no}, {tree.tree_id}L)" for tree in (chunk[0], chunk[-1])
    )
    table = trees.filter(
        f"(model_no, tree_id) BETWEEN {first_key} AND {last_key}"
    ).toArrow()
    return table.sort_by([("model_no", "ascending"), ("tree_id", "ascending")])["nodes"]


def _add_margins(
    vectors: DataFrame, trees: Broadcast, width: int, drop: list[str]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_trees = PackedTrees(trees.value, width)
        for batch in filter(len, batches):
            yield packed_trees.add_margins(batch).drop_columns(drop)

    is_packed = dict(vectors.dtypes)["features"] == "binary"
    return vectors.mapInArrow(
        buffer_output(score_batches) if is_packed else score_batches,
        vectors.drop(*drop).schema,
    )


def _sum_losses(examples: DataFrame, trees: Broadcast, width: int) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_trees = PackedTrees(trees.value, width)
        losses, n_rows = 0.0, 0
        for batch in filter(len, batches):
            losses += packed_trees.loss_sums(batch, CLIP_EPSILON)
            n_rows += batch.num_rows
        if n_rows:
            loss_sums = trees.value.drop_columns("nodes").append_column(
                "loss", [losses]
            )
            yield from loss_sums.append_column(
                "n", pa.repeat(n_rows, len(losses))
            ).to_batches()

    return examples.mapInArrow(
        sum_partition, "slot int, n_trees int, loss double, n bigint"
    )
