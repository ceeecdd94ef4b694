"""Exact connected components of similar texts in candidate buckets, without enumerating pairs.

Texts that share buckets are first assigned to blocks of bounded size, and each block is processed
within one task. This step is linear and connects even very large duplicate clusters. Only buckets
that still span several blocks and components need more work. Their texts must pass three exact
filters before being shuffled again: one on shingles, one on blocks, and one on bitmaps.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from surgeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from surgeline.llm.batches import (
    SLICE_BYTES,
    append_computed_columns,
    slice_batches_by_key,
    map_partitions,
    map_slices,
    columns_to_numpy,
)
from surgeline.llm.components import connected_components
from surgeline.llm.frames import (
    join_groups,
    salt_skewed_keys,
    prefilter_by_keys,
    materialize,
)
from surgeline.llm.packets import pack, unpack
from surgeline.llm.set_overlap import (
    SimilarityThreshold,
    IndexedSets,
    get_bitmap_widths,
    fold_bitmaps,
    build_parity_bitmaps,
)
from surgeline.llm.words import hash_shingles, encode_shingles

# Target shingles per block. Each text counts as at least 512, which also bounds texts per block.
BLOCK_SHINGLES = 2**19
_MIN_WEIGHT = 512
# A block that appears in more tiles (block pairs) than this is salted across several tasks.
_TILES_PER_PARTITION = 16
# A cohort is the texts of one component in one block, treated as a single unit within a bucket.
_COHORT_KEY = ["block", "component"]


def find_similar_components(
    members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityThreshold,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link similar texts in each bucket and label each linked ``node`` with its ``component``.

    A component is identified by its smallest node ID.

    Args:
        members: Materialized rows of ``bucket``, text ``id`` and shingle set ``size``.
        texts: Rows of ``id`` and ``text``, covering at least all members.
    """
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n"), F.min("id").alias("first")
    )
    members = materialize(
        join_groups(members, materialize(buckets.filter("n > 1")), "bucket").drop("n")
    )
    candidates = members.groupBy("id").agg(
        F.min("first").alias("home"), F.max("size").alias("size")
    )
    assignments = materialize(
        _with_block_counts(materialize(candidates), block_shingles)
    )
    assigned_texts = materialize(
        prefilter_by_keys(texts, assignments, "id").join(assignments, "id").distinct()
    )
    texts = assigned_texts.select("id", "text")

    # A multi-block ``home`` group is hashed with two seeds, so the second split connects the first.
    block_ids = explode(array_distinct(array(_block_id(0), _block_id(1)))).alias(
        "group"
    )
    assigned_texts = assigned_texts.select(
        "id", "text", block_ids, col("id").alias("component")
    )
    labels = materialize(
        connected_components(_links_within_groups(assigned_texts, likeness))
    )

    text_cohorts = assignments.join(labels.toDF("id", "label"), "id", "left").select(
        "id",
        "home",
        _block_id(0).alias("block"),
        coalesce("label", "id").alias("component"),
    )
    text_cohorts = materialize(
        text_cohorts.withColumn(
            "strength", count("*").over(Window.partitionBy(_COHORT_KEY))
        )
    )
    cohorts = _find_unresolved_cohorts(members.join(text_cohorts, "id"))
    if not cohorts.isEmpty():
        cohorts = _prune_cohorts(
            cohorts, _get_cohort_texts(cohorts, text_cohorts, texts), likeness
        )
    if cohorts.isEmpty():
        return labels
    tile_candidates = _find_candidates(
        cohorts,
        _get_cohort_texts(cohorts, text_cohorts, texts),
        likeness,
        block_shingles,
    )
    edges = _links_within_groups(
        texts.join(materialize(tile_candidates), "id"), likeness
    )
    return connected_components(edges.union(labels))


def _with_block_counts(df: DataFrame, block_shingles: int) -> DataFrame:
    """Add the number of ``blocks`` each ``home`` group needs. ``df`` should be materialized."""
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    block_counts = df.groupBy("home").agg(
        count("*").alias("n"), ceil(weight / block_shingles).alias("blocks")
    )
    return join_groups(df, materialize(block_counts), "home").drop("n")


def _block_id(seed: int) -> Column:
    block_index = pmod(xxhash64(lit(seed), "id"), col("blocks"))
    return xxhash64("home", block_index, when(col("blocks") > 1, seed))


def _links_within_groups(texts: DataFrame, likeness: SimilarityThreshold) -> DataFrame:
    """Return enough edges to connect the components that have similar texts in each ``group``."""
    partitioned = texts.repartition("group").sortWithinPartitions("group")
    find_edges = partial(_find_edges_in_groups, likeness)
    return map_partitions(
        partitioned,
        "a long, b long",
        lambda batches: map(
            find_edges, slice_batches_by_key(batches, "group", SLICE_BYTES)
        ),
    )


def _find_unresolved_cohorts(members: DataFrame) -> DataFrame:
    """Return the cohorts of each bucket that spans several components and several blocks.

    ``is_outsider`` flags cohorts in a different component from the bucket's largest cohort. Every
    new edge involves an outsider, so a large duplicate cluster is never compared with itself.
    ``least`` is the size of the bucket's smallest shingle set.
    """
    cohorts = members.groupBy("bucket", *_COHORT_KEY, "strength").agg(
        F.min("size").alias("size")
    )
    cohorts = materialize(cohorts)
    buckets = cohorts.groupBy("bucket").agg(
        count("*").alias("n"),
        F.min("size").alias("least"),
        F.max(struct("strength", "component"))["component"].alias("main"),
        expr("min(component) < max(component) AND min(block) < max(block) AS is_open"),
    )
    cohorts = join_groups(cohorts, materialize(buckets.filter("is_open")), "bucket")
    is_outsider = "component != main AS is_outsider"
    return materialize(cohorts.selectExpr("bucket", *_COHORT_KEY, "least", is_outsider))


def _get_cohort_texts(
    cohorts: DataFrame, text_cohorts: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the cohorts' texts, their assignments and whether each ``is_outsider`` in any bucket."""
    cohort_flags = cohorts.groupBy(_COHORT_KEY).agg(
        F.max("is_outsider").alias("is_outsider")
    )
    return texts.join(materialize(text_cohorts.join(cohort_flags, _COHORT_KEY)), "id")


def _prune_cohorts(
    cohorts: DataFrame, texts: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Drop outsider cohorts that cannot have a match, then buckets with no outsiders left.

    Only shingles that also occur in another component can count toward an overlap, which rules out
    texts that share just boilerplate. For the rest, ``reach`` is the largest set size they can match.
    """
    schema = "id long, component long, is_outsider boolean, block long, size long, shingle long"
    shingles = materialize(
        map_slices(texts, schema, partial(_explode_shingles, likeness.shingle_words))
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count_if("is_outsider").alias("n"),
        expr("min(component) < max(component) AS crosses"),
    )
    size_bounds = (
        join_groups(
            shingles.filter("is_outsider"),
            materialize(shingle_stats.filter("crosses")),
            "shingle",
        )
        .groupBy(*_COHORT_KEY, "id", "size")
        .count()
        .filter(likeness.holds(col("count"), col("size"), col("count")))
        .groupBy(_COHORT_KEY)
        .agg(expr(f"max(100 * count DIV {likeness.percent} + count - size) AS reach"))
    )
    cohorts = cohorts.join(size_bounds, _COHORT_KEY, "left").filter(
        "NOT is_outsider OR reach >= least"
    )
    cohorts = materialize(cohorts)
    buckets = cohorts.groupBy("bucket").agg(
        count("*").alias("n"), F.max("is_outsider").alias("is_open")
    )
    return materialize(
        join_groups(
            cohorts, materialize(buckets.filter("is_open")), "bucket", how="left_semi"
        )
    )


def _find_candidates(
    cohorts: DataFrame,
    texts: DataFrame,
    likeness: SimilarityThreshold,
    block_shingles: int,
) -> DataFrame:
    """Return the texts whose bitmaps allow a new edge, with one ``group`` per block pair.

    Outsiders are sparsely distributed, so they are first regrouped into dedicated blocks.
    """
    build_bitmaps = partial(_build_bitmaps, likeness.shingle_words)
    bitmaps = append_computed_columns(
        texts, {"text": col("text")}, "size long, bitmap binary", build_bitmaps
    )
    home_expr = "xxhash64(if(is_outsider, home, block), length(bitmap)) AS home"
    bitmaps = materialize(
        bitmaps.selectExpr("id", *_COHORT_KEY, "size", "bitmap", home_expr)
    )
    bitmaps = materialize(
        _with_block_counts(bitmaps, block_shingles).withColumn("moved_to", _block_id(0))
    )

    block_mapping = bitmaps.select(*_COHORT_KEY, "moved_to").distinct()
    bucket_blocks = cohorts.join(block_mapping, _COHORT_KEY).groupBy(
        "bucket", col("moved_to").alias("block")
    )
    bucket_blocks = materialize(
        bucket_blocks.agg(F.max("is_outsider").alias("has_outsider"))
    )
    tiles = materialize(
        bucket_blocks.filter("has_outsider")
        .join(bucket_blocks.selectExpr("bucket", "block AS other"), "bucket")
        .selectExpr("least(block, other) AS left", "greatest(block, other) AS right")
        .distinct()
    )
    member = struct("id", "component", "size", "bitmap")
    block_members = materialize(bitmaps.groupBy("moved_to").agg(collect_list(member)))
    left_blocks, right_blocks = (
        block_members.toDF(side, f"{side}_sets") for side in ("left", "right")
    )
    tiles, left_blocks = salt_skewed_keys(
        tiles, left_blocks, "left", _TILES_PER_PARTITION
    )
    tiles, right_blocks = salt_skewed_keys(
        tiles, right_blocks, "right", _TILES_PER_PARTITION
    )
    tiles = tiles.join(left_blocks, ["left", "left_part"]).join(
        right_blocks, ["right", "right_part"]
    )
    tiles = tiles.selectExpr(
        "xxhash64(left, right) AS group", "left_sets", "right_sets"
    )
    return map_slices(
        tiles,
        "group long, id long, component long",
        partial(_prefilter_tiles, likeness),
    )


def _find_edges_in_groups(likeness: SimilarityThreshold, texts: pa.RecordBatch) -> dict:
    ids, groups, components = columns_to_numpy(texts, "id", "group", "component")
    shingle_sets = IndexedSets(*encode_shingles(texts["text"], likeness.shingle_words))
    edges = [
        edge
        for start, end in pairwise(run_offsets(groups))
        for edge in shingle_sets.spanning_links(start, components[start:end], likeness)
    ]
    return dict(zip("ab", ids[np.array(edges, np.int64).reshape(-1, 2).T]))


def _explode_shingles(length: int, texts: pa.RecordBatch) -> dict:
    hashes, offsets = hash_shingles(texts["text"], length)
    metadata = texts.drop_columns("text").append_column(
        "size", pa.array(np.diff(offsets))
    )
    columns = metadata.take(offsets_to_parent_indices(offsets)).columns
    return {
        **dict(zip(metadata.column_names, columns)),
        "shingle": hashes.view(np.int64),
    }


def _build_bitmaps(length: int, texts: pa.RecordBatch) -> dict:
    hashes, offsets = hash_shingles(texts["text"], length)
    widths = get_bitmap_widths(np.diff(offsets))
    bitmaps = build_parity_bitmaps(hashes, offsets, widths)
    return {
        "size": np.diff(offsets),
        "bitmap": pack(bitmaps, lengths_to_offsets(widths)),
    }


def _prefilter_tiles(likeness: SimilarityThreshold, tiles: pa.RecordBatch) -> dict:
    batches = []
    for group, *blocks in zip(tiles["group"], tiles["left_sets"], tiles["right_sets"]):
        blocks = [pa.RecordBatch.from_struct_array(block.values) for block in blocks]
        for block, is_candidate in zip(blocks, _flag_candidate_sets(likeness, *blocks)):
            candidates = block.select(["id", "component"]).filter(is_candidate)
            batches.append(
                candidates.append_column("group", pa.repeat(group, len(candidates)))
            )
    distinct = pa.Table.from_batches(batches).group_by(
        batches[0].column_names, use_threads=False
    )
    return distinct.aggregate([]).to_pydict()


def _flag_candidate_sets(
    likeness: SimilarityThreshold, left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple:
    """Flag each block's sets that may match a set from a different component in the other block."""
    bitmaps = [
        unpack(block["bitmap"], np.uint64)[0].reshape(len(block), -1)
        for block in (left, right)
    ]
    width = min(side.shape[1] for side in bitmaps)
    left_bitmaps, right_bitmaps = (fold_bitmaps(side, width) for side in bitmaps)
    right_sizes, right_components = columns_to_numpy(right, "size", "component")
    is_candidate = np.array(
        [
            likeness.may_hold(bitmap, size, right_bitmaps, right_sizes)
            & (right_components != component)
            for bitmap, size, component in zip(
                left_bitmaps, *columns_to_numpy(left, "size", "component")
            )
        ]
    )
    return is_candidate.any(axis=1), is_candidate.any(axis=0)
