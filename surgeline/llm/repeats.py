"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A large corpus does not fit in one suffix array, so its windows are partitioned by anchor: identical
windows always map to the same group, and windows whose anchor occurs only once are skipped.
Each task builds Burrows-Wheeler transforms of shards of its groups, merges them, and finds repeats
from the common prefixes. Hashes are only used for partitioning; matches compare the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from surgeline.llm.anchors import find_anchor_runs
from surgeline.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from surgeline.llm.batches import (
    append_computed_columns,
    slice_batches_by_key,
    map_partitions,
    map_slices,
    columns_to_numpy,
)
from surgeline.llm.bwt import flag_repeat_starts
from surgeline.llm.frames import join_results, join_groups, materialize
from surgeline.session import get_parallelism

ANCHOR_BYTES = 32
# An anchor with at most this many runs is grouped with the adjacent anchors in its first document,
# so a duplicated passage is shuffled as long segments instead of overlapping short ones.
RARE_ANCHOR_RUNS = 128
ANCHORS_PER_GROUP = 16
MERGE_BYTES = 2**18

_ROW_KEY = ("doc", "variant")
_SEGMENTS_SCHEMA = "doc long, variant int, start int, group long, content binary"
_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, spans array<struct<start int, end int>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    whole_characters: bool = False,
    rare_anchor_runs: int = RARE_ANCHOR_RUNS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Appends ``n_bytes`` (UTF-8 length of the text), ``n_removed``, ``spans`` (maximal ranges of
    removed bytes; ``end`` is exclusive) and ``kept`` (the remaining bytes). All occurrences are
    removed, including overlapping ones and those within one document. Matches never cross
    document boundaries.

    Null text is treated as empty, and text shorter than the window is unchanged. Every row counts
    as an occurrence, so duplicate rows match each other; null or duplicate ids do not affect the
    result. Text of any length is indexed in bounded segments. Empty input produces empty output.

    Args:
        whole_characters: Extend spans to character boundaries so that ``kept`` is valid UTF-8.
        rare_anchor_runs: Bounds the group size. Does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one byte")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    join_key = {
        "doc": coalesce(col("doc_id").cast("long"), xxhash64(content)),
        "variant": F.hash(content),
    }
    texts = docs.select(
        *(join_key[name].alias(name) for name in _ROW_KEY), content.alias("content")
    )
    slack = max(window - ANCHOR_BYTES, window // 2)
    segments = materialize(
        _find_shared_segments(texts, window, slack, rare_anchor_runs)
    )
    rare_df, common_df = (
        segments.filter(cond).drop("is_rare") for cond in ("is_rare", "NOT is_rare")
    )
    bounded_df, duplicates_df = _limit_group_sizes(
        common_df, window, slack, rare_anchor_runs * ANCHORS_PER_GROUP
    )

    partitioned_df = rare_df.unionByName(bounded_df).repartition(
        get_parallelism(docs.sparkSession), "group"
    )
    spans_df = map_partitions(
        partitioned_df.sortWithinPartitions("group"),
        "doc long, variant int, start int, end int",
        partial(_find_repeated_spans, window),
    ).union(
        materialize(
            duplicates_df.selectExpr(
                *_ROW_KEY, "start", "start + length(content) AS end"
            )
        )
    )
    doc_spans_df = spans_df.groupBy(*_ROW_KEY).agg(
        _collect_sorted_set("start", "end").alias("spans")
    )

    def remove_matched_spans(df: DataFrame, match: Column) -> DataFrame:
        inputs = {"content": content, "spans": match["spans"]}
        return append_computed_columns(
            df, inputs, _RESULT_SCHEMA, partial(_remove_spans, whole_characters)
        )

    return join_results(docs, materialize(doc_spans_df), join_key, remove_matched_spans)


def _find_shared_segments(
    texts: DataFrame, window: int, slack: int, max_rare_runs: int
) -> DataFrame:
    """Return the text segments whose anchors occur more than once, with their group keys."""
    runs_df = materialize(
        map_slices(
            texts,
            "doc long, variant int, start int, windows int, anchor long, recurs boolean, home long",
            partial(_extract_anchor_runs, window, slack),
        )
    )
    shared_anchors_df = materialize(
        runs_df.groupBy("anchor")
        .agg(
            count("*").alias("n"),
            F.min("home").alias("home"),
            F.max("recurs").alias("recurs"),
        )
        .filter("n > 1 OR recurs")
    )
    candidate_runs_df = (
        join_groups(runs_df.drop("home", "recurs"), shared_anchors_df, "anchor")
        .withColumn("is_rare", col("n") <= max_rare_runs)
        .withColumn("group", expr("if(is_rare, home, anchor)"))
        .groupBy(*_ROW_KEY)
        .agg(_collect_sorted_set("start", "windows", "group", "is_rare").alias("runs"))
    )
    return map_slices(
        texts.join(materialize(candidate_runs_df), list(_ROW_KEY)),
        f"{_SEGMENTS_SCHEMA}, is_rare boolean",
        partial(_runs_to_segments, window),
    )


def _limit_group_sizes(
    segments: DataFrame, window: int, slack: int, max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Reduce the groups of common anchors to at most ``max_group_size`` segments each.

    Identical segments are deduplicated, since only one needs indexing. Groups that are still too
    large are split using progressively longer anchors, up to the full window, which leaves one
    segment per group.

    Returns:
        The segments to index, and the segments that have an exact duplicate and so repeat in full.
    """
    bounded_df = duplicates_df = segments.limit(0)
    while not segments.isEmpty():
        distinct_df = materialize(
            segments.groupBy("group", "content")
            .agg(
                count("*").alias("n"), F.min(struct(*_ROW_KEY, "start")).alias("first")
            )
            .select("first.*", "group", "content", "n")
        )
        duplicates_df = duplicates_df.unionByName(
            join_groups(
                segments,
                distinct_df.filter("n > 1"),
                "group",
                "content",
                how="left_semi",
            )
        )
        segments = distinct_df.drop("n")
        if not slack:
            break
        group_sizes_df = segments.groupBy("group").agg(count("*").alias("n"))
        oversized_df = materialize(group_sizes_df.filter(col("n") > max_group_size))
        if oversized_df.isEmpty():
            break
        bounded_df = bounded_df.unionByName(
            join_groups(segments, oversized_df, "group", how="left_anti")
        )
        slack //= 8
        segments = join_groups(segments, oversized_df, "group", how="left_semi")
        segments = materialize(
            map_slices(
                segments, _SEGMENTS_SCHEMA, partial(_regroup_segments, window, slack)
            )
        )
    return bounded_df.unionByName(segments), duplicates_df


def _collect_sorted_set(*fields: str) -> Column:
    return sort_array(collect_set(struct(*fields)))


def _extract_anchor_runs(window: int, slack: int, texts: pa.RecordBatch) -> dict:
    data, offsets = to_flat_bytes(texts["content"])
    runs = find_anchor_runs(data, offsets, window, slack)
    doc, variant = (
        column[runs.owners] for column in columns_to_numpy(texts, *_ROW_KEY)
    )
    index_in_doc = np.arange(len(doc)) - np.searchsorted(runs.owners, runs.owners)
    return {
        "doc": doc,
        "variant": variant,
        "start": runs.starts - offsets[runs.owners],
        "windows": runs.windows,
        "anchor": runs.anchors,
        "recurs": runs.recurs,
        "home": (doc << 32) + variant + index_in_doc // ANCHORS_PER_GROUP,
    }


def _runs_to_segments(window: int, texts: pa.RecordBatch) -> dict:
    """Convert each text's ``runs`` to segments, merging adjacent runs in the same rare group."""
    row_idx = pc.list_parent_indices(texts["runs"]).to_numpy()
    runs = pa.RecordBatch.from_struct_array(texts["runs"].flatten())
    starts, windows, groups, is_rare = columns_to_numpy(
        runs, "start", "windows", "group", "is_rare"
    )
    skipped_windows = starts - lengths_to_offsets(windows)[:-1]
    merged_offsets = run_offsets(
        row_idx, groups, skipped_windows, np.where(is_rare, -1, starts)
    )
    first = merged_offsets[:-1]
    last = merged_offsets[1:] - 1
    lengths = starts[last] + windows[last] + window - 1 - starts[first]
    segments = _extract_segments(texts, row_idx[first], starts[first], lengths)
    return {
        **segments,
        "start": starts[first],
        "group": groups[first],
        "is_rare": is_rare[first],
    }


def _regroup_segments(window: int, slack: int, segments: pa.RecordBatch) -> dict:
    data, offsets = to_flat_bytes(segments["content"])
    runs = find_anchor_runs(data, offsets, window, slack)
    starts = runs.starts - offsets[runs.owners]
    return {
        **_extract_segments(segments, runs.owners, starts, runs.windows + window - 1),
        "start": segments["start"].to_numpy()[runs.owners] + starts,
        "group": runs.anchors,
    }


def _extract_segments(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    data, offsets = to_flat_bytes(batch["content"])
    content = to_binary_array(
        data[concat_ranges(offsets[row_idx] + starts, lengths)],
        lengths_to_offsets(lengths),
    )
    return {
        **{name: batch[name].take(row_idx) for name in _ROW_KEY},
        "content": content,
    }


def _find_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for segments in slice_batches_by_key(batches, "group", MERGE_BYTES):
        data, offsets = to_flat_bytes(segments["content"])
        repeat_starts = np.flatnonzero(flag_repeat_starts(data, offsets, window))
        row_idx = np.searchsorted(offsets, repeat_starts, "right") - 1
        row_idx, starts, ends = _merge_spans(
            row_idx, repeat_starts, repeat_starts + window
        )
        shift = segments["start"].to_numpy()[row_idx] - offsets[row_idx]
        key_columns = {name: segments[name].take(row_idx) for name in _ROW_KEY}
        yield {**key_columns, "start": starts + shift, "end": ends + shift}


def _remove_spans(whole_characters: bool, texts: pa.RecordBatch) -> dict:
    data, offsets = to_flat_bytes(texts["content"])
    row_idx = pc.list_parent_indices(texts["spans"]).to_numpy()
    spans = pa.RecordBatch.from_struct_array(texts["spans"].flatten())
    starts, ends = (
        pos + offsets[row_idx] for pos in columns_to_numpy(spans, "start", "end")
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation[starts],
                ends + is_continuation[ends],
            )
    row_idx, starts, ends = _merge_spans(row_idx, starts, ends)

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    span_bounds = [(pos - offsets[row_idx]).astype(np.int32) for pos in (starts, ends)]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "spans": to_list_array(
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]), span_offsets
        ),
        "kept": to_binary_array(data[keep_mask], offsets - cumulative_removed),
    }


def _merge_spans(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gap_counts = np.cumsum(starts > np.append(-1, max_ends)[:-1])
    merged_offsets = run_offsets(row_idx, gap_counts)
    return (
        row_idx[merged_offsets[:-1]],
        starts[merged_offsets[:-1]],
        max_ends[merged_offsets[1:] - 1],
    )
