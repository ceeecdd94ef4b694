"""Exact counts of all frequent phrases, using a single shuffle of the corpus's word suffixes.

Every word starts a suffix, truncated at the end of its clause or at the maximum phrase length.
Suffixes are partitioned by their first word; if that key is too hot for one bucket, by their first
two, and so on. Each bucket is then sorted, pruning rare phrases early so that they are never
emitted as rows. Hashes are used only for partitioning: the sort compares the actual words.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, least, lit, octet_length, rand

from surgeline.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from surgeline.llm.batches import map_partitions, columns_to_numpy
from surgeline.llm.frames import materialize, text_or_empty
from surgeline.llm.multikey_sort import END_OF_SUFFIX, Suffixes, find_frequent_prefixes
from surgeline.llm.packets import (
    BUCKET_ITEMS,
    choose_bucket_count,
    map_buckets,
    pack,
    unpack,
)
from surgeline.llm.words import hash_words

# Phrases never span a break; blanks only separate words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
STRETCH_BYTES = 2**21

# Caps the hot-prefix bitmap at 32 MiB. A collision only means partitioning on a longer prefix.
_MAX_BITMAP_BITS = 28
_SAMPLES_PER_BUCKET = 64
_SUFFIX_METADATA_DTYPE = np.dtype([("weight", "<u4"), ("whole_from", "u1")])


@dataclass
class _SuffixChunk:
    """The suffixes that start in one chunk of text.

    Attributes:
        rows: The index of each suffix's source row in the batch.
        words: For each depth, the ``vocabulary`` index of each suffix's word, or 0 (the empty word)
            past the end of the suffix.
        prefixes: For each depth, the hash of each suffix's group and its words up to that depth.
    """

    rows: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    prefixes: np.ndarray


def count_phrases(
    docs: DataFrame,
    group: Column,
    max_words: int,
    min_count: int,
    bucket_suffixes: int = BUCKET_ITEMS,
) -> DataFrame:
    """Count phrases of up to ``max_words`` that occur at least ``min_count`` times per ``group``.

    Each ``phrase`` is ``n_words`` words joined by spaces, with A-Z lowercased. Its ``count``
    includes overlapping occurrences. The empty phrase holds the total word count of each group
    that has any words.

    Args:
        group: A non-null string column to group by.
        bucket_suffixes: The approximate number of suffixes sorted at once. Does not affect counts.
    """
    if not 0 < max_words < 255 or min_count < 1:
        raise ValueError("max_words must be from 1 to 254, and min_count positive")
    spark = docs.sparkSession
    texts = docs.select(
        group.alias("group"), concat(text_or_empty(), lit("\n")).alias("text")
    )
    prefix_counts = _estimate_prefix_counts(texts, max_words, bucket_suffixes)
    n_suffixes = (prefix_counts.agg(F.sum("load")).first()[0] or 0) / max_words
    n_buckets = choose_bucket_count(spark, n_suffixes, bucket_suffixes)
    hot_prefixes = spark.sparkContext.broadcast(
        _build_prefix_bitmap(prefix_counts.filter(col("load") > bucket_suffixes / 4))
    )
    packets = map_partitions(
        texts,
        "bucket int, group string, suffixes binary, labels binary",
        partial(_route_suffixes, max_words, hot_prefixes, n_buckets),
    )
    schema = "group string, phrase binary, n_words int, count long"
    partial_counts = map_buckets(
        packets, n_buckets, schema, partial(_count_bucket_phrases, min_count)
    )
    return (
        partial_counts.groupBy(
            "group", col("phrase").cast("string").alias("phrase"), "n_words"
        )
        .agg(F.sum("count").alias("count"))
        .filter(f"count >= {min_count} OR n_words = 0")
    )


def _estimate_prefix_counts(
    texts: DataFrame, max_words: int, bucket_suffixes: int
) -> DataFrame:
    """Estimate the suffix count per ``prefix`` from a small sample weighted by text length."""
    stride = bucket_suffixes / _SAMPLES_PER_BUCKET

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        draw_uniform = np.random.default_rng(TaskContext.get().partitionId()).random
        for batch in batches:
            for chunk in _iter_suffix_chunks(batch, max_words):
                weights = 1 / batch["chance"].to_numpy()[chunk.rows]
                is_sampled = draw_uniform(len(weights)) < weights / stride
                sample_weights = np.tile(weights[is_sampled].clip(stride), max_words)
                yield {
                    "prefix": chunk.prefixes[:, is_sampled].ravel().view(np.int64),
                    "load": sample_weights,
                }

    sample_probability = least(octet_length("text") / bucket_suffixes, lit(1.0))
    sample = texts.withColumn("chance", sample_probability).filter(
        rand(0) < col("chance")
    )
    weighted_prefixes = map_partitions(
        sample, "prefix long, load double", sample_prefixes
    )
    return materialize(
        weighted_prefixes.groupBy("prefix").agg(F.sum("load").alias("load"))
    )


def _build_prefix_bitmap(prefixes: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for each ``prefix``, indexed by the low bits of its hash."""
    bitmap = np.zeros(
        2 ** min(prefixes.count().bit_length() + 4, _MAX_BITMAP_BITS - 6), np.int64
    )
    word_index = expr(f"shiftright(prefix, 6) & {len(bitmap) - 1} AS place")
    bitmap_words = prefixes.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(prefix & 63))) AS bits")
    )
    indices, bits = columns_to_numpy(bitmap_words.toArrow(), "place", "bits")
    bitmap[indices] = bits
    return bitmap.view(np.uint64)


def _iter_suffix_chunks(
    texts: pa.RecordBatch, max_words: int
) -> Iterator[_SuffixChunk]:
    """Yield suffixes in chunks of bounded byte size. Every text must end with a break character."""
    data, row_offsets = to_flat_bytes(texts["text"])
    group_hashes = hash_words(texts["group"])
    start = 0
    word_char = b"[^%s]" % re.escape(BREAKS + BLANKS)
    overlap_pattern = re.compile(
        b"(%s*+)(?:[%s]++%s++){0,%d}" % (word_char, BLANKS, word_char, max_words - 1)
    )
    while start < len(data):
        overlap = overlap_pattern.match(
            data.data, min(start + STRETCH_BYTES, len(data))
        )
        word_starts, vocabulary, words = _suffix_words(
            data[start : overlap.end()], max_words
        )
        n_suffixes = np.searchsorted(word_starts, overlap.end(1) - start)
        rows = (
            np.searchsorted(row_offsets, start + word_starts[:n_suffixes], "right") - 1
        )
        prefixes = [group_hashes[rows]]
        for hashes in hash_words(vocabulary).take(words[:, :n_suffixes]):
            prefixes.append(mix64(prefixes[-1] + hashes))
        if n_suffixes:
            yield _SuffixChunk(
                rows, vocabulary, words[:, :n_suffixes], np.array(prefixes[1:])
            )
        start = overlap.end(1)


def _suffix_words(
    data: np.ndarray, max_words: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the word start offsets, and the ``vocabulary`` and ``words`` of a ``_SuffixChunk``."""
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_break, is_blank = (
        np.isin(np.arange(256), list(delimiters)) for delimiters in (BREAKS, BLANKS)
    )
    is_word_char = ~(is_break | is_blank).take(data)
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    gaps_and_words = to_binary_array(data, np.append([0, 0], boundaries))
    vocabulary, ids = dictionary_encode(
        gaps_and_words.take(np.arange(0, len(boundaries) + 1, 2))
    )
    clause_ids = np.cumsum(is_break.take(data), dtype=np.int32)[boundaries[::2]]
    words = np.zeros((max_words, len(clause_ids)), np.int32)
    for depth in range(min(max_words, len(clause_ids))):
        n_in_bounds = len(clause_ids) - depth
        words[depth, :n_in_bounds] = ids[1 + depth :] * (
            clause_ids[depth:] == clause_ids[:n_in_bounds]
        )
    return boundaries[::2], vocabulary, words


def _route_suffixes(
    max_words: int,
    crowded: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Bucket each suffix by its shortest non-hot prefix, salting by partition id if all are hot."""
    bitmap = crowded.value
    partition_id = TaskContext.get().partitionId()
    for texts in batches:
        for chunk in _iter_suffix_chunks(texts, max_words):
            prefixes = chunk.prefixes
            is_hot = bitmap[prefixes >> 6 & len(bitmap) - 1] >> (prefixes & 63) & 1 > 0
            hot_depths = np.logical_and.accumulate(is_hot).sum(axis=0)
            partition_keys = np.vstack([prefixes, mix64(prefixes[-1], partition_id)])
            buckets = partition_keys[hot_depths, np.arange(len(hot_depths))] % n_buckets
            yield _build_packets(
                texts["group"], chunk, buckets.astype(np.int64), hot_depths + 1
            )


def _build_packets(
    groups: pa.Array, stretch: _SuffixChunk, buckets: np.ndarray, whole_from: np.ndarray
) -> dict:
    """Pack suffixes into one row per bucket and group, combining duplicates before the shuffle.

    Each word is terminated by a space, and each suffix by an empty word.
    """
    group_names, group_ids = dictionary_encode(groups)
    packet_keys = buckets * len(group_names) + group_ids[stretch.rows]
    hash_bits = 62 - int(packet_keys.max()).bit_length()
    suffix_hashes = (stretch.prefixes[-1] >> 64 - hash_bits).view(np.int64)
    order = np.argsort(packet_keys << hash_bits | suffix_hashes)
    runs = run_offsets(packet_keys[order], *stretch.words.take(order, axis=1))
    distinct_indices = order[runs[:-1]]
    packet_offsets = run_offsets(packet_keys[distinct_indices])

    words = np.pad(stretch.words.take(distinct_indices, axis=1).T, ((0, 0), (0, 1)))
    lengths = np.count_nonzero(words, axis=1) + 1
    delimited_words = pc.binary_join_element_wise(stretch.vocabulary, b"", b" ")
    data, offsets = to_flat_bytes(
        delimited_words.take(words[np.arange(words.shape[1]) < lengths[:, None]])
    )
    metadata = np.rec.fromarrays(
        [np.diff(runs), whole_from[distinct_indices]], _SUFFIX_METADATA_DTYPE
    )
    packet_buckets, packet_groups = np.divmod(
        packet_keys[distinct_indices[packet_offsets[:-1]]], len(group_names)
    )
    return {
        "bucket": packet_buckets,
        "group": group_names.take(packet_groups),
        "suffixes": to_binary_array(
            data, offsets[lengths_to_offsets(lengths)[packet_offsets]]
        ),
        "labels": pack(metadata, packet_offsets),
    }


def _count_bucket_phrases(min_count: int, received: pa.RecordBatch) -> dict:
    received = received.sort_by("group")
    metadata, packet_offsets = unpack(received["labels"], _SUFFIX_METADATA_DTYPE)
    group_names, group_ids = dictionary_encode(received["group"])
    group_offsets = packet_offsets[run_offsets(group_ids)]
    data, _ = to_flat_bytes(received["suffixes"])
    offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    _, words = dictionary_encode(to_binary_array(data, offsets))
    suffix_ends = np.flatnonzero(np.diff(offsets) == 1)
    words[suffix_ends] = END_OF_SUFFIX
    suffix_starts = np.append(0, suffix_ends[:-1] + 1)
    weights = metadata["weight"].astype(np.int64)
    suffixes = Suffixes(
        words.astype(np.int32), suffix_starts, weights, metadata["whole_from"].copy()
    )

    group_totals = (
        group_offsets[:-1],
        np.zeros(len(group_names), np.int64),
        segment_sums(weights, group_offsets),
    )
    frequent_prefixes = find_frequent_prefixes(
        suffixes, np.diff(group_offsets), min_count
    )
    suffix_indices, n_words, counts = map(
        np.concatenate, zip(group_totals, *frequent_prefixes)
    )
    starts = offsets[suffix_starts[suffix_indices]]
    lengths = (offsets[suffix_starts[suffix_indices] + n_words] - starts - 1).clip(0)
    return {
        "group": group_names.take(
            np.searchsorted(group_offsets, suffix_indices, "right") - 1
        ),
        "phrase": to_binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        "n_words": n_words,
        "count": counts,
    }
