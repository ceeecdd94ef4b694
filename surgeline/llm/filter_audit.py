"""Measure filter overlap by counting what each filter removes in every possible filter order.

The documents are scanned once and counted by the set of filters they fail. All metrics are derived
from this small contingency table: a Gray-code traversal counts the documents that pass each subset
of the filters, and a step in any order is the difference between two subsets.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    when,
)

from surgeline.llm.batches import map_partitions
from surgeline.llm.frames import join_groups, materialize, text_or_empty
from surgeline.llm.words import WORD_PATTERN

# The columns that ``flag_filter_failures`` adds.
COMMON_FILTER_FLAGS = (
    "is_short",
    "is_repetitive",
    "is_shouting",
    "has_symbols",
    "is_copy",
)


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row of document counts per ``part``, ``filter_order`` and 1-based ``step``.

    Within each part, ``kept`` counts the documents remaining after the step and ``removed`` those
    it drops. ``redundant`` counts those that fail the step's ``filter`` but were dropped earlier,
    and ``unique_fails`` those that fail only that filter. ``shapley`` is the filter's ``removed``
    summed over all orders, which is its Shapley value times the number of orders. There are k!
    orders of k filters, so this is practical for up to about eight filters.

    A null condition is treated as false, and a null part as the empty string. Duplicate rows are
    all counted, unreferenced columns are ignored, and an empty input produces no rows.

    Args:
        failures: Maps each filter name to the condition under which a document fails it.
        losses: Extra output columns, each counting the ``removed`` documents that meet a condition.
        separator: Delimiter between the filter names in ``filter_order``.
    """
    if not failures:
        raise ValueError("There are no filters to audit")
    losses = losses or {}
    bits = (
        when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failures.values())
    )
    mask_counts = docs.groupBy(
        coalesce(part.cast("string"), lit("")).alias("part"), sum(bits).alias("mask")
    ).agg(array(count("*"), *map(count_if, losses.values())).alias("counts"))
    part_counts = mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("cells")
    )
    metric_names = ("kept", "removed", "redundant", "unique_fails", *losses, "shapley")
    metric_fields = ", ".join(f"`{name}` long" for name in metric_names)
    schema = (
        f"part string, filter_order string, step int, {metric_fields}, filter string"
    )
    return map_partitions(
        part_counts,
        schema,
        partial(_compute_step_counts, list(failures), list(losses), separator),
    )


def count_passing_by_subset(mask_counts: np.ndarray) -> np.ndarray:
    """Count the documents that pass each subset of the filters, indexed by the subset's bit mask.

    ``mask_counts[mask]`` counts the documents that fail exactly the filters in ``mask``. In
    Gray-code order, consecutive subsets differ by one filter, so a mask only switches between
    passing and failing when its count of active failures changes to or from zero.
    """
    masks = np.arange(len(mask_counts))
    active = 0
    active_failures = np.zeros(len(mask_counts), int)
    passing = mask_counts.sum(axis=0)
    subset_counts = np.empty_like(mask_counts)
    subset_counts[active] = passing
    for step in range(1, len(mask_counts)):
        toggled = step & -step
        active ^= toggled
        fails = masks & toggled > 0
        if active & toggled:
            passing -= mask_counts[fails & (active_failures == 0)].sum(axis=0)
            active_failures += fails
        else:
            active_failures -= fails
            passing += mask_counts[fails & (active_failures == 0)].sum(axis=0)
        subset_counts[active] = passing
    return subset_counts


def flag_filter_failures(
    docs: DataFrame,
    *columns: str,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capitals_percent: int = 3,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, the given ``columns`` and the ``COMMON_FILTER_FLAGS`` for each row.

    Words are compared case-sensitively, and capitals are measured as the share of A to Z among all
    code points. A duplicate has the same SHA-256 digest as a text with a smaller id. Rows tied for
    the smallest id and rows with a null id are never flagged as duplicates. Null texts are treated
    as empty, and long texts are not truncated.
    """
    text = text_or_empty()
    features = docs.select(
        "doc_id",
        struct("doc_id", *columns).alias("own"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        (100 * regexp_count(text, lit("[A-Z]")).cast("long")).alias("capitals"),
        length(text).cast("long").alias("length"),
        text.rlike(symbols).alias("has_symbols"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    flagged = materialize(
        features.selectExpr(
            "* EXCEPT (words, capitals, length)",
            f"size(words) < {min_words} AS is_short",
            f"100L * size(array_distinct(words)) < {min_distinct_percent}L * size(words) "
            "AS is_repetitive",
            f"capitals > {max_capitals_percent} * length AS is_shouting",
        )
    )
    digest_groups = flagged.groupBy("digest").agg(
        count("*").alias("n"), F.min("doc_id").alias("first")
    )
    return (
        join_groups(
            flagged, materialize(digest_groups.filter("n > 1")), "digest", how="left"
        )
        .withColumn("is_copy", expr("(doc_id > first) IS TRUE"))
        .select("own.*", *COMMON_FILTER_FLAGS)
    )


def _compute_step_counts(
    names: Sequence[str],
    losses: Sequence[str],
    separator: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    orders = np.array(list(permutations(range(len(names)))))
    filters = orders.ravel()
    full_mask = 2 ** len(names) - 1
    step_bits = 1 << filters
    applied = np.cumsum(1 << orders, axis=1).ravel()
    labels = {
        "filter_order": np.repeat(
            [*map(separator.join, permutations(names))], len(names)
        ),
        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
        "filter": np.array(names)[filters],
    }
    for row in (row for batch in batches for row in batch.to_pylist()):
        mask_counts = np.zeros((full_mask + 1, 1 + len(losses)), np.int64)
        for cell in row["cells"]:
            mask_counts[cell["mask"]] = cell["counts"]
        passing = count_passing_by_subset(mask_counts).T
        kept, (removed, *loss_counts) = (
            passing[0],
            passing[:, applied - step_bits] - passing[:, applied],
        )
        shapley = np.zeros(len(names), np.int64)
        np.add.at(shapley, filters, removed)
        yield {
            "part": pa.repeat(row["part"], len(filters)),
            **labels,
            "kept": kept[applied],
            "removed": removed,
            "redundant": kept[0] - kept[step_bits] - removed,
            "unique_fails": kept[full_mask - step_bits] - kept[full_mask],
            **dict(zip(losses, loss_counts)),
            "shapley": shapley[filters],
        }
