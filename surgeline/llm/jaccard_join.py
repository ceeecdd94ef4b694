"""The exact self-join of documents on the Jaccard similarity of their word n-grams."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, sort_array, struct

from surgeline.llm.arrays import (
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from surgeline.llm.batches import map_slices
from surgeline.llm.bucket_links import find_similar_components
from surgeline.llm.frames import materialize, text_or_empty
from surgeline.llm.long_texts import is_long
from surgeline.llm.packets import choose_bucket_count, map_buckets, pack, unpack
from surgeline.llm.partenum import BAND_BITS, PartEnum
from surgeline.llm.set_overlap import SimilarityThreshold
from surgeline.llm.words import hash_shingles

_POSTING_DTYPE = np.dtype([("signature", "<i8"), ("id", "<i8"), ("is_common", "?")])
# A signature with this many holders in one slice could swamp a bucket, and is not counted further.
_COMMON_IN_SLICE, _COUNTLESS = 4, 2**31 - 1
_SIGNATURE_SLICE_BYTES = 2**22


def similarity_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles`` and ``component_id``, the least id linked to it.

    Two documents are linked if the Jaccard similarity of their sets of word shingles is at least
    ``percent``, and links are followed from one to the next. Unlike sketches, PartEnum signatures
    miss no pair. Candidates are confirmed on their words. Signatures tell texts apart best at
    high thresholds; below about 70 the result is as exact, but slower to find.

    A null or wordless text has no shingles and no links. A text of any length is used whole. It is
    signed in pieces, but comparing it with a candidate needs about fifteen times their size in
    memory. Rows that share an id are one document, with the links of all their texts. A row without
    an id is linked to nothing and has no component. Other columns are ignored, and an empty table
    gives an empty table.
    """
    likeness = SimilarityThreshold(shingle_words, percent)
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    schema = (
        "id long, size long, band int, is_first boolean, needed int, signatures binary"
    )
    signed = materialize(
        map_slices(
            texts,
            schema,
            partial(_compute_signatures, shingle_words, PartEnum(percent)),
        )
    )
    linkable = signed.filter("size > 0 AND id IS NOT NULL")
    members = materialize(
        _select_rarest_signatures(
            materialize(_find_shared_signatures(linkable)), linkable
        )
    )
    labels = find_similar_components(members, texts, likeness).toDF("id", "component")
    return (
        signed.filter("is_first")
        .join(labels, "id", "left")
        .selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
        )
    )


def _find_shared_signatures(signed: DataFrame) -> DataFrame:
    """Each ``signature`` that occurs more than once, with the ``id`` of each of its ``n`` holders.

    Nearly all signatures are unique, and are weeded out in packets without ever becoming rows.
    """
    n_bytes = signed.agg(F.sum(octet_length("signatures"))).first()[0] or 0
    n_buckets = choose_bucket_count(signed.sparkSession, n_bytes / 8)
    sent = map_slices(
        signed.select("id", "signatures"),
        "bucket int, holders binary",
        partial(_route_signatures, n_buckets),
        _SIGNATURE_SLICE_BYTES,
    )
    return map_buckets(
        sent, n_buckets, "signature long, id long, n int", _filter_shared_signatures
    )


def _select_rarest_signatures(holders: DataFrame, signed: DataFrame) -> DataFrame:
    """The ``bucket``, ``id`` and ``size`` for the signatures at which a set must seek partners.

    Alike sets share a ``needed`` number of signatures, and will meet at the rarest of them. So each
    can pass over its commonest ones: those of empty parts, and of parts with only boilerplate.
    """
    band = col("signature").bitwiseAND(2**BAND_BITS - 1).cast("int").alias("band")
    return (
        holders.groupBy("id", band)
        .agg(
            sort_array(collect_set(struct("n", "signature")))["signature"].alias(
                "shared"
            )
        )
        .join(signed.select("id", "band", "size", "needed").distinct(), ["id", "band"])
        .filter("size(shared) >= needed")
        .selectExpr(
            "explode(slice(shared, 1, size(shared) - needed + 1)) AS bucket",
            "id",
            "size",
        )
    )


def _compute_signatures(
    shingle_words: int, scheme: PartEnum, texts: pa.RecordBatch
) -> dict:
    """A row for each text and band."""
    items, offsets = hash_shingles(texts["text"], shingle_words)
    rows, bands = scheme.bands(np.diff(offsets))
    sizes = np.diff(offsets)[rows]
    if is_long(texts["text"]):
        signatures = (
            scheme.signatures(items, sizes[:1], band) for band in bands[:, None]
        )
    else:
        signatures = [
            scheme.signatures(items[concat_ranges(offsets[rows], sizes)], sizes, bands)
        ]
    return {
        "id": texts["id"].take(rows),
        "size": sizes,
        "band": bands,
        "is_first": is_run_start(rows),
        "needed": scheme.least_shared(sizes, bands),
        "signatures": pa.concat_arrays([pack(*part) for part in signatures]),
    }


def _route_signatures(n_buckets: int, signed: pa.RecordBatch) -> dict:
    """Of a signature that is common here, one holder tells its bucket; the rest go anywhere."""
    signatures, offsets = unpack(signed["signatures"], np.int64)
    order = np.argsort(signatures)
    signatures, ids = (
        signatures[order],
        signed["id"].to_numpy()[offsets_to_parent_indices(offsets)[order]],
    )
    counts = np.diff(run_offsets(signatures))
    is_common = np.repeat(counts >= _COMMON_IN_SLICE, counts)
    salts = np.arange(len(order)) * (is_common & ~is_run_start(signatures))
    buckets = (mix64(signatures + salts) % n_buckets).astype(np.int32)
    order = np.argsort(buckets)
    holders = np.rec.fromarrays(
        [field[order] for field in (signatures, ids, is_common)], _POSTING_DTYPE
    )
    bounds = run_offsets(buckets[order])
    return {"bucket": buckets[order[bounds[:-1]]], "holders": pack(holders, bounds)}


def _filter_shared_signatures(received: pa.RecordBatch) -> dict:
    holders, _ = unpack(received["holders"], _POSTING_DTYPE)
    order = np.argsort(holders["signature"])
    runs = run_offsets(holders["signature"][order])
    is_common = segment_sums(holders["is_common"][order], runs) > 0
    counts = np.repeat(np.where(is_common, _COUNTLESS, np.diff(runs)), np.diff(runs))
    shared = {name: holders[name][order[counts > 1]] for name in ("signature", "id")}
    return shared | {"n": counts[counts > 1]}
