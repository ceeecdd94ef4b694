"""Near-duplicate detection using similarity sketches, LSH banding and exact verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from surgeline.llm.arrays import matrix_to_list_array
from surgeline.llm.batches import append_computed_columns
from surgeline.llm.bucket_links import find_similar_components
from surgeline.llm.frames import (
    join_results,
    materialize,
    unique_column_name,
    text_or_empty,
)
from surgeline.llm.set_overlap import SimilarityThreshold
from surgeline.llm.sketches import Banding
from surgeline.llm.words import hash_shingles

MISS_RATE = 1e-6


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``percent``. ``component_id`` is the minimum id in the connected component, and that document
    is kept.

    Documents are bucketed by the bands of their sketches, and ``find_similar_components`` resolves
    the buckets without enumerating all pairs. Every link, even between exact duplicates, is
    verified against the words.

    A text that is null or has no words has no shingles and no links. Texts are never truncated.
    Rows that share an id are treated as one document, with the links of all their texts. A row with
    a null id has no links and a null component, and is kept. Other columns are ignored, and empty
    input produces empty output.

    Args:
        miss_rate: The probability that a pair exactly at the threshold shares no bucket.
    """
    threshold = SimilarityThreshold(shingle_words, percent)
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    sketched = append_computed_columns(
        texts,
        {"text": col("text")},
        "size long, buckets array<long>",
        partial(
            _compute_lsh_buckets,
            shingle_words,
            Banding.for_similarity(percent / 100, miss_rate),
        ),
    )
    sketched = materialize(sketched.drop("text"))
    eligible = sketched.filter("size > 0 AND id IS NOT NULL")
    members = eligible.selectExpr("explode(buckets) AS bucket", "id", "size")
    components = find_similar_components(members, texts, threshold).toDF(
        "id", "component"
    )
    return sketched.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    duplicate_ids = materialize(groups.filter("NOT kept").select("doc_id").distinct())

    def filter_unmatched(df: DataFrame, match: Column) -> DataFrame:
        return df.filter(match.isNull())

    retained_docs = join_results(
        docs, duplicate_ids, {"doc_id": col("doc_id")}, filter_unmatched
    )
    rank_col = unique_column_name(docs, "copy")
    window = Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    return (
        retained_docs.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _compute_lsh_buckets(
    shingle_words: int, banding: Banding, texts: pa.RecordBatch
) -> dict:
    hashes, offsets = hash_shingles(texts["text"], shingle_words)
    return {
        "size": np.diff(offsets),
        "buckets": matrix_to_list_array(banding.buckets(hashes, offsets)),
    }
