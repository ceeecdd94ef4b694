"""Tests for near-duplicate detection: sketches, similarity edges and connected components."""

import random

import numpy as np
import pyarrow as pa

from surgeline.llm.arrays import lengths_to_offsets, mix64
from surgeline.llm.components import connected_components
from surgeline.llm.frames import salt_skewed_keys
from surgeline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from surgeline.llm.sketches import EMPTY_BIN, Banding, compute_similarity_sketches
from surgeline.llm.words import hash_shingles
from tests.llm.corpus import (
    ODD_TEXTS,
    sorted_by_id,
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.llm.shingling import (
    reference_similar_pairs,
    components_in_one_bucket,
    apply_random_edits,
    reference_components,
    shingles,
    generate_near_duplicates,
)


def test_hash_shingles_returns_one_hash_per_distinct_shingle():
    texts = [
        *ODD_TEXTS[1:],
        "A b C d a B c D a",
        "É é É é É",
        "a b c",
        "a\x0bb\x0cc\rd\x1ce f",
    ]
    _, offsets = hash_shingles(pa.array(texts), 4)
    assert np.diff(offsets).tolist() == [len(shingles(text, 4)) for text in texts]


def test_sketches_of_non_empty_sets_have_no_empty_bins():
    sizes = np.array([1, 0, 2, 5000])
    sketches = compute_similarity_sketches(
        mix64(np.arange(sizes.sum())), lengths_to_offsets(sizes), 64
    )
    assert (sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 64, 0, 0]


def test_sketches_estimate_jaccard_with_lower_variance_than_independent_hashes():
    items = mix64(np.arange(400 * 50)).reshape(400, 50)
    offsets = np.arange(401) * 45
    left = items[:, :45].ravel()
    right = items[:, 5:].ravel()
    matches = compute_similarity_sketches(
        left, offsets, 128
    ) == compute_similarity_sketches(right, offsets, 128)
    assert abs(matches.mean() - 0.8) < 0.01
    assert matches.mean(axis=1).var() < 0.8 * 0.2 / 128
    banding = Banding.for_similarity(0.8, 1e-6)
    assert (
        (banding.buckets(left, offsets) == banding.buckets(right, offsets))
        .any(axis=1)
        .all()
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 60_000)
    boundary_words = words(rng, 13)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *generate_near_duplicates(rng),
        *["Same  SHORT text", "same short\ntext"] * 20,
        *(" ".join(boundary_words[:count]) for count in (13, 11, 9)),
        *(long_text, long_text[:150_000], apply_random_edits(rng, long_text, 500)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "id", "size", "kept", "result"
    )
    group_ids = reference_components(
        range(len(texts)), reference_similar_pairs(texts, 4)
    )
    assert [
        tuple(row) for row in sorted_by_id(near_duplicate_groups(docs, shingle_words=4))
    ] == [
        (i, len(shingles(text, 4)), group_ids[i], group_ids[i] == i)
        for i, text in enumerate(texts)
    ]


def test_small_blocks_preserve_connected_components(spark):
    texts = generate_near_duplicates(random.Random(4))
    expected = reference_components(
        range(len(texts)), reference_similar_pairs(texts, 4)
    )
    assert components_in_one_bucket(spark, texts, 80, block_shingles=1500) == expected


def test_salting_splits_skewed_join_key_into_bounded_groups(spark):
    skewed_df = spark.range(3000).selectExpr("id AS a", "if(id < 1000, 0, id) AS b")
    lookup_df = spark.range(3000).selectExpr("id AS b", "-id AS value")
    salted_df, replicated_df = salt_skewed_keys(skewed_df, lookup_df, "b", part_rows=50)
    joined_df = salted_df.join(replicated_df, ["b", "b_part"])
    assert sorted(joined_df.drop("b_part").collect()) == sorted(
        skewed_df.join(lookup_df, "b").collect()
    )
    assert joined_df.groupBy("b", "b_part").count().filter("count > 100").isEmpty()
    assert replicated_df.count() == 3000 + 19


def test_templated_texts_are_grouped_only_when_they_meet_threshold(spark):
    rng = random.Random(7)
    template = words(rng, 300)
    texts = [
        " ".join(
            word + rng.choice("xy") * (i % 10 == 5) for i, word in enumerate(template)
        )
        for _ in range(120)
    ]
    expected = reference_components(
        range(len(texts)), reference_similar_pairs(texts, 4)
    )
    assert 10 < len(set(expected.values())) < 110
    assert components_in_one_bucket(spark, texts, 80, block_shingles=8000) == expected


def test_connected_components_handles_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(5).sample(range(-20, 40), k=60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((500, leaf) for leaf in range(450, 480)),
        (900, 901),
    ] * 2
    result = connected_components(
        create_df(spark, edges, "a long, b long"), links_per_task=12
    )
    assert dict(result.collect()) == reference_components(
        {n for edge in edges for n in edge}, edges
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(6), 100)
    rows = [
        (7, text),
        (3, text + " end"),
        (3, text + " end"),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "match", "copy"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in sorted_by_id(deduplicated)] == [3, 8, 9, None]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
