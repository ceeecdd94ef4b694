"""Tests for the exact Jaccard similarity join and its signatures, bitmaps and blocking."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.llm import bucket_links
from surgeline.llm.arrays import lengths_to_offsets
from surgeline.llm.jaccard_join import similarity_classes
from surgeline.llm.partenum import PartEnum
from surgeline.llm.set_overlap import (
    SimilarityThreshold,
    fold_bitmaps,
    build_parity_bitmaps,
)
from surgeline.llm.words import encode_shingles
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


def signatures_by_band(
    scheme: PartEnum, items: np.ndarray
) -> dict[int, tuple[set, int]]:
    """Map each band of a set to its signatures and the minimum number a candidate must share."""
    size = np.array([len(items)])
    return {
        band.item(): (
            set(scheme.signatures(items, size, band)[0]),
            scheme.least_shared(size, band),
        )
        for band in scheme.bands(size)[1][:, None]
    }


@settings(max_examples=300, deadline=None)
@given(
    union=st.integers(1, 900),
    percent=st.sampled_from([30, 60, 80, 85, 99, 100]),
    shape=st.sampled_from([(3, 1), (4, 2), (1, 0)]),
    data=st.data(),
)
def test_sets_at_threshold_share_required_signatures(union, percent, shape, data):
    n_differences = union - (union * percent + 99) // 100
    n_exclusive = data.draw(st.integers(0, n_differences))
    items = np.arange(union) + data.draw(st.integers(0, 2**60))
    pair = sorted(
        [items[n_exclusive:], items[: union - n_differences + n_exclusive]], key=len
    )
    smaller, larger = (
        signatures_by_band(PartEnum(percent, *shape), side) for side in pair
    )
    (left, left_min), (right, right_min) = smaller[max(smaller)], larger[max(smaller)]
    assert (
        len(left & right) >= max(left_min, right_min) and min(left_min, right_min) >= 1
    )


def test_half_overlapping_sets_share_too_few_signatures():
    left, right = (
        signatures_by_band(PartEnum(85), np.arange(i, i + 2000)) for i in (0, 1000)
    )
    assert all(
        len(sigs & right[band][0]) < min_shared
        for band, (sigs, min_shared) in left.items()
    )


@given(*[st.sets(st.integers(0, 400), min_size=1)] * 2)
def test_bitmaps_fold_consistently_and_lower_bound_symmetric_difference(left, right):
    items = np.array([*left, *right])
    offsets = lengths_to_offsets([len(left), len(right)])
    wide, narrow = (
        build_parity_bitmaps(items, offsets, np.full(2, w)).reshape(2, w)
        for w in (8, 2)
    )
    assert np.array_equal(fold_bitmaps(wide, 2), narrow)
    assert np.bitwise_count(wide[0] ^ wide[1]).sum() <= len(left ^ right)


def test_shingle_encoding_preserves_overlap():
    texts = [*ODD_TEXTS[1:], "A b C d a B c D a", "b c d a", "a b c", "a  b\tc", "ab c"]
    shingle_ids, offsets = encode_shingles(pa.array(texts), 4)
    encoded = [set(ids) for ids in np.split(shingle_ids, offsets[1:-1])]
    expected = [shingles(text, 4) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in encoded for b in encoded] == [
        len(a & b) for a in expected for b in expected
    ]


def test_classes_match_brute_force(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 60_000)
    boundary_words = [f"w{i}" for i in range(23)]
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *generate_near_duplicates(rng),
        *["Same  SHORT text", "same short\ntext"] * 20,
        *(" ".join(boundary_words[:count]) for count in (23, 20, 17)),
        *(long_text, long_text[:150_000], apply_random_edits(rng, long_text, 500)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "id", "size", "band", "component_id"
    )
    component_ids = reference_components(
        range(len(texts)), reference_similar_pairs(texts, 4, 85)
    )
    assert [tuple(row) for row in sorted_by_id(similarity_classes(docs, 4, 85))] == [
        (doc_id, len(shingles(text, 4)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_small_blocks_preserve_connected_components(spark):
    texts = generate_near_duplicates(random.Random(4))
    expected = reference_components(
        range(len(texts)), reference_similar_pairs(texts, 4, 80)
    )
    assert components_in_one_bucket(spark, texts, 80, block_shingles=4000) == expected


def test_dissimilar_templated_texts_are_not_shuffled_for_comparison(spark, monkeypatch):
    row_counts = []
    original_links_within_groups = bucket_links._links_within_groups

    def record_row_count(texts, threshold):
        row_counts.append(texts.count())
        return original_links_within_groups(texts, threshold)

    monkeypatch.setattr(bucket_links, "_links_within_groups", record_row_count)
    rng = random.Random(5)
    template = words(rng, 1000)
    texts = [
        " ".join(
            word + rng.choice("xy") * (i % 10 == 0) for i, word in enumerate(template)
        )
        for _ in range(200)
    ]
    texts += [apply_random_edits(rng, text, 5) for text in texts[:5]]
    expected = reference_components(
        range(len(texts)), reference_similar_pairs(texts, 4, 85)
    )
    assert components_in_one_bucket(spark, texts, 85, block_shingles=20_000) == expected
    assert row_counts[0] == 2 * len(texts) and row_counts[1] <= 10


def test_handles_duplicate_and_null_ids(spark):
    text_a, text_b = (random_text(random.Random(seed), 100) for seed in (6, 7))
    rows = [
        (7, text_a),
        (3, text_a + " end"),
        (3, text_a + " end"),
        (7, text_b),
        (9, text_b),
        (None, text_a),
    ]
    classes = similarity_classes(create_df(spark, rows, "doc_id long, text string"))
    assert [row.component_id for row in sorted_by_id(classes)] == [3, 3, 3, 3, 3, None]


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        similarity_classes(create_documents_df(spark, []), percent=0)
