"""Test collocation mining and phrase counting against naive reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit

from surgeline.llm import collocations, phrase_counts
from surgeline.llm.arrays import lengths_to_offsets
from surgeline.llm.collocations import mine_collocations, top_collocations
from surgeline.llm.multikey_sort import END_OF_SUFFIX, Suffixes, find_frequent_prefixes
from surgeline.llm.phrase_counts import count_phrases
from tests.llm.corpus import ODD_TEXTS, create_df, with_conflicting_columns

DOCUMENTS_SCHEMA = "lang string, text string"


def random_skewed_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a small, highly skewed vocabulary, using every kind of separator."""
    vocabulary = ["the", "The", "of", "É", "é", "a\x00", "日本"]
    words = rng.choices(vocabulary, [40, 9, 9, 3, 3, 1, 1], k=n_words)
    separators = rng.choices(
        [" ", " \t ", ". ", ",", "\x0b", "?!\n"], [30, 3, 1, 1, 1, 1], k=n_words
    )
    return "".join(word + separator for word, separator in zip(words, separators))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        *ODD_TEXTS,
        "x" * 9000,
        "ha " * 3000,
        random_skewed_text(rng, 20_000),
        "...",
        "New York City",
    ]
    texts += [random_skewed_text(rng, rng.randint(1, 200)) for _ in range(150)]
    return [(rng.choice(["en", "two words", "und", None]), text) for text in texts] * 2


def reference_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            for i in range(len(words)):
                sizes = range(min(max_words, len(words) - i) + 1)
                counts.update(
                    (lang or "und", tuple(words[i : i + size])) for size in sizes
                )
    return counts


def reference_collocations(rows: list[tuple], min_count: int) -> list[tuple]:
    counts, results = reference_counts(rows, 4), []
    frequent = [
        (*key, freq)
        for key, freq in counts.items()
        if freq >= min_count and len(key[1]) > 1
    ]
    for lang, words, freq in frequent:
        if not any(
            longer[i : i + len(words)] == words != longer
            for other_lang, longer, longer_freq in frequent
            if other_lang == lang and 100 * longer_freq >= 80 * freq
            for i in range(3)
        ):
            split_points = range(1, len(words))
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            weakest_split = min(
                splits, key=lambda split: 2_000_000 * freq // sum(split)
            )
            score = 2_000_000 * freq // sum(weakest_split)
            results.append(
                (lang, " ".join(words), freq, *weakest_split, counts[lang, ()], score)
            )
    return results


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 3)),
        min_size=1,
    )
)
def test_multikey_sort_returns_frequent_prefixes_and_all_partial_counts(
    weighted_suffixes,
):
    """Suffixes starting with word 0 simulate one bucket's portion of a hot key."""
    suffixes = Suffixes(
        words=np.array(
            [word for words, _ in weighted_suffixes for word in (*words, END_OF_SUFFIX)]
        ),
        pointers=lengths_to_offsets([len(words) + 1 for words, _ in weighted_suffixes])[
            :-1
        ],
        weights=np.array([weight for _, weight in weighted_suffixes]),
        whole_from=np.array([1 + (words[:1] == [0]) for words, _ in weighted_suffixes]),
    )
    counts = Counter()
    for words, weight in weighted_suffixes:
        counts.update({tuple(words[: size + 1]): weight for size in range(len(words))})
    actual = [
        (tuple(weighted_suffixes[suffix_index][0][:size]), count)
        for step in find_frequent_prefixes(
            suffixes, np.array([len(weighted_suffixes)]), min_count=4
        )
        for suffix_index, size, count in zip(*step)
    ]
    assert sorted(actual) == sorted(
        (key, n) for key, n in counts.items() if n >= 4 or key == (0,)
    )


@pytest.mark.parametrize(
    ("max_words", "bucket_suffixes"), [(1, 300), (4, 300), (6, 10**6)]
)
def test_counts_are_independent_of_bucketing_and_chunking(
    spark, rows, monkeypatch, max_words, bucket_suffixes
):
    monkeypatch.setattr(phrase_counts, "STRETCH_BYTES", 1001)
    lang = coalesce("lang", lit("und"))
    actual = count_phrases(
        create_df(spark, rows, DOCUMENTS_SCHEMA), lang, max_words, 5, bucket_suffixes
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(rows, max_words).items()
        if count >= 5 or not words
    )


def test_hot_bigram_does_not_skew_buckets(spark, monkeypatch):
    bucket_sizes = []
    original_map_buckets = phrase_counts.map_buckets

    def record_bucket_sizes(bucketed, *args):
        bucket_sizes.extend(
            bucketed.groupBy("bucket").agg(F.sum(length("labels")) / 5).collect()
        )
        return original_map_buckets(bucketed, *args)

    monkeypatch.setattr(phrase_counts, "map_buckets", record_bucket_sizes)
    docs = spark.range(60_000).selectExpr("concat('of the w', id) AS text")
    counts = count_phrases(docs, lit("en"), 4, 30, bucket_suffixes=3000).select(
        "phrase", "count"
    )
    assert dict(counts.collect()) == {
        "": 180_000,
        "of": 60_000,
        "the": 60_000,
        "of the": 60_000,
    }
    assert max(size for _, size in bucket_sizes) < 2 * 3000


def test_collocations_match_reference(spark, rows):
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "group", "phrase", "a", "n", "chance"
    )
    expected = sorted(
        reference_collocations(rows, 2), key=lambda c: (-c[6], -c[2], c[1].encode())
    )
    mined = mine_collocations(docs, min_count=2)
    assert sorted(map(tuple, mined.collect())) == sorted(expected)
    assert (
        {"new york city", "ha ha ha ha"} <= {row[1] for row in expected} >= {"the of"}
    )
    assert not {"new york", "ha ha"} & {row[1] for row in expected}

    ranked = top_collocations(mined, limit=7, ranked_per_task=30)
    assert sorted(map(tuple, ranked.collect())) == [
        (lang, rank, *row[1:])
        for lang in ("en", "two words", "und")
        for rank, row in enumerate([row for row in expected if row[0] == lang][:7], 1)
    ]


def test_large_counts_are_exact_and_ties_use_first_split(spark, monkeypatch):
    freq, big = 10**17 + 1, 5 * 10**18
    counts = {
        "": 9 * 10**18,
        "x": big,
        "y": big,
        "z": big + 1,
        "x y": big,
        "y z": big,
        "x y z": freq,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = create_df(
        spark, rows, "group string, phrase string, n_words int, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    (trigram,) = mine_collocations(counts_df).filter("phrase = 'x y z'").collect()
    assert trigram[2:] == (freq, big, big, 9 * 10**18, 2_000_000 * freq // (2 * big))


@pytest.mark.parametrize("wordless", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_collocations(spark, wordless):
    assert (
        top_collocations(
            mine_collocations(create_df(spark, wordless, DOCUMENTS_SCHEMA)), 5
        ).collect()
        == []
    )
