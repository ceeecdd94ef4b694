"""Text quality filter: two fixed rules, followed by boosted trees on document-level features."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surgeline.llm.arrays import (
    dictionary_encode,
    to_flat_bytes,
    is_run_start,
    matrix_to_list_array,
    segment_sums,
)
from surgeline.llm.batches import append_computed_columns, columns_to_numpy
from surgeline.llm.boosted_trees import BoostingParams, NodeArrays, fit_monotone_trees
from surgeline.llm.frames import sample_labelled_docs, text_or_empty
from surgeline.llm.words import split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features as (numerator, denominator, monotonic constraint). The constraints ensure that more
# noise or repetition never raises the score, regardless of the training labels.
FEATURES = {
    "length": ("n_words", None, 0),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "stop_rate": ("n_stops", "n_words", 0),
    "variety": ("n_distinct_words", "n_words", 1),
    "symbol_rate": ("n_symbols", "n_words", -1),
    "exclamation_rate": ("n_exclamations", "n_words", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "upper_case_share": ("n_upper_words", "n_words", -1),
    "letterless_share": ("n_letterless_words", "n_words", -1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
    "stutter_share": ("n_stutters", "n_words", -1),
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    params: BoostingParams = BoostingParams(),
) -> NodeArrays:
    """Train the quality model on ``labels`` (``doc_id``, and ``label``: 1 for good, 0 for bad).

    Only the ``FEATURES`` of at most ``max_training_rows`` documents are collected to the driver.
    If there are no valid labels, the model has no trees and scores every text 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels.where("label IN (0, 1)"), max_training_rows
    )

    def extract_features(texts: pa.RecordBatch) -> dict:
        return {
            "features": matrix_to_list_array(
                build_feature_matrix(compute_text_counts(texts["text"]))
            )
        }

    features_df = append_computed_columns(
        sample, {"text": text_or_empty()}, "features array<double>", extract_features
    )
    table = features_df.drop("text").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_monotone_trees(
        feature_matrix, *columns_to_numpy(table, "label", "weight"), constraints, params
    )


def score_quality(
    docs: DataFrame, model: NodeArrays, min_score: float = 0.5
) -> DataFrame:
    """Append the ``BASE_COUNTS``, ``base_failed``, ``kept`` and the model's ``quality_score``.

    A text fails the base rules if it has fewer than ten words, or if more than 20% of its words are
    in repeated 5-grams. It is kept if it passes both rules and scores at least ``min_score``.

    A null or empty text has all-zero counts and fails; long texts are never truncated. Rows are
    scored independently, so duplicates get the same result and an empty input stays empty.
    """
    count_fields = ", ".join(f"{name} long" for name in BASE_COUNTS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
    return append_computed_columns(
        docs, {"text": text_or_empty()}, schema, partial(_score_batch, model, min_score)
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the raw counts used by ``FEATURES`` for each text. Texts must be non-null."""
    words = split_words(texts)
    vocab_bytes, vocab_offsets = to_flat_bytes(words.vocabulary)

    def count_characters(characters: bytes) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(characters)).take(vocab_bytes), vocab_offsets
        )

    word_stats = {
        "word_chars": pc.utf8_length(words.vocabulary).cast(pa.int64()),
        "n_symbols": count_characters(SYMBOLS),
        "n_stops": count_characters(b".,;:?"),
        "n_exclamations": count_characters(b"!"),
        "n_digits": count_characters(b"0123456789"),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
    }
    # Assign an id per (text, word) pair, so words from different texts never compare equal.
    local_ids, distinct_keys = pd.factorize(words.owners << 32 | words.ids)
    return {
        **{
            k: segment_sums(np.asarray(v)[words.ids], words.offsets)
            for k, v in word_stats.items()
        },
        **_count_lines(texts),
        "n_words": np.diff(words.offsets),
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=len(texts)),
        "n_stutters": segment_sums(~is_run_start(local_ids), words.offsets),
        "n_repeat_words": segment_sums(_in_repeated_5gram(local_ids), words.offsets),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _score_batch(model: NodeArrays, min_score: float, texts: pa.RecordBatch) -> dict:
    counts = compute_text_counts(texts["text"])
    n_words = counts["n_words"]
    scores = model.probabilities(build_feature_matrix(counts))
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    flags = {"base_failed": failed, "kept": ~failed & (scores >= min_score)}
    return {
        **{name: counts[name] for name in BASE_COUNTS},
        **flags,
        "quality_score": scores,
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    distinct_lines, line_ids = dictionary_encode(lines.flatten())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[line_ids]
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    is_duplicate = pd.Index(text_indices << 32 | line_ids[has_word]).duplicated()
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    }


def _in_repeated_5gram(word_ids: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated 5-gram, building n-gram ids for n = 2, 4 and then 5."""
    ngram_ids = word_ids
    for step in (1, 2, 1):
        ngram_ids = pd.factorize(ngram_ids[:-step] * len(word_ids) + ngram_ids[step:])[
            0
        ]
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(5)] = True
    return covered
