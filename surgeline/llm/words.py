"""Split text into words on ASCII whitespace and build sets of word shingles."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from surgeline.llm.arrays import (
    dictionary_encode,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from surgeline.llm.long_texts import is_long, pieces

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = rb"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass
class TokenizedTexts:
    """Dictionary-encoded words in order. ``ids`` index ``vocabulary``; ``owners`` index the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words. Identical words share an id."""
    parts = pc.ascii_split_whitespace(texts)
    vocabulary, ids = dictionary_encode(parts.flatten())
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[ids]
    text_indices = pc.list_parent_indices(parts).to_numpy()[is_word]
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return TokenizedTexts(vocabulary, ids[is_word], text_indices, offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-null string."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and per-text offsets.

    A shingle is ``length`` consecutive words, with ASCII letters lowercased. A shorter text yields
    a single shingle of all its words, and a text with no words yields none.
    """
    if is_long(texts):
        hashes = np.concatenate(list(_hash_shingles_in_chunks(texts, length)))
        hashes.sort()
        hashes = hashes[is_run_start(hashes)]
        return hashes, lengths_to_offsets([len(hashes)])
    words = split_words(pc.ascii_lower(texts))
    text_indices, columns = _get_shingle_word_codes(
        words, hash_words(words.vocabulary), length
    )
    hashes = _combine_hashes(columns)
    return _deduplicate_shingles(
        hashes, text_indices, hashes + mix64(text_indices), len(texts)
    )


def encode_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but return collision-free, zero-based ids instead of hashes."""
    words = split_words(pc.ascii_lower(texts))
    base = len(words.vocabulary) + 1
    text_indices, columns = _get_shingle_word_codes(words, np.arange(1, base), length)
    shingle_ids = reduce(
        lambda acc, column: pd.factorize(acc * base + column)[0], columns
    )
    return _deduplicate_shingles(
        shingle_ids, text_indices, shingle_ids * len(texts) + text_indices, len(texts)
    )


def _hash_shingles_in_chunks(text: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield a long text's shingle hashes by chunk, carrying trailing words into the next chunk."""
    carryover, is_short = np.zeros(0, np.uint64), True
    for chunk in pieces(text, _WHITESPACE_PATTERN):
        words = split_words(pc.ascii_lower(chunk))
        codes = np.append(carryover, hash_words(words.vocabulary)[words.ids])
        n_shingles = max(len(codes) - length + 1, 0)
        yield _combine_hashes(
            codes[offset : offset + n_shingles] for offset in range(length)
        )
        carryover = codes[n_shingles:]
        is_short = is_short and not n_shingles
    if is_short and len(carryover):
        yield _combine_hashes(np.pad(carryover, (0, length - len(carryover)))[:, None])


def _combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, column: mix64(acc) + column, columns)


def _get_shingle_word_codes(
    words: TokenizedTexts, codes: np.ndarray, length: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each shingle's text index, and one array of word codes per position in the shingle."""
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short text still yields one full-length shingle.
    padded = np.zeros(len(words.ids) + length * len(n_words), codes.dtype)
    padded[np.arange(len(words.ids)) + length * words.owners] = codes[words.ids]
    counts = np.maximum(n_words - length + 1, n_words > 0)
    starts = concat_ranges(
        words.offsets[:-1] + length * np.arange(len(n_words)), counts
    )
    return offsets_to_parent_indices(lengths_to_offsets(counts)), (
        padded[offset:][starts] for offset in range(length)
    )


def _deduplicate_shingles(
    shingles: np.ndarray, text_indices: np.ndarray, keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    is_first = ~pd.Index(keys).duplicated()
    return shingles[is_first], lengths_to_offsets(
        np.bincount(text_indices[is_first], minlength=n_texts)
    )
