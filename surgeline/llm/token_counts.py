"""Exact token counts for every prefix of a text, and truncation helpers built on them.

Truncating a token list is not equivalent to truncating the text: a prefix can need more tokens than
a longer one. A single pass therefore computes the count each prefix would have if encoded alone.
"""

import json
import re
import sys
import unicodedata
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when
from tokenizers import Tokenizer

from surgeline.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from surgeline.llm.batches import append_computed_columns
from surgeline.llm.frames import text_or_empty
from surgeline.llm.lattice import iter_deduplicated_chunks, split_long_strings
from surgeline.llm.letters import code_points, to_codes, to_text
from surgeline.llm.long_texts import is_long, pieces
from surgeline.llm.prefix_bpe import WordEndBpe

NO_TRUNCATION = -1

# Contractions and split pattern used by the supported tokenizers.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNSEEN, _SPACE, _DIGIT, _LETTER, _OTHER = range(5)
_HANGUL_VOWELS_AND_FINALS = range(0x1160, 0x1200)
# Truncation can merge a word with the previous one, and that with an apostrophe, but nothing earlier.
_WORDS_IN_TAIL = 3
_TAIL_BATCH_SIZE = 1024


class PrefixTokenCounter:
    """Token counter matching a ``tokenizers`` file for lowercase BPE with an end-of-word suffix.

    Each new character is classified with the file's own normalizer and pre-tokenizer, so the
    counter and the library use the same Unicode version. The library is never used to encode text.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        if not _is_supported_tokenizer(config):
            raise ValueError(
                f"{path} is not a lower-case byte-level BPE with word ends"
            )
        end_of_word_suffix = config["model"]["end_of_word_suffix"]
        alphabet = _build_byte_alphabet()

        def parse_token(token: str) -> tuple[bytes, bool]:
            subword = token.removesuffix(end_of_word_suffix)
            return subword.translate(alphabet).encode("latin-1"), subword != token

        self._bpe = WordEndBpe(
            [(parse_token(a), parse_token(b)) for a, b in config["model"]["merges"]]
        )
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def prefix_counts(
        self, texts: pa.Array, inner: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for each text's prefixes of 0 to n characters, and per-text offsets.

        Args:
            inner: Also count prefixes that separate a character from its combining marks or end
                inside a special token. If false, these get ``NO_TRUNCATION``. They normalize
                differently from the full text, so their last words are re-tokenized.
        """
        codes, offsets = code_points(texts)
        normalized, widths, is_inside = self._normalize(codes, offsets)
        (running_counts, is_word_start), positions = (
            self._running_counts(normalized),
            lengths_to_offsets(widths)[:-1],
        )
        counts = np.append(np.int32(0), running_counts)[positions]
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        counts[is_inside] = NO_TRUNCATION
        if inner:
            text = to_text(codes)
            word_starts = np.flatnonzero(is_word_start[positions] & ~is_inside)
            for ends in map(
                np.array, batched(np.flatnonzero(is_inside), _TAIL_BATCH_SIZE)
            ):
                starts = word_starts[
                    (np.searchsorted(word_starts, ends) - _WORDS_IN_TAIL).clip(0)
                ]
                starts = np.maximum(starts, offsets[np.searchsorted(offsets, ends) - 1])
                tails = pa.array([text[start:end] for start, end in zip(starts, ends)])
                tail_counts, tail_offsets = self.prefix_counts(tails, inner=False)
                counts[ends] = counts[starts] + tail_counts[tail_offsets[1:] - 1]
        return counts, offsets

    def _normalize(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return normalized code points, each input's output length, and an unsafe-split mask."""
        traits = self._traits(codes)
        text = to_text(codes)
        is_inside = np.append(traits["is_mark"], False)
        is_inside[offsets] = False
        for match in re.finditer(
            "|".join(map(re.escape, self._specials[::-1])) or "$^", text
        ):
            is_inside[match.start() : match.end()] = True
            is_inside[[match.start(), match.end()]] = False

        starts = np.flatnonzero(~is_inside[:-1] & (is_inside[1:] | traits["expands"]))
        ends = np.flatnonzero(~is_inside[1:] & (is_inside[:-1] | traits["expands"])) + 1
        clusters = [
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        normalized_forms = {
            cluster: self._normalizer.normalize_str(cluster)
            for cluster in set(clusters)
        }
        # Map special tokens to a digit: both count as one token and end the previous word.
        normalized_forms |= dict.fromkeys(self._specials, "0")
        clusters = [normalized_forms[cluster] for cluster in clusters]

        widths = (~is_inside[:-1]).astype(np.int64)
        widths[starts] = [len(cluster) for cluster in clusters]
        normalized = np.repeat(traits["normal"], widths)
        if clusters:
            normalized[
                concat_ranges(lengths_to_offsets(widths)[starts], widths[starts])
            ] = to_codes("".join(clusters))
        return normalized, widths, is_inside[:-1]

    def _running_counts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count through each normalized character, and a word-start mask."""
        kinds = self._traits(codes)["kind"].copy()
        is_word_start = np.append(kinds <= _DIGIT, True)
        is_word_start[0], is_word_start[1:-1] = True, is_word_start[1:-1] | (
            kinds[1:] != kinds[:-1]
        )
        apostrophes = np.flatnonzero((codes == ord("'")) & is_word_start[:-1])
        partial_contractions = []
        for contraction in map(to_codes, _CONTRACTIONS):
            positions = apostrophes[:, None] + np.arange(len(contraction))
            positions = positions[
                (codes.take(positions, mode="clip") == contraction).all(axis=1)
            ]
            is_word_start[positions[:, 1]], is_word_start[positions[:, -1] + 1] = (
                False,
                True,
            )
            partial_contractions.append(positions[:, 1:-1].ravel())

        data = np.frombuffer(to_text(codes).encode(), np.uint8)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_starts = np.flatnonzero(is_word_start)
        byte_token_counts = np.empty(len(data), np.int32)
        all_offsets, long_words = split_long_strings(char_offsets[word_starts])
        for (
            chunk_offsets,
            source_starts,
            unique_data,
            unique_offsets,
        ) in iter_deduplicated_chunks(data, all_offsets):
            unique_counts = self._bpe.prefix_counts(unique_data, unique_offsets)
            byte_token_counts[chunk_offsets[0] : chunk_offsets[-1]] = unique_counts[
                concat_ranges(source_starts, np.diff(chunk_offsets))
            ]
        for word in long_words:
            byte_token_counts[word] = self._bpe.long_prefix_counts(data[word].tobytes())
        counts = byte_token_counts[char_offsets[1:] - 1] * (kinds != _SPACE)
        # A partial contraction splits into two words: an apostrophe and a letter.
        counts[np.concatenate(partial_contractions)] = 2
        tokens_before_word = lengths_to_offsets(counts[word_starts[1:] - 1])[
            :-1
        ].astype(np.int32)
        return (
            counts + np.repeat(tokens_before_word, np.diff(word_starts)),
            is_word_start,
        )

    @cached_property
    def _known_traits(self) -> np.ndarray:
        fields = [("normal", "u4"), ("kind", "u2"), ("expands", "?"), ("is_mark", "?")]
        return np.zeros(sys.maxunicode + 1, fields)

    def _traits(self, codes: np.ndarray) -> np.ndarray:
        traits = self._known_traits.take(codes)
        unseen = np.unique(codes[traits["kind"] == _UNSEEN]).tolist()
        for code in unseen:
            normalized = self._normalizer.normalize_str(chr(code))
            category = unicodedata.category(chr(code))
            is_mark = (
                category[0] == "M"
                or category == "Cn"
                or code in _HANGUL_VOWELS_AND_FINALS
            )
            self._known_traits[code] = (
                ord(normalized[0]),
                self._kind(code),
                len(normalized) > 1,
                is_mark,
            )
        return self._known_traits.take(codes) if unseen else traits

    def _kind(self, code: int) -> int:
        for prefix, n_words, kind in (
            ("", 0, _SPACE),
            ("a", 1, _LETTER),
            ("!", 1, _OTHER),
        ):
            if len(self._splitter.pre_tokenize_str(prefix + chr(code))) == n_words:
                return kind
        return _DIGIT


def count_tokens(
    docs: DataFrame, counter: PrefixTokenCounter, limit: int = 2048
) -> DataFrame:
    """Append ``n_bytes``, ``n_tokens``, ``over_limit`` and the truncation point for ``limit``.

    ``fit_chars`` is the length of the longest prefix within the limit and ``fit_tokens`` is its
    token count. Truncation never separates a character from its combining marks or splits a
    special token.

    No BOS or EOS tokens are added, and a special token in the text counts as one. Null text is
    treated as empty and has 0 tokens. Long texts are counted in full, in chunks split on
    whitespace; a span without whitespace needs about 60 times its size in memory. Rows are counted
    independently, so duplicates get the same result and empty input gives empty output.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return append_computed_columns(
        docs,
        {"text": text_or_empty()},
        schema,
        partial(_summarize_token_counts, counter, limit),
    )


def add_prefix_token_counts(docs: DataFrame, counter: PrefixTokenCounter) -> DataFrame:
    """Append ``prefix_tokens``, where element n is the token count of the first n characters.

    Persist the column to query it later with ``tokens_in_prefix`` and ``longest_prefix_within``.
    Null or empty text gives [0].
    """

    def compute_prefix_counts(batch: pa.RecordBatch) -> dict:
        return {"prefix_tokens": to_list_array(*counter.prefix_counts(batch["text"]))}

    return append_computed_columns(
        docs,
        {"text": text_or_empty()},
        "prefix_tokens array<int>",
        compute_prefix_counts,
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of up to the first ``n_chars`` characters in ``prefix_tokens``."""
    return get(
        "prefix_tokens", least(lit(n_chars), size("prefix_tokens") - 1).cast("int")
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Use ``prefix_tokens`` to find the longest prefix, in characters, within ``budget`` tokens."""
    return array_max(
        transform("prefix_tokens", lambda count, n: when(count <= budget, n))
    )


def _summarize_token_counts(
    counter: PrefixTokenCounter, limit: int, rows: pa.RecordBatch
) -> dict:
    texts = rows["text"]
    totals, n_chars, fit_chars, fit_tokens = np.zeros((4, len(texts)), np.int64)
    for chunk in pieces(texts, rb"\s") if is_long(texts) else [texts]:
        counts, offsets = counter.prefix_counts(chunk, inner=False)
        chunk_totals = counts[offsets[1:] - 1]
        chunk_fit_chars = np.diff(offsets) - 1
        within_limit = totals <= limit
        for i in np.flatnonzero(within_limit & (totals + chunk_totals > limit)):
            text_counts = counts[offsets[i] : offsets[i + 1]]
            chunk_fit_chars[i] = np.flatnonzero(
                (text_counts <= limit - totals[i]) & (text_counts != NO_TRUNCATION)
            )[-1]
        fit_chars[within_limit] = (n_chars + chunk_fit_chars)[within_limit]
        fit_tokens[within_limit] = (totals + counts[offsets[:-1] + chunk_fit_chars])[
            within_limit
        ]
        totals += chunk_totals
        n_chars += np.diff(offsets) - 1
    return {
        "n_bytes": pc.binary_length(texts),
        "n_tokens": totals,
        "over_limit": totals > limit,
        "fit_chars": fit_chars,
        "fit_tokens": fit_tokens,
    }


def _is_supported_tokenizer(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("normalized", "single_word", "lstrip", "rstrip")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _PATTERN}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )


def _build_byte_alphabet() -> dict[int, int]:
    """Map a byte-level vocabulary's placeholders (U+0100 onward) back to their invisible bytes."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(invisible_bytes, 256))
