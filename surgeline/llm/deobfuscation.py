"""Deobfuscate leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

Each character of an obfuscated word has a few candidate decodings, each with a cost in nats: keep
it, replace it with a letter it resembles, or delete it. Viterbi decoding finds the path through
this lattice that minimises these costs plus the cost under a character language model of the corpus.

After a few unambiguous letters, all paths converge to the same state. A long span, such as an
embedded blob, is split at these points into independent segments, which are decoded together with
vectorised operations. The many short spans in a batch of texts are decoded the same way.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.arrays import lengths_to_offsets, run_offsets
from surgeline.llm.batches import (
    append_computed_columns,
    map_partitions,
    columns_to_numpy,
    slice_batches,
)
from surgeline.llm.frames import materialize, text_or_empty
from surgeline.llm.letters import (
    code_points,
    lagged_symbols,
    letter_stream,
    lower_letters,
    to_codes,
    to_text,
)
from surgeline.llm.lockstep_viterbi import Lattice, find_best_path
from surgeline.llm.long_texts import is_long, pieces, split_with_overlaps

ORDER = 5

# The letters that digits and symbols commonly substitute for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "€": "e",
    "!": "il",
    "|": "il",
    "(": "c",
    "*": "aeiou",
}
# Characters inserted between letters: visible separators, the soft hyphen and zero-width characters.
SEPARATORS = " .-_*~/\u00ad\u200b\u200c\u200d"

_LOOKALIKE_COST = 1.0
_LITERAL_SYMBOL_COST = 7.0
_INSERTED_SEPARATOR_COST = 3.0
# Cost of deleting a character, by its role.
_SKIP_COSTS = {
    "stretch": 0.5,
    "doubling": 5.0,
    "spelling": 0.5,
    "wedge": _INSERTED_SEPARATOR_COST,
}

# A doubled letter is not flagged if it occurs in the corpus at least this often per symbol.
_COMMON_DOUBLING_RATE = 3e-6

_SYMBOL_BITS = 5
_SYMBOLS = 2**_SYMBOL_BITS
_HISTORY_MASK = _SYMBOLS ** (ORDER - 1) - 1
_MAX_CACHE_ENTRIES = 200_000
_BLOCK = 64
# Long spans are decoded one window at a time. Vectorising only pays off with enough segments.
_WINDOW = 2**17
_LEAST_WINDOW = 2**10
_LEAST_ABREAST = 16
# Number of characters per batch of short spans.
_BATCH = 2**15
# Pruning threshold. Every n-gram costs less than 100, and two paths differ only in their next few
# n-grams, so a path this far behind the best can never become optimal.
_PROHIBITIVE_COST = 100.0 * ORDER
# A newline, or a space after a multi-letter word. Obfuscated spans never cross these.
_SPAN_BOUNDARY_PATTERN = rb"\n|(?<=[a-z]{2}) "
_LOOKALIKE, _SPACER = 1, 2


class CharacterModel:
    """Witten-Bell smoothed n-gram model of the lower-case letters within words.

    An n-gram is an integer of packed ``symbols``, with the most recent in the lowest bits. No
    pruning is needed: there are at most 2 ** 25 n-grams for any corpus, at eight bytes each.

    Args:
        grams: The observed n-grams of length ``ORDER``, in ascending order.
        counts: The number of occurrences of each n-gram.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        probs = np.full(1, 1 / _SYMBOLS)
        for size in _SYMBOLS ** np.arange(1, ORDER):
            observed = np.bincount(grams % size, counts, size).reshape(-1, _SYMBOLS)
            n_types = np.count_nonzero(observed, axis=1, keepdims=True).clip(1)
            backoff = np.resize(probs, observed.shape)
            probs = (observed + n_types * backoff) / (
                observed.sum(axis=1, keepdims=True) + n_types
            )
        self._shorter = probs.ravel().clip(1e-30).astype(np.float32)
        self._is_usual = observed.ravel() > 1 + _COMMON_DOUBLING_RATE * counts.sum()

        contexts = grams >> _SYMBOL_BITS
        n_types = np.bincount(contexts, minlength=_HISTORY_MASK + 1).clip(1)
        totals = np.bincount(contexts, counts, _HISTORY_MASK + 1) + n_types
        self._escapes = (n_types / totals).astype(np.float32)
        self._grams = np.append(grams, _SYMBOLS**ORDER).astype(np.int32)
        self._shares = np.append(counts / totals[contexts], 0).astype(np.float32)

        self._kinds = np.zeros(2**16, np.uint8)
        self._kinds[to_codes("".join(LOOKALIKES))] |= _LOOKALIKE
        self._kinds[to_codes(SEPARATORS)] |= _SPACER
        self._costs = {}
        self._readings = {}
        self._blocks = {}
        self._arcs = {}

    def cost(self, gram: int) -> float:
        """Return the negative log probability of an n-gram's last symbol given its context."""
        if gram not in self._costs:
            escape = self._escapes.item(gram // _SYMBOLS)
            prob = escape * self._shorter.item(gram & _HISTORY_MASK)
            if (
                escape < 1
                and self._grams.item(idx := bisect_left(self._grams.data, gram)) == gram
            ):
                prob += self._shares.item(idx)
            # Round to multiples of 2 ** -20 so that sums are exact and equal-cost paths tie.
            self._costs[gram] = round(-math.log(prob) * 2**20) / 2**20
        return self._costs[gram]

    def decode(self, span: str) -> str:
        """Return a span's lowest-cost decoding. States are the current word's latest letters."""
        states, backpointers, padded = ((0, 0.0),), [], f"  {span}  "
        for start in range(0, len(span), _WINDOW):
            window = padded[start : start + _WINDOW + 4]
            if len(window) >= _LEAST_WINDOW and (middle := self._decode_middle(window)):
                first, last, history, decoded = middle
                self._walk(states, window[: first + 4], backpointers)
                backpointers.append([(0, decoded)])
                states, window = ((history, 0.0),), window[last:]
            states = self._walk(states, window, backpointers)
        totals = [
            cost + (context and self.cost(context << _SYMBOL_BITS))
            for context, cost in states
        ]
        state, parts = totals.index(min(totals)), []
        for block_pointers in reversed(backpointers):
            state, decoded = block_pointers[state]
            parts.append(decoded)
        return "".join(reversed(parts))

    def decode_all(self, spans: Iterable[str]) -> dict[str, str]:
        """Map each span to its ``decode`` result. Spans must not contain line breaks."""
        self._forget_when_full()
        results = {span: self._readings.get(span) for span in spans}
        uncached = sorted(
            (span for span, decoded in results.items() if decoded is None), key=len
        )
        # Each asterisk multiplies the active states, so spans with several are decoded individually.
        batchable = [
            span
            for span in uncached
            if len(span) < _LEAST_WINDOW and span.count("*") < 2
        ]
        for start, end in pairwise(
            run_offsets(np.cumsum(list(map(len, batchable))) // _BATCH)
        ):
            results.update(self._decode_together(batchable[start:end]))
        for span in uncached:
            self._readings[span] = results[span] = results[span] or self.decode(span)
        return results

    def restore(self, texts: pa.Array) -> pa.Array:
        """Replace every obfuscated span with its best decoding. Texts must be non-null."""
        if not is_long(texts):
            return self._restore(texts)
        restored = pa.concat_arrays(
            map(self._restore, pieces(texts, _SPAN_BOUNDARY_PATTERN))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays([0, len(restored)], restored), ""
        )

    def _walk(self, states: tuple, padded: str, backpointers: list) -> tuple:
        """Return the states after a padded text, appending to ``backpointers`` for each block."""
        for start in range(0, len(padded) - 4, _BLOCK):
            key = states, padded[start : start + _BLOCK + 4]
            if key not in self._blocks:
                self._forget_when_full()
                self._blocks[key] = self._advance(*key)
            states, block_pointers = self._blocks[key]
            backpointers.append(block_pointers)
        return states

    def _decode_together(self, spans: list[str]) -> dict[str, str]:
        """Decode spans as one concatenated batch, or return ``{}`` if too few to vectorise."""
        padded = f"    {'  '.join(spans)}    "
        gaps = lengths_to_offsets([len(span) + 2 for span in spans])
        if len(padded) < _LEAST_WINDOW:
            return {}
        middle = self._decode_middle(padded, np.append(gaps, gaps + 1))
        return dict(zip(spans, middle[-1][1:].split("\n\n"))) if middle else {}

    def _decode_middle(
        self, padded: str, gaps: Sequence[int] = ()
    ) -> tuple[int, int, int, str] | None:
        """Decode the text between the first and last positions where all paths converge.

        Args:
            gaps: Positions between spans. Each ends the current word and decodes to a newline.

        Returns:
            The two positions, the state at the last one, and the decoded text. None if the paths
            converge too rarely to benefit from vectorisation.
        """
        (arc_set_ids, arc_sets), gaps = _build_character_arcs(padded), np.array(
            gaps, np.int64
        )
        arc_set_ids[gaps] = len(arc_sets)
        arc_sets.append(_arcs("\n", None))
        outputs, letters, arc_costs = zip(*chain.from_iterable(arc_sets))
        letters, offsets = np.array(letters), lengths_to_offsets(
            list(map(len, arc_sets))
        )
        transition = partial(
            self._transition, np.array(outputs) != "", letters, np.array(arc_costs)
        )
        lattice = Lattice(
            offsets[arc_set_ids], np.diff(offsets)[arc_set_ids], transition
        )

        n_ambiguous = lengths_to_offsets(
            (lattice.n_arcs > 1) | (letters[lattice.first_arcs] == 0)
        )
        converged = (
            ORDER
            - 1
            + np.flatnonzero(n_ambiguous[ORDER - 1 :] == n_ambiguous[: 1 - ORDER])
        )
        history = [
            letters[lattice.first_arcs[converged + shift]]
            for shift in range(1 - ORDER, 0)
        ]
        states = np.full(len(n_ambiguous), -1)
        states[converged], states[gaps + 1] = _packed(history), 0
        splits = np.flatnonzero(states >= 0)
        if (
            len(splits) < 2
            or splits[-1] - splits[0] < _LEAST_ABREAST * np.diff(splits).max()
        ):
            return None
        path = find_best_path(lattice, splits, states[splits[:-1]])
        return (
            splits[0],
            splits[-1],
            int(states[splits[-1]]),
            "".join(np.array(outputs, object)[path]),
        )

    def _transition(
        self,
        has_output: np.ndarray,
        letters: np.ndarray,
        arc_costs: np.ndarray,
        states: np.ndarray,
        arcs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one ``_advance`` step to many paths. The first three arrays are indexed by arc."""
        grams = states << _SYMBOL_BITS | letters[arcs]
        is_scored = has_output[arcs] & (grams > 0)
        inverse, unique_grams = pd.factorize(grams)
        idx = self._grams.searchsorted(unique_grams.astype(np.int32))
        escapes = self._escapes[unique_grams >> _SYMBOL_BITS].astype(float)
        probs = escapes * self._shorter[unique_grams & _HISTORY_MASK]
        probs += self._shares[idx] * (self._grams[idx] == unique_grams)
        gram_costs = np.rint(-np.log(probs) * 2**20) / 2**20
        next_states = np.where(
            is_scored, (grams & _HISTORY_MASK) * (letters[arcs] > 0), states
        )
        return next_states, arc_costs[arcs] + is_scored * gram_costs[inverse]

    def _advance(
        self, states: tuple, padded: str
    ) -> tuple[tuple, list[tuple[int, str]]]:
        """Run Viterbi over a block padded with two characters of context on each side.

        Returns:
            The new states with their costs, and a backpointer for each: the index of its starting
            state and its decoded text. Costs are relative to the minimum, so that repetitive text
            reaches the same block in the same states and hits the cache.
        """
        paths = {
            history: (cost, origin, "") for origin, (history, cost) in enumerate(states)
        }
        for pos in range(len(padded) - 4):
            next_paths = {}
            arc_key = (padded[pos + 2], _classify_character(padded[pos : pos + 5]))
            if arc_key not in self._arcs:
                self._arcs[arc_key] = _arcs(*arc_key)
            for output, symbol, arc_cost in self._arcs[arc_key]:
                for history, (cost, origin, decoded) in paths.items():
                    if output and (symbol or history):
                        gram = history << _SYMBOL_BITS | symbol
                        cost += self._costs.get(gram) or self.cost(gram)
                        history = symbol and gram & _HISTORY_MASK
                    if (
                        history not in next_paths
                        or cost + arc_cost < next_paths[history][0]
                    ):
                        next_paths[history] = cost + arc_cost, origin, decoded + output
            paths = next_paths
        min_cost = min(cost for cost, *_ in paths.values())
        paths = {
            history: path
            for history, path in paths.items()
            if path[0] < min_cost + _PROHIBITIVE_COST
        }
        states = tuple(
            (history, cost - min_cost) for history, (cost, *_) in paths.items()
        )
        return states, [path[1:] for path in paths.values()]

    def _forget_when_full(self) -> None:
        for cache, entry_weight in (
            (self._costs, 1),
            (self._readings, 1),
            (self._blocks, 100),
        ):
            if len(cache) * entry_weight > _MAX_CACHE_ENTRIES:
                cache.clear()

    def _restore(self, texts: pa.Array) -> pa.Array:
        codes, offsets = code_points(texts)
        batch_text, (starts, ends) = to_text(codes), self._disguised_spans(codes)
        spans = [
            batch_text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        decoded = self.decode_all(spans)
        span_offsets = np.searchsorted(starts, offsets)
        restored = []
        for row, cursor in enumerate(offsets[:-1]):
            span_slice = slice(span_offsets[row], span_offsets[row + 1])
            parts = []
            for start, span in zip(starts[span_slice].tolist(), spans[span_slice]):
                parts += batch_text[cursor:start], decoded[span]
                cursor = start + len(span)
            restored.append(
                "".join([*parts, batch_text[cursor : offsets[row + 1] - 1]])
            )
        return pa.array(restored, pa.string())

    def _disguised_spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Locate spaced-out words and words with a lookalike, separator or unusual repetition."""
        # Every text ends in a newline, so np.roll cannot leak context between texts.
        letters = lower_letters(codes)
        flags = self._kinds.take(codes, mode="clip")
        is_letter = letters > 0
        is_lookalike = flags & _LOOKALIKE > 0
        is_separator = flags >= _SPACER
        is_word_char = is_letter | is_lookalike & ~is_separator
        is_isolated = (
            is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
        )
        is_infix = is_separator & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
        is_spacing = is_infix & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
        is_spacing &= np.roll(is_spacing, 2) | np.roll(is_spacing, -2)
        is_inserted = is_spacing | is_infix & (codes != ord(" ")) & np.roll(
            codes != ord("!"), -1
        )

        is_candidate = is_word_char & ~is_letter | is_inserted
        is_suspect = is_candidate & (
            np.roll(is_letter, -1) | np.roll(is_letter, 1) & (codes != ord("!"))
        )
        doubled = np.flatnonzero(is_letter & (letters == np.roll(letters, 1)))
        is_common = self._is_usual[
            _packed([symbols(letters[doubled + i]) for i in range(-2, 2)])
        ]
        is_suspect[doubled[~is_common | (letters[doubled + 1] == letters[doubled])]] = (
            True
        )
        suspect_positions = np.flatnonzero(is_suspect)
        boundaries = np.flatnonzero(np.diff(is_word_char | is_inserted, prepend=False))
        start_indices = np.unique(
            np.searchsorted(boundaries, suspect_positions, "right") - 1
        )
        return boundaries[start_indices], boundaries[start_indices + 1]


def symbols(letters):
    """Encode a word boundary as 0, a to z as 1 to 26, and all other letters as 27 to 31."""
    return (letters <= ord("z")) * (letters % 32) + (letters > ord("z")) * (
        27 + letters % 5
    )


def readings(span: str, place: int) -> list[tuple[str, float]]:
    """Return the candidate decodings of ``span[place]`` with their costs."""
    arcs = _arcs(span[place], _classify_character(f"  {span}  "[place : place + 5]))
    return [(output, cost) for output, _, cost in arcs]


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character model on the n-gram counts of all texts."""
    partial_counts = map_partitions(
        docs.select(text_or_empty().alias("text")), "gram int, n long", _count_ngrams
    )
    totals = materialize(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 0")
    )
    return CharacterModel(
        *columns_to_numpy(totals.toArrow().sort_by("gram"), "gram", "n")
    )


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Append a ``restored`` column with the deobfuscated text, which is empty for a null text.

    Long texts are processed in chunks, without truncation.
    """

    def restore_batch(batch: pa.RecordBatch) -> dict:
        return {"restored": model.restore(batch["text"])}

    return append_computed_columns(
        docs, {"text": text_or_empty()}, "restored string", restore_batch
    )


def _build_character_arcs(padded: str) -> tuple[np.ndarray, list[list]]:
    """Return an arc set id for each character, and the arcs in each set.

    Identical characters share an id if they match on all context that ``_classify_character`` uses.
    """
    ids, alphabet = pd.factorize(to_codes(padded))
    alphabet, size = to_text(alphabet), len(alphabet)
    context = [ids[i : len(ids) - 4 + i] for i in range(5)]
    is_separator = np.array([character in SEPARATORS for character in alphabet])
    is_terminator = np.array([character in "! " for character in alphabet])
    keys = 2 * context[2] + (is_separator[context[0]] & is_separator[context[4]])
    keys = 2 * keys + (is_terminator[context[3]] & is_terminator[context[4]])
    width = max(map(len, LOOKALIKES.values()))
    candidates = to_codes(
        "".join(
            (_get_candidate_letters(character) * width)[:width]
            for character in alphabet
        )
    )
    candidates = candidates.reshape(size, width)
    for neighbours in (context[0], context[1], context[3]):
        pair_ids, pairs = pd.factorize(context[2] * size + neighbours)
        repeats = (
            candidates[pairs // size, :, None] == candidates[pairs % size, None, :]
        )
        keys = 2 * keys + repeats.any(axis=(1, 2))[pair_ids]
    _, first_indices, arc_set_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    return arc_set_ids, [
        _arcs(padded[i + 2], _classify_character(padded[i : i + 5]))
        for i in first_indices
    ]


def _classify_character(context: str) -> str | None:
    """Return the possible role of the middle character in a five-character window, if any."""
    character = context[2]
    if character == "!" and not context[3:].strip("! "):
        return "closing"
    if character in SEPARATORS:
        return (
            "spelling"
            if context[0] in SEPARATORS and context[4] in SEPARATORS
            else "wedge"
        )
    if not _may_repeat(character, context[1]):
        return None
    is_elongated = _may_repeat(character, context[0]) or _may_repeat(
        character, context[3]
    )
    return "stretch" if is_elongated else "doubling"


def _arcs(character: str, role: str | None) -> list[tuple[str, int, float]]:
    """Return an (output, symbol, cost) arc for each candidate decoding of a character."""
    lookalikes = "" if role == "closing" else LOOKALIKES.get(character, "")
    costs = dict.fromkeys(lookalikes, _LOOKALIKE_COST)
    costs[character] = (
        _INSERTED_SEPARATOR_COST
        if role == "spelling"
        else _LITERAL_SYMBOL_COST * bool(costs)
    )
    if role in _SKIP_COSTS:
        costs[""] = _SKIP_COSTS[role]
    return [
        (output, symbols(ord(output.lower()[0])) if output.isalpha() else 0, cost)
        for output, cost in costs.items()
    ]


def _may_repeat(character: str, other: str) -> bool:
    return bool({*_get_candidate_letters(character)} & {*_get_candidate_letters(other)})


def _get_candidate_letters(character: str) -> str:
    return LOOKALIKES.get(character, character.lower())


def _packed(columns: list[np.ndarray]) -> np.ndarray:
    grams = np.zeros(len(columns[0]), np.int32)
    for column in columns:
        grams <<= _SYMBOL_BITS
        grams |= column.astype(np.uint8, copy=False)
    return grams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count a partition's highest-order n-grams, flushing whenever entries exceed a million."""
    totals = empty = pa.schema({"gram": pa.int32(), "n": pa.int64()}).empty_table()
    signed_chunks = (
        split_with_overlaps(batch["text"], ORDER - 1)
        for batch in slice_batches(batches)
    )
    for texts, sign in chain.from_iterable(signed_chunks):
        stream = symbols(letter_stream(texts)[0]).astype(np.uint8)
        grams, counts = pc.value_counts(
            _packed(lagged_symbols(stream, ORDER)[::-1])
        ).flatten()
        counts = pa.table([grams, pc.multiply(counts, sign)], schema=empty.schema)
        grouped = pa.concat_tables([totals, counts]).group_by("gram", use_threads=False)
        totals = grouped.aggregate([("n", "sum")]).rename_columns(empty.column_names)
        if len(totals) > 10**6:
            yield {name: totals[name].to_numpy() for name in empty.column_names}
            totals = empty
    yield {name: totals[name].to_numpy() for name in empty.column_names}
