"""Count the BPE tokens in every prefix of a word, using dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if each token and each adjacent pair
is the encoding of its own bytes. So of the tokens ending at a given byte, exactly one can follow
the last token of the preceding prefix, and the count at that byte is that prefix's count plus one.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import batched

import numpy as np

from surgeline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from surgeline.llm.lattice import Vocabulary

# A token's bytes and its end-of-word flag.
Token = tuple[bytes, bool]

_BASE_TOKENS = 512
_CACHE_BITS = 21
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 1024, 512
_LAST_TOKEN, _COUNT, _FINAL_COUNT = range(3)


class WordEndBpe:
    """Byte-pair encoding with separate symbols for word-final bytes.

    Args:
        merges: The pairs of tokens to merge, in order of priority.
    """

    def __init__(self, merges: Sequence[tuple[Token, Token]]):
        # Token ids are assigned in merge order, so an id is also a merge rank.
        tokens = [
            (bytes([byte]), is_final)
            for is_final in (False, True)
            for byte in range(256)
        ]
        tokens += [(left[0] + right[0], right[1]) for left, right in merges]
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._none = sentinel_id = len(tokens)
        self._lengths = [len(token_bytes) for token_bytes, _ in tokens]
        merged_ids = np.arange(_BASE_TOKENS, sentinel_id)
        child_ids = np.array(
            [[token_to_id[left], token_to_id[right]] for left, right in merges]
        ).T
        if len(token_to_id) < sentinel_id or (child_ids >= merged_ids).any():
            raise ValueError("Each token must be made once, from tokens made before it")

        self._ranks = np.concatenate([np.full(_BASE_TOKENS, -1), merged_ids, [-1]])
        self._parts = np.pad(child_ids, ((0, 0), (_BASE_TOKENS, 1)))
        pair_keys = self._pair_keys(*child_ids)
        self._pairs = np.sort(pair_keys)
        self._pair_ranks = merged_ids[np.argsort(pair_keys)]

        is_reachable = np.ones(sentinel_id, bool)
        is_reachable[merged_ids] = self._stay_apart(*child_ids, merged_ids)
        while (
            newly_unreachable := is_reachable[merged_ids]
            & ~is_reachable[child_ids].all(axis=0)
        ).any():
            is_reachable[merged_ids[newly_unreachable]] = False
        token_to_id = {
            token: token_id
            for token, token_id in token_to_id.items()
            if is_reachable[token_id]
        }
        byte_strings = list(
            dict.fromkeys(token_bytes for token_bytes, _ in token_to_id)
        )
        self._vocabulary = Vocabulary(byte_strings)
        self._inner, self._final = (
            np.array(
                [
                    token_to_id.get((token_bytes, is_final), sentinel_id)
                    for token_bytes in byte_strings
                ]
            )
            for is_final in (False, True)
        )

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte of each word, the token count if the word ended at that byte."""
        return self._programme(data, offsets)[_FINAL_COUNT]

    def long_prefix_counts(self, word: bytes) -> np.ndarray:
        """Compute ``prefix_counts`` for one long word by processing its windows in batches.

        BPE rarely depends on distant context, so each window is encoded as a separate word, with
        some overlap on the left. A window is accepted only if its overlap matches the results so
        far over the maximum token length, which is as far as the recurrence looks back. Otherwise
        it is recomputed from a known token boundary, further back on each retry.
        """
        max_token_len = max(self._lengths)
        dp_table = np.zeros((3, len(word)), np.int32)
        for starts in batched(range(0, len(word), _WINDOW_BYTES), _WINDOWS_AT_ONCE):
            windows = [
                (max(offset - 4 * max_token_len, 0), offset, offset + _WINDOW_BYTES)
                for offset in starts
            ]
            window_tables = self._work(
                {word[context_start:end] for context_start, _, end in windows}
            )
            for context_start, start, end in windows:
                while True:
                    if word[context_start:end] not in window_tables:
                        window_tables |= self._work({word[context_start:end]})
                    overlap, window_table = np.split(
                        window_tables[word[context_start:end]],
                        [start - context_start],
                        axis=1,
                    )
                    deltas = (dp_table[:, context_start:start] - overlap)[
                        :, -max_token_len:
                    ]
                    if not context_start or not (
                        deltas[_LAST_TOKEN].any() or np.ptp(deltas[_COUNT])
                    ):
                        break
                    context_start = self._token_start(
                        dp_table[_LAST_TOKEN], start, 2 * context_start - start
                    )
                dp_table[:, start:end] = window_table
                dp_table[_COUNT:, start:end] += (
                    deltas[_COUNT, 0] if context_start else 0
                )
        return dp_table[_FINAL_COUNT]

    def _token_start(self, last_tokens: np.ndarray, end: int, max_offset: int) -> int:
        """Return the last token boundary up to ``max_offset`` in the prefix of length ``end``."""
        while end > max(max_offset, 0):
            end -= self._lengths[last_tokens[end - 1]]
        return end

    def _work(self, words: set[bytes]) -> dict[bytes, np.ndarray]:
        offsets = lengths_to_offsets([len(word) for word in words])
        tables = self._programme(np.frombuffer(b"".join(words), np.uint8), offsets)
        return dict(
            zip(words, np.split(np.array(tables, np.int32), offsets[1:-1], axis=1))
        )

    def _programme(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Compute the three dynamic programming tables, with one entry per byte.

        They hold the last token and token count if the word continues, and the count if it ends.
        """
        lattice = self._vocabulary.lattice(data, offsets)
        inner_tokens = self._inner[lattice.spellings]
        last_tokens = np.full(len(data) + 1, self._none)
        counts = np.zeros(len(data) + 1, np.int32)
        for nodes, edges in lattice.by_level():
            sources = lattice.sources[edges]
            tokens = inner_tokens[edges]
            valid_edges = self._followers(last_tokens[sources], tokens)
            last_tokens[nodes], counts[nodes] = (
                tokens[valid_edges],
                counts[sources[valid_edges]] + 1,
            )
        valid_edges = self._followers(
            last_tokens[lattice.sources], self._final[lattice.spellings]
        )
        final_counts = counts[lattice.sources[valid_edges]] + 1
        return [table[lattice.nodes] for table in (last_tokens, counts, final_counts)]

    @cached_property
    def _memo(self) -> np.ndarray:
        """A cache of recent pair checks: the pair key, plus a low bit set if it stays unmerged."""
        return np.full(2**_CACHE_BITS, -1)

    def _followers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices at which ``right`` can follow ``left``."""
        keys = self._pair_keys(left, right)
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            left, right = np.divmod(unique_keys, self._none + 1)
            is_unmerged = self._stay_apart(left, right, np.full(len(left), self._none))
            entries[misses] = (unique_keys << 1 | is_unmerged & (right != self._none))[
                inverse
            ]
            self._memo[slots[misses]] = entries[misses]
        return np.flatnonzero(entries & 1 == 1)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return whether no merge ranked before ``rank_limit`` spans the ``left``/``right`` boundary.

        The merges that produced the two tokens are undone in reverse order. Merges of equal rank
        apply left to right.
        """
        is_unmerged = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            keys = self._pair_keys(left, right)
            pair_indices = np.searchsorted(self._pairs, keys, "right") - 1
            would_merge = (self._pairs[pair_indices] == keys) & (
                self._pair_ranks[pair_indices] < rank_limit
            )
            is_unmerged[rows[would_merge]] = False
            max_rank = np.maximum(self._ranks[left], self._ranks[right])
            undo_right = self._ranks[right] == max_rank
            left = np.where(undo_right, left, self._parts[1, left])
            right = np.where(undo_right, self._parts[0, right], right)
            active = np.flatnonzero(~would_merge & (max_rank >= 0))
            rows = rows[active]
            left = left[active]
            right = right[active]
            rank_limit = (max_rank + undo_right)[active]
        return is_unmerged

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._none + 1) + right
