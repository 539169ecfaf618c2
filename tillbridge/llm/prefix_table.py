"""Linear-time byte-pair encoding using a table of each prefix's last token (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that BPE on the pair's
concatenated text yields the same two tokens. A prefix's encoding is therefore that of a shorter prefix plus one token.
An Aho-Corasick automaton lists the tokens ending at each position, and exactly one is compatible with the last token
of the preceding prefix. Backtracking through the table recovers all tokens without running merges on the input.
"""

import math
from collections.abc import Callable, Mapping
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np

from tillbridge.llm.texts import GOLDEN_RATIO_64

# Each pair cache has 2 ** _CACHE_BITS slots.
_CACHE_BITS = 20

# Encoding is vectorized across texts, one character per step. For the few longest texts a scalar loop is faster.
_SCALAR_THRESHOLD = 32


class _PairCache:
    """Applies a function of two integers elementwise, calling it only for pairs missing from a fixed-size cache."""

    def __init__(self, func: Callable[[int, int], int]):
        self._function = func
        self._pairs = np.full(1 << _CACHE_BITS, -1)
        self._values = np.zeros(1 << _CACHE_BITS, np.int32)
        self.single = lru_cache(1 << 16)(func)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        if len(misses):
            uncached, inverse = np.unique(pairs[misses], return_inverse=True)
            values[misses] = np.array(
                [self._function(*divmod(pair, 1 << 32)) for pair in uncached.tolist()]
            )[inverse]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self._pairs[slots[to_cache]], self._values[slots[to_cache]] = (
                pairs[to_cache],
                values[to_cache],
            )
        return values


class PrefixEncoder:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    ``ids`` and ``ranks`` are keyed by token text and must also contain every character used in a token.
    Out-of-vocabulary characters map to ``unknown_id``.
    """

    def __init__(
        self, ids: Mapping[str, int], ranks: Mapping[str, float], unknown_id: int
    ):
        self._ranks, self._unknown = ranks, unknown_id
        self._texts = {token: text for text, token in ids.items()}
        # The automaton state is the longest suffix of the consumed input that is a prefix of some token.
        self._states = sorted(
            {text[:end] for text in ids for end in range(len(text) + 1)}
        )
        self._state_numbers = {text: index for index, text in enumerate(self._states)}

        def match_longest_suffix(text: str) -> int:
            return next(
                (
                    ids[text[start:]]
                    for start in range(len(text))
                    if text[start:] in ids
                ),
                unknown_id,
            )

        texts = [
            self._texts.get(token, "?")
            for token in range(max(unknown_id, *ids.values()) + 1)
        ]
        self._longest_match = np.array(
            [match_longest_suffix(state) for state in self._states], np.int32
        )
        self._next_match = np.array(
            [match_longest_suffix(text[1:]) for text in texts], np.int32
        )
        self._lengths = np.array([len(text) for text in texts])
        self._history = cache(self._merge_history)
        self._step, self._compatible = _PairCache(self._next_state), _PairCache(
            self._are_compatible
        )

    def encode(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty texts delimited by ``offsets``. Return the tokens and each one's last character index."""
        last_tokens = np.zeros(len(code_points), np.int32)
        is_end = np.zeros(len(code_points), bool)
        longest_first = np.argsort(offsets[:-1] - offsets[1:])
        for text_index in longest_first[:_SCALAR_THRESHOLD]:
            span = slice(offsets[text_index], offsets[text_index + 1])
            self._encode_one(code_points[span], last_tokens[span], is_end[span])

        starts = offsets[longest_first[_SCALAR_THRESHOLD:]]
        ends = offsets[longest_first[_SCALAR_THRESHOLD:] + 1]
        self._fill_table(code_points, starts, ends - starts, last_tokens)
        while len(ends):
            is_end[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return last_tokens[is_end], np.flatnonzero(is_end)

    def _fill_table(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        sizes_desc: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        states = np.zeros(len(starts), np.int32)
        for pos, num_active in enumerate(
            np.searchsorted(-sizes_desc, -np.arange(sizes_desc.max(initial=0)))
        ):
            indices = starts[:num_active] + pos
            states = self._step(states[:num_active], code_points[indices])
            matches = self._longest_match[states]
            while len(indices):
                last_tokens[indices], lengths = matches, self._lengths[matches]
                prev_tokens = np.where(
                    lengths > pos, self._unknown, last_tokens[indices - lengths]
                )
                incompatible = np.flatnonzero(
                    self._compatible(prev_tokens, matches) == 0
                )
                indices = indices[incompatible]
                matches = self._next_match[matches[incompatible]]

    def _encode_one(
        self, code_points: np.ndarray, last_tokens: np.ndarray, is_end: np.ndarray
    ) -> None:
        get_length = self._lengths.item
        state = 0
        table = [self._unknown]
        for code_point in code_points.tolist():
            state = self._step.single(state, code_point)
            match = self._longest_match.item(state)
            while not self._compatible.single(table[-get_length(match)], match):
                match = self._next_match.item(match)
            table.append(match)
        last_tokens[:], end = table[1:], len(code_points)
        while end:
            is_end[end - 1] = True
            end -= get_length(table[end])

    def _next_state(self, state: int, code_point: int) -> int:
        text = self._states[state] + chr(code_point)
        while text not in self._state_numbers:
            text = text[1:]
        return self._state_numbers[text]

    def _merge_history(self, token: int) -> list[tuple[float, str, str]] | None:
        """Return the merges that build the token, or None if merging never produces it.

        Each entry holds the merge rank and the token's first and last symbols before that merge.
        """
        symbols, history = list(self._texts[token]), []
        while len(symbols) > 1:
            rank, pos = min(
                (self._ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == math.inf:
                return None
            history.append((rank, symbols[0], symbols[-1]))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*history, (math.inf, symbols[0], symbols[0])]

    def _are_compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges, interleaved by rank, and check that no cross-boundary merge takes priority."""
        if right == self._unknown:
            return True
        if left == self._unknown or not self._history(right):
            return bool(self._history(right))
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_symbol = next(left_merges)
            else:
                right_rank, right_symbol, _ = next(right_merges)
