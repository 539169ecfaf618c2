"""Seeding, collinear chaining and alignment over sequences of word hashes.

``x`` is a position in the query document and ``y`` is a position in the earlier reference document.
"""

import bisect
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Gap penalty per word that a chain skips in either document. Each word in a run scores 1.
_GAP_COST = 0.05

# X-drop threshold: extension stops once the score has dropped by the cost of this many edits.
_DROP_EDITS = 6

# Maximum gap, in words, across which two alignments in a chain are merged, subject to the identity threshold.
_MAX_BRIDGE_WORDS = 20


class SeedRun(NamedTuple):
    """A run of nearby seeds on the same diagonal. The last seed starts ``span`` words after the first."""

    x: int
    y: int
    span: int


class Alignment(NamedTuple):
    """An alignment of word ranges ``[x, x_end)`` and ``[y, y_end)`` with an edit distance of at most ``edits``."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by repeatedly doubling the covered range."""
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of the window starting at each position, or zero for incomplete windows."""
    return _sliding_reduce(
        np.minimum, np.concatenate([values, np.zeros(window - 1, values.dtype)]), window
    )


def winnow(hashes: np.ndarray, remaining: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of hashes that are the minimum of some window in their text (Schleimer et al., 2003).

    ``remaining`` is the number of hashes from each position to the end of its text. Texts that share a window select
    the same position within it, regardless of the surrounding content.
    """
    padding = np.zeros(window - 1, np.uint64)
    minima = np.where(remaining >= window, window_minima(hashes, window), 0)
    return np.flatnonzero(
        _sliding_reduce(np.maximum, np.concatenate([padding, minima]), window) == hashes
    )


def find_diagonal_runs(
    matches: Sequence[tuple[int, int]], max_step: int
) -> list[SeedRun]:
    """Merge consecutive nearby (``x``, ``y``) matches on the same diagonal into runs. Input must be sorted by ``x``."""
    runs: list[list[int]] = []
    for x, y in matches:
        if (
            runs
            and (last := runs[-1])[0] - last[1] == x - y
            and x - last[0] - last[2] <= max_step
        ):
            last[2] = x - last[0]
        else:
            runs.append([x, y, 0])
    return [SeedRun(*run) for run in runs]


class _PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries in O(log n) time."""

    NONE = (-math.inf, None)

    def __init__(self, size: int):
        self._nodes = [self.NONE] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int | None]:
        best = self.NONE
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def find_collinear_chains(
    runs: Sequence[SeedRun], seed_words: int
) -> list[list[SeedRun]]:
    """Partition runs sorted by ``x`` into chains that also increase in ``y``, highest-scoring chain first.

    The gap penalty is linear in both documents, so it separates into one term per run. Finding a run's best
    predecessor is then a prefix-maximum query over ``y``, and chaining takes O(n log n) time.
    """
    y_ends = sorted({run.y + run.span for run in runs})
    tree = _PrefixMaxTree(len(y_ends))
    scores = []
    predecessors = []
    for index, (x, y, span) in enumerate(runs):
        best_score, predecessor = tree.best_before(bisect.bisect_left(y_ends, y))
        prefix_score = best_score - _GAP_COST * (x + y)
        scores.append(span + seed_words + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)
        tree.offer(
            bisect.bisect_left(y_ends, y + span),
            (scores[-1] + _GAP_COST * (x + y + 2 * span), index),
        )

    chains, unassigned = [], set(range(len(runs)))
    for index in sorted(unassigned, key=lambda i: -scores[i]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def extend(
    a: Sequence[int], b: Sequence[int], x: int, y: int, edit_cost: float
) -> tuple[int, int, int]:
    """Extend an alignment from ``a[x]`` and ``b[y]``, returning the best-scoring end positions and the edit count.

    Tracks the furthest-reaching position on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985), and prunes diagonals
    whose score (words covered minus edit costs) drops too far below the best.
    """
    best, best_score = (x, y, 0), 0.0
    wavefront, edits = {x - y: x}, 0
    while wavefront:
        next_wavefront = {}
        for diagonal, i in wavefront.items():
            j = i - diagonal
            if i > len(a) or j > len(b):
                continue
            stop = min(len(a), len(b) + diagonal)
            while i < stop and a[i] == b[i - diagonal]:
                i += 1
            score = min(i - x, i - diagonal - y) - edit_cost * edits
            if score > best_score:
                best, best_score = (i, i - diagonal, edits), score
            if score >= best_score - _DROP_EDITS * edit_cost:
                for next_diagonal, next_i in (
                    (diagonal - 1, i),
                    (diagonal, i + 1),
                    (diagonal + 1, i + 1),
                ):
                    if next_wavefront.get(next_diagonal, -1) < next_i:
                        next_wavefront[next_diagonal] = next_i
        wavefront, edits = next_wavefront, edits + 1
    return best


def align_chain(
    a: list[int], b: list[int], chain: Sequence[SeedRun], min_identity: float
) -> Iterator[Alignment]:
    """Extend the chain's runs in both directions, merging adjacent alignments if the result meets ``min_identity``."""
    edit_cost = 1 / max(1 - min_identity, 1e-9)
    a_reversed, b_reversed = a[::-1], b[::-1]
    current = None
    for run in chain:
        x = max(run.x, current.x_end) if current else run.x
        while x <= run.x + run.span:
            y = x - run.x + run.y
            x_end, y_end, edits = extend(a, b, x, y, edit_cost)
            if x_end > x:
                back_x, back_y, back_edits = extend(
                    a_reversed, b_reversed, len(a) - x, len(b) - y, edit_cost
                )
                alignment = Alignment(
                    len(a) - back_x, x_end, len(b) - back_y, y_end, edits + back_edits
                )
                merged = current and _try_merge_alignments(
                    current, alignment, min_identity
                )
                if current and not merged:
                    yield current
                current = merged or alignment
            x = max(x_end, x + 1)
    if current:
        yield current


def _try_merge_alignments(
    first: Alignment, second: Alignment, min_identity: float
) -> Alignment | None:
    """Merge two alignments, counting the gap as edits. Return None if the order, gap or identity check fails."""
    gap_x = second.x - first.x_end
    gap_y = second.y - first.y_end
    gap = max(gap_x, gap_y, abs(gap_x - gap_y))
    merged = Alignment(
        first.x, second.x_end, first.y, second.y_end, first.edits + gap + second.edits
    )
    meets_identity = merged.edits <= (1 - min_identity) * (merged.x_end - merged.x)
    return (
        merged
        if first.x < second.x and gap <= _MAX_BRIDGE_WORDS and meets_identity
        else None
    )
