"""Plan bin packing from a length histogram alone, using linear grouping (de la Vega and Lueker, 1981).

Sequences containing the same piece lengths are processed together, so plan size and planning time depend on the
sequence capacity rather than the number of pieces.
"""

import bisect
from collections import deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tillbridge.llm.cutting_stock import solve_cutting_stock


class Placement(NamedTuple):
    """Assigns equal-length ``pieces``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Sequences(NamedTuple):
    """A run of consecutive sequences with the same used capacity."""

    first: int
    count: int
    used: int

    def split(self, count: int) -> tuple["_Sequences", "_Sequences"]:
        return self._replace(count=count), _Sequences(
            self.first + count, self.count - count, self.used
        )


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self.opened = 0

    def open(self, count: int) -> _Sequences:
        self.opened += count
        return _Sequences(self.opened - count, count, 0)

    def place(
        self, length: int, sequences: _Sequences, per_sequence: int = 1
    ) -> _Sequences:
        num_pieces = sequences.count * per_sequence
        first_rank = self.histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                num_pieces,
                sequences.first,
                per_sequence,
                sequences.used,
            )
        )
        self.left[length] -= num_pieces
        return sequences._replace(used=sequences.used + length * per_sequence)

    def substitute(
        self, runs: list[_Sequences], group: deque[list[int]]
    ) -> list[_Sequences]:
        """Fill one slot in each sequence with an actual piece from the group, longest first."""
        filled, pending = [], deque(runs)
        while pending and group:
            length, available = group[0]
            assigned, remainder = pending[0].split(
                min(pending.popleft().count, available)
            )
            filled.append(self.place(length, assigned))
            if remainder.count:
                pending.appendleft(remainder)
            group[0][1] -= assigned.count
            if not group[0][1]:
                group.popleft()
        return filled + list(pending)

    def best_fit(self, runs: list[_Sequences]) -> None:
        """Pack the remaining pieces by best-fit decreasing: longest first, each into the fullest sequence it fits."""

        def get_free_capacity(sequences: _Sequences) -> int:
            return self.capacity - sequences.used

        runs = sorted(runs, key=get_free_capacity)
        for length in sorted(self.left, reverse=True):
            while num_unplaced := self.left[length]:
                best_index = bisect.bisect_left(runs, length, key=get_free_capacity)
                if best_index == len(runs):
                    runs.append(
                        self.open(max(1, num_unplaced // (self.capacity // length)))
                    )
                best_run = runs.pop(best_index)
                per_sequence = min(get_free_capacity(best_run) // length, num_unplaced)
                assigned, remainder = best_run.split(
                    min(best_run.count, num_unplaced // per_sequence)
                )
                for sequences in (
                    self.place(length, assigned, per_sequence),
                    remainder,
                ):
                    if sequences.count:
                        bisect.insort(runs, sequences, key=get_free_capacity)


def linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Partition the pieces, longest first, into equal-count groups keyed by their maximum length.

    Each group holds ``[length, count]`` pairs. Groups with the same maximum length are merged.
    """
    group_size = -(-sum(histogram.values()) // num_groups)
    groups, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = group_size
            num_assigned = min(count, free_slots)
            members.append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Plan a compact packing of the pieces in a length histogram into sequences of at most ``capacity`` tokens.

    1. Round up lengths above ``small_fraction`` of the capacity within ``num_groups`` equal-count groups.
    2. Solve the cutting stock LP for these few sizes, and round each pattern's usage down to an integer.
    3. Replace the rounded pieces with actual ones, which frees some capacity.
    4. Add the small pieces, and any large ones left over from integer rounding, by best fit.
    """
    plan, runs = _PackingPlan(histogram, capacity), []
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    if large_counts:
        groups = linear_groups(large_counts, num_groups)
        sizes = np.array(list(groups))
        demand = np.array(
            [sum(count for _, count in members) for members in groups.values()], float
        )
        for pattern, usage in zip(*solve_cutting_stock(sizes, demand, capacity)):
            if num_sequences := int(usage + 1e-6):
                filled = [plan.open(num_sequences)]
                for size in np.repeat(sizes, pattern):
                    filled = plan.substitute(filled, groups[size])
                runs += filled
    plan.best_fit(runs)
    return plan.placements
