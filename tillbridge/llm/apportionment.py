"""Apportionment of word and block budgets across sources, using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate the total in proportion to the weights, redistributing any excess until no share exceeds its cap."""
    shares, weights = [Fraction(0)] * len(weights), [
        Fraction(weight) for weight in weights
    ]
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), remaining * weights[i] / remaining_weight)
        remaining = remaining - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate seats by highest quotient ``votes / (2 * allocated seats + 1)``, breaking ties by lowest party index.

    Increasing ``seats`` never reduces a party's allocation. All quotients above a threshold are awarded in bulk, so
    the loop needs at most as many iterations as there are parties, regardless of the number of seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    min_seats_per_vote = max(seats - Fraction(len(votes), 2), 0) / total_votes
    allocated = [
        math.floor(vote * min_seats_per_vote + Fraction(1, 2)) for vote in votes
    ]
    quotients = [
        (-Fraction(vote) / (2 * allocated[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocated)):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-Fraction(votes[party]) / (2 * allocated[party] + 1), party)
        )
    return allocated
