"""Shingle sets, bottom-k sketches, and pairwise Jaccard comparison between blocks of sets or sketches.

Each set is a sorted array of distinct hashes from a single hash function, so its sketch is a prefix of that array.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbridge.llm.texts import (
    GOLDEN_RATIO_64,
    TextBuffer,
    counts_to_offsets,
    mix64,
    rolling_hashes,
)

# Intersection sizes are computed by multiplying set membership matrices. This caps the size of each matrix.
_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(column: pa.Array, width: int) -> pa.ListArray:
    """Hash the distinct ``width``-word shingles of each ASCII-lowercased text. A shorter text is a single shingle."""
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.words()
    # Zero-pad each text so that the single shingle of a short text can span the full width.
    positions = np.arange(len(words.starts)) + (width - 1) * words.owners
    padded = np.zeros(len(positions) + (width - 1) * len(texts), np.uint64)
    padded[positions] = texts.hashes(words)
    hashes = (rolling_hashes(padded, width) >> np.uint64(1)).view(np.int64)

    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    values = np.concatenate(
        [np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)]
    )
    offsets = counts_to_offsets(counts)
    is_first = np.diff(values, prepend=-1) != 0
    is_first[offsets[:-1][counts > 0]] = True
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_first)[offsets].astype(np.int32), values[is_first]
    )


def fingerprints(sets: pa.ListArray) -> pa.Array:
    """Compute a 128-bit fingerprint that identifies each set."""
    values = sets.values.to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    prefix_sums = [
        np.cumsum(np.append(np.uint64(0), mix64(values + seed)))
        for seed in (np.uint64(0), GOLDEN_RATIO_64)
    ]
    return pa.array(
        [
            pair.tobytes()
            for pair in np.column_stack(
                [np.diff(sums[offsets]) for sums in prefix_sums]
            )
        ]
    )


def max_allowed_misses(
    sample_size: int, similarity: float, false_negative_rate: float
) -> int:
    """Return how many mismatches to allow in a sample, at this similarity, to stay within ``false_negative_rate``."""
    tail_probability = 0.0
    for misses in range(sample_size, 0, -1):
        tail_probability += (
            math.comb(sample_size, misses)
            * (1 - similarity) ** misses
            * similarity ** (sample_size - misses)
        )
        if tail_probability > false_negative_rate:
            return misses
    return 0


def _flatten_sets(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the index of the set that each belongs to."""
    return sets.flatten().to_numpy(), np.repeat(
        np.arange(len(sets)), sets.value_lengths().to_numpy()
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets.

    If ``left is right``, values that occur in only one set are skipped, so the diagonal is undercounted.
    """
    flattened = [_flatten_sets(left), _flatten_sets(right)]
    if left is right:
        sorted_values = np.sort(flattened[0][0])
        shared_values = np.unique(
            sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
        )
    else:
        shared_values = np.intersect1d(flattened[0][0], flattened[1][0])
    result = np.zeros((len(left), len(right)), np.int32)
    batch_size = _MAX_MATRIX_CELLS // max(len(left), len(right))
    for start in range(0, len(shared_values), batch_size):
        columns = shared_values[start : start + batch_size]
        matrices = []
        for sets, (values, set_indices) in zip((left, right), flattened):
            column_indices = np.minimum(
                np.searchsorted(columns, values), len(columns) - 1
            )
            in_batch = columns[column_indices] == values
            matrices.append(np.zeros((len(sets), len(columns)), np.float32))
            matrices[-1][set_indices[in_batch], column_indices[in_batch]] = 1
        result += (matrices[0] @ matrices[1].T).astype(np.int32)
    return result


def may_be_similar(
    sketch_size: int, misses: Sequence[int], left: pa.ListArray, right: pa.ListArray
) -> np.ndarray:
    """Return a mask of candidate sketch pairs whose Jaccard similarity could meet the threshold.

    Up to the smaller of their maximum hashes, two sketches contain every value of their sets. Together they form a
    sketch of the union, and the fraction present in both estimates the similarity. ``misses[n]`` is the maximum number
    of values, out of ``n``, that may appear in only one sketch.
    """

    def count_up_to_cutoff(sketches: pa.ListArray, others: pa.ListArray) -> np.ndarray:
        sizes = others.value_lengths().to_numpy()
        cutoffs = np.where(
            sizes < sketch_size,
            np.iinfo(np.int64).max,
            others.flatten().to_numpy()[np.cumsum(sizes) - 1],
        )
        sketch_arrays = np.split(
            sketches.flatten().to_numpy(),
            np.cumsum(sketches.value_lengths().to_numpy())[:-1],
        )
        return np.array(
            [np.searchsorted(values, cutoffs, "right") for values in sketch_arrays],
            np.int32,
        )

    intersection = intersection_sizes(left, right)
    union = (
        count_up_to_cutoff(left, right)
        + count_up_to_cutoff(right, left).T
        - intersection
    )
    return (intersection > 0) & (union - intersection <= np.asarray(misses)[union])


def are_similar(percent: int, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a mask of the pairs of full sets whose Jaccard similarity is at least ``percent`` percent."""
    intersection = intersection_sizes(left, right).astype(np.int64)
    union = (
        left.value_lengths().to_numpy()[:, None]
        + right.value_lengths().to_numpy()
        - intersection
    )
    return 100 * intersection >= percent * union
