"""A trie keyed on letter counts, for finding words at edit distance 1.

Letters are bucketed into groups, and each trie level branches on a word's letter count for one group.
An edit removes a letter, adds one, or both, so the search follows the query word's counts with up to two deviations:
one where the query has a surplus of one, and one where it has a deficit. The surplus must come first, so each pair is
found exactly once, from the word that sorts later in the trie. Candidates in the visited leaves are then verified.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbridge.llm.texts import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    get_code_point_buffers,
    expand_ranges,
    mix64,
    indices_within_groups,
    split_by_total_size,
)

# The most frequent Latin letters go in separate groups. Other characters are assigned to these groups by code point.
_LEADING_LETTERS = "eantirsolhdcumgpb"
_GROUPS = len(_LEADING_LETTERS)
_GROUP_OF = np.arange(256 * _GROUPS) % _GROUPS
_GROUP_OF[list(_LEADING_LETTERS.encode())] = np.arange(_GROUPS)

# Counts are clipped to this value. Similar words stay close, and a double can represent all counts exactly.
_MAX_GROUP_COUNT = 7
_PLACE_VALUES = (_MAX_GROUP_COUNT + 1) ** np.arange(_GROUPS - 1, -1, -1)

# Batch size limits on the number of candidates, and of candidate characters, held in memory at once.
_CANDIDATES, _CHARACTERS = 1 << 18, 1 << 20


class WordArray:
    """A column of non-null, non-empty words."""

    def __init__(self, column: pa.Array):
        self.points, offsets = get_code_point_buffers(column)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """Clipped letter counts, with shape (groups, words)."""
        indices = _GROUP_OF[self.points % len(_GROUP_OF)] * len(self) + np.repeat(
            np.arange(len(self)), self.lengths
        )
        counts = np.bincount(indices, minlength=_GROUPS * len(self)).reshape(
            _GROUPS, -1
        )
        return np.minimum(counts, _MAX_GROUP_COUNT).astype(np.int8)

    @cached_property
    def paths(self) -> np.ndarray:
        """Each word's counts packed into one integer that sorts in trie leaf order."""
        return _PLACE_VALUES @ self.counts

    def reachable_paths(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the eligible word indices and their resulting paths for each allowed set of count deviations."""
        yield np.arange(len(self)), self.paths
        for surplus_group, surplus_value in enumerate(_PLACE_VALUES):
            word_ids = np.flatnonzero(self.counts[surplus_group])
            for deficit_value in (0, *_PLACE_VALUES[surplus_group + 1 :]):
                yield word_ids, self.paths[word_ids] - surplus_value + deficit_value

    def halves(self, length_diff: int) -> np.ndarray:
        """Hash each word's prefix and suffix. A word one edit away and ``length_diff`` longer shares at least one."""
        lengths = self.lengths + length_diff
        positions = indices_within_groups(self.lengths)
        ends = self.starts + self.lengths
        shifted_points = self.points.astype(np.int64) << 32
        forward, backward = (
            counts_to_offsets(
                mix64((shifted_points + position).view(np.uint64)).view(np.int64)
            )
            for position in (
                positions,
                positions - np.repeat(self.lengths, self.lengths),
            )
        )
        half = lengths // 2
        sums = (
            forward[self.starts + half] - forward[self.starts],
            backward[ends] - backward[ends - half] + 1,
        )
        return mix64(
            np.stack(sums).view(np.uint64) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        ).view(np.int64)


class CountTrie:
    """A letter-count trie over a set of distinct words."""

    def __init__(self, words: WordArray):
        self._words = words
        # Per-level child tables, indexed by node and count. Counts are offset by one so out-of-range probes miss.
        self._children = []
        nodes = np.zeros(len(words), np.int64)
        for counts in words.counts:
            branches = nodes * (_MAX_GROUP_COUNT + 3) + counts + 1
            has_child = np.zeros(
                (nodes.max(initial=0) + 1) * (_MAX_GROUP_COUNT + 3), bool
            )
            has_child[branches] = True
            self._children.append(
                np.where(has_child, np.cumsum(has_child, dtype=np.int32) - 1, -1)
            )
            nodes = self._children[-1][branches]

        # A leaf can contain a large number of anagrams, so bucket its words by prefix and suffix hash.
        half_hashes = np.concatenate([words.halves(0), words.halves(1)])
        keys = (half_hashes + nodes).ravel()
        self._beginnings = half_hashes[::2]
        order = np.argsort(keys)
        bucket_keys, sizes = np.unique(keys[order], return_counts=True)
        self._files = pa.array(bucket_keys)
        self._file_bounds = counts_to_offsets(sizes)
        self._filed = order % max(len(words), 1)

    def near_words(self, queries: WordArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, trie word) indices where the word is one edit away and earlier in trie order."""
        leaf_batches = list(
            self._descend(
                queries.counts,
                np.arange(len(queries)),
                np.zeros(len(queries), np.int32),
            )
        )
        if not leaf_batches:
            return
        words, leaves = map(np.concatenate, zip(*leaf_batches))
        half_hashes = queries.halves(0)
        buckets = (
            pc.index_in((half_hashes[:, words] + leaves).ravel(), self._files)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(buckets >= 0)
        starts = self._file_bounds[buckets[hits]]
        sizes = np.diff(self._file_bounds)[buckets[hits]]
        for batch in split_by_total_size(sizes, _CANDIDATES):
            positions, hit_ids = expand_ranges(starts[batch], sizes[batch])
            is_suffix_hit, probe_ids = np.divmod(hits[batch][hit_ids], len(words))
            query_ids = words[probe_ids]
            word_ids = self._filed[positions]
            length_diff = queries.lengths[query_ids] - self._words.lengths[word_ids]
            is_duplicate = (is_suffix_hit == 1) & (
                half_hashes[0, query_ids] == self._beginnings[length_diff & 1, word_ids]
            )
            is_candidate = (length_diff >> 1 == 0) & ~is_duplicate
            query_ids = query_ids[is_candidate]
            word_ids = word_ids[is_candidate]
            for chunk in split_by_total_size(
                self._words.lengths[word_ids], _CHARACTERS
            ):
                is_match = _is_one_edit_apart(
                    queries, query_ids[chunk], self._words, word_ids[chunk]
                )
                yield query_ids[chunk][is_match], word_ids[chunk][is_match]

    def _descend(
        self,
        counts: np.ndarray,
        words: np.ndarray,
        nodes: np.ndarray,
        level: int = 0,
        budget: tuple = (-1, 1),
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse depth-first, yielding word indices and the leaves reachable with the deviations in ``budget``."""
        if level == _GROUPS:
            yield words, nodes
            return
        branches = nodes * (_MAX_GROUP_COUNT + 3) + counts[level, words] + 1
        for delta, remaining_budget in [
            (0, budget),
            *((delta, budget[1:]) for delta in budget[:1]),
        ]:
            children = self._children[level][branches + delta]
            if len(found := np.flatnonzero(children >= 0)):
                yield from self._descend(
                    counts, words[found], children[found], level + 1, remaining_budget
                )


def _is_one_edit_apart(
    queries: WordArray, query_ids: np.ndarray, words: WordArray, word_ids: np.ndarray
) -> np.ndarray:
    """Check whether one deletion or substitution turns each query into its paired word, excluding mirrored pairs."""
    lengths = words.lengths[word_ids]
    length_diff = queries.lengths[query_ids] - lengths
    offsets = counts_to_offsets(lengths)[:-1]
    word_pos, pair_ids = expand_ranges(words.starts[word_ids], lengths)
    char_pos = word_pos - words.starts[word_ids][pair_ids]
    query_pos = queries.starts[query_ids][pair_ids] + char_pos
    chars = words.points[word_pos]
    first_diff = np.minimum.reduceat(
        np.where(queries.points[query_pos] != chars, char_pos, lengths[pair_ids]),
        offsets,
    )
    last_diff = np.maximum.reduceat(
        np.where(
            queries.points[query_pos + length_diff[pair_ids]] != chars, char_pos, -1
        ),
        offsets,
    )
    # Equal-length words in the same leaf match in both directions. Deduplicate by keeping the greater as the query.
    is_greater = (
        queries.points[queries.starts[query_ids] + last_diff]
        > words.points[words.starts[word_ids] + last_diff]
    )
    is_canonical = is_greater | (queries.paths[query_ids] != words.paths[word_ids])
    return np.where(
        length_diff == 1,
        last_diff < first_diff,
        (first_diff == last_diff) & is_canonical,
    )
