"""Exact maximum inner product search over sparse vectors, using a ball tree (Ram and Gray, KDD 2012).

Each node stores the centroid and bounding radius of its vectors. Their scores are bounded by the centroid's score plus
the radius times the query norm. Since the vectors are sparse, the norm only needs to cover the node's nonzero
dimensions. Bounds are computed in floating point and rounded up with a safety margin.
Scores use integer arithmetic, so results are identical to a brute-force search.
"""

from dataclasses import dataclass

import numpy as np

from tillbridge.llm.texts import counts_to_offsets, expand_ranges

LEAF_SIZE = 32

# Relative safety margin that exceeds the rounding error of summing up to 2 ** 31 doubles.
_MARGIN = 4e-6

# Number of 2-means iterations used to refine each split.
_REFINEMENTS = 2


@dataclass(frozen=True)
class SparseVectors:
    """CSR vectors: row ``i`` is slice ``bounds[i]:bounds[i + 1]`` of ``dimensions`` and positive integer ``values``."""

    bounds: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the dimension, value and index into ``rows`` of each nonzero element of the selected vectors."""
        indices, row_ids = expand_ranges(
            self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        )
        return self.dimensions[indices], self.values[indices], row_ids


class BallTree:
    """A balanced ball tree over one or more vectors with dimension indices below ``width``."""

    def __init__(self, vectors: SparseVectors, width: int, leaf_size: int = LEAF_SIZE):
        self._vectors, self._width = vectors, width
        # An entry is a (node, nonzero dimension) pair. Leaf entries also have a posting list of their vectors.
        entries, means, posting_counts, slots, values, radii, children, members = (
            [] for _ in range(8)
        )
        nodes = [np.arange(len(vectors))]
        for node, rows in enumerate(nodes):
            dimensions, cell_values, row_ids = cells = vectors.cells(rows)
            centroid = np.bincount(dimensions, cell_values, width) / len(rows)
            active_dims = np.flatnonzero(centroid)
            sq_norms = np.bincount(
                row_ids, np.square(cell_values, dtype=float), len(rows)
            )
            dot_products = np.bincount(
                row_ids, cell_values * centroid[dimensions], len(rows)
            )
            sq_distances = (
                sq_norms - 2 * dot_products + np.square(centroid[active_dims]).sum()
            )
            radii.append(np.sqrt(sq_distances.max() + _MARGIN * sq_norms.max()))
            entries.append(node * width + active_dims)
            means.append(centroid[active_dims])
            if len(rows) > leaf_size:
                children.append(len(nodes))
                nodes += np.array_split(
                    rows[self._along_split(*cells, sq_norms, sq_distances.argmax())], 2
                )
                posting_counts.append(np.zeros(len(active_dims), np.int64))
                members.append(np.zeros(leaf_size, np.int64))
            else:
                by_dimension = np.argsort(dimensions)
                children.append(0)
                posting_counts.append(np.bincount(dimensions)[active_dims])
                slots.append(row_ids[by_dimension])
                values.append(cell_values[by_dimension])
                members.append(np.pad(rows, (0, leaf_size - len(rows))))
        self._entries = np.concatenate([*entries, [len(nodes) * width]])
        self._means = np.concatenate(means)
        self._holders = SparseVectors(
            counts_to_offsets(np.concatenate(posting_counts)),
            np.concatenate(slots),
            np.concatenate(values),
        )
        self._radii = np.array(radii)
        self._first_child = np.array(children)
        self._members = np.array(members)
        self.leaves, self.leaves_scored = len(slots), 0

    def _along_split(
        self,
        dimensions: np.ndarray,
        values: np.ndarray,
        row_ids: np.ndarray,
        sq_norms: np.ndarray,
        farthest: int,
    ) -> np.ndarray:
        """Argsort a node's vectors by projection onto the split axis, so the two halves differ in direction."""
        normalized = values / np.sqrt(sq_norms)[row_ids]
        labels = (np.arange(len(sq_norms)) == farthest).astype(float)
        for _ in range(_REFINEMENTS + 1):
            axis = np.bincount(
                dimensions, normalized * (labels - labels.mean())[row_ids], self._width
            )
            projections = np.bincount(
                row_ids, normalized * axis[dimensions], len(sq_norms)
            )
            labels = (projections > projections.mean()).astype(float)
        return np.argsort(projections, kind="stable")

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of each query's top ``k`` vectors, by descending score, then ascending index.

        Results are padded with score 0 if fewer than ``k`` vectors score positively. The best-first search is
        vectorized across queries; each stops when the highest bound on its frontier is below its k-th best score.
        """
        rows, scores = (np.zeros((len(queries), k), np.int64) for _ in range(2))
        frontier = np.zeros((len(queries), len(self._radii)), np.int64)
        query_ids = np.arange(len(queries))
        frontier[:, 0] = self._upper_bounds(
            queries, query_ids, np.zeros_like(query_ids)
        )
        while len(query_ids):
            nodes = frontier[query_ids].argmax(axis=1)
            is_active = frontier[query_ids, nodes] >= np.maximum(
                scores[query_ids, -1], 1
            )
            query_ids = query_ids[is_active]
            nodes = nodes[is_active]
            frontier[query_ids, nodes] = 0
            is_leaf = self._first_child[nodes] == 0

            child_queries = np.repeat(query_ids[~is_leaf], 2)
            children = self._first_child[nodes[~is_leaf], None] + (0, 1)
            frontier[child_queries, children.ravel()] = self._upper_bounds(
                queries, child_queries, children.ravel()
            )

            leaf_queries = query_ids[is_leaf]
            leaves = nodes[is_leaf]
            leaf_scores = self._exact_scores(queries, leaf_queries, leaves)
            can_improve = leaf_scores.max(axis=1) >= scores[leaf_queries, -1]
            leaf_queries = leaf_queries[can_improve]
            all_rows = np.hstack(
                [rows[leaf_queries], self._members[leaves[can_improve]]]
            )
            all_scores = np.hstack([scores[leaf_queries], leaf_scores[can_improve]])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[leaf_queries], scores[leaf_queries] = (
                np.take_along_axis(x, top_k, 1) for x in (all_rows, all_scores)
            )
        return rows, scores

    def _shared(
        self, queries: SparseVectors, query_ids: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the entry index, query weight and pair index of each dimension shared by a (query, node) pair."""
        dimensions, weights, pair_ids = queries.cells(query_ids)
        lookup_keys = nodes[pair_ids] * self._width + dimensions
        entries = np.searchsorted(self._entries, lookup_keys)
        found = self._entries[entries] == lookup_keys
        return entries[found], weights[found], pair_ids[found]

    def _upper_bounds(
        self, queries: SparseVectors, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        entries, weights, pair_ids = self._shared(queries, query_ids, nodes)
        centroid_scores = np.bincount(
            pair_ids, weights * self._means[entries], len(nodes)
        )
        query_norms = np.sqrt(
            np.bincount(pair_ids, np.square(weights, dtype=float), len(nodes))
        )
        return np.ceil(
            (centroid_scores + self._radii[nodes] * query_norms) * (1 + _MARGIN)
        ).astype(np.int64)

    def _exact_scores(
        self, queries: SparseVectors, query_ids: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        entries, weights, pair_ids = self._shared(queries, query_ids, leaves)
        slots, values, match_ids = self._holders.cells(entries)
        scores = np.zeros((len(leaves), self._members.shape[1]), np.int64)
        np.add.at(
            scores.ravel(),
            pair_ids[match_ids] * scores.shape[1] + slots,
            weights[match_ids] * values,
        )
        self.leaves_scored += len(leaves)
        return scores
