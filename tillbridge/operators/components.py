"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into a nearby node of lower random rank, shrinking the graph by a constant factor, so
paths of any length converge in O(log n) iterations. Each task contracts its local components before the shuffle.
The edges of a high-degree node stay distributed across tasks, and the number of edges a task holds is bounded.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.operators.keyed import lookup_join
from tillbridge.sources.workspace import materialize

# Approximate number of edges that a task processes at a time.
EDGES_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's connected component. Nodes are indexed from 0."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_TASK:
            yield pa.Table.from_batches(chunk)
            chunk, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(chunk)


def _merge_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_indices]
        rank_order = np.argsort(ranks, kind="stable")
        src, dst = np.split(np.argsort(rank_order)[endpoints], 2)
        roots = rank_order[find_component_roots(src, dst, len(nodes))]
        yield pa.record_batch(
            {"node": nodes[rank_order], "root": nodes[roots], "root_rank": ranks[roots]}
        )


def _compute_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``root`` it is merged into in this iteration."""
    return (
        edges.selectExpr(
            "a",
            "b",
            f"xxhash64({iteration}, a) AS rank_a",
            f"xxhash64({iteration}, b) AS rank_b",
        )
        .mapInArrow(
            _merge_partition_components, "node BIGINT, root BIGINT, root_rank BIGINT"
        )
        .groupBy("node")
        .agg(F.expr("min_by(root, root_rank) AS root"))
    )


def _renamed(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    roots = merges.selectExpr(f"node AS {column}", "root AS new_name")
    joined = lookup_join(rows, roots, column, spread_by=rows.columns)
    return joined.withColumn(column, F.coalesce("new_name", column)).select(
        rows.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its component's ``root``. Self-loops are ignored."""
    merge_history = []
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    while (num_edges := edges.count()) > EDGES_PER_TASK:
        merges = materialize(
            _compute_merges(
                edges.coalesce(math.ceil(num_edges / EDGES_PER_TASK)),
                len(merge_history),
            )
        )
        edges = materialize(
            _renamed(_renamed(edges, "a", merges), "b", merges)
            .filter("a <> b")
            .distinct()
        )
        merge_history.append(merges)
    roots = materialize(_compute_merges(edges.coalesce(1), len(merge_history)))
    for merges in reversed(merge_history):
        roots = materialize(_renamed(merges, "root", roots))
    return roots
