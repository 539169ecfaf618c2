"""Connected components of a similarity graph, comparing only members of the same group.

Matching pairs are never emitted, and no task loads a large group in full. Each task compares bounded-size blocks and
returns one edge per member, which preserves connectivity:

1. Compare the members of each block with each other and with the group's leader (its minimum key). This resolves a
   small group entirely, and in a large group every member it connects to the leader, so a large group of
   near-duplicates takes linear time.
2. Edges between resolved members are redundant. If unresolved members remain, split their group with a prefix filter
   (Xiao et al., 2008) into subgroups that cannot have edges between them. This separates pages that share a template.
3. In each subgroup, compare the members that a missing edge must involve with all blocks of the subgroup.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.operators.components import connected_components, find_component_roots
from tillbridge.operators.keyed import lookup_join
from tillbridge.sources.workspace import materialize

# Limits on the average number of members and total items per block.
BLOCK_MEMBERS = 1000
BLOCK_ITEMS = 400_000

# Takes the items of two blocks and returns a boolean matrix marking which pairs of members match.
Comparison = Callable[[pa.ListArray, pa.ListArray], np.ndarray]


def _build_root_edges(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, group: pa.Scalar
) -> pa.Table:
    """Return an edge from each non-root key to the minimum key in its component.

    ``left`` and ``right`` hold the endpoints of the input edges as indices into ``keys``.
    """
    nodes, node_indices = np.unique(keys, return_inverse=True)
    roots = nodes[
        find_component_roots(node_indices[left], node_indices[right], len(nodes))
    ]
    non_root = roots != nodes
    return pa.table(
        {
            "group": pa.repeat(group, non_root.sum()),
            "key": nodes[non_root],
            "root": roots[non_root],
        }
    )


def _compare_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Compare each tile's ``on_left`` members with its right side, or with each other if the right side is empty."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        keys = tile["key"].to_numpy()
        items = tile["items"].combine_chunks()
        on_left = tile["on_left"].to_numpy()
        if on_left.all():
            return _build_root_edges(
                keys, *np.nonzero(np.triu(compare(items, items), 1)), tile["group"][0]
            )
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(~on_left)
        rows, columns = (
            np.nonzero(compare(items.take(left), items.take(right)))
            if len(left)
            else (left, left)
        )
        return _build_root_edges(keys, left[rows], right[columns], tile["group"][0])

    grouped = tiles.select("group", "row", "column", "on_left", "key", "items").groupBy(
        "group", "row", "column"
    )
    return grouped.applyInArrow(compare_tile, "group BIGINT, key BIGINT, root BIGINT")


def _required_block_count() -> Column:
    return F.ceil(
        F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum(F.size("items")) / BLOCK_ITEMS)
    )


def _assigned_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(block_count_col))


def _all_blocks(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _regroup_by_prefix_filter(members: DataFrame, percent: int) -> DataFrame:
    """Return ``key``, a new ``group`` and ``is_anchor`` for sets that may reach ``percent`` similarity with another.

    With items sorted by ascending frequency, two such sets must share an item that is in both the larger set's prefix
    and an even shorter prefix of the smaller set, which makes the smaller set an anchor. The filter has no false
    negatives.
    """
    entries = members.selectExpr("key", "size(items) AS size", "explode(items) AS item")
    shared_items = (
        entries.groupBy("item").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    reverse_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("holders"), "item")
    )
    prefixes = materialize(
        lookup_join(entries, shared_items, "item", ["key"], "inner")
        .withColumn("remaining", reverse_rank.cast("long"))
        .filter(f"100 * remaining >= {percent}L * size")
        .selectExpr(
            "key",
            "item",
            "size",
            f"{100 + percent} * remaining >= {2 * percent}L * size AS is_anchor",
        )
    )
    item_anchors = prefixes.groupBy("item").agg(
        F.expr("min(IF(is_anchor, key, NULL)) AS anchor"),
        F.expr("max(IF(is_anchor, size, NULL)) AS anchor_size"),
    )
    candidates = lookup_join(prefixes, item_anchors.dropna(), "item", ["key"], "inner")
    candidates = candidates.filter(f"100L * anchor_size >= {percent}L * size")
    groups = connected_components(
        candidates.selectExpr("key AS a", "anchor AS b").distinct()
    ).toDF("key", "group")
    return groups.join(
        prefixes.groupBy("key").agg(F.bool_or("is_anchor").alias("is_anchor")), "key"
    )


def _find_remaining_edges(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare each group's unresolved members or its anchors, whichever are fewer, with all of its members.

    Either is sufficient, because every missing edge involves an unresolved member (``is_stray``) and an anchor.
    """
    probe_sides = materialize(
        members.groupBy("group").agg(
            F.expr("count_if(is_stray) < count_if(is_anchor) AS by_strays")
        )
    )
    probes = (
        lookup_join(members, probe_sides, "group", ["key"])
        .filter("IF(by_strays, is_stray, is_anchor)")
        .drop("by_strays")
    )
    probe_block_counts = probes.groupBy("group").agg(
        _required_block_count().alias("rows")
    )
    grid = materialize(
        probe_block_counts.join(
            members.groupBy("group").agg(_required_block_count().alias("blocks")),
            "group",
        )
    )
    left, right = (
        lookup_join(side, grid, "group", ["key"], "inner") for side in (probes, members)
    )
    left = left.select(
        "*",
        _assigned_block("rows").alias("row"),
        F.explode(_all_blocks("blocks")).alias("column"),
    )
    right = right.select(
        "*",
        F.explode(_all_blocks("rows")).alias("row"),
        _assigned_block("blocks").alias("column"),
    )
    tiles = left.withColumn("on_left", F.lit(True)).unionByName(
        right.withColumn("on_left", F.lit(False))
    )
    return _compare_tiles(tiles, compare)


def find_linked_components(
    members: DataFrame, compare: Comparison, percent: int | None = None
) -> DataFrame:
    """Assign a connected ``component`` id to each ``key`` that is linked to another.

    ``members`` has one row per (``group``, ``key``), with the key's ``items``. If ``percent`` is given, each key must
    belong to one group, and matching sets must have at least that Jaccard similarity. Otherwise, all members of a large
    group are connected without being compared. This loses no edges, which is sufficient for candidate generation.
    """
    members = materialize(members)
    group_stats = members.groupBy("group").agg(
        _required_block_count().alias("blocks"), F.min("key").alias("leader")
    )
    large_groups = materialize(group_stats.filter("blocks > 1"))
    tiles = lookup_join(members, large_groups, "group", ["key"]).withColumns(
        {"column": F.lit(0), "on_left": F.lit(True)}
    )
    large_group_rows = tiles.filter("blocks > 1").select(
        "group", "key", "leader", "items"
    )
    if percent is None:
        edges = _compare_tiles(
            tiles.filter("blocks IS NULL").withColumn("row", F.lit(0)), compare
        )
        return _label_components(edges.union(large_group_rows.drop("items")))

    block_ids = F.when(
        F.col("key") == F.col("leader"), _all_blocks("blocks")
    ).otherwise(F.array(_assigned_block("blocks")))
    edges = materialize(
        _compare_tiles(tiles.withColumn("row", F.explode(block_ids)), compare)
    )
    if not large_groups.isEmpty():
        resolved = edges.selectExpr("group", "key", "root AS leader")
        unresolved = materialize(
            large_group_rows.drop("items")
            .filter("key <> leader")
            .join(resolved, resolved.columns, "left_anti")
        )
        if not unresolved.isEmpty():
            large_group_rows = materialize(
                lookup_join(
                    members,
                    unresolved.select("group").distinct(),
                    "group",
                    ["key"],
                    "left_semi",
                )
            )
            subgroups = _regroup_by_prefix_filter(large_group_rows, percent).join(
                unresolved.selectExpr("key", "true AS is_stray"), "key", "left"
            )
            edges = edges.union(
                _find_remaining_edges(
                    materialize(large_group_rows.drop("group").join(subgroups, "key")),
                    compare,
                )
            )
    return _label_components(edges)


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("key AS a", "root AS b")).toDF(
        "key", "component"
    )
