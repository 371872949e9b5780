"""Connected components of a similarity graph, without materializing all of its edges.

Edges exist only between nodes that share a group. Each group is compared in tiles of bounded size,
and each tile emits only a spanning forest, so n near-duplicates produce O(n) rows, not O(n^2).
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.bloom import build_bloom_filter
from adtally.llm.tasks import map_tiles, ship_library
from adtally.operators.joins import join_lookup_table
from adtally.sources.scratch import materialize

# Takes the payloads and boundaries of several tiles; yields the row indices of matching pairs.
Matcher = Callable[
    [pa.ChunkedArray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

# Takes group members and filters out those that provably have no match.
CandidateFilter = Callable[[DataFrame], DataFrame]

EDGES_PER_POOL = 1_000_000

_EDGE_SCHEMA = "node bigint, component bigint"

# Anchor nodes make up about 1 / _ANCHOR_SHARE of each block of a split group.
_ANCHOR_SHARE = 16


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply edges to a union-find array that maps each row to its smallest connected row."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _build_spanning_forest(
    nodes: np.ndarray, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    roots = np.arange(len(nodes))
    for left, right in links:
        roots = _union_components(roots, left, right)
    is_child = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_child], "component": nodes[roots[is_child]]}
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["component"].to_numpy()]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return pa.table(_build_spanning_forest(nodes, [np.split(indices, 2)]))


def connected_components(
    links: DataFrame, pool_links: int = EDGES_PER_POOL
) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``component``) edges.

    The smallest node itself has no output row. Each iteration contracts pools of about
    ``pool_links`` edges into stars, then applies pointer jumping to halve all path lengths. Edges
    are partitioned by their larger endpoint, so a very large star is spread over all pools.
    """
    ship_library(links.sparkSession)
    endpoint_cols = ("node", "component")
    links = links.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("component"),
    )
    while True:
        links = materialize(links.distinct())
        num_pools = links.count() // pool_links + 1
        pooled = links.withColumn("pool", F.pmod(F.xxhash64("node"), F.lit(num_pools)))
        stars = materialize(
            pooled.groupBy("pool").applyInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        if num_pools == 1:
            return stars
        min_max_aggs = F.min("component").alias("low"), F.max("component").alias("high")
        parents = materialize(stars.groupBy("node").agg(*min_max_aggs))
        next_hops = parents.select(
            F.col("node").alias("component"), F.col("low").alias("onward")
        )
        multi_hop_nodes = parents.join(
            next_hops, F.col("low") == F.col("component"), "left_semi"
        )
        if parents.filter("low != high").isEmpty() and multi_hop_nodes.isEmpty():
            return parents.select("node", F.col("low").alias("component"))
        with_next_hop = stars.join(next_hops, "component", "left")
        links = with_next_hop.select(
            "node", F.coalesce("onward", "component").alias("component")
        )


def _match_within_tiles(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def build_tile_forest(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        return _build_spanning_forest(
            rows["node"].to_numpy(), matcher(rows["payload"], bounds)
        )

    return map_tiles(tiles.join(payloads, "node"), build_tile_forest, _EDGE_SCHEMA)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), num_blocks)


def _initial_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one tile per block of a group, replicating a few anchors to all tiles to link them."""
    num_blocks = F.col("blocks")
    is_anchor = (_assign_block(num_blocks * _ANCHOR_SHARE) == 0) | (
        F.col("node") == F.col("first_node")
    )
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    # Most members are in singleton groups; drop them with a Bloom filter to avoid shuffling them.
    has_multiple_members = build_bloom_filter(
        groups.select(F.xxhash64("group")), groups.count()
    )
    assignments = (
        members.filter(has_multiple_members(F.xxhash64("group")))
        .join(groups, "group")
        .select("group", "node", F.explode(block_ids).alias("block"))
    )
    return assignments.select("node", F.xxhash64("group", "block").alias("tile"))


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that still span several components, with their ``component``."""
    labeled = members.join(components, "node", "left")
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("component", "node"))
    )
    is_disconnected = (F.min("component") != F.max("component")).alias("is_divided")
    disconnected_groups = (
        labeled.groupBy("group").agg(is_disconnected).filter("is_divided")
    )
    return join_lookup_table(
        labeled, disconnected_groups.select("group"), "group", "inner"
    )


def _remaining_tiles(labeled: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with all others.

    These members fill a group's first (outer) blocks, and the largest component (the core) fills
    the remaining (inner) blocks. A tile is a pair of blocks, at least one of which is outer.
    """
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    block_layouts = (
        labeled.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "component")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .select(
            "group",
            F.col("core.component").alias("core"),
            F.ceil((F.col("total") - F.col("core.weight")) / capacity).alias(
                "outer_blocks"
            ),
            F.ceil(F.col("core.weight") / capacity).alias("inner_blocks"),
        )
        .filter(num_outer > 0)
    )
    in_core = F.col("component") == F.col("core")
    block = F.when(in_core, num_outer + _assign_block(num_inner)).otherwise(
        _assign_block(num_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
    )
    pair_cols = ("block", "partner")
    return (
        join_lookup_table(labeled, block_layouts, "group", "inner")
        .select(
            "group",
            "node",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .filter("block != partner")
        .select(
            "node",
            F.xxhash64("group", F.least(*pair_cols), F.greatest(*pair_cols)).alias(
                "tile"
            ),
        )
    )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    capacity: int,
    screen: CandidateFilter | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of all same-group pairs that ``matcher`` accepts.

    ``members`` has ``group``, ``node`` and ``weight`` columns; ``payloads`` has one ``payload`` per
    ``node``. Both are read more than once. Groups whose weight exceeds ``capacity`` are split into
    blocks. Comparing within blocks connects most of a duplicate group; members left outside its
    largest component are then compared with the whole group, so no connecting edge is missed.
    That step is quadratic, so ``screen`` can be used to prune members that cannot have a match.
    """
    members = members.withColumn("weight", F.least("weight", F.lit(capacity)))
    groups = materialize(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("weight") / capacity).alias("blocks"),
            F.min("node").alias("first_node"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    components = connected_components(
        _match_within_tiles(_initial_tiles(members, groups), payloads, matcher)
    )
    split_groups = materialize(groups.filter("blocks > 1").select("group"))
    if split_groups.isEmpty():
        return components
    unresolved = _unresolved_members(members.join(split_groups, "group"), components)
    if unresolved.isEmpty():
        return components
    tiles = _remaining_tiles(screen(unresolved) if screen else unresolved, capacity)
    return connected_components(
        components.union(_match_within_tiles(tiles, payloads, matcher))
    )
