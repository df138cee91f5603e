"""Compute exact link counts within groups of similar items without materializing a row per pair.

Each item is assigned to one block of bounded size. A task compares a pair of blocks (a tile) as a matrix and
returns only each item's link count and one edge that preserves connectivity. No pair of items appears in more
than one tile, so the counts can be summed and a group of any size can be distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    explode,
    pmod,
    sort_array,
    xxhash64,
)

from trawlhouse.llm.batches import release_memory
from trawlhouse.operators.components import connected_components
from trawlhouse.store.scratch import materialize

# Takes a tile's items, a row slice and a column slice, and returns a boolean matrix of the linked pairs.
Comparison = Callable[[pa.Array, slice, slice], np.ndarray]


def assign_blocks(
    members: DataFrame, group_keys: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Hash-partition each group's nodes into blocks, where each node takes up about ``block_fraction`` of a block."""
    block_counts = materialize(
        members.groupBy(*group_keys).agg(ceil(F.sum(block_fraction)).alias("blocks")),
        "group-sizes",
    )
    block_id = xxhash64(*group_keys, pmod(xxhash64("node"), "blocks"))
    return materialize(
        members.join(block_counts, list(group_keys))
        .withColumn("block", block_id)
        .drop("blocks"),
        "blocks",
    )


def compare_blocks(
    items: DataFrame, blocks: DataFrame, tiles: DataFrame, match_fn: Comparison
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``links`` count and component ``root`` within that tile.

    ``blocks`` holds each node's ``block`` and ``copies``, the weight of a link to that node. ``items`` holds each
    node's ``item``, and its other columns are the join keys. ``tiles`` lists the block pairs to compare as ``first``
    and ``second``, in any order and with duplicates allowed.
    """
    tile_blocks = tiles.select(
        sort_array(array_distinct(array("first", "second"))).alias("tile")
    ).distinct()
    tile_blocks = tile_blocks.select("tile", explode("tile").alias("block"))
    tile_blocks = tile_blocks.select(
        array_min("tile").alias("first"), array_max("tile").alias("second"), "block"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        first_block_size = pc.sum(pc.equal(tile["block"], tile["first"])).as_py()
        rows = slice(0, first_block_size)
        columns = slice(first_block_size % len(nodes), len(nodes))
        left, right = np.nonzero(match_fn(tile["item"].combine_chunks(), rows, columns))
        right += columns.start
        left, right = left[left < right], right[left < right]
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes[label_connected_components(len(nodes), left, right)]
        release_memory()
        return pa.table(
            {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    join_keys = [name for name in items.columns if name != "item"]
    tile_items = (
        items.join(blocks, join_keys)
        .dropDuplicates(join_keys)
        .select("node", "block", "copies", "item")
        .join(tile_blocks, "block")
    )
    tile_links = tile_items.groupBy("first", "second").applyInArrow(
        compare_tile, "node long, root long, links long"
    )
    return materialize(tile_links, "links")


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edges between ``left`` and ``right``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def min_label_components(edges: DataFrame) -> DataFrame:
    """Label both endpoints of every (``node``, ``root``) edge with a ``component``, the smallest reachable node."""
    nodes = edges.selectExpr("explode(array(node, root)) AS node").distinct()
    components = materialize(
        connected_components(nodes, edges.selectExpr("node AS a", "root AS b")),
        "components",
    )
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest")), "smallest"
    )
    return components.join(min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )
