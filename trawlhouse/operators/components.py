"""Connected components for graphs of any size and diameter.

Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020) until no edges remain: each node is merged into the node with the lowest hash within two hops.
One iteration collapses a star graph and shrinks a path to about a third of its length. Only aggregations and
joins are needed, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from trawlhouse.operators.joins import join_on
from trawlhouse.store.scratch import keeps_only_its_result, materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding the id of a representative ``node`` of each component.

    ``edges`` connects the ids ``a`` and ``b``. Each distinct value of ``group_cols`` is a separate graph.
    """
    mapping = keeps_only_its_result(_merges)(edges, list(group_cols), attempt=0)
    return _remap_ids(
        nodes.withColumn("component", col("node")), "component", mapping, group_cols
    )


def _merges(edges: DataFrame, group_cols: list[str], attempt: int) -> DataFrame:
    """Map each non-isolated node ``a`` to its component id ``b``."""
    canonical_edges = edges.filter("a != b").selectExpr(
        *group_cols, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    canonical_edges = materialize(canonical_edges.distinct(), "edges")
    if canonical_edges.isEmpty():
        return canonical_edges
    neighbours = canonical_edges.selectExpr(
        *group_cols, "stack(4, a, a, a, b, b, a, b, b) AS (a, b)"
    )
    min_hash_node = expr(f"min_by(b, xxhash64({attempt}, b)) AS b")
    one_hop_min = materialize(
        neighbours.groupBy(*group_cols, "a").agg(min_hash_node), "nearest"
    )
    two_hop_min = materialize(
        _remap_ids(neighbours, "b", one_hop_min, group_cols)
        .groupBy(*group_cols, "a")
        .agg(min_hash_node),
        "hubs",
    )
    contracted = _remap_ids(
        _remap_ids(canonical_edges, "a", two_hop_min, group_cols),
        "b",
        two_hop_min,
        group_cols,
    )
    return _remap_ids(
        two_hop_min, "b", _merges(contracted, group_cols, attempt + 1), group_cols
    )


def _remap_ids(
    df: DataFrame, id_col: str, mapping: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace the ids in ``id_col`` using ``mapping``, leaving unmapped ids unchanged."""
    targets = mapping.selectExpr(*group_cols, f"a AS {id_col}", "b AS _target")
    joined = join_on(df, targets, [*group_cols, id_col], "left")
    return joined.withColumn(id_col, coalesce("_target", id_col)).drop("_target")
