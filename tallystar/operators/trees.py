"""Hierarchy traversal to any depth, for tables that may contain missing parents and cycles.

Every function takes a table with a primary key ``id`` and a ``parent_id``. Traversal uses pointer
jumping: each pass quadruples the distance covered, so a chain a million nodes deep takes eleven
passes, and each pass writes one row per node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least

from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

_HOPS_PER_LEVEL = 4


@dataclass(frozen=True)
class _JumpLevel:
    """One pointer-jumping pass: each node's walk of `_HOPS_PER_LEVEL` hops of ``stride`` edges.

    A walk stops advancing at a root. ``stops`` lists the nodes each hop started from, ``top`` is
    the end node, ``steps`` is the distance to it, and ``least`` is the minimum id reached.
    """

    stride: int
    walks: DataFrame


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node's root, returning ``id``, ``status``, ``root_id`` and ``depth``.

    The status is 'rooted' if the topmost node has no parent and 'orphaned' if its parent is
    missing. Nodes that lead to a cycle have no root or depth, and are 'in_cycle' or 'below_cycle'.
    """
    endpoints = _resolve_endpoints(_build_jump_levels(nodes)[-1].walks)
    return lookup(endpoints, nodes, "root_id", ["parent_id AS lost_parent"]).selectExpr(
        "id",
        """CASE WHEN in_cycle THEN 'in_cycle'
                WHEN root_id IS NULL THEN 'below_cycle'
                WHEN lost_parent IS NULL THEN 'rooted'
                ELSE 'orphaned' END AS status""",
        "root_id",
        "CAST(depth AS int) AS depth",
    )


def find_roots_unchecked(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with its root as ``top``. Assumes no cycles and no missing parents."""
    return _build_jump_levels_from_valid_links(nodes)[-1].walks.select("id", "top")


def build_ancestor_bridge(nodes: DataFrame) -> DataFrame:
    """Return one row per ``id`` and ``ancestor_id``, with the shortest distance between them.

    Each node is included as its own ancestor. ``is_leaf`` is true if no other node has ``id`` as
    its parent.
    """
    parents = nodes.filter("parent_id <> id").select("parent_id").distinct()
    bridge = lookup(
        nodes, parents, "id", ["false AS is_leaf"], key="parent_id"
    ).selectExpr(
        "id",
        "id AS ancestor_id",
        "0L AS distance",
        "coalesce(is_leaf, true) AS is_leaf",
    )
    # Apply the longest strides first, so the table reaches its full size only in the last step.
    for level in reversed(_build_jump_levels(nodes)):
        bridge = (
            lookup(bridge, level.walks, "ancestor_id", ["stops"])
            .selectExpr(
                "id", "is_leaf", "distance", "posexplode(stops) AS (hop, ancestor_id)"
            )
            .groupBy("id", "ancestor_id", "is_leaf")
            .agg(expr(f"min(distance + hop * {level.stride}L) AS distance"))
        )
    return bridge.selectExpr(
        "id", "ancestor_id", "CAST(distance AS int) AS distance", "is_leaf"
    )


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each node and all its descendants.

    Sums are rolled up one jump level at a time, which avoids building the full ancestor table.
    The nodes of a cycle share one subtree, in which each is counted once.
    """
    levels = _build_jump_levels(nodes)
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    resolved_nodes = materialize(
        lookup(_resolve_endpoints(levels[-1].walks), nodes, "id", measures)
    )

    totals = resolved_nodes.filter("NOT in_cycle").select("id", *measures)
    for level in levels:
        totals = (
            lookup(totals, level.walks, "id", ["stops"])
            .withColumn("id", explode("stops"))
            .groupBy("id")
            .agg(*sum_exprs)
        )
    cycle_nodes = resolved_nodes.filter("in_cycle").select("id", "cycle_id")
    cycle_totals = (
        resolved_nodes.dropna(subset=["cycle_id"]).groupBy("cycle_id").agg(*sum_exprs)
    )
    cycle_node_totals = lookup(
        cycle_nodes, materialize(cycle_totals), "cycle_id", measures, key="cycle_id"
    )
    return totals.join(cycle_nodes, "id", "left_anti").unionByName(
        cycle_node_totals.drop("cycle_id")
    )


def _build_jump_levels(nodes: DataFrame) -> list[_JumpLevel]:
    edges = nodes.selectExpr("id", "parent_id AS named_parent")
    return _build_jump_levels_from_valid_links(
        lookup(edges, nodes, "named_parent", ["id AS parent_id"])
    )


def _build_jump_levels_from_valid_links(nodes: DataFrame) -> list[_JumpLevel]:
    """Add jump levels until convergence, when the second half of the walks finds nothing new."""
    initial_walks = nodes.selectExpr(
        "id",
        "coalesce(parent_id, id) AS top",
        "IF(parent_id IS NULL, 0L, 1L) AS steps",
        "coalesce(parent_id, id) AS least",
    )
    levels = [_build_next_level(materialize(initial_walks), 1)]
    while not _has_converged(levels[-1].walks):
        levels.append(
            _build_next_level(levels[-1].walks, levels[-1].stride * _HOPS_PER_LEVEL)
        )
    return levels


def _build_next_level(previous_walks: DataFrame, stride: int) -> _JumpLevel:
    walks = previous_walks.selectExpr(
        "id", "top", "steps", "least", "array(id) AS stops"
    )
    next_hop_cols = ["top AS next_top", "steps AS next_steps", "least AS next_least"]
    for hop in range(1, _HOPS_PER_LEVEL):
        if hop == _HOPS_PER_LEVEL // 2:
            walks = walks.selectExpr(
                "*", "top AS halfway_top", "least AS halfway_least"
            )
        updated_cols = {
            "stops": expr(
                f"IF(steps = {hop * stride}L, concat(stops, array(top)), stops)"
            ),
            "top": col("next_top"),
            "steps": expr("steps + next_steps"),
            "least": least("least", "next_least"),
        }
        walks = (
            lookup(walks, previous_walks, "top", next_hop_cols)
            .withColumns(updated_cols)
            .select(*walks.columns)
        )
    return _JumpLevel(stride, materialize(walks))


def _has_converged(walks: DataFrame) -> bool:
    # The set of end nodes shrinks until only roots and cycle nodes remain, and the minimum ids
    # decrease until every cycle has been fully traversed.
    condition = """count(DISTINCT top) = count(DISTINCT halfway_top)
                 AND count_if(least <> halfway_least) = 0"""
    return walks.selectExpr(condition).first()[0]


def _resolve_endpoints(walks: DataFrame) -> DataFrame:
    """Derive each node's ``root_id`` and ``depth``, or its ``cycle_id``, from converged walks."""
    with_endpoint = lookup(
        walks, walks, "top", ["steps = 0 AS at_root", "least AS top_least"]
    )
    endpoints = walks.select("top").distinct()
    return lookup(
        with_endpoint, endpoints, "id", ["true AS is_top"], key="top"
    ).selectExpr(
        "id",
        "IF(at_root, top, NULL) AS root_id",
        "IF(at_root, steps, NULL) AS depth",
        "IF(at_root, NULL, top_least) AS cycle_id",
        "NOT at_root AND is_top IS NOT NULL AS in_cycle",
    )
