"""Tests comparing tree operators and connected components with plain Python traversals."""

import random

import pytest

from tallystar.operators.components import connected_components
from tallystar.operators.trees import (
    build_ancestor_bridge,
    find_roots,
    compute_subtree_totals,
)
from tests.comparing import assert_rows


def chain(ids, last_parent) -> dict:
    return dict(zip(ids, [*ids[1:], last_parent]))


def tangle() -> dict:
    rng = random.Random(3)
    return {node: rng.choice([None, 999, *range(1, 80)]) for node in range(1, 80)}


SHUFFLED_NODE_IDS = random.Random(1).sample(range(1, 400), 399)

PARENT_MAPS = {
    "deep chains": chain(SHUFFLED_NODE_IDS[:140], None)
    | chain(SHUFFLED_NODE_IDS[140:150], 999),
    "tail into a long cycle": chain(SHUFFLED_NODE_IDS[:70], SHUFFLED_NODE_IDS[33]),
    "cycles as long as a stride": chain([1, 2], 1)
    | chain([5, 4, 3, 6], 5)
    | {7: 7, 8: 7},
    "cycle of sixteen": chain(SHUFFLED_NODE_IDS[:16], SHUFFLED_NODE_IDS[0]),
    "tangle": tangle(),
}


def get_path_to_root(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", PARENT_MAPS.values(), ids=PARENT_MAPS)
def test_tree_operators_match_reference_traversal(table, parents):
    nodes_df = table("id long, parent_id long", *parents.items()).selectExpr(
        "*", "id * id AS size"
    )
    paths = {node: get_path_to_root(parents, node) for node in parents}

    def get_expected_root_info(node: int) -> tuple:
        last_node = paths[node][-1]
        if parents[last_node] in parents:
            return (
                "in_cycle" if parents[last_node] == node else "below_cycle",
                None,
                None,
            )
        return (
            "orphaned" if parents[last_node] else "rooted",
            last_node,
            len(paths[node]) - 1,
        )

    assert_rows(
        find_roots(nodes_df),
        [(node, *get_expected_root_info(node)) for node in parents],
    )

    non_leaf_nodes = {parent for node, parent in parents.items() if parent != node}
    assert_rows(
        build_ancestor_bridge(nodes_df),
        [
            (n, ancestor, d, n not in non_leaf_nodes)
            for n in parents
            for d, ancestor in enumerate(paths[n])
        ],
    )
    assert_rows(
        compute_subtree_totals(nodes_df, ["size"]),
        [(root, sum(n * n for n in parents if root in paths[n])) for root in parents],
    )


def test_connected_components_handles_long_chains_and_stars(table):
    path = SHUFFLED_NODE_IDS[:300]
    star = sorted(SHUFFLED_NODE_IDS[300:390])
    isolated = SHUFFLED_NODE_IDS[390:]
    edges = [
        *zip(path, path[1:]),
        *((star[-1], node) for node in star),
        (path[1], path[0]),
    ]
    components_df = connected_components(
        table("id long", *([node] for node in SHUFFLED_NODE_IDS)),
        table("a long, b long", *edges),
    )
    groups = [path, star, *([node] for node in isolated)]
    assert_rows(
        components_df, [(node, min(group)) for group in groups for node in group]
    )
