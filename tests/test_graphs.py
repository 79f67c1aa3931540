"""Test hierarchy and connected component operators against naive Python reference implementations."""

import random

import pytest

from dayfold.fleet.relationships import resolve_client_parents
from dayfold.operators.graphs import (
    connected_components,
    resolve_roots,
    compute_subtree_totals,
)
from dayfold.session import create_local_df
from tests.helpers import row_multiset


def make_complex_graph() -> dict[int, int | None]:
    """Build a graph with shuffled IDs: a long chain, a hub, cycles of varying length with and without tails, and random edges."""
    rng = random.Random(4)
    parents = (
        {0: None}
        | {node: node - 1 for node in range(1, 34)}
        | dict.fromkeys(range(34, 60), 5)
    )
    for start, length in ((60, 2), (62, 8), (70, 19)):
        parents |= {start + step: start + (step + 1) % length for step in range(length)}
    parents |= {node: node - 1 for node in range(89, 100)}
    parents |= {
        node: rng.choice([None, *range(100, node), *range(node + 1, 140)])
        for node in range(100, 140)
    }
    node_ids = rng.sample(range(1000), len(parents))
    return {
        node_ids[node]: None if parent is None else node_ids[parent]
        for node, parent in parents.items()
    }


SHAPES = {
    "tangled": make_complex_graph(),
    "only_roots": {1: None, 2: None},
    "only_a_cycle": {1: 2, 2: 1},
    "empty": {},
}


def path_from(node: int, parents: dict) -> list[int]:
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", SHAPES.values(), ids=SHAPES)
def test_resolves_roots_and_depths(spark, parents):
    expected = []
    for node, parent in parents.items():
        path = path_from(node, parents)
        expected.append(
            (
                node,
                parent,
                *(
                    (path[-1], len(path) - 1)
                    if parents[path[-1]] is None
                    else (None, None)
                ),
            )
        )
    assert row_multiset(
        resolve_roots(
            create_local_df(spark, parents.items(), "node int, parent int").coalesce(2)
        )
    ) == row_multiset(expected)


@pytest.mark.parametrize("parents", SHAPES.values(), ids=SHAPES)
def test_subtree_totals_count_each_node_once_even_with_cycles(spark, parents):
    subtrees = {
        node: [other for other in parents if node in path_from(other, parents)]
        for node in parents
    }
    nodes_df = create_local_df(
        spark,
        [(*edge, edge[0]) for edge in parents.items()],
        "node int, parent int, value int",
    )
    expected = [
        (node, node, len(subtree), sum(subtree)) for node, subtree in subtrees.items()
    ]
    assert row_multiset(compute_subtree_totals(nodes_df.coalesce(2))) == row_multiset(
        expected
    )


def test_connected_components_handles_long_chains_and_skewed_token(spark):
    rng = random.Random(5)
    keys = rng.sample(range(1000), 180)
    edges = [
        (key, f"chain{index + offset}")
        for index, key in enumerate(keys[:60])
        for offset in (0, 1)
    ]
    edges += [(key, "placeholder") for key in keys[60:120]] * 2
    edges += [
        (key, rng.choice([None, f"random{rng.randrange(50)}"]))
        for key in keys[120:] * 2
    ]

    components = [{key} for key in keys]
    for token in {token for _, token in edges} - {None}:
        token_keys = {key for key, edge_token in edges if edge_token == token}
        components = [c for c in components if not c & token_keys] + [
            set().union(*(c for c in components if c & token_keys))
        ]
    result_df = connected_components(
        create_local_df(spark, edges, "id int, token string"), ["id"], "token"
    )
    assert row_multiset(result_df) == row_multiset(
        [
            (key, (min(component),), len(component))
            for component in components
            for key in component
        ]
    )


def test_parent_resolves_to_smallest_known_client_id_excluding_self(spark):
    rows = [
        ("a", "a"),
        ("a", "0"),
        ("a", "c"),
        ("a", "b"),
        ("b", None),
        ("c", "unknown"),
        (None, "a"),
    ]
    clients_df = create_local_df(spark, rows, "clientid string, parentclientid string")
    assert row_multiset(resolve_client_parents(clients_df)) == row_multiset(
        [("a", "b"), ("b", None), ("c", None)]
    )
