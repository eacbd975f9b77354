"""Tests for connected components and subtree totals against plain Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from orderloom.operators.components import connected_components
from orderloom.operators.hierarchy import subtree_totals
from tests.builders import frame
from tests.comparison import assert_same_rows, to_tuples


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_handles_chains_stars_cycles_and_random_graph(spark):
    rng = Random(3)
    edges = [
        *pairwise(f"chain{i}" for i in range(400)),
        *(("hub", f"leaf{i}") for i in range(300)),
        *((f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)),
        *[("alone", "alone"), ("", " "), (" ", "")],
    ]
    actual = defaultdict(list)
    for node, component in to_tuples(
        connected_components(frame(spark, "a string, b string", edges))
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_subtree_totals_handles_deep_chains_cycles_and_unknown_parents(spark):
    rng = Random(4)
    parents = {
        node: node + 1 for node in range(70)
    }  # a chain that ends at an unknown parent
    parents |= {100 + i: 100 + (i + 1) % 37 for i in range(37)}  # a long cycle
    parents |= {200: 200, 201: 202, 202: 201, 203: None}
    parents |= {
        node: rng.choice([*parents, *range(300, 500)]) for node in range(300, 500)
    }
    amounts = {node: rng.randrange(100) for node in parents}

    totals = Counter()
    for node, amount in amounts.items():
        visited = set()
        while node in parents and node not in visited:
            visited.add(node)
            totals[node] += amount
            node = parents[node]

    nodes_df = frame(
        spark,
        "id bigint, boss bigint, amount bigint",
        [(*entry, amounts[entry[0]]) for entry in parents.items()],
    )
    expected = [(node, amount, totals[node]) for node, amount in amounts.items()]
    assert_same_rows(subtree_totals(nodes_df, "id", "boss", ["amount"]), expected)
