"""Test graph operators against reference algorithms, using chunks much smaller than the graph."""

import heapq
import random
from collections import defaultdict

from gustline.operators.graphs import connected_components, find_nearest_origins
from tests.rows import make_df, values


def test_connected_components_with_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-300, 0)] + [
        (1000, 1000 + n) for n in range(300)
    ]
    edges += [tuple(rng.choices(range(2**40, 2**40 + 500), k=2)) for _ in range(300)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    labels = values(
        connected_components(make_df(spark, "source long, target long", edges * 2), 50)
    )
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    assert len(labels) == len(component_by_node)
    assert set(map(frozenset, nodes_by_label.values())) == set(
        map(frozenset, component_by_node.values())
    )


def test_nearest_origins_with_ties_zero_weight_edges_and_unreachable_nodes(spark):
    rng = random.Random(2)
    edges = [
        (*rng.choices(range(120), k=2), rng.choice([0, 1, 1, 1])) for _ in range(330)
    ]
    origins = [(5, 9), (6, -3), (7, 4), (500, 1)]
    queue = [(0, origin, node) for node, origin in origins]
    expected = {}
    heapq.heapify(queue)
    while queue:
        distance, origin, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (node, distance, origin)
            for _, target, length in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (distance + length, origin, target))

    result = find_nearest_origins(
        make_df(spark, "source long, target long, length int", edges),
        make_df(spark, "node long, origin long", origins),
        chunk_edges=100,
    )
    assert len(expected) < 120
    assert values(result) == sorted(expected.values())
