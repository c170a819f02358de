"""Test the graph algorithms against sequential reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

from samefirm.operators import graph
from tests.comparing import rows


def test_connected_components_of_long_chain_star_cycle_and_random_edges(spark):
    rng = random.Random(5)
    chain = pairwise(range(300))
    cycle = pairwise([700, 701, 702, 700])
    edges = [*chain, *cycle, *[(999, leaf) for leaf in range(400, 700)]]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = graph.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert rows(components_df) == sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_find_roots_handles_deep_chains_and_cycles_of_any_length(spark):
    parents = dict(pairwise(range(131)))
    for start, length in ((200, 2), (210, 3), (220, 8)):
        parents.update({start + n: start + (n + 1) % length for n in range(length)})
    parents.update(pairwise([*range(300, 320), 211]))
    parents.update(dict.fromkeys(range(400, 450), 64))

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = graph.find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert rows(roots_df) == [
        (node, parents[node], *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_find_cycle_nodes_excludes_incoming_and_outgoing_chains(spark):
    edges = [
        *pairwise([1, 2, 3, 10, 11, 12, 10]),
        *pairwise([11, 20, 21]),
        (30, 30),
        (40, 41),
    ]
    cycle_nodes_df = graph.find_cycle_nodes(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert rows(cycle_nodes_df) == [(10,), (11,), (12,), (30,)]
