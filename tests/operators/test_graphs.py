import random
from itertools import pairwise

import pytest

from tallyfold.operators import graphs
from tests.support import LARGE_TABLE_CONF, assert_same_rows, create_df, settings


def follow_links(links, node):
    for hops in range(1, len(links) + 1):
        node = links[node]
        if node not in links:
            return node, hops
    return None, None


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def test_find_terminal_nodes_resolves_long_chains_and_returns_null_for_cycles(spark):
    rng = random.Random(2)
    links = dict(pairwise(rng.sample(range(1000, 2000), 300)))
    links |= {node: rng.randrange(230) for node in range(200)}
    links |= {-1: -2, -2: -3, -3: -1, -4: -3, -5: -6, -6: -5}
    terminal_nodes = graphs.find_terminal_nodes(
        create_df(spark, "node bigint, next bigint", links.items()), "node", "next"
    )
    assert_same_rows(
        terminal_nodes, [(node, *follow_links(links, node)) for node in links]
    )


GRAPH_SHAPES = {
    "sorted path": list(pairwise(range(400))),
    "shuffled path": list(pairwise(random.Random(3).sample(range(400), 400))),
    "star around the highest id": [(2**62 + 1, node) for node in range(-100, 100)],
    "sparse with loops": [
        tuple(random.Random(n).choices(range(300), k=2)) for n in range(170)
    ]
    + [(900, 900)],
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_components_spanning_partitions_converge_in_few_iterations(
    spark, monkeypatch, shape
):
    iterations = []
    original_condense = graphs._condense
    monkeypatch.setattr(
        graphs,
        "_condense",
        lambda edges: iterations.append(1) or original_condense(edges),
    )
    edges = random.Random(4).sample(GRAPH_SHAPES[shape], len(GRAPH_SHAPES[shape]))
    with settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            graphs.connected_components(create_df(spark, "a bigint, b bigint", edges)),
            reference_components(edges),
        )
    assert len(iterations) <= 12
