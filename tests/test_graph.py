"""Test graph traversal and batch packing against sequential reference implementations."""

import random
from itertools import accumulate

import pytest

from syncframe.operators import graph
from syncframe.operators.packing import pack_in_order
from tests.snapshots import collect_tuples


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrame materialized by each iteration of a graph operator."""
    saved_dfs, save_measured = [], graph.save_measured

    def record_save(rows, **aggregates):
        saved_dfs.append(rows)
        return save_measured(rows, **aggregates)

    monkeypatch.setattr(graph, "save_measured", record_save)
    return saved_dfs


def make_shuffled_chain(length):
    nodes = random.Random(5).sample(range(length + 1), length + 1)
    return nodes, list(zip(nodes[1:], nodes))


def test_find_roots_resolves_deep_chain_in_few_iterations(spark, passes):
    nodes, chain_edges = make_shuffled_chain(3000)
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    roots_df = graph.find_roots(
        spark.createDataFrame(chain_edges + cycle_edges, "node long, parent long")
    )
    expected = {
        (node, nodes[0], depth, False) for depth, node in enumerate(nodes) if depth
    }
    expected |= {(node, None, None, True) for node, _ in cycle_edges}
    assert set(collect_tuples(roots_df, "node", "root", "depth", "in_loop")) == expected
    assert len(passes) <= 14


def test_connected_components_on_chain_star_and_random_edges(spark):
    random_node = random.Random(7).randrange
    edges = make_shuffled_chain(200)[1] + [(999, leaf) for leaf in range(300, 600)]
    edges += [(random_node(1000, 1200), random_node(1000, 1200)) for _ in range(150)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert set(collect_tuples(components_df, "node", "component")) == {
        i for i in labels.items() if i[0] != i[1]
    }


def test_find_nearest_origins_resolves_deep_chain_in_few_iterations(spark, passes):
    nodes, chain_edges = make_shuffled_chain(1000)
    branch_edge = (nodes[700], -1, 1)
    edges = [(*edge, 0) for edge in chain_edges] + [
        branch_edge,
        (-7, -8, 0),
        (-8, -7, 0),
    ]
    origins_df = graph.find_nearest_origins(
        spark.createDataFrame(
            [(nodes[0], "start"), (-1, "side")], "node long, origin string"
        ),
        spark.createDataFrame(edges, "node long, target long, rank int"),
    )
    expected = {(node, hops, "start") for hops, node in enumerate(nodes[:700])}
    expected |= {(node, hops, "side") for hops, node in enumerate([-1, *nodes[700:]])}
    assert set(collect_tuples(origins_df, "node", "hops", "origin")) == expected
    assert len(passes) <= 20


@pytest.mark.parametrize(
    ("choices", "count", "budget"),
    [
        ([1, 2, 3, 9], 400, 10),
        ([5], 64, 10),
        ([6], 33, 10),
        ([1, 1, 1, 500], 40, 10),
        ([3], 1, 10),
    ],
    ids=["mixed", "exact fits", "one each", "heavier than the budget", "single row"],
)
def test_batch_packing_matches_sequential_next_fit(spark, choices, count, budget):
    weights = random.Random(11).choices(choices, k=count)
    batches = [[]]
    for queue_pos, weight in enumerate(weights, 1):
        if sum(w for _, w in batches[-1]) + weight > max(budget, *weights):
            batches.append([])
        batches[-1].append((queue_pos, weight))
    expected = {
        (queue_pos, batch_no, batch_pos, sum(w for _, w in batch))
        for batch_no, batch in enumerate(batches, 1)
        for batch_pos, (queue_pos, _) in enumerate(batch, 1)
    }
    rows = list(zip(range(1, count + 1), weights, accumulate(weights)))
    queue_df = spark.createDataFrame(
        rows, "queue_pos long, weight long, running_weight long"
    )
    packed_df = pack_in_order(queue_df, budget)
    actual = collect_tuples(
        packed_df, "queue_pos", "batch_no", "batch_pos", "batch_weight"
    )
    assert actual == sorted(expected, key=repr)
