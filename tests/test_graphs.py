"""Compare graph algorithms with brute-force implementations on chains, hubs and random graphs."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from grantscope.primitives import graphs


def path(*nodes):
    return list(zip(nodes, nodes[1:]))


def random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPH_SHAPES = {
    "chain-between-rings": path(*range(70), 0)
    + path(*range(69, 130))
    + path(129, 130, 131, 129, 129),
    "hub-with-a-tail": [edge for spoke in range(1, 60) for edge in path(0, spoke, 0)]
    + path(*range(59, 100)),
    "random": random_edges(90, 110, seed=3) * 2,
}


@pytest.fixture(params=[GRAPH_SHAPES, {}], ids=["all shapes together", "empty"])
def pairs(request):
    return [
        (f"{shape}-{src}", f"{shape}-{dst}")
        for shape, edges in request.param.items()
        for src, dst in edges
    ]


def make_string_df(spark, columns, rows):
    schema = pa.schema([(name, pa.string()) for name in columns])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def shortest_path_lengths(edges):
    """Return the minimum hop count, at least one, from each node to every node reachable from it."""
    successors, distances = defaultdict(set), {}
    for src, dst in edges:
        successors[src].add(dst)
    for start in list(successors):
        frontier, hops = {start}, 0
        while frontier := {
            dst
            for src in frontier
            for dst in successors[src]
            if (start, dst) not in distances
        }:
            hops += 1
            distances.update({(start, dst): hops for dst in frontier})
    return distances


def reference_strong_components(edges):
    distances = shortest_path_lengths(edges)
    components = defaultdict(set)
    for src, dst in distances:
        if (dst, src) in distances:
            components[src].add(dst)
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_propagate_finds_shortest_paths(spark, pairs):
    edges_df = make_string_df(spark, ["src", "dst"], pairs)
    reachable_df = graphs.propagate(
        edges_df.selectExpr("src AS start", "dst AS node", "1 AS hops"),
        edges_df,
        per=["start"],
    )
    expected = sorted(
        (src, dst, hops) for (src, dst), hops in shortest_path_lengths(pairs).items()
    )
    assert collect_sorted_tuples(reachable_df, "start", "node", "hops") == expected


def test_cyclic_components(spark, pairs):
    components_df = graphs.cyclic_components(
        make_string_df(spark, ["src", "dst"], pairs)
    )
    assert collect_sorted_tuples(
        components_df, "node", "group_id", "group_size"
    ) == reference_strong_components(pairs)


def test_connected_components(spark, pairs):
    components_df = graphs.connected_components(
        make_string_df(spark, ["src", "dst"], pairs)
    )
    bidirectional_edges = [
        edge for src, dst in pairs if src != dst for edge in path(src, dst, src)
    ]
    assert collect_sorted_tuples(
        components_df, "node", "group_id", "group_size"
    ) == reference_strong_components(bidirectional_edges)


def test_page_rank_matches_reference_power_iteration(spark, pairs):
    edges = {(src, dst) for src, dst in pairs if src != dst}
    scores = {node: 1.0 for edge in edges for node in edge}
    targets = {
        node: [dst for src, dst in edges if src == node] or list(scores)
        for node in scores
    }
    for _ in range(7):
        contributions = dict.fromkeys(scores, 0.0)
        for node, score in scores.items():
            for target in targets[node]:
                contributions[target] += score / len(targets[node])
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    ranks_df = graphs.page_rank(
        make_string_df(spark, ["src", "dst"], pairs), iterations=7
    )
    assert dict(collect_sorted_tuples(ranks_df, "node", "score")) == pytest.approx(
        scores
    )


def test_find_chain_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(f"k{i}", f"k{i - 1}", f"p{i}") for i in range(1, 101)]
    cycles = [
        ("a", "b", "x"),
        ("b", "c", "x"),
        ("c", "a", "x"),
        ("behind", "a", "x"),
        ("self", "self", "x"),
    ]
    unrooted = [("first", None, None), ("second", "first", "x")]
    roots_df = graphs.find_chain_roots(
        make_string_df(spark, ["node", "parent", "payload"], chain + cycles + unrooted)
    )
    assert {
        row.node: (row.parent, row.payload, row.hops) for row in roots_df.collect()
    } == {
        **{f"k{i}": ("k0", "p1", i) for i in range(1, 101)},
        **{node: (None, None, None) for node, _, _ in cycles},
        "first": (None, None, 1),
        "second": (None, None, 2),
    }
    assert roots_df.count() == len(chain + cycles + unrooted)
