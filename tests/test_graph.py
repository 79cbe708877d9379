"""Tests comparing graph algorithms with a reference breadth-first search."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

from licentia.operators import graph
from licentia.operators.graph import connected_components, shortest_paths, star_edges
from tests.support import to_multiset, create_df


def shortest_path_lengths(edges: list[tuple]) -> dict[tuple, int]:
    """Return the shortest path length from each node to every other node reachable from it."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = {}
    for source in list(adjacency):
        visited, frontier, depth = {source}, {source}, 0
        while frontier:
            frontier, depth = {
                target for node in frontier for target in adjacency[node]
            } - visited, depth + 1
            visited |= frontier
            distances |= {(source, target): depth for target in frontier}
    return distances


def make_edge_case_graph() -> list[tuple[str, str]]:
    """Build a long shuffled chain, a hub with a cycle, a sparse random graph, a self-loop and a duplicate edge."""
    rng = Random(3)
    chain = pairwise(f"c{number}" for number in rng.sample(range(150), 150))
    hub = [(f"leaf{number}", "hub") for number in range(100)] + [
        ("hub", "é"),
        ("é", ""),
        ("", "hub"),
    ]
    random_edges = [
        (f"t{rng.randrange(90)}", f"t{rng.randrange(90)}") for _ in range(70)
    ]
    return [*chain, *hub, *random_edges, ("alone", "alone"), ("a", "b"), ("a", "b")]


def test_components_are_labeled_by_smallest_node(spark):
    edges = make_edge_case_graph()
    expected_labels = {}
    for node, other in shortest_path_lengths(edges + [edge[::-1] for edge in edges]):
        expected_labels[node] = min(expected_labels.get(node, node), other)
    components = connected_components(
        create_df(spark, "source string, target string", *edges)
    )
    assert to_multiset(components) == Counter(expected_labels.items())


def test_star_graph_converges_in_one_iteration(spark):
    edges = spark.range(1, 20_000).selectExpr("id AS source", "20000L AS target")
    with patch.object(
        graph, "_choose_names", wraps=graph._choose_names
    ) as choose_names_spy:
        assert to_multiset(connected_components(edges), "component") == {(1,): 20_000}
    assert choose_names_spy.call_count == 1


def test_shortest_paths_have_no_depth_limit_and_terminate_on_cycles(spark):
    edges = make_edge_case_graph()
    expected = Counter(
        (*endpoints, depth) for endpoints, depth in shortest_path_lengths(edges).items()
    )
    assert (
        to_multiset(
            shortest_paths(create_df(spark, "source string, target string", *edges))
        )
        == expected
    )


def test_star_edges_emits_one_edge_per_group_member(spark):
    members = create_df(
        spark,
        "node int, owner string",
        *((node, "many") for node in range(5, 1005)),
        (1, "single"),
    )
    assert to_multiset(star_edges(members, "node")) == Counter(
        (node, 5) for node in range(5, 1005)
    )
