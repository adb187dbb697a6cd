"""Tests for graph operators and network queries against Python reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_tuples
from tests.networks_sql import MONTHLY_SA3_FLOWS, SA2_MOVES, UNIT_MOVES
from tests.samples import create_df
from tripmill.functions.parsing_sql import unnest_legs
from tripmill.operators.communities import refine_communities
from tripmill.operators.components import connected_components
from tripmill.operators.graphs import page_rank, shortest_paths
from tripmill.operators.similarity import find_best_matches
from tripmill.plans import networks
from tripmill.session import changed_settings


def fetch(root: str, sql: str) -> list[tuple]:
    return connect_duckdb(root).sql(sql).fetchall()


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as they would at scale."""
    return changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def flood_fill(edges) -> list[tuple]:
    """Return each node with the minimum node ID and size of its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    assignments = {}
    for min_node in sorted(adjacency):
        component, frontier = set(), {min_node} - assignments.keys()
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        assignments |= {node: (node, min_node, len(component)) for node in component}
    return list(assignments.values())


def stationary_distribution(edges: list[tuple]) -> dict:
    """Solve for the stationary distribution of the PageRank random walk, with explicit teleportation."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: n for n, node in enumerate(nodes)}
    counts = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        counts[node_index[a], node_index[b]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transitions = 0.85 * counts / counts.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, probabilities))


def modularity(adjacency: np.ndarray, labels: list) -> float:
    membership = np.equal.outer(labels, sorted(set(labels))).astype(float)
    mixing_matrix = membership.T @ adjacency @ membership / adjacency.sum()
    return np.trace(mixing_matrix) - (mixing_matrix.sum(axis=0) ** 2).sum()


def assert_local_optimum(
    edges: list[tuple], communities: dict, initial_communities: dict, tolerance: float
) -> None:
    nodes = sorted(communities)
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adjacency[nodes.index(a), nodes.index(b)] += 1
    adjacency += adjacency.T
    labels = [communities[node] for node in nodes]
    final_modularity = modularity(adjacency, labels)
    assert (
        final_modularity
        >= modularity(adjacency, [initial_communities[node] for node in nodes]) - 1e-12
    )
    assert all(label == nodes[labels.index(label)] for label in labels)
    for n, candidate in product(range(len(nodes)), {*labels, "new"}):
        assert (
            modularity(adjacency, [*labels[:n], candidate, *labels[n + 1 :]])
            <= final_modularity + tolerance
        )
    for a, b in combinations(set(labels), 2):
        assert (
            modularity(adjacency, [a if label == b else label for label in labels])
            <= final_modularity + tolerance
        )


def test_connected_components_handles_long_chain_and_hub_across_partitions(spark):
    nodes = random.Random(1).sample(range(2**62), 4000)
    edges = [
        *pairwise(nodes[:2500]),
        *((nodes[2500], leaf) for leaf in nodes[2501:3999]),
        (nodes[-1],) * 2,
    ]
    with disable_partition_coalescing(spark):
        actual = collect_sorted_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    assert_same_rows(actual, flood_fill(edges))


def test_connected_components_converges_when_split_hub_is_not_min_node(spark):
    edges_df = spark.range(2, 20_000, numPartitions=8).select(
        F.abs(F.xxhash64("id")), F.lit(1).cast("bigint")
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    with disable_partition_coalescing(spark), changed_settings(
        spark, small_partition_conf
    ):
        components_df = connected_components(
            edges_df.union(create_df(spark, "a bigint, b bigint", [(1, 0)]))
        )
    assert collect_sorted_tuples(components_df.drop("node").distinct()) == [(0, 20_000)]


def test_communities_reach_local_optimum_across_partitions(spark):
    rng = random.Random(2)
    pairs = [
        (f"{cluster}{rng.randrange(6)}", f"{cluster}{rng.randrange(6)}")
        for cluster in "abcd" * 40
    ]
    pairs = [
        (a, b) for a, b in pairs + [("a0", "b0"), ("b1", "c1"), ("c2", "d2")] if a != b
    ]
    weights = Counter(pairs + [(b, a) for a, b in pairs])
    degrees = Counter(node for pair in pairs for node in pair)
    initial_communities = {node: node[1] for node in degrees}
    edges = [(*pair, weight) for pair, weight in weights.items()]
    nodes = [
        (node, degree, initial_communities[node]) for node, degree in degrees.items()
    ]
    edges_df = create_df(spark, "node string, neighbour string, weight bigint", edges)
    nodes_df = create_df(spark, "node string, degree bigint, community string", nodes)
    with disable_partition_coalescing(spark):
        communities = dict(
            collect_sorted_tuples(
                refine_communities(edges_df, nodes_df, 1e-4), "node", "community"
            )
        )
    assert_local_optimum(pairs, communities, initial_communities, 1e-4)


def test_page_rank_handles_cycle_and_dangling_node_without_broadcast(spark):
    moves = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 1), (4, 5)]
    edges = [(*move, count) for move, count in Counter(moves).items()]
    scores_df = page_rank(
        create_df(spark, "source bigint, target bigint, weight bigint", edges),
        broadcast_limit=0,
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        stationary_distribution(moves), rel=1e-7
    )


def test_shortest_paths_break_cost_ties_by_hop_count(spark):
    chain_edges = [(n, n + 1, 1) for n in range(10)]
    extra_edges = [(0, 3, 3), (0, 10, 11), (11, 0, 1)]
    edges_df = create_df(
        spark, "source bigint, target bigint, length bigint", chain_edges + extra_edges
    )
    paths_df = shortest_paths(
        edges_df, create_df(spark, "node bigint", [(0,)]), broadcast_limit=0
    )
    assert_same_rows(
        collect_sorted_tuples(paths_df),
        [(n, n, n if n < 3 else n - 2, 0) for n in range(11)],
    )


def test_matching_has_full_recall_when_a_third_of_sets_are_similar(spark):
    items = [
        (owner, item) for owner in range(200) for item in [*range(12), 1000 + owner]
    ]
    items += [
        (owner, owner * 100 + item) for owner in range(200, 600) for item in range(5)
    ]
    matches_df = find_best_matches(
        create_df(spark, "owner int, item int", items), 0.3, rows_per_task=20
    )
    assert_same_rows(
        collect_sorted_tuples(matches_df, "owner", "similarity"),
        [(owner, 12 / 14) for owner in range(200)],
    )


def test_matches_do_not_depend_on_how_buckets_are_split(spark):
    rng = random.Random(3)
    items_df = create_df(
        spark,
        "owner int, item int",
        [(n, rng.randrange(25)) for n in range(300) for _ in range(9)],
    )
    with disable_partition_coalescing(spark):
        split_matches = collect_sorted_tuples(
            find_best_matches(items_df, 0.3, orderings=18, rows_per_task=3)
        )
    assert split_matches == collect_sorted_tuples(
        find_best_matches(items_df, 0.3, orderings=18)
    )


def test_unit_flow_rank(spark, root):
    edges = [(a, b) for a, b, _ in fetch(root, UNIT_MOVES)]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    actual = {
        unit: tuple(metrics)
        for unit, *metrics in collect_sorted_tuples(
            networks.unit_flow_rank(spark, root)
        )
    }
    assert actual == {
        unit: (out_degree[unit], in_degree[unit], pytest.approx(score, rel=1e-7))
        for unit, score in stationary_distribution(edges).items()
    }


def test_hub_travel_times(spark, root):
    travel_times = defaultdict(lambda: defaultdict(list))
    for a, b, seconds in fetch(root, f"{UNIT_MOVES} AND took >= 1 ORDER BY took"):
        travel_times[a][b].append(seconds)
    hub = min(
        travel_times,
        key=lambda unit: (-sum(map(len, travel_times[unit].values())), unit),
    )
    settled, queue = {}, [(0, 0, hub)]
    while queue:
        cost, hops, unit = heapq.heappop(queue)
        if unit not in settled:
            settled[unit] = (unit, hub, cost, hops)
            for neighbour, seconds in travel_times[unit].items():
                heapq.heappush(
                    queue,
                    (cost + seconds[(len(seconds) - 1) // 2], hops + 1, neighbour),
                )
    assert_same_rows(
        collect_sorted_tuples(networks.hub_travel_times(spark, root)), settled.values()
    )


def test_link_network_components(spark, root):
    edges = []
    for (route,) in fetch(root, f"SELECT leg.route_taken FROM {unnest_legs('trips')}"):
        links = [f"{token}/".split("/")[1] for token in (route or "").split("->")]
        edges += [(a, b) for a, b in [*pairwise(links), *zip(links, links)] if a and b]
    assert_same_rows(
        collect_sorted_tuples(networks.link_network_components(spark, root)),
        flood_fill(edges),
    )


def test_travel_regions(spark, root):
    pairs = fetch(root, SA2_MOVES)
    rows = collect_sorted_tuples(networks.travel_regions(spark, root))
    assert_same_rows(
        [row[:2] for row in rows],
        Counter(zone for pair in pairs for zone in pair).items(),
    )
    regions = {zone: region for zone, _, region in rows}
    assert_local_optimum(pairs, regions, {zone: zone[:3] for zone in regions}, 1e-4)


def test_travel_regions_do_not_depend_on_partition_count(spark, tables):
    with disable_partition_coalescing(spark):
        partitioned_df = networks.travel_regions(spark, tables)
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_sorted_tuples(partitioned_df) == collect_sorted_tuples(
        networks.travel_regions(spark, tables)
    )


def test_od_matrix_balancing(spark, root):
    flows = fetch(root, MONTHLY_SA3_FLOWS)
    seed_matrix, target_matrix = (
        {(a, b): n for month, a, b, n in flows if month == flows[i][0]} for i in (0, -1)
    )

    def compute_marginals(matrix: dict, axis: int) -> Counter:
        totals = Counter()
        for pair, flow in matrix.items():
            totals[pair[axis]] += flow
        return totals

    matrix = dict(seed_matrix)
    for axis in (0, 1) * 20:
        current_totals, target_totals = compute_marginals(
            matrix, axis
        ), compute_marginals(target_matrix, axis)
        matrix = {
            pair: n * target_totals[pair[axis]] / (current_totals[pair[axis]] or 1)
            for pair, n in matrix.items()
        }
    expected = [(*pair, seed_matrix[pair], matrix[pair]) for pair in seed_matrix]
    assert_same_rows(
        collect_sorted_tuples(networks.od_matrix_balancing(spark, root)), expected
    )


def test_similar_route_agents(spark, root):
    links = defaultdict(set)
    for agent, link in fetch(root, "SELECT agent_id, unnest(list_of_links) FROM trips"):
        if agent is not None and link:
            links[agent].add(link)

    def jaccard_similarity(a: str, b: str) -> float:
        intersection_size = len(links[a] & links[b])
        return intersection_size / (len(links[a]) + len(links[b]) - intersection_size)

    actual_scores = {}
    for agent, size, match, match_size, score in collect_sorted_tuples(
        networks.similar_route_agents(spark, root)
    ):
        assert agent != match and agent not in actual_scores
        assert (size, match_size) == (len(links[agent]), len(links[match]))
        assert score == jaccard_similarity(agent, match) >= 0.3
        actual_scores[agent] = score
    best_scores = {
        a: max(jaccard_similarity(a, b) for b in links if b != a) for a in links
    }
    within_tolerance = [
        actual_scores.get(agent, 0) >= best - 0.1
        for agent, best in best_scores.items()
        if best >= 0.4
    ]
    assert np.mean(within_tolerance) >= 0.95
