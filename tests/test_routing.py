"""Tests for shortest paths, flow assignment and route repair against reference Dijkstra and held-out routes."""

import heapq
import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_tuples
from tests.samples import create_df, make_leg, route, trip, write_tables
from tripmill.functions import routes
from tripmill.functions.parsing_sql import (
    normalise_label,
    unnest_legs,
    is_valid_position,
)
from tripmill.models import route_repair
from tripmill.operators.routing import (
    assign_flows,
    build_shortest_path_trees,
    compute_shortest_path_costs,
    trace_paths,
)
from tripmill.plans.assignment import car_traffic_assignment
from tripmill.plans.trips_sql import WEIGHTED_TRIPS
from tripmill.sources.feeds import Feeds, Inputs

EDGE_SCHEMA = "source bigint, target bigint, length bigint"


def dijkstra(edges: list[tuple]):
    """Return a function that maps an origin to each reachable node's minimum cost and shortest path count."""
    adjacency = defaultdict(list)
    for source, target, length, *_ in edges:
        adjacency[source].append((target, length))

    @cache
    def search_from(origin: int) -> dict[int, tuple[int, int]]:
        best, queue = {origin: (0, 1)}, [(0, origin)]
        while queue:
            cost, node = heapq.heappop(queue)
            for target, length in adjacency[node] if cost == best[node][0] else ():
                known_cost, path_count = best.get(target, (math.inf, 0))
                if cost + length < known_cost:
                    heapq.heappush(queue, (cost + length, target))
                if cost + length <= known_cost:
                    best[target] = cost + length, best[node][1] + path_count * (
                        cost + length == known_cost
                    )
        return best

    return search_from


def test_shortest_path_search_stops_at_destination_or_radius(spark):
    rng = random.Random(1)
    edges = [(a, b, rng.randint(1, 9)) for a, b in pairwise(range(30))] + [
        (0, 29, 999),
        (40, 41, 1),
    ]
    edges += [
        (rng.randrange(8), rng.randrange(8), rng.randint(1, 9)) for _ in range(12)
    ]
    edges += [(b, a, length) for a, b, length in edges]
    goals = [
        (0, 29, None),
        (0, 3, 5),
        (9, None, 17),
        (5, 5, None),
        (40, 0, None),
        (77, 77, 3),
    ]
    search_from = dijkstra(edges)
    max_costs = {0: search_from(0)[29][0], 9: 17, 5: 0, 40: math.inf, 77: 3}

    network_df = create_df(spark, EDGE_SCHEMA, edges).withColumn(
        "way", F.array("source", "target", "length")
    )
    goals_df = create_df(
        spark, "origin bigint, destination bigint, radius bigint", goals
    )
    costs_df = compute_shortest_path_costs(network_df, goals_df)
    expected = [
        (a, b, cost)
        for a in max_costs
        for b, (cost, _) in search_from(a).items()
        if cost <= max_costs[a]
    ]
    assert_same_rows(collect_sorted_tuples(costs_df), expected)
    paths = {
        (a, b): path
        for a, b, path in collect_sorted_tuples(
            trace_paths(
                build_shortest_path_trees(costs_df, network_df), goals_df, "way"
            )
        )
    }
    sources, targets, lengths = zip(*paths[0, 29])
    assert (
        (*sources, 29) == (0, *targets)
        and sum(lengths) == max_costs[0]
        and paths[5, 5] == []
    )


def test_demand_is_split_evenly_per_path_not_per_junction(spark):
    flows = {
        (1, 2, 1): 6.0,
        (1, 3, 1): 3.0,
        (2, 4, 2): 3.0,
        (2, 5, 1): 3.0,
        (5, 4, 1): 3.0,
        (3, 4, 2): 3.0,
    }
    demand_df = create_df(
        spark,
        "origin bigint, destination bigint, amount int",
        [(1, 4, 9), (2, 2, 5), (4, 1, 7)],
    )
    result_df = assign_flows(
        create_df(spark, EDGE_SCHEMA, [*flows, (1, 4, 4)]), demand_df
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(*edge, flow) for edge, flow in flows.items()],
    )


def test_broadcast_and_joined_networks_give_the_same_costs_and_flows(spark):
    rng = random.Random(2)
    edges = [
        (a, a + step, rng.randint(1, 2)) for a in range(12) for step in (1, 1, 3)
    ] + [(40, 41, 1)]
    network_df = create_df(
        spark, EDGE_SCHEMA, edges + [(b, a, length) for a, b, length in edges]
    )
    od_pairs = [
        (0, 14, 7),
        (0, 14, 2),
        (0, 5, 1),
        (9, 2, 3),
        (4, 4, 5),
        (40, 0, 1),
        (77, 1, 1),
        (None, 1, 1),
    ]
    demand_df = create_df(
        spark, "origin bigint, destination bigint, amount int", od_pairs
    )
    goals_df = demand_df.withColumnRenamed("amount", "radius")
    assert_same_rows(
        collect_sorted_tuples(compute_shortest_path_costs(network_df, goals_df)),
        collect_sorted_tuples(
            compute_shortest_path_costs(network_df, goals_df, broadcast_ways=0)
        ),
    )
    assert_same_rows(
        collect_sorted_tuples(assign_flows(network_df, demand_df)),
        collect_sorted_tuples(assign_flows(network_df, demand_df, broadcast_ways=0)),
    )


def test_long_path_in_small_network_runs_few_spark_jobs(spark):
    edges = [(a, b, 1) for a, b in pairwise(range(200))]
    sc = spark.sparkContext
    demand_df = create_df(
        spark, "origin bigint, destination bigint, amount int", [(0, 199, 3)]
    )
    sc.setLocalProperty("spark.jobGroup.id", "long path")
    try:
        actual = collect_sorted_tuples(
            assign_flows(create_df(spark, EDGE_SCHEMA, edges), demand_df)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(actual, [(*edge, 3.0) for edge in edges])
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("long path")) < 15


def test_car_traffic_assignment(spark, root):
    conn = connect_duckdb(root)
    car_links = conn.sql("""
        SELECT from_node, to_node, length_m, link_id FROM network_links
        WHERE 'CAR' IN modes AND length_m > 0
            AND from_node IN (SELECT node_id FROM network_nodes) AND to_node IN (SELECT node_id FROM network_nodes)
    """).fetchall()
    edges = [
        edge
        for a, b, length, link in car_links
        for edge in ((a, b, length, link, "1"), (b, a, length, link, "-1"))
    ]
    search_from = dijkstra(edges)
    incoming_edges = defaultdict(list)
    for edge in edges:
        incoming_edges[edge[1]].append(edge)
    nodes = conn.sql(
        f"FROM network_nodes WHERE {is_valid_position('lon', 'lat')} ORDER BY node_id"
    ).fetchall()
    node_ids, lons, lats = map(
        np.array, zip(*(node for node in nodes if node[0] in incoming_edges))
    )

    def find_nearest_node(lon: float, lat: float) -> int:
        hav_lon = np.sin(np.radians(lons - lon) / 2) ** 2
        hav_lat = np.sin(np.radians(lats - lat) / 2) ** 2
        return node_ids[
            np.argmin(
                hav_lat
                + hav_lon * np.cos(np.radians(lats)) * math.cos(math.radians(lat))
            )
        ]

    legs = conn.sql(f"""
        SELECT weight, leg.* FROM {unnest_legs(WEIGHTED_TRIPS)} WHERE {normalise_label("leg.mode")} = 'CAR'
            AND {is_valid_position("leg.start_lon", "leg.start_lat")} AND {is_valid_position("leg.end_lon", "leg.end_lat")}
    """).fetchall()
    assigned, observed = defaultdict(float), Counter()
    for weight, route_taken, _, *endpoints in legs:
        best = search_from(find_nearest_node(*endpoints[:2]))
        destination = find_nearest_node(*endpoints[2:])
        if destination not in best:
            continue
        for token in (route_taken or "").split("->"):
            observed[tuple(token.split("/")[:2])] += weight
        shares = [(destination, weight)]
        for node, share in shares:
            for source, _, length, link, direction in incoming_edges[node]:
                if best[source][0] + length == best[node][0]:
                    shares.append((source, share * best[source][1] / best[node][1]))
                    assigned[link, direction] += shares[-1][1]
    expected = [
        (link, direction, assigned[link, direction], observed[direction, link])
        for *_, link, direction in edges
    ]
    assert_same_rows(
        collect_sorted_tuples(car_traffic_assignment(spark, root)), expected
    )


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory) -> dict[str, tuple]:
    """Return the repair result for each agent's single damaged leg. Agent IDs name the test cases."""
    west = (150.0, -33.0)
    middle = (150.02, -33.0)
    east = (150.04, -33.0)
    shore = (140.0, -30.0)
    inland = (140.0, -28.0)
    other_shore = (140.01, -30.0)
    detour_start = (145.0, -35.0)
    detour_end = (145.01, -35.0)
    observed_legs = [
        make_leg(route("A", "B", "C"), start=west, end=(150.03, -33.0)),
        make_leg(route("C", "D"), start=middle, end=east),
        make_leg(route("out", metres=222_000), start=shore, end=inland),
        make_leg(
            route("back", metres=222_000), "BUS", start=(140.01, -28.0), end=other_shore
        ),
        make_leg(route("out", "unplaced", "unmeasured", "far", "back", metres="n/a")),
        make_leg(route("tunnel"), "TRAIN", start=shore, end=other_shore),
        make_leg(
            route("back", metres="n/a")
            + "->-"
            + route("tunnel")
            + "->"
            + route("out", metres="n/a"),
            None,
        ),
        make_leg(
            route("up", "short", "down"), start=(144.99, -35.0), end=(145.02, -35.0)
        ),
        make_leg(route("up", "long", "way", "down")),
    ]
    trips = [
        trip(agent_id="seen", links_info=observed_legs),
        trip(
            agent_id="listed",
            links_info=[make_leg(route("A")), make_leg(None)],
            list_of_links=["A", "B", "C"],
        ),
        trip(agent_id="routed", links_info=[make_leg("", start=west, end=east)]),
        trip(
            agent_id="continued",
            links_info=[make_leg(route("A") + "->1/B", start=west, end=east)],
        ),
        trip(
            agent_id="no such network",
            links_info=[make_leg(None, "FERRY", west, middle)],
        ),
        trip(
            agent_id="car around the bay",
            links_info=[make_leg(None, "CAR", shore, other_shore)],
        ),
        trip(
            agent_id="tram under the bay",
            links_info=[make_leg(None, "TRAM", shore, other_shore)],
        ),
        trip(
            agent_id="detour",
            links_info=[make_leg(None, "CAR", detour_start, detour_end)],
            distance=200.0,
        ),
        trip(
            agent_id="no start",
            links_info=[make_leg(None, "CAR", end=east)],
            distance=200.0,
        ),
    ]
    root_without_network = write_tables(
        tmp_path_factory.mktemp("routes"), trips=trips + trips
    )
    repaired_df = route_repair.route_gap_repair(spark, root_without_network).withColumn(
        "distance", F.round("distance")
    )
    rows = collect_sorted_tuples(
        repaired_df, "agent_id", "damage", "method", "length_fits", "links", "distance"
    )
    assert len(rows) == len(trips) - 1
    return {agent_id: tuple(fields) for agent_id, *fields in rows}


def test_route_repair_methods(repaired):
    assert repaired["listed"] == ("missing", "link_list", None, ["B", "C"], 200.0)
    assert repaired["routed"] == (
        "missing",
        "network",
        False,
        ["A", "B", "C", "D"],
        400.0,
    )
    assert repaired["continued"] == (
        "cut_off",
        "network",
        False,
        ["A", "B", "C", "D"],
        400.0,
    )
    assert repaired["no such network"] == ("missing", "none", None, [], 1865.0)


def test_car_detours_via_links_without_coordinates_instead_of_using_rail(repaired):
    assert repaired["car around the bay"][3] == [
        "out",
        "unplaced",
        "unmeasured",
        "far",
        "back",
    ]
    assert repaired["tram under the bay"][3] == ["tunnel"]


def test_reported_distance_selects_longer_path_or_infers_missing_endpoint(repaired):
    assert repaired["detour"][2:] == (True, ["long", "way"], 200.0)
    assert repaired["no start"][2:] == (True, ["C", "D"], 200.0)


def test_held_out_routes_of_every_mode_are_mostly_recovered_from_network(
    spark, tables, tmp_path
):
    trips_df = Feeds(spark, tables).read("trips")
    is_held_out = (F.second("start_time") < 8) & (F.size("links_info") > 0)
    middle_index = F.floor(F.size("links_info") / 2).cast("int")

    def mask_route(leg: Column, index: Column) -> Column:
        return F.when(
            is_held_out & (index == middle_index),
            leg.withField("route_taken", F.lit("")),
        ).otherwise(leg)

    masked_legs = F.transform("links_info", mask_route)
    masked_df = trips_df.withColumns(
        {
            "links_info": masked_legs,
            "list_of_links": F.when(~is_held_out, F.col("list_of_links")),
        }
    )
    true_route = F.get("links_info", middle_index)["route_taken"]
    ground_truth_df = trips_df.where(is_held_out).select(
        "agent_id",
        "start_time",
        (middle_index + 1).alias("leg_no"),
        routes.extract_links(routes.route_tokens(true_route)).alias("true_links"),
        routes.route_metres(true_route).alias("stated"),
    )
    masked_df.write.parquet(f"{tmp_path}/trips.parquet")
    repaired_df = route_repair.route_gap_repair(
        spark, Inputs(tables, {"trips": f"{tmp_path}/trips.parquet"})
    )
    eval_pdf = (
        repaired_df.join(ground_truth_df.dropna(), ["agent_id", "start_time", "leg_no"])
        .toArrow()
        .to_pandas()
    )
    pairs = zip(eval_pdf.links, eval_pdf.true_links)
    eval_pdf["recovered"] = [
        len({*actual} & {*expected}) / len({*actual, *expected, ""})
        for actual, expected in pairs
    ]
    eval_pdf["routed"], eval_pdf["error"] = eval_pdf.method == "network", abs(
        eval_pdf.distance / eval_pdf.stated - 1
    )
    aggregations = {
        "leg_no": "size",
        "routed": "mean",
        "recovered": "mean",
        "error": "median",
    }
    by_mode = eval_pdf.groupby("travel_mode").agg(aggregations)
    assert (
        set(by_mode.index) == {"WALK", "CYCLE", "CAR", "BUS", "TRAIN", "TRAM"}
        and by_mode.leg_no["CAR"] > 100
    )
    assert by_mode.routed.min() > 0.85
    assert by_mode.recovered["CAR"] > 0.5 and by_mode.error["CAR"] < 0.15
