"""Shortest paths through a network that is small enough to be broadcast.

Requests are grouped and partitioned by origin. Each search then runs to completion within one task, with no
shuffle between steps. ``routing`` measures the network and decides when to use this strategy.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.operators.tasks import runs_in_tasks


def compute_costs_by_origin(edges: DataFrame, queries: DataFrame) -> DataFrame:
    """Compute the result of ``routing.compute_shortest_path_costs`` for edges with a numeric ``_way`` ID."""
    aggregations = F.collect_set("destination").alias("destinations"), F.greatest(
        F.max("radius"), F.lit(0)
    ).alias("radius")
    schema = queries.select(
        "origin", F.col("origin").alias("node"), F.lit(0).cast("bigint").alias("cost")
    ).schema
    return _map_by_origin(
        _compute_partition_costs, edges, queries, aggregations, schema
    )


def compute_flows_by_origin(edges: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute the partial ``flow`` on each used ``_way``, summed over the origins in each partition."""
    aggregations = [
        F.collect_list(
            F.struct("destination", F.col("amount").cast("double").alias("amount"))
        ).alias("amounts")
    ]
    return _map_by_origin(
        _compute_partition_flows,
        edges,
        demand.dropna(subset=["destination", "amount"]),
        aggregations,
        "_way bigint, flow double",
    )


def _map_by_origin(
    partition_func: Callable,
    edges: DataFrame,
    df: DataFrame,
    aggregations: Iterable[Column],
    schema: StructType | str,
) -> DataFrame:
    sc = edges.sparkSession.sparkContext
    network = sc.broadcast(
        edges.select("source", "target", "length", "_way").dropna().toArrow()
    )
    # Set the partition count explicitly: origins are small but compute-heavy, so AQE would coalesce too aggressively.
    partitioned_df = df.dropna(subset="origin").repartition(
        2 * sc.defaultParallelism, "origin"
    )
    return (
        partitioned_df.groupBy("origin")
        .agg(*aggregations)
        .mapInArrow(partial(partition_func, network), schema)
    )


@runs_in_tasks
def _compute_partition_costs(
    network: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    adjacency = None
    for batch in batches:
        adjacency = adjacency or _build_adjacency_list(network.value)
        node_type = batch["origin"].type
        for origin, destinations, radius in zip(*map(_to_python_values, batch.columns)):
            costs, _ = _run_dijkstra(adjacency, origin, destinations, radius)
            columns = (
                pa.array([origin] * len(costs), node_type),
                pa.array(list(costs), node_type),
                pa.array(costs.values()),
            )
            yield pa.record_batch(list(columns), ["origin", "node", "cost"])


@runs_in_tasks
def _compute_partition_flows(
    network: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate edge flows for the origins in a partition.

    A forward pass counts shortest paths. A backward pass splits each node's flow among its predecessor edges
    in proportion to their path counts.
    """
    adjacency, edge_flows = None, defaultdict(float)
    for batch in batches:
        adjacency = adjacency or _build_adjacency_list(network.value)
        for origin, amounts in zip(*map(_to_python_values, batch.columns)):
            node_flows, path_counts = defaultdict(float), {}
            for destination, amount in amounts:
                node_flows[destination] += amount
            costs, predecessors = _run_dijkstra(adjacency, origin, node_flows, 0)
            for node in costs:
                path_counts[node] = (
                    sum([path_counts[source] for source, _ in predecessors[node]]) or 1
                )
            for node in filter(node_flows.__contains__, reversed(costs)):
                for source, edge_id in predecessors[node]:
                    share = node_flows[node] * (path_counts[source] / path_counts[node])
                    edge_flows[edge_id] += share
                    node_flows[source] += share
    if edge_flows:
        yield pa.record_batch(
            {"_way": list(edge_flows), "flow": list(edge_flows.values())}
        )


def _run_dijkstra(
    adjacency: dict, origin, destinations: Iterable, radius: float
) -> tuple[dict, dict]:
    """Run Dijkstra's algorithm up to ``radius`` or the furthest destination, whichever is further.

    Return the node costs in ascending order and each node's shortest-path predecessor edges.
    """
    costs = {}
    tentative_costs = {origin: 0}
    predecessors = {origin: []}
    queue = [(0, origin)]
    remaining = set(destinations)
    while queue and (remaining or queue[0][0] <= radius):
        cost, node = heapq.heappop(queue)
        if node in costs:
            continue
        costs[node] = cost
        if node in remaining:
            remaining.remove(node)
            radius = max(radius, cost)
        for target, length, edge_id in adjacency.get(node, ()):
            new_cost = cost + length
            best_cost = tentative_costs.get(target, math.inf)
            if new_cost < best_cost:
                tentative_costs[target], predecessors[target] = new_cost, [
                    (node, edge_id)
                ]
                heapq.heappush(queue, (new_cost, target))
            elif new_cost == best_cost:
                predecessors[target].append((node, edge_id))
    return costs, predecessors


def _build_adjacency_list(network: pa.Table) -> dict:
    adjacency = defaultdict(list)
    for batch in network.to_batches():
        for edge in zip(*map(_to_python_values, batch.columns)):
            adjacency[edge[0]].append(edge[1:])
    return adjacency


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Structs become tuples so they can be used as hashable node IDs."""
    if pa.types.is_struct(column.type):
        return list(zip(*map(_to_python_values, column.flatten())))
    if pa.types.is_list(column.type):
        return [_to_python_values(items.values) for items in column]
    return column.to_pylist()
