"""Shortest paths between many pairs of nodes.

A network is an edge list of ways, each with a ``source``, a ``target`` and a positive integer ``length``. One
search runs per distinct origin. There is no fixed distance or iteration limit: a search terminates once all of
its goals are settled.

If the network's measured size is small enough, it is broadcast and the origins are distributed across tasks.
Otherwise, all searches advance together through iterative joins.

Searches do not store paths. Paths are reconstructed afterwards by pointer jumping over 1, 2, 4, ... ways, so
the number of passes is logarithmic in the hop count of the longest path.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.components import label_components
from tripmill.operators.graphs import materialize_edges
from tripmill.operators.origin_searches import (
    compute_costs_by_origin,
    compute_flows_by_origin,
)
from tripmill.sources.scratch import stored, store_with_metrics

_MAX_STEPS_PER_ROUND = 8
_UNREACHED_COST = 2**63 - 1

# Every Python worker holds a copy of the broadcast network, at about 200 bytes per way.
_MAX_BROADCAST_WAYS = 1_000_000


def compute_shortest_path_costs(
    ways: DataFrame, goals: DataFrame, broadcast_ways: int = _MAX_BROADCAST_WAYS
) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to every ``node`` no further away than its furthest goal.

    Each goal has an ``origin``, plus a ``destination`` to reach, a ``radius`` to cover, or both.
    """
    ways, num_ways = _assign_way_ids(ways.select("source", "target", "length"))
    if num_ways <= broadcast_ways:
        return stored(compute_costs_by_origin(ways, goals))
    network = materialize_edges(ways.drop("_way"))
    goals = stored(goals.distinct())
    cost = F.col("cost")
    zero_cost = F.lit(0).cast("bigint")
    reached = goals.select(
        "origin",
        F.col("origin").alias("node"),
        zero_cost.alias("cost"),
        F.lit(True).alias("open"),
    )
    is_frontier_edge = F.col("open") & (F.col("node") == F.col("source"))
    current_and_relaxed = F.inline(
        F.expr(
            "array((node, cost, false AS open), (target AS node, cost + length AS cost, true AS open))"
        )
    )
    min_cost_aggs = F.min(cost).alias("cost"), (
        ~F.min(F.when(~F.col("open"), cost)).eqNullSafe(F.min(cost))
    ).alias("open")
    round_results, num_active = [], True
    while num_active:
        # Most searches are short, so check for convergence more often in the early rounds.
        for _ in range(min(len(round_results) + 1, _MAX_STEPS_PER_ROUND)):
            candidates = reached.join(network, is_frontier_edge, "left").select(
                "origin", current_and_relaxed
            )
            reached = (
                candidates.dropna(subset="node")
                .groupBy("origin", "node")
                .agg(*min_cost_aggs)
            )
        reached = stored(reached)
        progress, (num_active,) = store_with_metrics(
            _get_search_progress(reached, goals), F.count_if("searching")
        )
        within_limit = reached.join(progress, "origin").filter(cost <= F.col("limit"))
        round_results.append(
            within_limit.filter("NOT searching").select("origin", "node", "cost")
        )
        reached = within_limit.filter("searching").select(reached.columns)
    return stored(reduce(DataFrame.union, round_results))


def build_shortcuts(ways: DataFrame) -> DataFrame:
    """Build minimum-length shortcut edges spanning one or two ways, halving the iterations a search needs.

    Intended for networks with low node degree, such as roads.
    """
    ways = ways.select("source", "target", "length")
    two_hop_paths = ways.toDF("source", "via", "first").join(
        ways.toDF("via", "target", "second"), "via"
    )
    candidates = ways.union(
        two_hop_paths.selectExpr("source", "target", "first + second")
    ).filter("source <> target")
    return candidates.groupBy("source", "target").agg(F.min("length").alias("length"))


def filter_connected_pairs(pairs: DataFrame, ways: DataFrame) -> DataFrame:
    """Keep the rows whose ``origin`` and ``destination`` are in the same connected component.

    A search for any other destination would traverse the origin's entire component without finding it.
    """
    components = label_components(ways.select("source", "target"))
    labelled_pairs = pairs.join(components.toDF("origin", "_piece"), "origin")
    return labelled_pairs.join(
        components.toDF("destination", "_piece"), ["destination", "_piece"]
    ).select(pairs.columns)


def find_predecessor_ways(costs: DataFrame, ways: DataFrame) -> DataFrame:
    """For each ``origin``, return the ways that are the last edge of a shortest path, with that path's ``cost``."""
    outgoing_ways = costs.withColumnRenamed("node", "source").join(ways, "source")
    candidates = outgoing_ways.withColumn("cost", F.col("cost") + F.col("length"))
    return candidates.join(
        costs.withColumnRenamed("node", "target"),
        ["origin", "target", "cost"],
        "left_semi",
    )


def build_shortest_path_trees(costs: DataFrame, ways: DataFrame) -> DataFrame:
    """Like ``find_predecessor_ways``, but break ties by taking the way that sorts first, leaving one path per node."""
    way = F.struct(*ways.drop("target").columns)
    trees = (
        find_predecessor_ways(costs, ways)
        .groupBy("origin", "target", "cost")
        .agg(F.min(way).alias("way"))
    )
    return stored(trees.select("origin", "target", "cost", "way.*"))


def trace_paths(trees: DataFrame, pairs: DataFrame, way_col: str) -> DataFrame:
    """Return each distinct ``origin`` and reached ``destination`` with its ``path`` of ordered ``way_col`` values."""
    od_pairs = pairs.select("origin", "destination").distinct()
    seeds = od_pairs.withColumns({"node": F.col("destination"), "amount": F.lit(1.0)})
    path_nodes = _propagate_amounts(
        seeds, _build_jump_tables(trees), "target", "source"
    ).withColumnRenamed("node", "target")
    sorted_ways = F.sort_array(
        F.collect_list(F.when(F.col("cost").isNotNull(), F.struct("cost", way_col)))
    )
    return (
        path_nodes.join(trees, ["origin", "target"], "left")
        .groupBy(od_pairs.columns)
        .agg(sorted_ways[way_col].alias("path"))
    )


def assign_flows(
    ways: DataFrame, demand: DataFrame, broadcast_ways: int = _MAX_BROADCAST_WAYS
) -> DataFrame:
    """Return the ``flow`` on each used way, splitting each pair's ``amount`` equally among its shortest paths.

    Paths are counted rather than enumerated (Brandes, 2001). The path count through a way is the count to its
    source times the count onward from its target. Each path carries its pair's amount divided by that pair's
    path count.
    """
    network, num_ways = _assign_way_ids(ways)
    if num_ways <= broadcast_ways:
        way_flows = network.join(compute_flows_by_origin(network, demand), "_way")
        return way_flows.groupBy(ways.columns).agg(F.sum("flow").alias("flow"))
    demand = stored(demand)
    goals = demand.select("origin", "destination", F.lit(0).alias("radius"))
    predecessor_ways = stored(
        find_predecessor_ways(
            compute_shortest_path_costs(
                build_shortcuts(build_shortcuts(ways)), goals, broadcast_ways
            ),
            ways,
        )
    )
    jump_tables = _build_jump_tables(predecessor_ways)
    origins = demand.select(
        "origin", F.col("origin").alias("node"), F.lit(1.0).alias("amount")
    ).distinct()
    path_counts = _propagate_amounts(
        origins, jump_tables, "source", "target"
    ).withColumnRenamed("amount", "paths")
    destination_demand = demand.withColumnRenamed("destination", "node").join(
        path_counts, ["origin", "node"]
    )
    flow_per_path = _propagate_amounts(
        destination_demand.selectExpr("origin", "node", "amount / paths AS amount"),
        jump_tables,
        "target",
        "source",
    )
    return (
        predecessor_ways.join(
            flow_per_path.withColumnRenamed("node", "target"), ["origin", "target"]
        )
        .join(path_counts.withColumnRenamed("node", "source"), ["origin", "source"])
        .groupBy(ways.columns)
        .agg(F.sum(F.col("paths") * F.col("amount")).alias("flow"))
    )


def _assign_way_ids(ways: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the ways with a unique ``_way`` ID and return them with their row count."""
    ways, (num_ways,) = store_with_metrics(
        ways.withColumn("_way", F.monotonically_increasing_id()), F.count("*")
    )
    return ways, num_ways


def _get_search_progress(reached: DataFrame, goals: DataFrame) -> DataFrame:
    """Return, per origin, the cost ``limit`` covering all its goals and whether any node below it is still open."""
    goal_costs = goals.withColumnRenamed("destination", "node").join(
        reached.drop("open"), ["origin", "node"], "left"
    )
    destination_cost = F.when(
        F.col("node").isNotNull(), F.coalesce("cost", F.lit(_UNREACHED_COST))
    )
    limits = goal_costs.select(
        "origin", F.greatest(destination_cost, "radius", F.lit(0)).alias("limit")
    )
    return (
        limits.unionByName(
            reached.filter("open").select("origin", "cost"), allowMissingColumns=True
        )
        .groupBy("origin")
        .agg(
            F.max("limit").alias("limit"),
            (F.min("cost") < F.max("limit")).eqNullSafe(True).alias("searching"),
        )
    )


def _build_jump_tables(predecessor_ways: DataFrame) -> list[DataFrame]:
    """Build one table per hop count (1, 2, 4, ...) with the number of source-to-target ``paths`` for each origin."""
    jump_tables = []
    jump_table = predecessor_ways.select(
        "origin", "source", "target", F.lit(1.0).alias("paths")
    )
    while True:
        path_counts = jump_table.groupBy("origin", "source", "target").agg(
            F.sum("paths").alias("paths")
        )
        jump_table, (num_rows,) = store_with_metrics(path_counts, F.count("*"))
        if not num_rows:
            return jump_tables
        jump_tables.append(jump_table)
        first_half = jump_table.toDF("origin", "source", "via", "paths")
        second_half = jump_table.toDF("origin", "via", "target", "onward")
        jump_table = first_half.join(second_half, ["origin", "via"]).withColumn(
            "paths", F.col("paths") * F.col("onward")
        )


def _propagate_amounts(
    amounts: DataFrame, jump_tables: Sequence[DataFrame], from_col: str, to_col: str
) -> DataFrame:
    """Add each ``node``'s ``amount`` to every node reachable from it, once per path between the two.

    Every hop count is a sum of distinct powers of two, so a path uses each jump table at most once.
    """
    keys = amounts.drop("amount").columns
    for jump_table in jump_tables:
        joined = amounts.withColumnRenamed("node", from_col).join(
            jump_table, ["origin", from_col]
        )
        propagated = joined.withColumns(
            {"node": F.col(to_col), "amount": F.col("amount") * F.col("paths")}
        )
        combined = amounts.union(propagated.select(amounts.columns))
        amounts = stored(combined.groupBy(keys).agg(F.sum("amount").alias("amount")))
    return amounts
