"""Iterative graph and matrix algorithms implemented with joins and aggregations.

Several steps are chained into one query plan, each reading the previous step once. The result is then
checkpointed to shared storage, which truncates the lineage and lets the job survive executor loss.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.broadcasts import BROADCAST_LIMIT_BYTES, broadcast_if_small
from tripmill.sources.scratch import checkpointed, checkpoint_with_metrics

_STEPS_PER_CHECKPOINT = 8

# Estimated size of a hash table row with two 64-bit node ids and a numeric value.
_EDGE_BYTES = 64


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Teleportation and dangling nodes distribute their mass uniformly, which scales all scores equally.
    That mass is therefore not tracked: ranks solve rank = 1 + damping * inflow and are normalised
    at the end. Iteration stops once no rank's relative change in a step exceeds ``tolerance``.

    A batch of steps leaves up to damping ** steps of the error. Travel is local, so much of the error
    decays at that slowest rate, and extrapolating after each batch speeds up convergence.
    """
    weight = F.col("weight")
    transition_prob = (
        damping * weight / F.sum(weight).over(Window.partitionBy("source"))
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Zero-probability self-loops keep every node, and its previous ranks, in each step's output.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    transitions = edges.select(
        "source", "target", transition_prob.alias("chance")
    ).union(self_loops)
    transitions = materialize_edges(transitions, broadcast_limit)

    rank = F.col("rank")
    is_self_loop = F.col("chance") == 0
    next_source = F.col("target").alias("source")
    rank_aggs = (
        (1 + F.sum(rank * F.col("chance"))).alias("rank"),
        F.max(F.when(is_self_loop, rank)).alias("previous"),
        F.max(F.when(is_self_loop, F.col("before_batch"))).alias("before_batch"),
    )
    unconverged_count = F.count_if(F.abs(rank - F.col("previous")) > tolerance * rank)
    decay = damping**_STEPS_PER_CHECKPOINT
    extrapolated_rank = (
        rank + decay / (2 - decay) * (rank - F.col("before_batch"))
        if decay < 0.5
        else rank
    )
    ranks = checkpointed(
        nodes.selectExpr("node AS source", "1D AS rank", "1D AS before_batch")
    )
    unconverged = True
    while unconverged:
        ranks = ranks.withColumns(
            {"rank": extrapolated_rank, "before_batch": extrapolated_rank}
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = (
                ranks.join(transitions, "source").groupBy(next_source).agg(*rank_aggs)
            )
        ranks, (unconverged, total_rank) = checkpoint_with_metrics(
            ranks, unconverged_count, F.sum(rank)
        )
    return ranks.select(
        F.col("source").alias("node"), (rank / total_rank).alias("score")
    )


def shortest_paths(
    edges: DataFrame,
    start_nodes: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` from any start node, breaking ties by fewest ``hops``.

    ``edges`` has ``source``, ``target`` and a positive integer ``length``; ``start_nodes`` has one column.
    ``start`` identifies the path's start node. Only nodes that improved in the previous step are expanded.
    """
    network = materialize_edges(edges, broadcast_limit)
    distances = start_nodes.toDF("node").select(
        "node",
        F.lit(0).cast("bigint").alias("cost"),
        F.lit(0).alias("hops"),
        F.lit(True).alias("improved"),
        F.col("node").alias("start"),
    )
    is_frontier_edge = F.col("improved") & (F.col("node") == F.col("source"))
    current_and_extended_paths = F.expr(
        "stack(2, node, cost, hops, false, start, target, cost + length, hops + 1, true, start)"
    ).alias(*distances.columns)
    best_path = F.min(F.struct("cost", "hops", "improved", "start")).alias("best")
    improving = True
    while improving:
        for _ in range(_STEPS_PER_CHECKPOINT // 2):
            candidates = distances.join(network, is_frontier_edge, "left").select(
                current_and_extended_paths
            )
            distances = (
                candidates.dropna(subset="node")
                .groupBy("node")
                .agg(best_path)
                .select("node", "best.*")
            )
        distances, (improving,) = checkpoint_with_metrics(
            distances, F.count_if("improved")
        )
    return distances.drop("improved")


def fit_proportionally(
    cells: DataFrame, value_col: str, targets: dict[str, str], iterations: int
) -> DataFrame:
    """Apply iterative proportional fitting to a sparse matrix.

    ``targets`` maps each axis column to the column with its target marginal total. Each iteration scales ``value_col``
    along each axis in turn; cells that sum to 0 stay 0. Each window partition holds one matrix row or column.
    """
    value = F.col(value_col)
    scaling_exprs = [
        F.zeroifnull(
            value
            * F.try_divide(F.col(target), F.sum(value).over(Window.partitionBy(axis)))
        )
        for axis, target in targets.items()
    ]
    for step, scaled_value in enumerate(scaling_exprs * iterations):
        if step % _STEPS_PER_CHECKPOINT == 0:
            cells = checkpointed(cells)
        cells = cells.withColumn(value_col, scaled_value)
    return cells


def materialize_edges(
    edges: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint the edges and add a broadcast hint if their estimated size is within the limit."""
    edges, (edge_count,) = checkpoint_with_metrics(edges, F.count("*"))
    return broadcast_if_small(edges, edge_count * _EDGE_BYTES, broadcast_limit)
