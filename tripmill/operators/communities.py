"""Community detection on a weighted graph by local modularity optimisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.sources.scratch import stored, store_with_metrics


def refine_communities(
    edges: DataFrame, members: DataFrame, tolerance: float
) -> DataFrame:
    """Reassign ``members`` until no node move or community merge has a modularity gain above ``tolerance``.

    ``edges`` has ``node``, ``neighbour`` and an integer ``weight``, with one row per direction and no self-loops.
    ``members`` has ``node``, its weighted ``degree`` and its initial ``community``. The result has the
    same schema, with each community labelled by its minimum node id.

    Each iteration applies a batch of moves with a guaranteed combined gain, so modularity increases monotonically.
    The result is deterministic. Without self-loops, a node always gains more by joining some neighbouring
    community than by forming a singleton, so new communities need not be considered.
    """
    edges, (total_weight,) = store_with_metrics(edges, F.sum("weight"))
    window = Window.partitionBy("community")
    community_cols = {
        "community": F.min("node").over(window),
        "volume": F.sum("degree").over(window),
    }
    while True:
        members = stored(members.withColumns(community_cols))
        candidates = _find_candidate_moves(edges, members, total_weight).filter(
            F.col("gain") > tolerance
        )
        moves, (move_count,) = store_with_metrics(
            _select_compatible_moves(candidates, total_weight), F.count("*")
        )
        if not move_count:
            return members.drop("volume")
        merges = moves.filter("node IS NULL").select(
            F.col("own").alias("community"), F.col("other").alias("host")
        )
        members = (
            members.join(moves.select("node", "other"), "node", "left")
            .join(merges, "community", "left")
            .select(
                "node",
                "degree",
                F.coalesce("other", "host", "community").alias("community"),
            )
        )


def _find_candidate_moves(
    edges: DataFrame, members: DataFrame, total_weight: int | None
) -> DataFrame:
    """Find the highest-gain move for each ``node``, from its ``own`` community to an ``other`` one.

    A null node represents merging the whole community into one at least as large. ``moved`` is the degree transferred.
    """
    node_membership = members.toDF("node", "degree", "own", "own_volume")
    neighbour_membership = members.drop("degree").toDF(
        "neighbour", "other", "other_volume"
    )
    pair_cols = ["own", "own_volume", "other", "other_volume"]
    internal_weight = F.sum(
        F.when(F.col("own") == F.col("other"), F.col("weight")).otherwise(0)
    )
    is_merge = F.col("node").isNull()
    lost_weight = F.when(is_merge, 0).otherwise(
        internal_weight.over(Window.partitionBy("own", "node"))
    )
    expected_weight_delta = (
        F.col("moved") / total_weight * F.expr("other_volume - own_volume + moved")
    )
    gain = 2 * (F.col("weight") - F.col("lost") - expected_weight_delta) / total_weight
    return (
        edges.join(node_membership, "node")
        .join(neighbour_membership, "neighbour")
        .groupingSets(
            [pair_cols, [*pair_cols, "node", "degree"]], *pair_cols, "node", "degree"
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumns({"lost": lost_weight, "moved": F.coalesce("degree", "own_volume")})
        .filter(
            (F.col("own") != F.col("other"))
            & (~is_merge | F.expr("own_volume <= other_volume"))
        )
        .groupBy("own", "node", "moved")
        .agg(F.max(F.struct(gain.alias("gain"), "other")).alias("best"))
        .select("own", "node", "moved", "best.*")
    )


def _select_compatible_moves(
    candidates: DataFrame, total_weight: int | None
) -> DataFrame:
    """Select moves whose gain stays positive after all higher-ranked moves, always including the best one.

    A community's best move fixes its role: it only loses nodes, only receives them or only merges into another.
    Two moves that share a community can then reduce each other's gain by at most the product of their degrees.
    """
    source_role = F.when(F.col("node").isNull(), "joins").otherwise("gives")
    community_roles = F.stack(
        F.lit(2), "own", source_role, "other", F.lit("takes")
    ).alias("community", "role")
    gain_window = Window.partitionBy("community").orderBy(F.desc("gain"), "own", "node")
    preceding_window = gain_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        candidates.select("*", community_roles)
        .withColumn("agreed", F.col("role") == F.first("role").over(gain_window))
        .filter("agreed")
        .withColumn("ahead", F.zeroifnull(F.sum("moved").over(preceding_window)))
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("sides"), F.sum("ahead").alias("ahead"))
        .filter(
            (F.col("sides") == 2)
            & (
                F.col("gain")
                > 2 * (F.col("moved") / total_weight) * (F.col("ahead") / total_weight)
            )
        )
    )
