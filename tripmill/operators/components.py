"""Connected components of an undirected graph."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.hot_keys import splittable_join
from tripmill.operators.tasks import runs_in_tasks
from tripmill.sources.scratch import store_with_metrics

_EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the result of ``label_components`` with the ``size`` of each node's component."""
    labels = label_components(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return splittable_join(labels, sizes, ["component"]).select(
        "node", "component", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node id.

    ``edges`` has two non-null columns of the same type. Pass an isolated node as a self-loop.

    Each iteration shuffles edges to both endpoints, and every task contracts each of its local
    components to a star centred on the minimum node. This at least halves the length of every
    path, so the number of iterations is logarithmic in the graph's diameter.

    Spark may split a high-degree node's edges across many tasks, only one of which sees its minimum neighbour.
    So between iterations, pointer jumping replaces each of a node's centres with that centre's minimum centre.
    """
    links = edges.toDF("node", "component")
    both_directions = F.stack(F.lit(2), "node", "component", "component", "node").alias(
        *links.columns
    )
    while True:
        shuffled = links.select(both_directions).hint("rebalance", "node")
        centres = (
            shuffled.mapInPandas(_contract_batches_to_stars, shuffled.schema)
            .groupBy("node")
            .agg(F.collect_set("component"))
        )
        centres, (unresolved_count,) = store_with_metrics(
            centres.toDF("node", "centres"), F.count_if(F.size("centres") > 1)
        )
        labels = centres.select("node", F.array_min("centres").alias("component"))
        if not unresolved_count:
            return labels
        links = centres.select("node", F.explode("centres").alias("centre"))
        links = links.join(labels.withColumnRenamed("node", "centre"), "centre")


@runs_in_tasks
def _contract_batches_to_stars(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield contract_to_stars(pd.concat(chunk))
            chunk = []
    if chunk:
        yield contract_to_stars(pd.concat(chunk))


def contract_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the minimum node of its connected component within ``edges``."""
    codes, nodes = pd.factorize(
        pd.concat([edges["node"], edges["component"]]), sort=True
    )
    src, dst = np.split(codes, 2)
    parent = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pd.DataFrame({"node": nodes, "component": nodes[parent]})
