"""Infer the link network from observed routes: connectivity, modes and approximate positions.

Each mode group has its own network layer, containing the links on which any of its modes was observed.
A network map adds another layer per mode, which also includes links with no observed trips.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.geometry import great_circle_m, is_valid_position
from tripmill.functions.text import as_column, empty_to_null, normalise_label
from tripmill.operators.components import label_components
from tripmill.plans.assignment import find_access_nodes, build_routable_ways
from tripmill.plans.legs import explode_legs
from tripmill.sources.scratch import checkpointed, checkpoint_with_metrics

# Modes that share links. Any other mode has its own layer.
SHARED_LAYERS = {"road": ("CAR", "BUS", "CYCLE"), "rail": ("TRAIN", "TRAM")}

# Layer containing every link, used for legs of unknown mode.
WHOLE_NETWORK = "any"

# Endpoints are ignored as invalid if their distance exceeds the route length by more than this.
_POSITION_ERROR_M = 3000.0


class Network(NamedTuple):
    """Network links and their routing graph. A node is a junction within one layer.

    ``links`` has ``link_id`` and its mean ``metres``, null if never measured. ``ways`` has a directed edge from
    ``source`` to ``target`` for each link, direction and layer, with a ``length`` in centimetres that defaults
    to the median link length when unknown. ``sites`` has the nodes with a known position.
    """

    links: DataFrame
    ways: DataFrame
    sites: DataFrame


def get_mode_layer(mode: Column | str) -> Column:
    mode = empty_to_null(normalise_label(mode))
    shared_layer_cases = (
        F.when(mode.isin(*modes), layer) for layer, modes in SHARED_LAYERS.items()
    )
    return F.coalesce(*shared_layer_cases, mode, F.lit(WHOLE_NETWORK)).alias("layer")


def get_map_layer(mode: Column | str) -> Column:
    return F.concat(F.lit("map of "), mode).alias("layer")


def to_centimetres(metres: Column | str) -> Column:
    """Convert to integer centimetres so sums compare exactly. Null above about half the Earth's circumference."""
    return F.rint(as_column(metres) * 100).try_cast("int").cast("bigint")


def build_observed_network(trips: DataFrame) -> Network:
    """Build the network from the links observed in trips.

    Consecutive sub-legs connect two link endpoints, and each connected component of endpoints is a
    junction. A path may therefore include a turn that was never observed.
    """
    weight = F.col("weight")
    observations = checkpointed(
        _extract_junction_observations(trips)
        .groupBy("node", "other", "link_id", "layer")
        .agg(
            F.count("metres").alias("measured"),
            F.sum("metres").alias("metres"),
            F.sum(weight).alias("weight"),
            *(F.sum(weight * F.col(axis)).alias(axis) for axis in ("lon", "lat")),
        )
    )
    junctions = label_components(observations.select("node", "other"))
    links, (median_length,) = checkpoint_with_metrics(
        observations.dropna(subset="link_id")
        .groupBy("link_id")
        .agg(
            F.try_divide(F.sum("metres"), F.sum("measured")).alias("metres"),
            F.collect_set("layer").alias("seen"),
        ),
        F.median(to_centimetres("metres")),
    )
    edges = links.withColumn(
        "layer", F.explode(F.array_union("seen", F.lit([WHOLE_NETWORK])))
    )
    for endpoint in ("tail", "head"):
        edges = edges.withColumn(
            "node", _link_end_id(F.col("link_id"), F.lit(endpoint == "head"))
        )
        edges = edges.join(junctions.toDF("node", endpoint), "node")
    length = F.greatest(
        F.coalesce(to_centimetres("metres"), F.lit(median_length).cast("bigint")),
        F.lit(1),
    )
    ways = checkpointed(
        edges.selectExpr(
            "*",
            "stack(2, true, tail, head, false, head, tail) AS (forward, component, onward)",
        ).select(
            *("link_id", "layer", "forward", "component", length.alias("length")),
            F.xxhash64("layer", "component").alias("source"),
            F.xxhash64("layer", "onward").alias("target"),
        )
    )
    positions = (
        observations.dropna(subset="weight")
        .join(junctions, "node")
        .groupBy("component")
        .agg(
            *(
                F.round(F.sum(axis) / F.sum(weight), 7).alias(axis)
                for axis in ("lon", "lat")
            )
        )
    )
    sites = ways.join(positions, "component").select(
        "layer", F.col("source").alias("site"), "lon", "lat"
    )
    return Network(
        links.drop("seen"), ways.drop("component"), checkpointed(sites.distinct())
    )


def add_map_layers(network: Network, links: DataFrame, nodes: DataFrame) -> Network:
    """Add layers from ``network_links`` and ``network_nodes``. Observed link lengths override mapped ones."""
    ways = checkpointed(build_routable_ways(links, nodes))
    layer = get_map_layer("mode")
    source, target, site = (
        F.xxhash64(layer, name).alias(name) for name in ("source", "target", "site")
    )
    forward = (F.col("direction") == "1").alias("forward")
    length = (100 * F.col("length")).alias("length")
    lengths = network.links.join(
        ways.select("link_id", "length").distinct(), "link_id", "full"
    )
    return Network(
        lengths.select("link_id", F.coalesce("metres", "length").alias("metres")),
        network.ways.unionByName(
            ways.select("link_id", layer, forward, length, source, target)
        ),
        network.sites.unionByName(
            find_access_nodes(ways, nodes).select(layer, site, "lon", "lat")
        ),
    )


def _link_end_id(link: Column, is_head: Column) -> Column:
    return F.concat(empty_to_null(link), F.when(is_head, "/head").otherwise("/tail"))


def _extract_junction_observations(trips: DataFrame) -> DataFrame:
    """Return the link endpoints and a weighted position wherever a leg starts, changes link or ends.

    Routes have no geometry, so each junction is linearly interpolated between the leg's endpoints by
    its index in the route. Observations closer to an endpoint get a higher weight.
    """
    index = F.col("at")
    subleg_count = F.size("sublegs")
    endpoint_cols = ("start_lon", "start_lat", "end_lon", "end_lat")
    has_valid_endpoints = (
        is_valid_position(*endpoint_cols[:2])
        & is_valid_position(*endpoint_cols[2:])
        & (
            great_circle_m(*endpoint_cols)
            <= routes.total_length("lengths") + _POSITION_ERROR_M
        )
    )
    legs = (
        explode_legs(trips)
        .select(
            get_mode_layer("mode"),
            *endpoint_cols,
            routes.route_tokens("route_taken").alias("sublegs"),
        )
        .withColumn("lengths", routes.extract_lengths("sublegs"))
        .select("*", evaluate_once(located=has_valid_endpoints))
    )
    incoming, outgoing = (
        routes.Subleg(F.get("sublegs", index + offset)) for offset in (-1, 0)
    )
    in_id = _link_end_id(incoming.link, incoming.is_forward)
    out_id = _link_end_id(outgoing.link, ~outgoing.is_forward)

    def interpolate(axis: str) -> Column:
        start = F.col(f"start_{axis}")
        end = F.col(f"end_{axis}")
        return (start + (end - start) * index / subleg_count).alias(axis)

    observations = legs.withColumn(
        "at", F.explode_outer(F.sequence(F.lit(0), subleg_count))
    ).select(
        F.coalesce(out_id, in_id).alias("node"),
        F.coalesce(in_id, out_id).alias("other"),
        empty_to_null(outgoing.link).alias("link_id"),
        "layer",
        F.when(F.get("lengths", index) > 0, F.get("lengths", index)).alias("metres"),
        F.when(
            F.col("located"), 1 / (0.25 + F.least(index, subleg_count - index) ** 2)
        ).alias("weight"),
        interpolate("lon"),
        interpolate("lat"),
    )
    return observations.dropna(subset="node")
