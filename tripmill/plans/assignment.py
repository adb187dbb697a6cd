"""Car traffic assignment on the road network, for comparison with observed route volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.geometry import is_valid_position
from tripmill.functions.text import normalise_label
from tripmill.operators.nearest import with_nearest_sites
from tripmill.operators.routing import assign_flows, filter_connected_pairs
from tripmill.plans.links import route_steps
from tripmill.plans.trips import read_trip_base, weighted_trips
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed

CAR = "CAR"


def build_routable_ways(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one edge per direction and ``mode`` for each link with a positive length and known endpoints."""
    valid_links = links.filter(F.col("length_m") > 0)
    for endpoint in ("from_node", "to_node"):
        valid_links = valid_links.join(
            nodes.select(F.col("node_id").alias(endpoint)), endpoint, "left_semi"
        )
    links_by_mode = valid_links.withColumn(
        "mode",
        F.explode(
            F.array_distinct(F.transform("modes", lambda mode: normalise_label(mode)))
        ),
    )
    directions_expr = "stack(2, '1', from_node, to_node, '-1', to_node, from_node) AS (direction, source, target)"
    return links_by_mode.selectExpr(
        "mode", "link_id", directions_expr, "bigint(length_m) AS length"
    ).dropna(subset="mode")


def find_access_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the access nodes for each ``mode`` as ``site``: the endpoints of its edges with valid coordinates."""
    valid_nodes = nodes.filter(is_valid_position("lon", "lat")).withColumnRenamed(
        "node_id", "site"
    )
    return (
        edges.select("mode", F.col("source").alias("site"))
        .distinct()
        .join(valid_nodes, "site")
    )


def assign_car_traffic(
    base_trips: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute shortest-path and observed person volumes for each routable link and direction.

    Each car leg's endpoints snap to the nearest nodes on routable links, with ties broken by lowest id.
    Its weight is split equally across all shortest paths. Legs with an invalid endpoint or no path are
    excluded from both volumes. Demand is aggregated by origin-destination pair before routing.
    """
    edges = checkpointed(build_routable_ways(links, nodes).filter(F.col("mode") == CAR))
    snapped = with_nearest_sites(
        _extract_car_legs(base_trips),
        find_access_nodes(edges, nodes),
        {"origin": "start", "destination": "end"},
    )
    legs = checkpointed(
        filter_connected_pairs(
            snapped.select("origin", "destination", "weight", "steps"), edges
        )
    )
    demand = legs.groupBy("origin", "destination").agg(F.sum("weight").alias("amount"))
    observed = (
        legs.select("weight", F.inline("steps"))
        .groupBy(F.col("link").alias("link_id"), "direction")
        .agg(F.sum("weight").alias("volume"))
    )
    join_keys = ["link_id", "direction"]
    return (
        edges.join(
            assign_flows(edges, demand).select(*join_keys, "flow"), join_keys, "left"
        )
        .join(observed, join_keys, "left")
        .select(
            *join_keys,
            F.zeroifnull("flow").alias("assigned_volume"),
            F.zeroifnull("volume").alias("observed_volume")
        )
    )


def car_traffic_assignment(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Assign car demand to shortest paths and return each road link's assigned and observed volumes."""
    feeds = Feeds(spark, root)
    return assign_car_traffic(
        read_trip_base(feeds), feeds.read("network_links"), feeds.read("network_nodes")
    )


def _extract_car_legs(base_trips: DataFrame) -> DataFrame:
    """Return the ``weight``, endpoint coordinates and route ``steps`` of car legs from deduplicated trips."""
    car_legs = F.filter("links_info", lambda leg: normalise_label(leg["mode"]) == CAR)
    parsed_legs = F.transform(
        car_legs,
        lambda leg: leg.withField("route_taken", route_steps(leg["route_taken"])),
    )
    legs = weighted_trips(
        base_trips.filter(F.size(car_legs) > 0), parsed_legs.alias("legs")
    ).select("weight", F.inline("legs"))
    return checkpointed(legs.withColumnRenamed("route_taken", "steps"))
