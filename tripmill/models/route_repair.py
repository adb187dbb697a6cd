"""Repair missing or truncated leg routes using the network observed in other trips."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.geometry import great_circle_m, is_valid_position
from tripmill.functions.numbers import is_finite_positive
from tripmill.functions.text import empty_to_null, is_non_empty, normalise_label
from tripmill.models.link_network import (
    Network,
    to_centimetres,
    get_mode_layer,
    get_map_layer,
    build_observed_network,
    add_map_layers,
)
from tripmill.operators.hot_keys import splittable_join
from tripmill.operators.nearest import with_nearest_sites
from tripmill.operators.repeats import CONTENT_KEY, with_content_key
from tripmill.operators.routing import (
    filter_connected_pairs,
    build_shortest_path_trees,
    compute_shortest_path_costs,
    build_shortcuts,
    trace_paths,
)
from tripmill.plans.legs import explode_legs
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed, stored

_ENDPOINT_COLUMNS = ("start_lon", "start_lat", "end_lon", "end_lat")
_MAP_TABLES = ("network_links", "network_nodes")

# Input lengths have a precision of 0.1 m.
_LENGTH_TOLERANCE_CM = 10


def find_damaged_legs(trips: DataFrame) -> DataFrame:
    """Return the damaged legs of deduplicated trips, with their ``known`` links and other repair inputs.

    ``listed`` is the slice of the trip's link list between the preceding and following legs' links, and
    ``metres`` is the residual trip distance from the last known link onwards. Both are null if part of
    them could belong to another damaged leg. Invalid endpoint coordinates are set to null.
    """
    damage_types = F.transform(
        "links_info", lambda leg: _classify_route_damage(leg["route_taken"])
    )
    damaged_trips = with_content_key(
        trips.filter(F.exists(damage_types, lambda damage: damage.isNotNull()))
    )
    routed_metres = routes.total_length(
        F.transform("links_info.route_taken", lambda r: routes.route_metres(r))
    )
    legs = explode_legs(
        damaged_trips,
        CONTENT_KEY,
        "agent_id",
        "start_time",
        "list_of_links",
        (F.col("distance") - F.zeroifnull(routed_metres)).alias("unexplained"),
        (F.size(F.array_compact(damage_types)) == 1).alias("alone"),
        F.transform(
            "links_info.route_taken",
            lambda r: routes.extract_links(_parse_sublegs_with_links(r)),
        ).alias("per_leg"),
    ).withColumns(
        {
            "damage": _classify_route_damage(F.col("route_taken")),
            "before": F.flatten(F.slice("per_leg", 1, F.col("leg_no") - 1)),
            "known": F.get("per_leg", F.col("leg_no") - 1),
            "after": F.flatten(
                F.slice("per_leg", F.col("leg_no") + 1, F.size("per_leg"))
            ),
            "last": F.try_element_at(
                _parse_sublegs_with_links(F.col("route_taken")), F.lit(-1)
            ),
        }
    )
    remaining_link_count = F.size("list_of_links") - F.size("before") - F.size("after")
    candidate_links = F.slice(
        "list_of_links",
        F.size("before") + 1,
        F.greatest(remaining_link_count, F.lit(0)),
    )
    link_list_matches = (
        (remaining_link_count > 0)
        & (
            F.concat("before", F.array_compact(candidate_links), "after")
            == F.col("list_of_links")
        )
        & (F.slice(candidate_links, 1, F.size("known")) == F.col("known"))
        & (F.col("alone") | (remaining_link_count == F.size("known")))
    )
    last_subleg = routes.Subleg("last")
    remaining_metres = F.col("unexplained") + F.zeroifnull(last_subleg.metres)
    valid_endpoints = (
        F.when(
            is_valid_position(f"{end}_lon", f"{end}_lat"), F.col(f"{end}_{axis}")
        ).alias(f"{end}_{axis}")
        for end in ("start", "end")
        for axis in ("lon", "lat")
    )
    return (
        legs.dropna(subset="damage")
        .select(
            F.to_json(F.struct(CONTENT_KEY, "leg_no")).alias("leg"),
            "agent_id",
            "start_time",
            "leg_no",
            empty_to_null(normalise_label("mode")).alias("travel_mode"),
            *valid_endpoints,
            "damage",
            "known",
            F.when(link_list_matches, candidate_links).alias("listed"),
            F.when(
                F.col("alone") & is_finite_positive(remaining_metres), remaining_metres
            ).alias("metres"),
            last_subleg.link.alias("from_link"),
            last_subleg.is_forward.alias("from_forward"),
        )
        .distinct()
    )


def repair_routes(trips: DataFrame, network: Network) -> DataFrame:
    """Return one row per damaged leg, with its repaired ``links``, their ``distance`` and the ``method`` used.

    - ``link_list``: the trip's own link list determines the missing links.
    - ``network``: a path over the links of the leg's mode, from its last known link or its start to its end.
      If ``length_fits``, the path length matches the trip's residual distance; otherwise it is the
      shortest path.
    - ``none``: neither method succeeded, so only the parseable links are kept.

    The distance is the sum of the links' mean lengths. If any link is unmeasured, or no path is found, it
    is at least the great-circle distance between the leg's endpoints.
    """
    legs = checkpointed(find_damaged_legs(trips))
    paths = _find_plausible_paths(
        stored(_build_routing_requests(legs.filter("listed IS NULL"), network)), network
    )
    completed_links = F.concat("known", "path")
    method = F.when(F.col("listed").isNotNull(), "link_list").when(
        F.size(completed_links) > 0, "network"
    )
    repaired_legs = legs.join(paths, "leg", "left").select(
        "leg",
        "agent_id",
        "start_time",
        "leg_no",
        "travel_mode",
        "damage",
        method.otherwise("none").alias("method"),
        F.when(method == "network", F.col("fits")).alias("length_fits"),
        F.size("known").alias("known_links"),
        F.coalesce("listed", completed_links, "known").alias("links"),
        great_circle_m(*_ENDPOINT_COLUMNS).alias("direct"),
    )
    is_fully_measured = (F.col("method") != "none") & (
        F.count("metres") == F.count("*")
    )
    distance = F.when(is_fully_measured, F.sum("metres")).otherwise(
        F.greatest(F.sum("metres"), "direct")
    )
    return (
        repaired_legs.withColumn("link_id", F.explode_outer("links"))
        .join(network.links, "link_id", "left")
        .groupBy(repaired_legs.columns)
        .agg(distance.alias("distance"))
        .drop("leg", "direct")
    )


def route_gap_repair(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Repair missing and truncated leg routes with a plausible path and its length.

    Paths use the links observed in other trips. If the inputs include a network map, it also covers
    legs that the observed links do not connect.
    """
    feeds = Feeds(spark, root)
    trips = feeds.read_spread("trips")
    network = build_observed_network(trips)
    if all(map(feeds.has, _MAP_TABLES)):
        network = add_map_layers(network, *map(feeds.read, _MAP_TABLES))
    return repair_routes(trips, network)


def _build_routing_requests(legs: DataFrame, network: Network) -> DataFrame:
    """Return the gap's ``origin``, ``destination`` and length (``radius``) for each ``leg`` and layer.

    Any of the three may be null. A gap after a known link starts at that link's target node.
    """
    exits = network.ways.selectExpr(
        "layer", "link_id AS from_link", "forward AS from_forward", "target", "length"
    )
    leg_layers = legs.withColumn(
        "layer",
        F.explode(F.array(get_mode_layer("travel_mode"), get_map_layer("travel_mode"))),
    )
    snapped_legs = with_nearest_sites(
        leg_layers, network.sites, {"origin": "start", "destination": "end"}, ["layer"]
    )
    has_known_link = F.col("from_link").isNotNull()
    return snapped_legs.join(
        exits, ["layer", "from_link", "from_forward"], "left"
    ).select(
        "leg",
        "layer",
        F.when(has_known_link, F.col("target"))
        .otherwise(F.col("origin"))
        .alias("origin"),
        "destination",
        (to_centimetres("metres") - F.zeroifnull("length")).alias("radius"),
        has_known_link.alias("begun"),
        *_ENDPOINT_COLUMNS,
    )


def _find_plausible_paths(requests: DataFrame, network: Network) -> DataFrame:
    """Return each routable ``leg`` with its ``path`` and whether the path ``fits`` the known length.

    Candidates are via-node paths, the standard model for alternative routes: the shortest path from ``origin`` to
    ``via``, then from ``via`` to ``destination``. The first choice is a path of the known length between the nodes
    nearest to the leg's endpoints. Node positions are only estimates, so the second is a shortest path of that length
    from either node, ending closest to the opposite endpoint. The fallback is the overall shortest path.
    """
    od_cols = ["origin", "destination"]
    radius = F.col("radius") + _LENGTH_TOLERANCE_CM
    radius_queries = requests.select(
        F.explode(F.array(*od_cols)).alias("origin"), radius.alias("radius")
    ).dropna()
    ways = stored(
        network.ways.join(requests.select("layer").distinct(), "layer", "left_semi")
    )
    od_pairs = filter_connected_pairs(requests.select(od_cols).distinct(), ways)
    costs = compute_shortest_path_costs(
        build_shortcuts(ways),
        od_pairs.unionByName(radius_queries, allowMissingColumns=True),
    )
    trees = build_shortest_path_trees(costs, ways)
    reached_nodes = costs.toDF("origin", "target", "cost").join(
        trees, ["origin", "target", "cost"], "left"
    )
    forward_tree, backward_tree = (
        reached_nodes.select("origin", "target", "cost", "link_id").toDF(
            end, "via", f"{end}_cost", f"{end}_link"
        )
        for end in od_cols
    )

    def build_candidates(
        df: DataFrame, rank: int, length: Column, penalty: Column
    ) -> DataFrame:
        length_matches = F.coalesce(
            F.abs(length - F.col("radius")) <= _LENGTH_TOLERANCE_CM, F.lit(False)
        )
        choice = F.struct(
            F.lit(rank).alias("rank"),
            penalty.alias("miss"),
            *od_cols,
            "via",
            length_matches.alias("fits"),
        )
        return df.select("leg", choice.alias("choice"))

    def search_from_endpoint(
        df: DataFrame, tree: DataFrame, root_col: str, other_col: str, other_end: str
    ) -> DataFrame:
        reached = splittable_join(df, tree, [root_col]).withColumn(
            other_col, F.col("via")
        )
        via_positions = reached.join(
            network.sites.selectExpr("site AS via", "lon", "lat"), "via", "left"
        )
        error_m = F.coalesce(
            great_circle_m("lon", "lat", f"{other_end}_lon", f"{other_end}_lat"),
            F.lit(math.inf),
        )
        # Drop paths that end further from the opposite endpoint than their own length; they match only by chance.
        plausible = via_positions.filter(
            F.col(f"{other_end}_lon").isNull()
            | (to_centimetres(error_m) < F.col("radius"))
        )
        return build_candidates(
            plausible, 1, F.col(f"{root_col}_cost"), error_m
        ).filter("choice.fits")

    via_paths = splittable_join(
        splittable_join(requests, forward_tree, ["origin"]),
        backward_tree,
        ["destination", "via"],
    )
    without_u_turn = via_paths.filter(
        "origin_link IS NULL OR NOT origin_link <=> destination_link"
    )
    direct_paths = requests.withColumn("via", F.col("destination")).join(
        forward_tree, ["origin", "via"]
    )
    best_paths = stored(
        build_candidates(
            without_u_turn, 0, F.expr("origin_cost + destination_cost"), F.lit(0.0)
        )
        .filter("choice.fits")
        .union(
            search_from_endpoint(requests, forward_tree, "origin", "destination", "end")
        )
        .union(
            search_from_endpoint(
                requests.filter("NOT begun"),
                backward_tree,
                "destination",
                "origin",
                "start",
            )
        )
        .union(
            build_candidates(
                direct_paths.filter("begun OR origin_cost > 0"),
                2,
                F.col("origin_cost"),
                F.col("origin_cost"),
            )
        )
        .groupBy("leg")
        .agg(F.min("choice").alias("choice"))
        .select("leg", "choice.*")
    )
    subpaths = best_paths.select(
        F.explode(F.array(*od_cols)).alias("origin"), F.col("via").alias("destination")
    )
    subpaths = stored(trace_paths(trees, subpaths, "link_id"))
    for end in od_cols:
        best_paths = best_paths.join(
            subpaths.toDF(end, "via", f"{end}_half"), [end, "via"]
        )
    return best_paths.select(
        "leg",
        F.concat("origin_half", F.reverse("destination_half")).alias("path"),
        "fits",
    )


def _classify_route_damage(route: Column) -> Column:
    """Return ``missing``, ``cut_off`` if the last sub-leg has too few tokens, or null for a complete route."""
    last_subleg = routes.Subleg.parse(
        F.substring_index(route, routes.SUBLEG_SEPARATOR, -1)
    )
    is_truncated = F.size(last_subleg.tokens) < routes.TOKENS_PER_SUBLEG
    return F.when(~is_non_empty(route), "missing").when(is_truncated, "cut_off")


def _parse_sublegs_with_links(route: Column) -> Column:
    """Return the tokens of each sub-leg that has a link id, or an empty array for a null route."""
    sublegs = F.filter(
        routes.route_tokens(route),
        lambda tokens: is_non_empty(routes.Subleg(tokens).link),
    )
    return F.coalesce(sublegs, F.array())
