"""Graph analytics on the geo unit, zone, link and agent networks derived from trips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.text import empty_to_null
from tripmill.operators.communities import refine_communities
from tripmill.operators.components import connected_components
from tripmill.operators.graphs import fit_proportionally, page_rank, shortest_paths
from tripmill.operators.repeats import with_content_key, deduplicate_by_content
from tripmill.operators.similarity import find_best_matches
from tripmill.operators.weighting import weighted_summary
from tripmill.plans.legs import explode_legs
from tripmill.plans.links import route_steps, explode_turns, distinct_links
from tripmill.plans.trips import (
    period,
    read_trip_base,
    trip_seconds,
    weighted_trips,
    with_trip_zones,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed, checkpoint_with_metrics

BALANCING_ITERATIONS = 20
MIN_ROUTE_SIMILARITY = 0.3

_MODULARITY_TOLERANCE = 1e-4


def _build_unit_edges(trips: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build one (``source``, ``target``) edge per deduplicated trip, excluding self-loops."""
    start_unit = F.col("start_geo_unit_id")
    end_unit = F.col("end_geo_unit_id")
    return deduplicate_by_content(
        trips.filter(start_unit != end_unit),
        start_unit.alias("source"),
        end_unit.alias("target"),
        *extra_cols,
    )


def rank_units(trips: DataFrame) -> DataFrame:
    """Compute each geo unit's outbound and inbound trip counts and its PageRank in the trip graph."""
    flows = checkpointed(
        _build_unit_edges(trips)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    trip_ends = flows.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, `in`)"
    )
    totals = trip_ends.groupBy("node").agg(
        F.sum("out").alias("trips_out"), F.sum("in").alias("trips_in")
    )
    return totals.join(page_rank(flows), "node").withColumnRenamed(
        "node", "geo_unit_id"
    )


def compute_shortest_times_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the geo unit with the most departures, using median trip times."""
    timed_trips = _build_unit_edges(
        trips, trip_seconds().alias("seconds"), F.lit(1).alias("one")
    )
    edges = checkpointed(
        weighted_summary(
            timed_trips.dropna(), ["source", "target"], "seconds", "one", {"length": 50}
        )
    )
    departures = edges.groupBy("source").agg(F.sum("rows").alias("trips"))
    hub = departures.orderBy(F.desc("trips"), "source").limit(1).select("source")
    paths = shortest_paths(edges.select("source", "target", "length"), hub)
    return paths.select("node", "start", "cost", "hops").toDF(
        "geo_unit_id", "hub_id", "travel_seconds", "hops"
    )


def find_link_components(trips: DataFrame) -> DataFrame:
    """Assign each link to its connected component in the network inferred from routes."""
    legs = explode_legs(trips).select(route_steps("route_taken").alias("steps"))
    edges = explode_turns(legs, "steps").select(
        "from_link", F.coalesce(empty_to_null("to_link"), "from_link")
    )
    return connected_components(edges.distinct()).toDF(
        "link_id", "component_id", "component_links"
    )


def detect_functional_regions(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Cluster SA2 zones into functional regions by community detection, initialised from their SA4s."""
    zoned_trips = with_trip_zones(with_content_key(trips), hierarchy, ["sa2"])
    interzonal_trips = deduplicate_by_content(
        zoned_trips.filter("origin_sa2 <> destination_sa2"),
        "origin_sa2",
        "destination_sa2",
    )
    bidirectional_expr = "stack(2, origin_sa2, destination_sa2, destination_sa2, origin_sa2) AS (node, neighbour)"
    edges = checkpointed(
        interzonal_trips.selectExpr(bidirectional_expr)
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("weight"))
    )
    initial_communities = (
        edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.substring("node", 1, 3))
    )
    return refine_communities(edges, initial_communities, _MODULARITY_TOLERANCE).toDF(
        "sa2", "trip_ends", "region_id"
    )


def balance_matrix(trip_base: DataFrame) -> DataFrame:
    """Scale the earliest month's SA3 origin-destination matrix to the latest month's trip-end totals."""
    od_cols = ("origin_sa3", "destination_sa3")
    monthly_groups = (
        weighted_trips(trip_base, period(), *od_cols)
        .dropna()
        .groupBy("period", *od_cols)
    )
    flows, (first_month, last_month) = checkpoint_with_metrics(
        monthly_groups.agg(F.sum("weight").alias("trips")),
        F.min("period"),
        F.max("period"),
    )

    def sum_trips_in_month(month: str | None) -> Column:
        return F.sum(F.when(F.col("period") == month, F.col("trips")))

    target_cols = {zone_col: f"{zone_col}_target" for zone_col in od_cols}
    seed_matrix = (
        flows.groupBy(*od_cols)
        .agg(
            sum_trips_in_month(first_month).alias("start_trips"),
            F.zeroifnull(sum_trips_in_month(last_month)).alias("latest"),
        )
        .withColumns(
            {
                target_cols[zone_col]: F.sum("latest").over(
                    Window.partitionBy(zone_col)
                )
                for zone_col in od_cols
            }
        )
        .dropna(subset="start_trips")
        .withColumn("balanced_trips", F.col("start_trips").cast("double"))
    )
    balanced_matrix = fit_proportionally(
        seed_matrix, "balanced_trips", target_cols, BALANCING_ITERATIONS
    )
    return balanced_matrix.select(*od_cols, "start_trips", "balanced_trips")


def match_agents_by_links(trips: DataFrame) -> DataFrame:
    """Find each agent's best match by link set similarity. Set size is bounded by the network size."""
    agent_links = trips.dropna(subset="agent_id").select(
        "agent_id", F.explode(distinct_links())
    )
    matches = find_best_matches(agent_links.toDF("owner", "item"), MIN_ROUTE_SIMILARITY)
    return matches.toDF("agent_id", "links", "match_id", "match_links", "similarity")


def unit_flow_rank(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the PageRank of each geo unit in the trip graph."""
    return rank_units(Feeds(spark, root).read("trips"))


def hub_travel_times(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the shortest travel time from the busiest geo unit to each reachable unit."""
    return compute_shortest_times_from_hub(Feeds(spark, root).read("trips"))


def link_network_components(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the connected components of the link network."""
    return find_link_components(Feeds(spark, root).read("trips"))


def travel_regions(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Group SA2 zones into functional regions where most trips are internal."""
    feeds = Feeds(spark, root)
    return detect_functional_regions(feeds.read("trips"), feeds.read("geo_hierarchy"))


def od_matrix_balancing(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Update the first month's SA3 origin-destination matrix by iterative proportional fitting."""
    return balance_matrix(read_trip_base(Feeds(spark, root)))


def similar_route_agents(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report agents with similar link sets: ride-sharing candidates or one person with two devices."""
    return match_agents_by_links(Feeds(spark, root).read("trips"))
