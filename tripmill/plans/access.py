"""Accessibility reports: jobs reachable by travel time, and walking distance to public transport."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.clock import format_month
from tripmill.functions.text import is_non_empty, normalise_label
from tripmill.operators.repeats import with_content_key, deduplicate_by_content
from tripmill.operators.routing import compute_shortest_path_costs
from tripmill.operators.weighting import weighted_summary
from tripmill.plans.modes import WALK
from tripmill.plans.stays import build_commute_matrix
from tripmill.plans.trips import (
    read_trip_base,
    trip_seconds,
    weighted_trips,
    with_trip_zones,
)
from tripmill.plans.zones import with_parent_zones
from tripmill.sources.feeds import Feeds, InputRoot

MODE_GROUPS = {
    "car": ("CAR",),
    "transit": ("BUS", "TRAIN", "TRAM"),
    "active": (WALK, "CYCLE"),
}
REACH_MINUTES = (15, 30, 60)


def count_jobs_by_zone(stays: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count ``jobs`` per ``work_sa3`` as the number of workers there in the latest month of stays."""
    latest_month = stays.select(format_month(F.max("file_date"))).scalar()
    commutes = build_commute_matrix(
        stays.filter(format_month("file_date") == latest_month)
    )
    commutes_with_sa3 = with_parent_zones(commutes, hierarchy, "work", "sa3")
    return commutes_with_sa3.groupBy("work_sa3").agg(F.sum("workers").alias("jobs"))


def count_reachable_jobs(
    trips: DataFrame, jobs: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Count the jobs reachable within each ``REACH_MINUTES`` threshold, per origin SA3 and mode group.

    Jobs in the origin zone always count. Other zones are reached by shortest path, with each edge weighted by
    the median duration of its distinct trips. ``zones_reached`` counts the zones within the largest threshold.
    """
    mode = normalise_label("dominant_mode")
    mode_group = F.coalesce(
        *(F.when(mode.isin(*modes), name) for name, modes in MODE_GROUPS.items())
    )
    trip_durations = deduplicate_by_content(
        with_trip_zones(with_content_key(trips), hierarchy, ["sa3"]),
        "origin_sa3",
        "destination_sa3",
        mode_group.alias("mode_group"),
        trip_seconds().alias("seconds"),
        F.lit(1).alias("one"),
    ).dropna()
    od_columns = ("origin_sa3", "destination_sa3")
    source, target = (
        F.struct("mode_group", F.col(zone).alias("sa3")) for zone in od_columns
    )
    median_durations = weighted_summary(
        trip_durations, ["mode_group", *od_columns], "seconds", "one", {"length": 50}
    )
    edges = median_durations.select(
        source.alias("source"), target.alias("target"), "length"
    )
    searches = (
        hierarchy.select(
            F.col("sa3").alias("origin_sa3"),
            F.explode(F.lit(list(MODE_GROUPS))).alias("mode_group"),
        )
        .dropna()
        .select(
            source.alias("origin"),
            source.alias("destination"),
            F.lit(60 * max(REACH_MINUTES)).alias("radius"),
        )
    )

    def sum_jobs_within(minutes: int) -> Column:
        reachable_jobs = F.when(F.col("cost") <= 60 * minutes, F.col("jobs"))
        return F.zeroifnull(F.sum(reachable_jobs)).alias(f"jobs_{minutes}_mins")

    return (
        compute_shortest_path_costs(edges, searches)
        .join(jobs, F.col("node.sa3") == F.col("work_sa3"), "left")
        .groupBy(F.col("origin.sa3").alias("origin_sa3"), "origin.mode_group")
        .agg(F.count("*").alias("zones_reached"), *map(sum_jobs_within, REACH_MINUTES))
    )


def summarize_access_walks(base_trips: DataFrame) -> DataFrame:
    """Aggregate boardings and access walk distances by transit mode and the first link of each ride.

    An access walk is a walking leg immediately before the ride, measured in whole metres. The 85th
    percentile is the standard measure of a stop's catchment.
    """

    def extract_boarding(leg: Column, index: Column) -> Column:
        previous_leg = F.get("links_info", index - 1)
        first_subleg = F.substring_index(leg["route_taken"], routes.SUBLEG_SEPARATOR, 1)
        walk_metres = F.when(
            normalise_label(previous_leg["mode"]) == WALK,
            routes.route_metres(previous_leg["route_taken"]),
        )
        boarding = F.struct(
            normalise_label(leg["mode"]).alias("ride_mode"),
            routes.Subleg.parse(first_subleg).link.alias("link_id"),
            walk_metres.try_cast("int").alias("metres"),
        )
        return F.when(
            normalise_label(leg["mode"]).isin(*MODE_GROUPS["transit"]), boarding
        )

    keys = ["ride_mode", "link_id"]
    percentiles = {"median_walk_m": 50, "p85_walk_m": 85}
    boardings = (
        weighted_trips(
            base_trips,
            F.array_compact(F.transform("links_info", extract_boarding)).alias(
                "boardings"
            ),
        )
        .select("weight", F.inline_outer("boardings"))
        .filter(is_non_empty("link_id"))
        .withColumn("metres", F.when(F.col("metres") >= 0, F.col("metres")))
    )
    return weighted_summary(boardings, keys, "metres", "weight", percentiles).select(
        *keys,
        F.col("rows").alias("rides"),
        F.col("weight").alias("boardings"),
        *percentiles,
    )


def job_accessibility(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Count the jobs reachable from each SA3 in 15, 30 and 60 minutes by car, transit or active travel."""
    trips, stays, hierarchy = map(
        Feeds(spark, root).read, ("trips", "stays", "geo_hierarchy")
    )
    return count_reachable_jobs(trips, count_jobs_by_zone(stays, hierarchy), hierarchy)


def stop_catchments(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return public transport boardings and the walking catchment for each link."""
    return summarize_access_walks(read_trip_base(Feeds(spark, root)))
