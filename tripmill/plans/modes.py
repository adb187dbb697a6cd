"""Mode sequences within trips: mode chains, transfers and access/egress walks.

Each trip stores its legs in an ordered array, so adjacent legs are found by index without sorting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.clock import parse_timestamp, seconds_between
from tripmill.functions.text import normalise_label
from tripmill.operators.totals import share_of
from tripmill.operators.weighting import weighted_mean
from tripmill.plans.trips import read_trip_base, weighted_trips
from tripmill.sources.feeds import Feeds, InputRoot

WALK = "WALK"


def _is_ride(mode: Column) -> Column:
    return ~mode.isin("", WALK)


def summarize_access_egress_walks(trip_base: DataFrame) -> DataFrame:
    """Count access, transfer and egress walks by SA4 and ride mode, with weighted mean distance."""
    modes = F.transform("links_info", lambda leg: normalise_label(leg["mode"]))
    walk_distances = F.transform(
        "links_info",
        lambda leg: F.when(
            normalise_label(leg["mode"]) == WALK,
            routes.route_metres(leg["route_taken"]),
        ),
    )
    trips_with_rides = trip_base.filter(
        F.exists("links_info", lambda leg: _is_ride(normalise_label(leg["mode"])))
    )
    trips = weighted_trips(
        trips_with_rides,
        "origin_sa4",
        "destination_sa4",
        modes.alias("modes"),
        walk_distances.alias("walked"),
    )
    leg_index = F.col("at")
    earlier_rides = F.filter(F.slice("modes", 1, leg_index), _is_ride)
    later_rides = F.filter(F.slice("modes", leg_index + 2, F.size("modes")), _is_ride)
    is_egress = F.col("next_ride").isNull()
    walk_role = (
        F.when(is_egress, "egress")
        .when(F.col("last_ride").isNull(), "access")
        .otherwise("transfer")
    )
    return (
        trips.select("*", F.posexplode_outer("walked").alias("at", "metres"))
        .filter(F.col("metres").isNotNull())
        .withColumns(
            {
                "last_ride": F.try_element_at(earlier_rides, F.lit(-1)),
                "next_ride": F.get(later_rides, 0),
            }
        )
        .groupBy(
            F.when(is_egress, F.col("destination_sa4"))
            .otherwise(F.col("origin_sa4"))
            .alias("sa4"),
            walk_role.alias("walk_role"),
            F.coalesce("next_ride", "last_ride").alias("ride_mode"),
        )
        .agg(
            F.count("*").alias("walks"),
            F.sum("weight").alias("weighted_walks"),
            weighted_mean(F.col("metres")).alias("mean_metres"),
        )
    )


def summarize_transfers(trip_base: DataFrame) -> DataFrame:
    """Aggregate counts and durations of transfers between consecutive rides by mode pair and hour."""

    def parse_ride(leg: Column) -> Column:
        return F.struct(
            normalise_label(leg["mode"]).alias("mode"),
            parse_timestamp(routes.route_start_text(leg["route_taken"])).alias("start"),
            parse_timestamp(routes.route_end_text(leg["route_taken"])).alias("end"),
        )

    rides = F.filter("links_info", lambda leg: _is_ride(normalise_label(leg["mode"])))
    trips = weighted_trips(
        trip_base.filter(F.size(rides) > 1),
        F.transform(rides, parse_ride).alias("rides"),
    )
    return (
        trips.select("*", F.posexplode_outer("rides").alias("at", "ride"))
        .withColumn("next", F.get("rides", F.col("at") + 1))
        .withColumn("seconds", seconds_between("ride.end", "next.start"))
        .filter(F.col("seconds") >= 0)
        .groupBy(
            F.col("ride.mode").alias("from_mode"),
            F.col("next.mode").alias("to_mode"),
            F.hour("ride.end").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.sum("weight").alias("weighted_transfers"),
            weighted_mean(F.col("seconds").cast("double")).alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def count_mode_chains(trip_base: DataFrame) -> DataFrame:
    """Count trips by origin GCC and mode chain (e.g. ``WALK>BUS>WALK``), with weighted shares."""
    non_empty_modes = F.filter(
        F.transform("list_of_modes", lambda mode: normalise_label(mode)),
        lambda mode: mode != "",
    )
    collapsed_modes = F.filter(
        "modes", lambda mode, i: ~mode.eqNullSafe(F.get("modes", i - 1))
    )
    return (
        weighted_trips(trip_base, "origin_gcc", non_empty_modes.alias("modes"))
        .groupBy("origin_gcc", F.concat_ws(">", collapsed_modes).alias("mode_chain"))
        .agg(F.count("*").alias("trip_count"), F.sum("weight").alias("weighted_trips"))
        .withColumn("share", share_of("weighted_trips", "origin_gcc"))
    )


def walk_access_egress(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report access, transfer and egress walking distances."""
    return summarize_access_egress_walks(read_trip_base(Feeds(spark, root)))


def mode_transfers(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report transfers between rides by mode pair and hour."""
    return summarize_transfers(read_trip_base(Feeds(spark, root)))


def mode_chain_patterns(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report mode chain frequencies by origin GCC."""
    return count_mode_chains(read_trip_base(Feeds(spark, root)))
