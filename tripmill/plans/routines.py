"""Daily travel patterns: mobility motifs and hourly car accumulation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import day_type, to_local_time
from tripmill.functions.text import normalise_label
from tripmill.operators.totals import share_of
from tripmill.plans.trips import (
    has_trip_key,
    read_trip_base,
    trip_seconds,
    weighted_trips,
    with_trip_zones,
)
from tripmill.sources.feeds import Feeds, InputRoot


def count_motifs(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count agent-days by day type, number of geo units visited and ``motif`` of the daily trip graph.

    The motif is ``open`` if any node's in-degree differs from its out-degree. Otherwise it is a ``loop``,
    ``star`` or ``network`` for zero, one or multiple hubs (out-degree > 1). Only node degrees are needed,
    so a day's trips are never collected or sorted. Based on Schneider et al. (2013).
    """
    inter_unit_trips = trips.filter(
        has_trip_key() & F.expr("start_geo_unit_id <> end_geo_unit_id")
    )
    date = to_local_time("start_time", "origin_state").cast("date").alias("date")
    endpoints = F.expr("stack(2, start_geo_unit_id, 1, 0, end_geo_unit_id, 0, 1)")
    hub_count = F.count_if(F.col("ways_out") > 1)
    motif = (
        F.when(F.bool_or(F.col("ways_in") != F.col("ways_out")), "open")
        .when(hub_count == 0, "loop")
        .when(hub_count == 1, "star")
        .otherwise("network")
    )
    return (
        with_trip_zones(inter_unit_trips, hierarchy, ["state"], ["origin"])
        .select("agent_id", date, "start_geo_unit_id", "end_geo_unit_id")
        .distinct()
        .select("agent_id", "date", endpoints.alias("unit", "way_out", "way_in"))
        .groupBy("agent_id", "date", "unit")
        .agg(F.sum("way_out").alias("ways_out"), F.sum("way_in").alias("ways_in"))
        .groupBy("agent_id", "date")
        .agg(motif.alias("motif"), F.count("*").alias("places"))
        .groupBy(day_type("date").alias("day_type"), "motif", "places")
        .agg(F.count("*").alias("agent_days"))
        .withColumn("share", share_of("agent_days", "day_type"))
    )


def compute_car_balances(trip_base: DataFrame) -> DataFrame:
    """Compute weighted car arrivals, departures and net inflow since midnight per SA3, local date and hour.

    Only inter-SA3 trips with a positive duration are included. Each endpoint uses its state's time zone.
    Zone-days with any trips get all 24 hours, because cars remain parked during hours without trips.
    """
    car_trips = trip_base.filter(
        (normalise_label("dominant_mode") == "CAR")
        & (F.col("origin_sa3") != F.col("destination_sa3"))
        & trip_seconds().isNotNull()
    )
    arrival_time = to_local_time("end_time", "destination_state").alias("arrival")
    endpoints = F.expr(
        "stack(2, origin_sa3, start_time_converted, 0, weight, destination_sa3, arrival, weight, 0)"
    )
    hourly = (
        weighted_trips(
            car_trips,
            "origin_sa3",
            "destination_sa3",
            "start_time_converted",
            arrival_time,
        )
        .select(endpoints.alias("sa3", "time", "arriving", "leaving"))
        .groupBy(
            "sa3",
            F.col("time").cast("date").alias("date"),
            F.hour("time").alias("hour"),
        )
        .agg(
            F.struct(
                F.sum("arriving").alias("arrivals"),
                F.sum("leaving").alias("departures"),
            ).alias("moves")
        )
    )
    hour_totals = F.try_element_at("hours", "local_hour")
    cumulative_window = Window.partitionBy("sa3", "date").orderBy("local_hour")
    return (
        hourly.groupBy("sa3", "date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "moves"))).alias("hours")
        )
        .withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumns(
            {
                name: F.zeroifnull(hour_totals[name])
                for name in ("arrivals", "departures")
            }
        )
        .withColumn(
            "accumulation",
            F.sum(F.expr("arrivals - departures")).over(cumulative_window),
        )
        .drop("hours")
    )


def daily_travel_motifs(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the frequency of each daily travel motif: loop, star, network or open."""
    feeds = Feeds(spark, root)
    return count_motifs(feeds.read("trips"), feeds.read("geo_hierarchy"))


def car_accumulation(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the hourly accumulation of car travellers per SA3, a proxy for parking demand."""
    return compute_car_balances(read_trip_base(Feeds(spark, root), state=None))
