"""Streaming aggregates of departures, leg flows and link speeds, with no cutoff for late-arriving trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import format_month
from tripmill.functions.numbers import is_finite_non_negative
from tripmill.functions.text import is_non_empty, normalise_label
from tripmill.plans.legs import explode_legs, build_zone_index
from tripmill.plans.links import speed_kmh, extract_timed_traversals
from tripmill.plans.trips import (
    AGENT_DAY_KEYS,
    HOME_STATE,
    is_late,
    is_multi_leg,
    filter_trips_by_state,
    filter_usable_weights,
    join_trip_weights,
    with_trip_zones,
)
from tripmill.sources.feeds import InputRoot
from tripmill.sources.scratch import cached
from tripmill.streaming.runner import StreamJob, replay, upsert


class ZoneDepartureStream(StreamJob):
    """Maintain hourly trip counts by origin SA4.

    The state is only one small row per zone and hour, so this uses Spark's built-in stateful aggregation.
    """

    name = "stream_zone_departures"
    output_mode = "update"

    def partition(self) -> Column:
        return format_month(F.col("window_start").cast("date"))

    def stream(self) -> DataFrame:
        trips = self.arriving("trips").dropna(subset="start_time")
        distance_km = F.when(
            is_finite_non_negative("distance"), F.col("distance") / 1000
        ).otherwise(0.0)
        return (
            with_trip_zones(
                trips, self.feeds.read("geo_hierarchy"), ["sa4"], ["origin"]
            )
            .groupBy(F.window("start_time", "1 hour"), "origin_sa4")
            .agg(
                F.count("*").alias("trip_count"),
                F.count_if(is_late()).alias("late_trips"),
                F.sum(distance_km).alias("total_km"),
            )
            .select(F.col("window.start").alias("window_start"), "*")
            .drop("window")
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        upsert(self.table, version, batch_df, ["window_start", "origin_sa4"])


class LegFlowStream(StreamJob):
    """Maintain daily leg counts by travel mode, origin SA4 and destination SA4.

    Each batch's counts are added to the stored totals. Weights are read only for the batch's days and
    pre-aggregated per agent and day, so each leg is assigned to zones once, however many weights it has.
    """

    name = "stream_leg_zone_flows"

    def partition(self) -> Column:
        return format_month("file_date")

    def stream(self) -> DataFrame:
        self._zones = build_zone_index(self.feeds.read("sa4_zones"), "sa4")
        return self.arriving("trips").filter(is_multi_leg())

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_days = self.days_in(batch_df)
        weights = (
            filter_usable_weights(self.feeds.read("agent_weights", batch_days))
            .groupBy(AGENT_DAY_KEYS)
            .agg(F.count("*").alias("legs"), F.sum("weight").alias("weighted_legs"))
        )
        base_trips = join_trip_weights(
            filter_trips_by_state(
                batch_df, self.feeds.read("geo_hierarchy"), HOME_STATE
            ),
            weights,
        )
        legs = explode_legs(base_trips, "file_date", "legs", "weighted_legs").dropna(
            subset="route_taken"
        )
        for endpoint, zone_col in (("start", "origin_sa4"), ("end", "destination_sa4")):
            legs = self._zones.join(legs, f"{endpoint}_lon", f"{endpoint}_lat", "left")
            legs = legs.withColumnRenamed("sa4", zone_col)
        keys = ["file_date", "origin_sa4", "destination_sa4", "travel_mode"]
        batch_flows = legs.withColumn("travel_mode", normalise_label("mode")).select(
            *keys, "legs", "weighted_legs"
        )
        affected_months = {day[:6] for day in batch_days}
        totals = (
            self.table.stored(batch_flows.schema, affected_months, before=version)
            .unionByName(batch_flows)
            .groupBy(keys)
            .agg(
                F.sum("legs").alias("legs"),
                F.sum("weighted_legs").alias("weighted_legs"),
            )
        )
        self.table.replace(version, totals, affected_months)


class LinkSpeedStream(StreamJob):
    """Maintain road traffic traversal counts and mean speed per link over sliding one-hour windows.

    One row per link and half hour would grow the state store without bound. The table stores running
    totals of metres and seconds instead, and each batch updates only the affected days.
    """

    name = "stream_link_speeds"

    def partition(self) -> Column:
        return F.col("window_start").cast("date")

    def stream(self) -> DataFrame:
        traversals = extract_timed_traversals(
            self.arriving("trips"), modes=["CAR", "BUS"]
        )
        return traversals.filter(is_non_empty("link_id")).select(
            F.window("enter_time", "60 minutes", "30 minutes")["start"].alias(
                "window_start"
            ),
            "link_id",
            F.lit(1).alias("traversals"),
            F.col("link_distance").alias("metres"),
            "seconds",
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        def sum_link_metrics(df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name) for name in ("traversals", "metres", "seconds")
            )
            return df.groupBy("window_start", "link_id").agg(*sum_exprs)

        with cached(sum_link_metrics(batch_df)) as batch_totals:
            affected_days = self.table.partitions_of(batch_totals, before=version)
            totals = sum_link_metrics(
                self.table.stored(
                    batch_totals.schema, affected_days, before=version
                ).unionByName(batch_totals)
            )
            speed = speed_kmh(F.col("metres"), F.col("seconds"))
            self.table.replace(
                version, totals.withColumn("speed_kmh", speed), affected_days
            )


def stream_zone_departures(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the trip feed and return hourly departures from each SA4."""
    return replay(ZoneDepartureStream, spark, root)


def stream_leg_zone_flows(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the trip feed and return daily leg flows between SA4 zones."""
    return replay(LegFlowStream, spark, root)


def stream_link_speeds(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the trip feed and return link speeds over sliding windows."""
    return replay(LinkSpeedStream, spark, root).drop("metres", "seconds")
