"""Conform deliveries with varying column names and types to the declared schema, for fixed-schema readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import parse_int
from tripmill.jobs.intake import overwrite_delivery_partitions
from tripmill.operators.tasks import run_concurrently
from tripmill.plans.trips import HOME_STATE, with_trip_zones
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.periods import days_between

_DAILY_FEEDS = ("trips", "stays")


def load_mixed_deliveries(
    spark: SparkSession,
    first_day: str,
    last_day: str,
    input_root: InputRoot,
    output_root: str,
) -> DataFrame:
    """Conform and write the hierarchy and a date range of trips and stays, then return a data profile.

    ``<output root>/conformed`` can then serve as an input root, including for streams. Nothing is written
    if any delivery is missing a column. Previously loaded days are overwritten.
    """
    return conform_deliveries(
        Feeds(spark, input_root), days_between(first_day, last_day), output_root
    )


def conform_deliveries(
    feeds: Feeds, days: list[str] | None, output_root: str
) -> DataFrame:
    """Conform the given days, or all days if ``days`` is None. See ``load_mixed_deliveries``."""
    spark = feeds.spark
    output_dir = f"{output_root}/conformed"
    deliveries = {name: feeds.deliveries(name, days) for name in _DAILY_FEEDS}
    writes = [
        (feeds.read(name, list(stamps)), f"{output_dir}/{name}", stamps)
        for name, stamps in deliveries.items()
    ]
    feeds.read("geo_hierarchy").write.parquet(
        f"{output_dir}/geo_hierarchy/latest", mode="overwrite"
    )
    trips, stays = run_concurrently(
        spark, lambda args: overwrite_delivery_partitions(*args), writes
    )
    return profile_deliveries(
        trips, stays, Feeds(spark, output_dir).read("geo_hierarchy")
    )


def profile_deliveries(
    trips: DataFrame, stays: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Compute metrics per delivery day that would drop if a column, nested field or code were misread."""
    routes = F.array_compact("links_info.route_taken")
    trip_metrics = (
        with_trip_zones(trips, hierarchy, ["state"], ["origin"])
        .groupBy("file_date")
        .agg(
            F.count("*").alias("trip_rows"),
            F.count_distinct("agent_id").alias("trip_agents"),
            F.sum(F.array_size(routes)).alias("routed_legs"),
            F.count_if(F.col("origin_state") == HOME_STATE).alias("state_trips"),
        )
    )
    stays_with_home = stays.join(
        hierarchy.select("sa2").distinct(), F.col("home_sa2") == F.col("sa2"), "left"
    )
    stay_metrics = stays_with_home.groupBy("file_date").agg(
        F.count("*").alias("stay_rows"),
        F.sum(parse_int("w")).alias("weight_total"),
        F.count("sa2").alias("known_homes"),
    )
    return trip_metrics.join(stay_metrics, "file_date", "full").fillna(0)
