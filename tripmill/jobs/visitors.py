"""Approximate distinct visitors per SA3, using stored daily HyperLogLog sketches that merge over longer spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import format_day, format_month
from tripmill.plans.trips import with_trip_zones
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import create_scratch_dir
from tripmill.sources.versioned import VersionedTable

# HyperLogLog with 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_REGISTER_BITS = 13


def daily_visitor_sketches(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the trip count and a sketch of agent IDs for each destination SA3 and delivery day."""
    arrivals = with_trip_zones(trips, hierarchy, ["sa3"], ["destination"])
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("agent_id"), _REGISTER_BITS)
    return (
        arrivals.dropna(subset=["agent_id", "destination_sa3"])
        .groupBy(F.col("destination_sa3").alias("sa3"), "file_date")
        .agg(F.count("*").alias("trip_count"), sketch.alias("sketch"))
    )


def estimate_visitors_by_span(sketches: DataFrame) -> DataFrame:
    """Return trip counts and estimated distinct agents per SA3 for each day, each month and ``all``."""
    spans = F.array(format_day("file_date"), format_month("file_date"), F.lit("all"))
    return (
        sketches.withColumn("span", F.explode(spans))
        .groupBy("sa3", "span")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def sketch_zone_visitors(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the given days' sketches, then estimate visitors for all days using only the stored sketches."""
    reader = Feeds(spark, input_root)
    table = VersionedTable(
        spark, f"{output_root}/visitor_sketches", format_month("file_date")
    )
    days = list(reader.deliveries("trips", days))
    months = {day[:6] for day in days}
    new_sketches = daily_visitor_sketches(
        reader.read("trips", days), reader.read("geo_hierarchy")
    )
    unchanged_sketches = table.stored(new_sketches.schema, months).filter(
        ~format_day("file_date").isin(days)
    )
    table.replace(
        table.next_version(), new_sketches.unionByName(unchanged_sketches), months
    )
    return estimate_visitors_by_span(table.read())


def approx_zone_visitors(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Estimate distinct visitors per SA3 by day, by month and overall."""
    return sketch_zone_visitors(spark, root, create_scratch_dir(spark, "visitors"))
