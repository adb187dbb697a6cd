"""Origin-destination (OD) matrix for external release, with small-cell suppression by agent count."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.plans.trips import (
    TRIP_ZONES,
    ZONE_LEVELS,
    period,
    read_trip_base,
    weighted_trips,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed

MIN_AGENTS = 5


def build_release_flows(
    trip_base: DataFrame, least_agents: int = MIN_AGENTS
) -> DataFrame:
    """Aggregate monthly flows at the finest zone level with at least ``least_agents`` distinct agents.

    SA3 pairs below the threshold are rolled up to SA4, then GCC, then state. Any remaining trips go
    into one ``withheld`` row per month with null zones. Each trip is counted in exactly one row,
    so suppressed flows cannot be recovered by differencing.
    """
    pending = weighted_trips(trip_base, period(), "agent_id", *TRIP_ZONES)
    released = []
    for level in reversed(ZONE_LEVELS):
        od_cols = [f"origin_{level}", f"destination_{level}"]
        agent_totals = pending.groupBy(pending.drop("weight").columns).agg(
            F.sum("weight").alias("weight")
        )
        pending = checkpointed(agent_totals)
        flows = _aggregate_flows(
            pending.dropna(subset=od_cols), level, *map(F.col, od_cols)
        )
        releasable = checkpointed(flows.filter(F.col("agents") >= least_agents))
        released.append(releasable)
        released_keys = releasable.select("period", "origin", "destination").toDF(
            "period", *od_cols
        )
        pending = pending.join(released_keys, released_keys.columns, "left_anti").drop(
            *od_cols
        )
    null_zone = F.lit(None).cast("string")
    return reduce(
        DataFrame.unionByName,
        [*released, _aggregate_flows(pending, "withheld", null_zone, null_zone)],
    )


def _aggregate_flows(
    trips: DataFrame, level: str, origin: Column, destination: Column
) -> DataFrame:
    """Aggregate flows and their relative standard error, assuming agents are sampled independently."""
    keys = ["period", "zone_level", "origin", "destination"]
    return (
        trips.withColumns(
            {"zone_level": F.lit(level), "origin": origin, "destination": destination}
        )
        .groupBy(*keys, "agent_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("agents"),
            F.sum("weight").alias("weighted_trips"),
            (F.sqrt(F.sum(F.col("weight") ** 2)) / F.sum("weight")).alias(
                "relative_error"
            ),
        )
    )


def od_matrix_release(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Build the monthly OD matrix for release, with small flows rolled up and relative standard errors."""
    return build_release_flows(read_trip_base(Feeds(spark, root)))
