"""Missing data handling: completeness estimates for late-arriving trips, and weight imputation."""

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.text import is_non_empty
from tripmill.plans.trips import (
    AGENT_DAY_KEYS,
    has_trip_key,
    is_late,
    filter_usable_weights,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpoint_with_metrics

MAX_IMPUTATION_GAP_DAYS = 7


def estimate_completeness(trips: DataFrame) -> DataFrame:
    """Count the distinct trips received for each UTC travel date and estimate the final total.

    Uses the chain-ladder method. The ratio for an age is the share of trips received by that age that had
    arrived a day earlier, over all dates at least that old. A date's completeness is the product of the
    ratios for all later ages. Every observed delay is included, with no cutoff.

    Dates before the first delivery contain only late-arriving trips. They are not ``covered`` and have
    no estimate.
    """
    arrivals, (first_delivery, last_delivery) = checkpoint_with_metrics(
        trips.filter(has_trip_key())
        .groupBy("agent_id", "start_time")
        .agg(F.min("file_date").alias("file_date"))
        .groupBy(F.col("start_time").cast("date").alias("travel_date"), "file_date")
        .agg(F.count("*").alias("trips"), F.count_if(is_late()).alias("late")),
        F.min(F.unix_date("file_date")),
        F.max(F.unix_date("file_date")),
    )
    age = (F.lit(last_delivery).cast("int") - F.unix_date("travel_date")).alias(
        "age_days"
    )
    is_covered = (F.unix_date("travel_date") >= F.lit(first_delivery)).alias("covered")
    # Collects at most one row per (travel date, delivery date) pair since the first delivery.
    triangle = (
        arrivals.filter(is_covered)
        .select(age, F.datediff("file_date", "travel_date"), "trips")
        .collect()
    )
    age_lookup = F.lit(_completeness_by_age(triangle))
    completeness = F.when(
        is_covered,
        F.get(age_lookup, F.least(F.greatest(age, F.lit(0)), F.size(age_lookup) - 1)),
    )
    return (
        arrivals.groupBy("travel_date")
        .agg(F.sum("trips").alias("trip_count"), F.sum("late").alias("late_trips"))
        .select("*", age, is_covered, completeness.alias("completeness"))
        .withColumn("expected_trips", F.col("trip_count") / F.col("completeness"))
    )


def _completeness_by_age(triangle: Iterable[tuple[int, int, int]]) -> list[float]:
    """Compute completeness for each age up to the longest delay from (age, delay, trip count) rows."""
    trips_by_delay = Counter()
    trips_by_age = Counter()
    for age, delay, trip_count in triangle:
        if age >= 0:
            trips_by_delay[max(delay, 0)] += trip_count
            trips_by_age[age] += trip_count
    ratios, received = [], 0
    for age in range(1, max(trips_by_delay, default=0) + 1):
        received += trips_by_delay[age - 1] - trips_by_age[age - 1]
        ratios.append(received / (received + trips_by_delay[age]) if received else 1.0)
    return list(accumulate(reversed(ratios), mul, initial=1.0))[::-1]


def impute_weights(
    trips: DataFrame, weights: DataFrame, max_gap_days: int = MAX_IMPUTATION_GAP_DAYS
) -> DataFrame:
    """Return agent-days with trips but no positive weight, imputing it from the agent's nearest day.

    Ties go to the earlier day, and the maximum is used if a day has several weights. If there is no weight
    within ``max_gap_days``, ``weight`` and ``borrowed_from`` are null. The input is aggregated to one row
    per agent and day before the window is applied.
    """
    trips_and_weights = trips.select(
        *AGENT_DAY_KEYS, F.lit(1).alias("trip")
    ).unionByName(
        filter_usable_weights(weights).filter(F.col("weight") > 0),
        allowMissingColumns=True,
    )
    agent_days = (
        trips_and_weights.filter(is_non_empty("agent_id"))
        .groupBy(AGENT_DAY_KEYS)
        .agg(F.count("trip").alias("trip_count"), F.max("weight").alias("weight"))
        .withColumn("day", F.unix_date("file_date"))
    )
    agent_window = Window.partitionBy("agent_id").orderBy("day")
    candidate = F.when(
        F.col("weight").isNotNull(), F.struct("day", "file_date", "weight")
    )
    preceding = F.max(candidate).over(agent_window.rangeBetween(-max_gap_days, -1))
    following = F.min(candidate).over(agent_window.rangeBetween(1, max_gap_days))
    is_following_nearer = F.expr("before IS NULL OR after.day - day < day - before.day")
    nearest = F.when(is_following_nearer, F.col("after")).otherwise(F.col("before"))
    return (
        agent_days.withColumns({"before": preceding, "after": following})
        .filter(F.col("weight").isNull())
        .select(
            *AGENT_DAY_KEYS,
            "trip_count",
            nearest["weight"].alias("weight"),
            nearest["file_date"].alias("borrowed_from"),
        )
    )


def delivery_completeness(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each travel date's estimated completeness, which indicates whether it is ready to publish."""
    return estimate_completeness(Feeds(spark, root).read("trips"))


def weight_gap_fill(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return imputed weights for agent-days whose trips would otherwise be dropped from the trip base."""
    feeds = Feeds(spark, root)
    return impute_weights(feeds.read("trips"), feeds.read("agent_weights"))
