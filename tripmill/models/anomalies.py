"""Detect agents whose movement is implausible for one person, such as fleet devices or ids shared across devices."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite_non_negative
from tripmill.operators.sequences import Fold, with_preceding_aggregates
from tripmill.plans.agents import find_hot_agents
from tripmill.plans.trips import (
    get_latest_trip_versions,
    trip_seconds,
    build_trip_versions,
    filter_usable_weights,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpoint_with_metrics


class Signal(NamedTuple):
    """An anomaly signal's exposure column (the rate's denominator) and the rate up to which it is never anomalous."""

    exposure: str
    harmless_rate: float


SIGNALS = {
    "trips_per_day": Signal("travel_days", 4.0),
    "travel_hours_per_day": Signal("travel_days", 3.0),
    "overlap_rate": Signal("trip_count", 0.01),
    "jump_rate": Signal("trip_count", 0.02),
    "overfull_day_rate": Signal("stay_days", 0.02),
}
SUSPECT_SCORE = 5.0

# Rates are compared with this quantile across all agents, which represents a highly active person.
_BASELINE_QUANTILE = 0.95


def compute_trip_signals(trips: DataFrame) -> DataFrame:
    """Compute each agent's travel volume, overlap rate and jump rate.

    A trip overlaps if it starts before an earlier one ends. It jumps if it starts in a different geo unit
    from where that day's previous trip ended. Revised trips are deduplicated to their latest version.
    """
    latest_trips = get_latest_trip_versions(build_trip_versions(trips)).drop(
        "first_delivered", "last_delivered"
    )
    aggregates = {
        "busy_until": Fold.greatest(F.col("end_time")),
        "previous": Fold.greatest(
            F.struct("start_time", "travel_date", "end_geo_unit_id")
        ),
    }
    is_jump = F.expr(
        "previous.travel_date = travel_date AND previous.end_geo_unit_id <> start_geo_unit_id"
    )
    trip_count = F.count("*")
    travel_days = F.count_distinct("travel_date")
    return (
        with_preceding_aggregates(
            latest_trips, find_hot_agents(trips), ["start_time"], aggregates
        )
        .groupBy("agent_id")
        .agg(
            trip_count.alias("trip_count"),
            travel_days.alias("travel_days"),
            (
                F.sum(F.when(is_finite_non_negative("distance"), F.col("distance")))
                / 1000
            ).alias("total_km"),
            (trip_count / travel_days).alias("trips_per_day"),
            (F.sum(trip_seconds()) / 3600 / travel_days).alias("travel_hours_per_day"),
            (F.count_if(F.expr("start_time < busy_until")) / trip_count).alias(
                "overlap_rate"
            ),
            (F.count_if(is_jump) / trip_count).alias("jump_rate"),
        )
    )


def compute_stay_signals(stays: DataFrame) -> DataFrame:
    """Compute each agent's fraction of days on which the stays starting that day add up to more than the day."""
    day = F.col("in_time_local").cast("date")
    clipped_end = F.least("out_time_local", F.date_add(day, 1).cast("timestamp_ntz"))
    overfull_days = F.count_if(F.col("filled") > F.expr("INTERVAL 26 HOURS"))
    return (
        stays.filter("agent_id IS NOT NULL AND out_time_local > in_time_local")
        .groupBy("agent_id", "in_time_local")
        .agg(F.min("out_time_local").alias("out_time_local"))
        .groupBy("agent_id", day)
        .agg(F.sum(clipped_end - F.col("in_time_local")).alias("filled"))
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("stay_days"),
            (overfull_days / F.count("*")).alias("overfull_day_rate"),
        )
    )


def score_agents(trips: DataFrame, stays: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each agent's signals, anomaly ``score``, main ``reason``, ``suspect`` flag and ``weighted_trips``.

    Each signal is scored by its Poisson deviance residual above the baseline rate, and ``score`` is the L2 norm
    of those residuals. A single outlier from a rarely observed agent is not flagged, but a sustained excess is.
    ``weighted_trips`` is the agent's contribution to the population's trip total.
    """
    signals, baseline_rates = checkpoint_with_metrics(
        compute_trip_signals(trips)
        .join(compute_stay_signals(stays), "agent_id", "full")
        .fillna(0),
        *(F.percentile_approx(name, _BASELINE_QUANTILE) for name in SIGNALS),
    )
    residuals = {
        name: _poisson_deviance_residual(
            F.col(name),
            F.col(signal.exposure),
            max(baseline_rate or 0.0, signal.harmless_rate),
        )
        for (name, signal), baseline_rate in zip(SIGNALS.items(), baseline_rates)
    }
    score = F.sqrt(sum(residual**2 for residual in residuals.values()))
    top_signal = F.greatest(
        *(
            F.struct(residual.alias("excess"), F.lit(name).alias("name"))
            for name, residual in residuals.items()
        )
    )
    positive_weights = filter_usable_weights(weights).filter(F.col("weight") > 0)
    mean_weights = positive_weights.groupBy("agent_id").agg(
        F.avg("weight").alias("mean_weight")
    )
    return signals.join(mean_weights, "agent_id", "left").withColumns(
        {
            "weighted_trips": F.zeroifnull("mean_weight") * F.col("trip_count"),
            "score": score,
            "reason": F.when(score > 0, top_signal["name"]),
            "suspect": score >= SUSPECT_SCORE,
        }
    )


def _poisson_deviance_residual(
    rate: Column, exposure: Column, baseline_rate: float
) -> Column:
    """Return the square root of the Poisson deviance (roughly a z-score) for rates above the baseline, else 0."""
    deviance = (
        2 * exposure * (rate * F.ln(rate / baseline_rate) - (rate - baseline_rate))
    )
    return F.when(rate > baseline_rate, F.sqrt(F.abs(deviance))).otherwise(0.0)


def agent_anomaly_scores(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Score every agent by how anomalous their movement is for a single person."""
    feeds = Feeds(spark, root)
    return score_agents(*map(feeds.read, ("trips", "stays", "agent_weights")))
