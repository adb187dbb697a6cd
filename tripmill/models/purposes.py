"""Infer a trip's purpose from the following stay and the agent's routine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import is_weekend, to_local_time, seconds_between
from tripmill.operators.hot_keys import splittable_join
from tripmill.operators.sequences import with_next_event
from tripmill.plans.agents import NEXT_STAY_WITHIN_SECONDS, find_hot_agents
from tripmill.plans.stays import NEAR_HOME_COLUMN
from tripmill.plans.trips import (
    get_latest_trip_versions,
    build_trip_versions,
    with_trip_zones,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed

AT_HOME_METRES = 100
ERRAND_MINUTES = 60
WORK_MINUTES = 180
MIN_WORK_DAYS = 2

# A longer gap between events probably means the device was off, so it is not treated as dwell time.
_MAX_DWELL_SECONDS = 36 * 3600
_OVERNIGHT_CUTOFF = "INTERVAL 3 HOURS"


def build_arrivals(
    trips: DataFrame, stays: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return the latest version of each trip, enriched with the agent's activity at the destination.

    ``dwell_mins`` is the duration of the stay that starts before the agent's next trip. If there is
    none, e.g. for agents missing from the stay feed, it falls back to the time until that next trip.
    """
    latest_trips = get_latest_trip_versions(build_trip_versions(trips))
    trip_times = with_trip_zones(latest_trips, hierarchy, ["state", "sa2"]).select(
        "agent_id",
        "start_time",
        "end_geo_unit_id",
        "destination_sa2",
        to_local_time("start_time", "origin_state").alias("departure"),
        to_local_time(F.greatest("start_time", "end_time"), "origin_state").alias(
            "arrival"
        ),
    )
    trip_times = checkpointed(trip_times)
    is_at_home = F.coalesce(
        F.col("distance_from_home") <= AT_HOME_METRES, NEAR_HOME_COLUMN
    )
    stay_events = stays.dropna(subset=["agent_id", "in_time_local"]).select(
        "agent_id",
        F.col("in_time_local").alias("at"),
        F.lit(False).alias("is_trip"),
        F.when(F.col("stay_dur_mins") >= 0, F.col("stay_dur_mins")).alias("minutes"),
        is_at_home.alias("at_home"),
        "work_sa2",
    )
    trip_events = trip_times.select(
        "agent_id", F.col("departure").alias("at"), F.lit(True).alias("is_trip")
    )
    events = stay_events.unionByName(trip_events, allowMissingColumns=True)
    trips_with_next_event = with_next_event(
        trip_times,
        events,
        find_hot_agents(trips, stays),
        "departure",
        events.columns[1:],
        _MAX_DWELL_SECONDS,
    )
    gap_seconds = seconds_between("arrival", "next.at")
    next_stay = F.when(
        ~F.col("next.is_trip") & (gap_seconds <= NEXT_STAY_WITHIN_SECONDS),
        F.col("next"),
    )
    minutes_to_next_trip = F.when(
        F.col("next.is_trip") & (gap_seconds >= 0), F.floor(gap_seconds / 60)
    )
    return trips_with_next_event.select(
        *trip_times.columns,
        F.coalesce(next_stay["minutes"], minutes_to_next_trip)
        .cast("int")
        .alias("dwell_mins"),
        next_stay["at_home"].alias("at_home"),
        (next_stay["work_sa2"] == F.col("destination_sa2")).alias("in_work_zone"),
    )


def infer_home_and_work(arrivals: DataFrame) -> DataFrame:
    """Infer each agent's ``home_unit`` (most overnight stays) and regular ``work_unit``."""
    day_cutoff = F.expr(_OVERNIGHT_CUTOFF)
    dwell_end = F.col("arrival") + F.make_dt_interval(mins="dwell_mins")
    is_overnight = (dwell_end - day_cutoff).cast("date") > (
        F.col("arrival") - day_cutoff
    ).cast("date")
    is_work_visit = (
        ~is_overnight & ~is_weekend("arrival") & (F.col("dwell_mins") >= WORK_MINUTES)
    )
    visit_counts = (
        arrivals.dropna(subset="end_geo_unit_id")
        .groupBy("agent_id", F.col("end_geo_unit_id").alias("unit"))
        .agg(
            F.count_if(is_overnight).alias("nights"),
            F.count_if(is_work_visit).alias("days"),
        )
    )

    def get_most_visited_unit(count_col: str, is_eligible: Column) -> Column:
        return F.max(F.when(is_eligible, F.struct(count_col, "unit")))["unit"]

    nights, days = F.col("nights"), F.col("days")
    return visit_counts.groupBy("agent_id").agg(
        get_most_visited_unit("nights", nights > 0).alias("home_unit"),
        get_most_visited_unit(
            "days", (days >= MIN_WORK_DAYS) & (nights * 2 < days)
        ).alias("work_unit"),
    )


def infer_purposes(
    trips: DataFrame, stays: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Label each trip with a ``purpose`` (home, work, errand, leisure or unknown) and its ``evidence``.

    Rules apply in priority order: stay attributes, then the agent's routine, then dwell time alone.
    """
    arrivals = checkpointed(build_arrivals(trips, stays, hierarchy))
    unit = F.col("end_geo_unit_id")
    dwell = F.col("dwell_mins")
    is_short_dwell = F.coalesce(dwell < ERRAND_MINUTES, F.lit(False))
    rules = (
        ("home", "stay", F.col("at_home")),
        ("work", "stay", F.col("in_work_zone") & (dwell >= WORK_MINUTES)),
        ("home", "routine", F.col("at_home").isNull() & (unit == F.col("home_unit"))),
        ("work", "routine", (unit == F.col("work_unit")) & ~is_short_dwell),
        ("errand", "dwell", is_short_dwell),
        ("leisure", "dwell", dwell.isNotNull()),
        ("unknown", "none", F.lit(True)),
    )
    classification = F.coalesce(
        *(
            F.when(
                condition,
                F.struct(
                    F.lit(purpose).alias("purpose"), F.lit(evidence).alias("evidence")
                ),
            )
            for purpose, evidence, condition in rules
        )
    )
    return (
        splittable_join(arrivals, infer_home_and_work(arrivals), ["agent_id"], "left")
        .withColumn("verdict", classification)
        .select(
            "agent_id",
            "start_time",
            "arrival",
            "destination_sa2",
            "dwell_mins",
            "verdict.*",
        )
    )


def trip_purpose_inference(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Label each trip as home, work, errand or leisure."""
    feeds = Feeds(spark, root)
    return infer_purposes(*map(feeds.read, ("trips", "stays", "geo_hierarchy")))
