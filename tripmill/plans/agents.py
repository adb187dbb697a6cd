"""Longitudinal agent reports: panel turnover, tours, trip overlaps, trip rates and activity spaces.

Unresolved devices share one id, creating a hot key, so its rows are never all sorted or collected in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.geometry import (
    great_circle_m,
    is_valid_position,
    parse_location,
)
from tripmill.functions.numbers import is_finite_non_negative, parse_int
from tripmill.functions.text import is_non_empty
from tripmill.operators.hot_keys import HotKeys
from tripmill.operators.repeats import CONTENT_KEY, with_content_key
from tripmill.operators.sequences import (
    Fold,
    count_overlaps,
    with_next_event,
    with_preceding_aggregates,
)
from tripmill.operators.totals import with_group_sums
from tripmill.operators.weighting import weighted_mean
from tripmill.plans.stays import NEAR_HOME_COLUMN, with_stay_weight
from tripmill.plans.trips import AGENT_DAY_KEYS, period, read_trip_base
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed

NEXT_STAY_WITHIN_SECONDS = 6 * 3600

_MIN_RADIUS_M = 0.01


def find_hot_agents(*dfs: DataFrame) -> HotKeys:
    """Find skewed ``agent_id`` values across the inputs, such as the id shared by unresolved devices."""
    return HotKeys(
        reduce(DataFrame.union, (df.select("agent_id") for df in dfs)), "agent_id"
    )


def compute_panel_turnover(weights: DataFrame) -> DataFrame:
    """Compute daily panel size, population, effective sample size and counts of agents joining or leaving.

    The window runs over one row per agent and day. For an agent who is absent the next day, a
    null-weight row is emitted for that day so that they are counted as dropped.
    """
    panel = (
        weights.filter(is_non_empty("agent_id"))
        .groupBy("agent_id", "file_date")
        .agg(F.max(parse_int("weight")).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    agent_window = Window.partitionBy("agent_id").orderBy("file_date")
    file_date = F.col("file_date")
    is_absent_next_day = (
        ~F.lead(file_date).over(agent_window).eqNullSafe(F.date_add(file_date, 1))
    )
    is_present = F.col("days_later") == 0
    weight = F.when(is_present, F.col("weight"))
    return (
        panel.withColumns(
            {
                "last_seen": F.lag(file_date).over(agent_window),
                "leaves": is_absent_next_day,
            }
        )
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("leaves").cast("int")))
        )
        .withColumn("stayed", F.col("last_seen").eqNullSafe(F.date_sub(file_date, 1)))
        .groupBy(F.date_add(file_date, "days_later").alias("file_date"))
        .agg(
            F.count_if(is_present).alias("agents"),
            F.sum(weight).alias("population"),
            (F.sum(weight) ** 2 / F.sum(weight**2)).alias("effective_size"),
            F.count_if(is_present & F.col("last_seen").isNull()).alias("first_timers"),
            F.count_if(is_present & ~F.col("stayed")).alias("joined"),
            F.count_if(~is_present).alias("dropped"),
        )
        .filter(F.col("agents") > 0)
    )


def build_tours(trips: DataFrame) -> DataFrame:
    """Group each agent's trips into tours. A tour closes when it returns to its starting geo unit.

    A chain is a sequence of trips that each start where the previous one ended. When a tour closes within
    a chain, the next starts from the same base unit. Each chain therefore has one base, and every trip from
    that base starts a tour, so three running aggregates suffice, with no trip-by-trip state.
    """
    sort_columns = ["start_time", "end_time", "start_geo_unit_id", "end_geo_unit_id"]
    trip = F.struct(*sort_columns)
    start_unit = F.col("start_geo_unit_id")
    continues_chain = start_unit.eqNullSafe(F.col("previous.end_geo_unit_id"))
    base_unit = F.when(
        continues_chain, F.col("first_of_chain.start_geo_unit_id")
    ).otherwise(start_unit)
    starts_tour = start_unit == base_unit
    tour_no = (F.col("earlier_tours") + starts_tour.cast("int")).cast("int")
    return (
        with_preceding_aggregates(
            trips.select("agent_id", *sort_columns).dropna().distinct(),
            find_hot_agents(trips),
            sort_columns,
            {"previous": Fold.greatest(trip)},
            {"first_of_chain": Fold.greatest(F.when(~continues_chain, trip))},
            {"earlier_tours": Fold.count(starts_tour)},
        )
        .groupBy("agent_id", tour_no.alias("tour_no"), base_unit.alias("base_unit"))
        .agg(
            F.min("start_time").alias("tour_start"),
            F.max("end_time").alias("tour_end"),
            F.count("*").alias("trip_count"),
            F.bool_or(F.col("end_geo_unit_id") == base_unit).alias("closed"),
        )
    )


def count_trip_overlaps(trips: DataFrame) -> DataFrame:
    """For each distinct trip with a positive duration, count the agent's other trips that overlap it."""
    valid_trips = trips.filter(F.col("end_time") > F.col("start_time"))
    intervals = (
        valid_trips.select("agent_id", "start_time", "end_time").dropna().distinct()
    )
    overlap_counts = count_overlaps(
        intervals, find_hot_agents(trips), "start_time", "end_time"
    )
    return overlap_counts.withColumnRenamed("overlaps", "other_trips")


def compute_trip_rates(stays: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute trips and kilometres per resident by day and home SA2, including residents with no trips."""
    max_weight_stay = F.min(F.struct(-F.col("weight"), "home_sa2", "weight"))
    residents = (
        with_stay_weight(
            stays.filter(is_non_empty("agent_id") & is_non_empty("home_sa2"))
        )
        .groupBy(AGENT_DAY_KEYS)
        .agg(
            max_weight_stay["home_sa2"].alias("home_sa2"),
            max_weight_stay["weight"].alias("weight"),
        )
    )
    daily_totals = (
        trips.dropna(subset=["agent_id", "start_time"])
        .groupBy(*AGENT_DAY_KEYS, "start_time")
        .agg(
            F.max(F.when(is_finite_non_negative("distance"), F.col("distance"))).alias(
                "metres"
            )
        )
        .groupBy(AGENT_DAY_KEYS)
        .agg(F.count("*").alias("trips"), (F.sum("metres") / 1000).alias("km"))
    )
    return (
        residents.join(daily_totals, AGENT_DAY_KEYS, "left")
        .fillna(0, ["trips", "km"])
        .groupBy("file_date", "home_sa2")
        .agg(
            F.sum("weight").alias("people"),
            F.sum(F.when(F.col("trips") == 0, F.col("weight")).otherwise(0)).alias(
                "people_not_travelling"
            ),
            weighted_mean(F.col("trips").cast("double")).alias("trips_per_person"),
            weighted_mean(F.col("km")).alias("km_per_person"),
        )
    )


def join_next_stays(base_trips: DataFrame, stays: DataFrame) -> DataFrame:
    """Join each distinct base trip start to the agent's first stay in the following six hours."""
    trip_starts = checkpointed(
        base_trips.select("agent_id", "start_time_converted").dropna().distinct()
    )
    minutes = F.col("stay_dur_mins")
    near_home = F.col(NEAR_HOME_COLUMN)
    longest_first = (minutes.isNull(), -minutes.cast("bigint"))
    near_home_first = (near_home.isNull(), ~near_home)
    joined = with_next_event(
        trip_starts,
        stays.dropna(subset=["agent_id", "in_time_local"]),
        find_hot_agents(trip_starts, stays),
        "start_time_converted",
        [
            "in_time_local",
            *longest_first,
            *near_home_first,
            minutes,
            near_home.alias("near_home"),
        ],
        NEXT_STAY_WITHIN_SECONDS,
    )
    return joined.select(
        *trip_starts.columns,
        "next.in_time_local",
        "next.stay_dur_mins",
        "next.near_home",
    )


def compute_activity_spaces(stays: DataFrame) -> DataFrame:
    """Compute the duration-weighted centroid and radius of gyration of stays, per month and agent."""
    keys = ["period", "agent_id"]
    valid_stays = stays.filter(
        F.col("agent_id").isNotNull() & (F.col("stay_dur_mins") > 0)
    )
    stay_locations = (
        with_content_key(valid_stays)
        .select(
            CONTENT_KEY, period(), "agent_id", "stay_dur_mins", parse_location("coords")
        )
        .filter(is_valid_position("lon", "lat"))
        .distinct()
        .withColumnRenamed("stay_dur_mins", "weight")
    )
    minutes = F.col("weight")
    stays_with_centroid = with_group_sums(
        stay_locations,
        find_hot_agents(stays),
        keys,
        CONTENT_KEY,
        total_mins=minutes,
        centre_lon=F.col("lon") * minutes,
        centre_lat=F.col("lat") * minutes,
    ).withColumns(
        {
            name: F.col(name) / F.col("total_mins")
            for name in ("centre_lon", "centre_lat")
        }
    )
    radius = F.sqrt(
        weighted_mean(great_circle_m("lon", "lat", "centre_lon", "centre_lat") ** 2)
    )
    return stays_with_centroid.groupBy(keys).agg(
        F.count("*").alias("stay_count"),
        *(
            F.max(name).alias(name)
            for name in ("total_mins", "centre_lon", "centre_lat")
        ),
        F.when(radius < _MIN_RADIUS_M, 0.0).otherwise(radius).alias("radius_m"),
    )


def panel_turnover(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return daily weighted panel statistics, with counts of agents joining and leaving."""
    return compute_panel_turnover(Feeds(spark, root).read("agent_weights"))


def agent_tours(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each agent's trips grouped into closed or incomplete tours."""
    return build_tours(Feeds(spark, root).read("trips"))


def overlapping_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return trips that overlap in time with another trip by the same agent."""
    return count_trip_overlaps(Feeds(spark, root).read("trips")).filter(
        F.col("other_trips") > 0
    )


def resident_trip_rates(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return daily trips and kilometres per resident, by home SA2."""
    feeds = Feeds(spark, root)
    return compute_trip_rates(feeds.read("stays"), feeds.read("trips"))


def trip_next_stay(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each base trip joined to the agent's next stay."""
    feeds = Feeds(spark, root)
    return join_next_stays(read_trip_base(feeds), feeds.read("stays"))


def agent_activity_space(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the centroid and radius of each agent's monthly activity space."""
    return compute_activity_spaces(Feeds(spark, root).read("stays"))
