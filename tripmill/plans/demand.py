"""Travel demand reports: flows between zones, departure times, trip lengths and reliability.

Every report first aggregates, with map-side combining, to a row count bounded by zones and dates.
Share and rank windows run on those aggregates, so a hub with a third of all trips causes no skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import day_type
from tripmill.functions.numbers import is_finite_non_negative
from tripmill.functions.text import normalise_label
from tripmill.operators.totals import share_of
from tripmill.operators.weighting import weighted_mean, weighted_summary
from tripmill.plans.legs import read_mapped_legs
from tripmill.plans.trips import (
    local_date,
    period,
    read_monthly_trips,
    read_trip_base,
    trip_seconds,
    weighted_trips,
)
from tripmill.sources.feeds import Feeds, InputRoot

_SA4_PAIR = ("origin_sa4", "destination_sa4")
_ORIGIN_AREA = ("origin_state", "origin_gcc", "origin_sa4")


def _filter_weighted_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a positive weight."""
    return df.filter(F.col("weight") > 0)


def _travel_mode(mode_col: str = "dominant_mode") -> Column:
    return normalise_label(mode_col).alias("travel_mode")


def _trip_count() -> Column:
    return F.count("*").alias("trip_count")


def _agent_count() -> Column:
    return F.count_distinct("agent_id").alias("agents")


def _weighted_trips() -> Column:
    return F.sum("weight").alias("weighted_trips")


def build_trip_matrix(monthly_trips: DataFrame) -> DataFrame:
    """Aggregate sampled trips, weighted trips and person-kilometres by month, SA4 pair and mode."""
    distance_km = F.when(is_finite_non_negative("distance"), F.col("distance") / 1000)
    return (
        _filter_weighted_rows(monthly_trips)
        .groupBy("period", *_SA4_PAIR, _travel_mode())
        .agg(
            _trip_count(),
            _agent_count(),
            _weighted_trips(),
            F.sum(distance_km * F.col("weight")).alias("person_km"),
            weighted_mean(distance_km).alias("mean_km"),
        )
    )


def build_leg_matrix(mapped_legs: DataFrame) -> DataFrame:
    """Aggregate leg counts and weighted mean length and duration by month, SA1 pair and mode."""

    def weighted_mean_non_negative(col_name: str) -> Column:
        return weighted_mean(
            F.when(F.col(col_name) >= 0, F.col(col_name).cast("double"))
        )

    return (
        _filter_weighted_rows(mapped_legs)
        .groupBy("period", "origin_sa1", "destination_sa1", _travel_mode("leg_mode"))
        .agg(
            F.count("*").alias("legs"),
            F.sum("weight").alias("weighted_legs"),
            weighted_mean_non_negative("leg_distance").alias("mean_metres"),
            weighted_mean_non_negative("leg_duration").alias("mean_seconds"),
        )
    )


def compute_mode_shares(monthly_trips: DataFrame) -> DataFrame:
    """Compute mode shares per month and origin SA4, with GCC, state and overall rollups."""
    base_keys = ["period", "travel_mode"]
    area_cols = list(_ORIGIN_AREA)
    zone_level = (
        F.when(F.grouping("origin_state") == 1, "all")
        .when(F.grouping("origin_gcc") == 1, "state")
        .when(F.grouping("origin_sa4") == 1, "gcc")
        .otherwise("sa4")
    )
    # Pre-aggregate to SA4 level so the grouping sets do not expand every trip into four rows.
    valid_trips = _filter_weighted_rows(monthly_trips)
    sa4_totals = valid_trips.groupBy("period", _travel_mode(), *area_cols).agg(
        F.sum("weight").alias("weight")
    )
    return (
        sa4_totals.groupingSets(
            [base_keys + area_cols[:depth] for depth in range(4)],
            *base_keys,
            *area_cols,
        )
        .agg(zone_level.alias("zone_level"), _weighted_trips())
        .select("period", "zone_level", *area_cols, "travel_mode", "weighted_trips")
        .withColumn(
            "share", share_of("weighted_trips", "period", "zone_level", *area_cols)
        )
    )


def compute_departure_profile(monthly_trips: DataFrame) -> DataFrame:
    """Compute weekday and weekend departures per origin SA4 for each of the 24 local hours."""
    start_col = "start_time_converted"
    hourly_totals = (
        _filter_weighted_rows(monthly_trips)
        .dropna(subset=start_col)
        .groupBy(
            "origin_sa4",
            day_type(start_col).alias("day_type"),
            F.hour(start_col).alias("hour"),
        )
        .agg(_weighted_trips())
    )
    profiles = hourly_totals.groupBy("origin_sa4", "day_type").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "weighted_trips"))).alias(
            "hours"
        ),
        F.sum("weighted_trips").alias("total"),
        F.max_by("hour", F.struct("weighted_trips", -F.col("hour"))).alias("peak"),
    )
    departures = F.zeroifnull(F.try_element_at("hours", "local_hour"))
    return profiles.withColumn(
        "local_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select(
        "origin_sa4",
        "day_type",
        "local_hour",
        departures.alias("weighted_trips"),
        (departures / F.col("total")).alias("share"),
        (F.col("local_hour") == F.col("peak")).alias("is_peak"),
    )


def compute_length_distribution(monthly_trips: DataFrame) -> DataFrame:
    """Count trips per month, mode and one-kilometre band, with per-band and cumulative shares."""
    mode_window = Window.partitionBy("period", "travel_mode")
    running_total = F.sum("weighted_trips").over(mode_window.orderBy("band_km"))
    return (
        _filter_weighted_rows(monthly_trips)
        .filter(is_finite_non_negative("distance"))
        .groupBy(
            "period", _travel_mode(), F.floor(F.col("distance") / 1000).alias("band_km")
        )
        .agg(_trip_count(), _weighted_trips())
        .withColumns(
            {
                "share": share_of("weighted_trips", "period", "travel_mode"),
                "cumulative_share": running_total
                / F.sum("weighted_trips").over(mode_window),
            }
        )
    )


def compute_travel_time_reliability(base: DataFrame) -> DataFrame:
    """Compute weighted median and p95 travel times, and their ratio, per SA4 pair and mode."""
    group_keys = [*_SA4_PAIR, "travel_mode"]
    trips_with_duration = base.filter(trip_seconds().isNotNull())
    durations = weighted_trips(
        trips_with_duration, *_SA4_PAIR, _travel_mode(), trip_seconds().alias("seconds")
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    return weighted_summary(
        durations, group_keys, "seconds", "weight", percentiles
    ).select(
        *group_keys,
        F.col("rows").alias("trip_count"),
        F.col("weight").alias("weighted_trips"),
        *percentiles,
        (F.col("p95_seconds") / F.col("median_seconds")).alias("planning_index"),
    )


def compare_monthly_flows(monthly_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare mean daily flow per SA4 pair with the previous month, using day counts from ``trips``.

    Each flow is emitted for both its own month and the next, so the extract is computed only once.
    """
    days_per_month = trips.groupBy(period()).agg(
        F.count_distinct("file_date").alias("days")
    )
    sorted_months = days_per_month.agg(
        F.sort_array(F.collect_list(F.struct("period", "days"))).alias("months")
    )
    calendar = sorted_months.select("months", F.posexplode("months")).select(
        "col.*",
        F.when(F.col("pos") > 0, F.col("col.period")).alias("own"),
        F.get("months.period", F.col("pos") + 1).alias("next"),
    )
    daily_flow = F.col("weighted_trips") / F.col("days")
    zero = F.lit(0.0)
    stacked_flows = F.stack(F.lit(2), "own", daily_flow, zero, "next", zero, daily_flow)
    current = F.col("daily_trips")
    previous = F.col("previous_daily_trips")
    return (
        _filter_weighted_rows(monthly_trips)
        .groupBy("period", *_SA4_PAIR)
        .agg(_weighted_trips())
        .join(calendar, "period")
        .select(*_SA4_PAIR, stacked_flows.alias("period", "now", "before"))
        .dropna(subset="period")
        .groupBy("period", *_SA4_PAIR)
        .agg(
            F.sum("now").alias("daily_trips"),
            F.sum("before").alias("previous_daily_trips"),
        )
        .withColumn("ratio", F.try_divide(current, previous))
        .withColumn(
            "status",
            F.when(previous == 0, "new")
            .when(current == 0, "gone")
            .otherwise("continuing"),
        )
    )


def rank_destinations(
    base: DataFrame, hierarchy: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each origin SA3's top destination SA3s and their shares, excluding intrazonal trips."""
    destination_names = hierarchy.groupBy(F.col("sa3").alias("destination_sa3")).agg(
        F.min("sa3_name").alias("destination_name")
    )
    rank_window = Window.partitionBy("origin_sa3").orderBy(
        F.desc("weighted_trips"), "destination_sa3"
    )
    return (
        weighted_trips(base, "origin_sa3", "destination_sa3")
        .filter(F.col("origin_sa3") != F.col("destination_sa3"))
        .groupBy("origin_sa3", "destination_sa3")
        .agg(_weighted_trips())
        .withColumn("share", share_of("weighted_trips", "origin_sa3"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(destination_names, "destination_sa3", "left")
        .select(
            "origin_sa3",
            "place",
            "destination_sa3",
            "destination_name",
            "weighted_trips",
            "share",
        )
    )


def state_flows(base: DataFrame) -> DataFrame:
    """Aggregate trips within and between states by local date, with the net flow for each pair."""
    state_pair = ("origin_state", "destination_state")
    undirected_window = Window.partitionBy("date", F.sort_array(F.array(*state_pair)))
    net_flow = 2 * F.col("weighted_trips") - F.sum("weighted_trips").over(
        undirected_window
    )
    return (
        weighted_trips(base, local_date(), *state_pair, "agent_id")
        .groupBy("date", *state_pair)
        .agg(_trip_count(), _agent_count(), _weighted_trips())
        .withColumn(
            "net_trips", F.when(F.equal_null(*state_pair), 0).otherwise(net_flow)
        )
    )


def od_matrix_sa4(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the monthly origin-destination matrix between SA4 zones, by dominant mode."""
    columns = (*_SA4_PAIR, "dominant_mode", "agent_id", "distance")
    return build_trip_matrix(read_monthly_trips(Feeds(spark, root), *columns))


def leg_od_matrix_sa1(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the monthly origin-destination matrix of legs between SA1 zones, by mode."""
    return build_leg_matrix(
        read_mapped_legs(Feeds(spark, root), "sa1_zones", with_links=False)
    )


def mode_share_rollup(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return mode shares by origin SA4, GCC and state, and overall."""
    return compute_mode_shares(
        read_monthly_trips(Feeds(spark, root), *_ORIGIN_AREA, "dominant_mode")
    )


def hourly_departure_profile(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return hourly departures per origin SA4, with the peak hour flagged."""
    return compute_departure_profile(
        read_monthly_trips(Feeds(spark, root), "origin_sa4", "start_time_converted")
    )


def trip_length_distribution(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the trip length distribution by mode, in one-kilometre bands."""
    return compute_length_distribution(
        read_monthly_trips(Feeds(spark, root), "dominant_mode", "distance")
    )


def od_travel_time_reliability(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return median and 95th percentile travel times between SA4 zones."""
    return compute_travel_time_reliability(read_trip_base(Feeds(spark, root)))


def od_month_change(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the month-on-month change in mean daily flows between SA4 zones."""
    feeds = Feeds(spark, root)
    return compare_monthly_flows(
        read_monthly_trips(feeds, *_SA4_PAIR), feeds.read("trips")
    )


def top_destinations(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the five most visited destination SA3s for each origin SA3."""
    feeds = Feeds(spark, root)
    return rank_destinations(read_trip_base(feeds), feeds.read("geo_hierarchy"))


def interstate_flows(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return daily flows within and between all states."""
    return state_flows(read_trip_base(Feeds(spark, root), state=None))
