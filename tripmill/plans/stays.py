"""Near-home stay duration metrics by home or work zone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import format_day, exact_seconds_between
from tripmill.functions.geometry import is_valid_position, parse_location
from tripmill.functions.numbers import parse_int
from tripmill.functions.text import is_non_empty
from tripmill.operators.repeats import deduplicate_by_content
from tripmill.operators.sequences import merge_intervals
from tripmill.operators.totals import share_of
from tripmill.operators.weighting import replicate_rows, weighted_summary
from tripmill.plans.trips import HOME_STATE, period
from tripmill.sources.feeds import Feeds, InputRoot

NEAR_HOME_COLUMN = "distance_from_home_1000"

# Downstream consumers of the export identify this metric by this label.
NEAR_HOME_CATEGORY = "1km within home_sa2"


def stay_weight() -> Column:
    """Return a stay's integer sample weight (people represented), or null unless it is at least 1."""
    return F.when(parse_int("w") >= 1, parse_int("w")).alias("weight")


def with_stay_weight(stays: DataFrame) -> DataFrame:
    """Add the integer sample ``weight`` and keep stays where it is at least 1."""
    return stays.withColumn("weight", parse_int("w")).filter(F.col("weight") >= 1)


def filter_located_stays(stays: DataFrame) -> DataFrame:
    """Keep stays with a non-null agent ID and valid coordinates, adding ``lon`` and ``lat``."""
    located = stays.dropna(subset="agent_id").select("*", parse_location("coords"))
    return located.filter(is_valid_position("lon", "lat"))


def aggregate_agent_days_near_home(
    stays: DataFrame, zone_col: str = "home_sa2"
) -> DataFrame:
    """Aggregate total ``minutes`` within 1 km of home and maximum ``weight`` per day, agent and zone."""
    return (
        stays.filter(F.col(NEAR_HOME_COLUMN))
        .groupBy("file_date", "agent_id", zone_col)
        .agg(
            F.sum("stay_dur_mins").alias("minutes"),
            F.max(parse_int("w")).alias("weight"),
        )
    )


def _aggregate_zone_days(
    agent_days: DataFrame, zone_col: str, **percentiles: int
) -> DataFrame:
    weighted_days = agent_days.filter(F.col("weight") >= 1)
    return weighted_summary(
        weighted_days, ["file_date", zone_col], "minutes", "weight", percentiles
    )


def compute_daily_stay_metrics(
    stays: DataFrame, hierarchy: DataFrame, state: str = HOME_STATE
) -> DataFrame:
    """Compute population and total, mean and median minutes near home per day and home SA2 in ``state``.

    Results match the expanded population, including an exact median, without replicating rows.
    A zone with multiple name spellings gets a row for each; zones missing from the hierarchy are dropped.
    """
    name_cols = ("sa2_name", "sa3_name", "sa4_name", "gcc_name")
    zones = hierarchy.select(F.col("sa2").alias("home_sa2"), *name_cols).distinct()
    agent_days = aggregate_agent_days_near_home(
        stays.filter(F.col("home_sa2").startswith(state))
    )
    return (
        _aggregate_zone_days(agent_days, "home_sa2", median_stay_duration=50)
        .join(zones, "home_sa2")
        .select(
            "home_sa2",
            format_day("file_date").alias("date"),
            F.col("weight").alias("unique_agents"),
            F.col("total").alias("total_duration_mins"),
            F.col("mean").alias("mean_stay_duration"),
            "median_stay_duration",
            F.lit(NEAR_HOME_CATEGORY).alias("category"),
            *name_cols,
        )
    )


def compute_daily_stay_quantiles(stays: DataFrame) -> DataFrame:
    """Compute exact weighted quantiles of minutes near home per day and home SA2, across all states."""
    percentiles = {"p25_mins": 25, "median_mins": 50, "p75_mins": 75, "p90_mins": 90}
    agent_days = aggregate_agent_days_near_home(
        stays.filter(is_non_empty("home_sa2"))
    ).dropna(subset="minutes")
    return _aggregate_zone_days(agent_days, "home_sa2", **percentiles).select(
        "file_date",
        "home_sa2",
        F.substring("home_sa2", 1, 1).alias("state"),
        F.col("weight").alias("people"),
        *percentiles,
    )


def compute_workforce_stay_metrics(
    stays: DataFrame, hierarchy: DataFrame, state: str = HOME_STATE
) -> DataFrame:
    """Compute near-home stay metrics per day and work SA2 in ``state``, regardless of home location."""
    zones = hierarchy.groupBy(F.col("sa2").alias("work_sa2")).agg(
        F.min("sa2_name").alias("sa2_name")
    )
    agent_days = aggregate_agent_days_near_home(
        stays.filter(F.col("work_sa2").startswith(state)), "work_sa2"
    )
    return (
        _aggregate_zone_days(
            agent_days.dropna(subset="minutes"), "work_sa2", median_stay_duration=50
        )
        .join(zones, "work_sa2")
        .select(
            "file_date",
            "work_sa2",
            "sa2_name",
            F.col("weight").alias("people"),
            F.col("total").alias("total_duration_mins"),
            F.col("mean").alias("mean_stay_duration"),
            "median_stay_duration",
        )
    )


def expand_population(stays: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Expand agents living or working in ``state`` by weight into one row per represented person and day."""
    in_state = F.col("home_sa2").startswith(state) | F.col("work_sa2").startswith(state)
    return replicate_rows(
        aggregate_agent_days_near_home(stays.filter(in_state)), "weight", "dup_id"
    ).select(
        "file_date",
        "agent_id",
        "home_sa2",
        "dup_id",
        F.concat("agent_id", F.lit("_"), F.col("dup_id").cast("string")).alias(
            "new_id"
        ),
        F.col("weight").alias("w"),
        F.col("minutes").alias("stay_dur_mins"),
    )


def compute_home_share_trend(stays: DataFrame) -> DataFrame:
    """Compute the daily share of time near home per home SA2, with 7-day rolling and 7-day lagged values."""
    is_valid = (
        is_non_empty("home_sa2")
        & F.col(NEAR_HOME_COLUMN).isNotNull()
        & (F.col("stay_dur_mins") > 0)
    )
    deduplicated = deduplicate_by_content(
        stays.filter(is_valid),
        "home_sa2",
        "file_date",
        NEAR_HOME_COLUMN,
        "stay_dur_mins",
        "w",
    )
    person_minutes = F.col("weight").cast("bigint") * F.col("stay_dur_mins")
    daily = (
        with_stay_weight(deduplicated)
        .groupBy("home_sa2", "file_date")
        .agg(
            F.sum(person_minutes).alias("all_mins"),
            F.sum(F.when(F.col(NEAR_HOME_COLUMN), person_minutes).otherwise(0)).alias(
                "home_mins"
            ),
        )
    )
    day_window = Window.partitionBy("home_sa2").orderBy("_day")
    rolling_window = day_window.rangeBetween(-6, 0)
    share = F.col("home_mins") / F.col("all_mins")
    return daily.withColumn("_day", F.unix_date("file_date")).select(
        *daily.columns,
        share.alias("home_share"),
        (
            F.sum("home_mins").over(rolling_window)
            / F.sum("all_mins").over(rolling_window)
        ).alias("home_share_7d"),
        F.max(share).over(day_window.rangeBetween(-7, -7)).alias("week_before_share"),
    )


def merge_home_stays(stays: DataFrame) -> DataFrame:
    """Merge each agent's overlapping or adjacent near-home stays into episodes."""
    interval_cols = ("episode_start", "episode_end")
    is_valid = F.col("agent_id").isNotNull() & (
        F.col("out_time_local") > F.col("in_time_local")
    )
    deduplicated = (
        stays.filter(F.col(NEAR_HOME_COLUMN) & is_valid)
        .select("agent_id", "in_time_local", "out_time_local")
        .toDF("agent_id", *interval_cols)
        .distinct()
        .withColumn("stay_count", F.lit(1))
    )
    episodes = merge_intervals(deduplicated, ["agent_id"], *interval_cols, "stay_count")
    return episodes.withColumn(
        "episode_mins", exact_seconds_between(*interval_cols) / 60
    )


def build_commute_matrix(stays: DataFrame) -> DataFrame:
    """Count workers per month, home SA2 and work SA2, using each agent's latest stay in the month."""
    complete_stays = stays.filter(
        is_non_empty("agent_id") & is_non_empty("home_sa2") & is_non_empty("work_sa2")
    )
    latest_stay = F.max(
        F.struct("file_date", "in_time_local", "weight", "home_sa2", "work_sa2")
    )
    return (
        with_stay_weight(complete_stays)
        .groupBy(period(), "agent_id")
        .agg(latest_stay.alias("last"))
        .groupBy("period", "last.home_sa2", "last.work_sa2")
        .agg(F.count("*").alias("agents"), F.sum("last.weight").alias("workers"))
        .withColumn("share", share_of("workers", "period", "home_sa2"))
    )


def stay_metrics(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report daily population and minutes near home for each home SA2 in the home state.

    Use ``jobs.exports.export_stay_metrics`` to export a single month for any state.
    """
    feeds = Feeds(spark, root)
    return compute_daily_stay_metrics(feeds.read("stays"), feeds.read("geo_hierarchy"))


def stay_quantiles_all_states(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report quantiles of daily minutes near home per SA2, across all states."""
    return compute_daily_stay_quantiles(Feeds(spark, root).read("stays"))


def stay_metrics_work_zone(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report daily minutes near home by work SA2, a proxy for working from home."""
    feeds = Feeds(spark, root)
    return compute_workforce_stay_metrics(
        feeds.read("stays"), feeds.read("geo_hierarchy")
    )


def population_expansion(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Expand the weighted sample into one row per represented person and day."""
    return expand_population(Feeds(spark, root).read("stays"))


def stay_at_home_trend(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the daily share of time that each SA2's residents spend near home."""
    return compute_home_share_trend(Feeds(spark, root).read("stays"))


def home_episodes(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report continuous near-home episodes, merging overlaps to avoid double counting."""
    return merge_home_stays(Feeds(spark, root).read("stays"))


def commute_matrix(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Build the monthly home-to-work matrix between SA2 zones."""
    return build_commute_matrix(Feeds(spark, root).read("stays"))
