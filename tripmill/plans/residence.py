"""Residence reports: home zone validation, relocations and overnight visitors.

Stays are first aggregated to one row per agent and day, so work per agent is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.text import empty_to_null, is_non_empty
from tripmill.operators.ranges import explode_range
from tripmill.operators.zone_index import ZoneIndex
from tripmill.plans.stays import filter_located_stays, stay_weight
from tripmill.plans.zones import with_parent_zones
from tripmill.sources.feeds import Feeds, InputRoot

# Local hour at which an agent's overnight location is sampled.
NIGHT_HOUR = 3

# Minimum consecutive observed days on which an agent must state a home for it to count as a residence.
MIN_RESIDENCE_DAYS = 3


def build_agent_nights(stays: DataFrame, sa1_boundaries: DataFrame) -> DataFrame:
    """Return the overnight SA2 per agent and ``night``, with nullable stated ``home_sa2`` and ``weight``.

    A night is keyed by the date on which it ends. Overlapping stays resolve to the latest start time,
    and overlapping zones to the lowest code. Stays outside all SA1s are dropped.
    """

    def last_night_before(time_col: str) -> Column:
        return (
            F.col(time_col)
            - F.expr(f"INTERVAL '{NIGHT_HOUR}:00:00.000001' HOUR TO SECOND")
        ).cast("date")

    first_night = F.date_add(last_night_before("in_time_local"), 1)
    last_night = last_night_before("out_time_local")
    overnight_stays = filter_located_stays(stays.filter(first_night <= last_night))
    index = ZoneIndex.build(
        sa1_boundaries.select("sa2_main16", "geometry").dropna(), "geometry"
    )
    night_sa2 = F.array_min("zones.sa2_main16").alias("night_sa2")
    stay = F.struct(
        "in_time_local",
        night_sa2,
        stay_weight(),
        empty_to_null("home_sa2").alias("home_sa2"),
    )
    zoned_stays = index.with_zones(overnight_stays, "lon", "lat", "zones").select(
        "agent_id",
        "in_time_local",
        "out_time_local",
        F.when(F.size("zones") > 0, stay).alias("stay"),
    )
    return (
        explode_range(
            zoned_stays, "day", F.unix_date(first_night), F.unix_date(last_night)
        )
        .groupBy("agent_id", F.date_from_unix_date("day").alias("night"))
        .agg(F.max("stay").alias("stay"))
        .dropna(subset="stay")
        .select("agent_id", "night", "stay.night_sa2", "stay.home_sa2", "stay.weight")
    )


def compare_homes(nights: DataFrame) -> DataFrame:
    """Compare each agent's most frequent stated home and overnight SA2, breaking ties by lowest code."""
    return (
        nights.groupBy("agent_id")
        .agg(
            F.count("*").alias("nights"),
            F.count_if(F.col("night_sa2") == F.col("home_sa2")).alias(
                "nights_in_home_sa2"
            ),
            F.mode("home_sa2", deterministic=True).alias("stated_sa2"),
            F.mode("night_sa2", deterministic=True).alias("observed_sa2"),
        )
        .withColumn("agree", F.equal_null("stated_sa2", "observed_sa2"))
    )


def compute_nightly_population(nights: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute the population per night and SA4, with counts of visitors from other SA4s and states."""
    for prefix in ("night", "home"):
        nights = with_parent_zones(nights, hierarchy, prefix, "sa4", "state")

    def sum_visitor_weights(level: str) -> Column:
        return F.sum(
            F.when(
                F.col(f"home_{level}") != F.col(f"night_{level}"), F.col("weight")
            ).otherwise(0)
        )

    return nights.groupBy("night", F.col("night_sa4").alias("sa4")).agg(
        F.count("*").alias("agents"),
        F.sum("weight").alias("people"),
        sum_visitor_weights("sa4").alias("visitors"),
        sum_visitor_weights("state").alias("interstate_visitors"),
    )


def find_relocations(
    stays: DataFrame, min_residence_days: int = MIN_RESIDENCE_DAYS
) -> DataFrame:
    """Find changes of home SA2, ignoring spells under ``min_residence_days`` observed days as noise.

    The daily home is the agent's most frequent ``home_sa2``. ``last_day_before`` and ``first_day_after``
    bound the move date. ``weight`` is the agent's maximum at the new home, or null if none is valid.
    """
    daily_homes = (
        stays.filter(is_non_empty("agent_id") & is_non_empty("home_sa2"))
        .groupBy("agent_id", "file_date")
        .agg(
            F.mode("home_sa2", deterministic=True).alias("home"),
            F.max(stay_weight()).alias("weight"),
        )
    )
    day_window = Window.partitionBy("agent_id").orderBy("file_date")
    residence_spells = (
        daily_homes.withColumn(
            "changed", F.lag("home").over(day_window) != F.col("home")
        )
        .withColumn("spell", F.count_if("changed").over(day_window))
        .groupBy("agent_id", "spell", "home")
        .agg(
            F.count("*").alias("days"),
            F.min("file_date").alias("first_day"),
            F.max("file_date").alias("last_day"),
            F.max("weight").alias("weight"),
        )
        .filter(F.col("days") >= min_residence_days)
    )
    spell_window = Window.partitionBy("agent_id").orderBy("spell")
    return residence_spells.select(
        "agent_id",
        F.lag("home").over(spell_window).alias("from_sa2"),
        F.col("home").alias("to_sa2"),
        F.lag("last_day").over(spell_window).alias("last_day_before"),
        F.col("first_day").alias("first_day_after"),
        "weight",
    ).filter("from_sa2 <> to_sa2")


def home_zone_check(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Validate each agent's stated home SA2, which the stay metrics depend on, against overnight locations."""
    feeds = Feeds(spark, root)
    return compare_homes(
        build_agent_nights(feeds.read("stays"), feeds.read("sa1_boundaries"))
    )


def overnight_visitors(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the overnight population and visitor counts per night and SA4."""
    feeds = Feeds(spark, root)
    nights = build_agent_nights(
        feeds.read("stays").filter(stay_weight().isNotNull()),
        feeds.read("sa1_boundaries"),
    )
    return compute_nightly_population(nights, feeds.read("geo_hierarchy"))


def home_relocations(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report each relocation with its previous SA2, new SA2 and date range."""
    return find_relocations(Feeds(spark, root).read("stays"))
