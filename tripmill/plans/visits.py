"""Each agent's frequently visited places and contacts with co-located agents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.operators.hot_keys import splittable_join
from tripmill.operators.partners import count_daily_partners, assign_numeric_ids
from tripmill.operators.proximity import find_colocations, with_clusters
from tripmill.operators.repeats import deduplicate_by_content
from tripmill.operators.totals import share_of
from tripmill.plans.stays import filter_located_stays
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import stored

PLACE_LINK_M = 200.0
CONTACT_M = 50.0
CONTACT_SECONDS = 15 * 60


def rank_places(stays: DataFrame, link_metres: float = PLACE_LINK_M) -> DataFrame:
    """Rank each agent's places by dwell time, with stay count, day count and time-weighted centroid.

    A place is a single-linkage cluster of distinct stays with positive duration, using ``link_metres`` as the
    maximum link distance. Ties go to the place with the smallest (lon, lat) point. Clusters are more than
    that distance apart, so the geographic extent bounds the size of each agent's window partition.
    """
    valid_stays = stays.filter(F.col("stay_dur_mins") > 0)
    distinct_stays = deduplicate_by_content(
        valid_stays, "agent_id", "in_time_local", "stay_dur_mins", "coords"
    )
    minutes = F.col("stay_dur_mins")
    total_minutes = F.sum("stay_dur_mins")
    places = (
        with_clusters(
            filter_located_stays(distinct_stays).drop("coords"), "agent_id", link_metres
        )
        .groupBy("agent_id", "cluster")
        .agg(
            F.count("*").alias("stay_count"),
            F.count_distinct(F.col("in_time_local").cast("date")).alias("days"),
            total_minutes.alias("total_mins"),
            *(
                (F.sum(minutes * F.col(axis)) / total_minutes).alias(f"centre_{axis}")
                for axis in ("lon", "lat")
            ),
            F.min(F.struct("lon", "lat")).alias("least_point"),
        )
    )
    rank_window = Window.partitionBy("agent_id").orderBy(
        F.desc("total_mins"), "least_point"
    )
    return places.select(
        "agent_id",
        F.row_number().over(rank_window).alias("place_no"),
        "stay_count",
        "days",
        "total_mins",
        share_of("total_mins", "agent_id").alias("time_share"),
        "centre_lon",
        "centre_lat",
    )


def count_contacts(
    stays: DataFrame, max_metres: float = CONTACT_M, min_seconds: int = CONTACT_SECONDS
) -> DataFrame:
    """Count distinct and first-time contacts per agent, for each day on which one of their stays or contacts starts.

    A contact is assigned to the date on which the two stays begin to overlap.
    """
    valid_stays = filter_located_stays(
        stays.filter(F.col("out_time_local") > F.col("in_time_local"))
    )
    agents = stored(assign_numeric_ids(stays.dropna(subset="agent_id"), "agent_id"))
    visits = stored(
        splittable_join(valid_stays, agents, ["agent_id"]).selectExpr(
            "number AS owner",
            "lon",
            "lat",
            "in_time_local AS start",
            "out_time_local AS end",
        )
    )
    date = F.col("start").cast("date").alias("date")
    daily_contacts = count_daily_partners(
        find_colocations(visits, max_metres, min_seconds).select("owner", "other", date)
    )
    return (
        daily_contacts.unionByName(
            visits.select(F.col("owner").alias("number"), date),
            allowMissingColumns=True,
        )
        .groupBy("number", "date")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("partners", "new_partners")
            )
        )
        .join(agents, "number")
        .selectExpr(
            "agent_id", "date", "partners AS contacts", "new_partners AS new_contacts"
        )
    )


def agent_places(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Rank the places each agent visits by dwell time, to identify anchor locations such as home and work."""
    return rank_places(Feeds(spark, root).read("stays"))


def stay_contacts(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Count each agent's total and new contacts per day: other agents co-located for at least 15 minutes."""
    return count_contacts(Feeds(spark, root).read("stays"))
