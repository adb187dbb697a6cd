"""Antenna sector load, estimated from stay locations and durations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.geometry import (
    bearing_degrees,
    is_valid_position,
    parse_location,
)
from tripmill.functions.numbers import parse_int
from tripmill.operators.nearest import find_nearest_site
from tripmill.operators.repeats import deduplicate_by_content
from tripmill.plans.cells import get_active_cells
from tripmill.plans.places import CELL_RANGE_M, TIE_M
from tripmill.plans.stays import with_stay_weight
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed

_SITE_KEYS = ["site_lon", "site_lat"]


def compute_sector_loads(cells: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute the cell count and person-hours served for each sector.

    A sector groups cells by position and integer ``antenna_azimuth``. Each stay is assigned to the nearest
    site in range, then to the sector whose azimuth is closest to its bearing. A null-azimuth sector is
    used only if the site has no other. Out-of-range hours are reported in a row with a null site.
    """
    azimuth = F.pmod(parse_int("antenna_azimuth"), F.lit(360)).alias("azimuth")
    sectors = checkpointed(
        cells.groupBy("lon", "lat", azimuth)
        .agg(F.count_distinct("cgi"))
        .toDF(*_SITE_KEYS, "azimuth", "cells")
    )
    weighted_stays = with_stay_weight(stays.filter(F.col("stay_dur_mins") > 0))
    person_minutes = (F.col("weight").cast("bigint") * F.col("stay_dur_mins")).alias(
        "minutes"
    )
    location_minutes = (
        deduplicate_by_content(weighted_stays, person_minutes, parse_location("coords"))
        .filter(is_valid_position("lon", "lat"))
        .groupBy("lon", "lat")
        .agg(F.sum("minutes").alias("minutes"))
    )
    sites = sectors.select(*_SITE_KEYS, F.struct(*_SITE_KEYS)).toDF(
        "lon", "lat", "site"
    )
    bearing = F.rint(
        bearing_degrees("site.site_lon", "site.site_lat", "lon", "lat")
    ).alias("bearing")
    # Cardinality is bounded at 361 bearings and 360 azimuths per site, regardless of stay and cell counts.
    sector_minutes = (
        find_nearest_site(location_minutes, sites, CELL_RANGE_M, TIE_M)
        .groupBy("site.site_lon", "site.site_lat", bearing)
        .agg(F.sum("minutes").alias("minutes"))
        .join(
            sectors.groupBy(_SITE_KEYS).agg(F.collect_set("azimuth").alias("azimuths")),
            _SITE_KEYS,
            "left",
        )
        .select(
            *_SITE_KEYS,
            _closest_azimuth(F.col("azimuths"), F.col("bearing")).alias("azimuth"),
            "minutes"
        )
    )
    return (
        sectors.unionByName(sector_minutes, allowMissingColumns=True)
        .groupBy(*_SITE_KEYS, "azimuth")
        .agg(
            F.sum("cells").alias("cells"), (F.sum("minutes") / 60).alias("person_hours")
        )
        .fillna(0, ["cells", "person_hours"])
        .withColumn("hours_per_cell", F.try_divide("person_hours", "cells"))
    )


def _closest_azimuth(azimuths: Column, bearing: Column) -> Column:
    def angle_sort_key(azimuth: Column) -> Column:
        angle = F.abs(F.pmod(azimuth - bearing + 180, F.lit(360)) - 180)
        return F.struct(angle.alias("angle"), azimuth.alias("azimuth"))

    return F.array_min(F.transform(azimuths, angle_sort_key))["azimuth"]


def cell_sector_load(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the person-hours served by each active antenna sector to identify capacity shortfalls."""
    feeds = Feeds(spark, root)
    return compute_sector_loads(
        get_active_cells(feeds.read("cell_lines"), "antenna_azimuth"),
        feeds.read("stays"),
    )
