"""Zone geometry: boundary validation, adjacency and overlap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.wkt import is_blank, is_empty_geometry, polygon_area
from tripmill.operators.outlines import with_rings
from tripmill.operators.overlay import compute_intersection_areas, find_shared_borders
from tripmill.sources.feeds import Feeds, InputRoot

BOUNDARY_METRICS = (
    "polygons",
    "holes",
    "edges",
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
    "area",
)

# Overlaps below this share of an SA1 are slivers caused by independently digitised boundaries.
MIN_SA1_SHARE = 0.001


def with_parent_zones(
    df: DataFrame, hierarchy: DataFrame, prefix: str, *levels: str
) -> DataFrame:
    """Add ``<prefix>_<level>`` for the SA2 in ``<prefix>_sa2``: null if unmatched, the minimum if several match."""
    parents = hierarchy.groupBy(F.col("sa2").alias(f"{prefix}_sa2")).agg(
        *(F.min(level).alias(f"{prefix}_{level}") for level in levels)
    )
    return df.join(parents, f"{prefix}_sa2", "left")


def validate_boundaries(layer: DataFrame) -> DataFrame:
    """Validate the WKT geometry in the last column, adding its ``status`` and, if ``ok``, its metrics."""
    wkt_column = layer.columns[-1]
    status = (
        F.when(F.col("rings").isNotNull(), "ok")
        .when(is_blank(wkt_column), "missing")
        .when(is_empty_geometry(wkt_column), "empty")
        .otherwise("unreadable")
    )
    xs = F.flatten("rings.xs")
    ys = F.flatten("rings.ys")
    num_rings = F.array_size("rings")
    num_holes = F.array_size(F.array_remove("rings.hole", False))
    metrics: tuple[Column, ...] = (
        num_rings - num_holes,
        num_holes,
        F.array_size(xs) - num_rings,
        F.array_min(xs),
        F.array_min(ys),
        F.array_max(xs),
        F.array_max(ys),
        polygon_area("rings"),
    )
    return with_rings(layer, wkt_column).select(
        *layer.columns,
        status.alias("status"),
        *(metric.alias(name) for name, metric in zip(BOUNDARY_METRICS, metrics)),
    )


def find_adjacent_sa1s(sa1s: DataFrame) -> DataFrame:
    """Return pairs of SA1s whose boundaries share edges, with the total shared length."""
    borders = find_shared_borders(
        sa1s.select("sa1_main16", "sa2_main16", "geometry"), "geometry"
    )
    return borders.select(
        F.col("a.sa1_main16").alias("sa1_a"),
        F.col("b.sa1_main16").alias("sa1_b"),
        F.col("edges").alias("shared_edges"),
        F.col("length").alias("shared_length"),
        F.coalesce(F.col("a.sa2_main16") == F.col("b.sa2_main16"), F.lit(False)).alias(
            "same_sa2"
        ),
    )


def compute_area_correspondence(sa1s: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Compute the intersection area of each overlapping SA1 and suburb as a share of each zone's area."""
    areas = compute_intersection_areas(
        sa1s.select("sa1_main16", "geometry"),
        "geometry",
        suburbs.select("ssc_code16", "geometry"),
        "geometry",
    )
    return (
        areas.filter((F.col("left_area") > 0) & (F.col("right_area") > 0))
        .select(
            F.col("left.sa1_main16").alias("sa1"),
            F.col("right.ssc_code16").alias("suburb_code"),
            F.try_divide("area", "left_area").alias("sa1_share"),
            F.try_divide("area", "right_area").alias("suburb_share"),
        )
        .filter(F.col("sa1_share") >= MIN_SA1_SHARE)
    )


def zone_adjacency(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return pairs of adjacent SA1 zones."""
    return find_adjacent_sa1s(Feeds(spark, root).read("sa1_boundaries"))


def sa1_suburb_correspondence(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the area shares used to apportion SA1 statistics to suburbs."""
    feeds = Feeds(spark, root)
    return compute_area_correspondence(
        feeds.read("sa1_boundaries"), feeds.read("suburb_boundaries")
    )
