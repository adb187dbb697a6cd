"""Polygon overlay: shared borders within a layer and intersection areas between layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.grids import grid_index, grid_index_range
from tripmill.functions.wkt import polygon_area
from tripmill.operators.outlines import LayerSize, extract_edges, parse_layer


def find_shared_borders(zones: DataFrame, wkt: str) -> DataFrame:
    """Return zone pairs ``a`` < ``b`` that share edges, with the number of shared ``edges`` and their ``length``."""
    start = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    end = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    min_vertex = F.least(start, end)
    max_vertex = F.greatest(start, end)
    endpoints = {
        "x1": min_vertex["x"],
        "y1": min_vertex["y"],
        "x2": max_vertex["x"],
        "y2": max_vertex["y"],
    }
    edges = (
        extract_edges(parse_layer(zones, wkt))
        .filter(start != end)
        .withColumns(endpoints)
        .select(*endpoints, "zone")
        .repartition(*endpoints)
        .distinct()
    )
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    return (
        edges.withColumnRenamed("zone", "a")
        .join(edges.withColumnRenamed("zone", "b").hint("merge"), list(endpoints))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("edges"), F.sum(length).alias("length"))
    )


def compute_intersection_areas(
    left: DataFrame, left_wkt: str, right: DataFrame, right_wkt: str
) -> DataFrame:
    """Compute the planar intersection ``area`` of neighbouring ``left`` and ``right`` zones.

    Also returns ``left_area`` and ``right_area``. Nearby zones that do not intersect may appear
    with an area of approximately 0.

    No polygon clipping is performed, so touching borders need no special handling. On any vertical
    line, a zone is a signed sum of the half-lines below its edges. The intersection area is therefore
    -1/2 times the signed sum of the areas between edges of the two zones that overlap in x.
    Outlines are split into grid columns, and parts are joined only where their bounding boxes share a cell.
    """
    left_edges, right_edges = (
        extract_edges(parse_layer(zones, wkt).withColumn("area", polygon_area("rings")))
        for zones, wkt in ((left, left_wkt), (right, right_wkt))
    )
    cell_size = max(
        LayerSize.measure(edges).cell_size() for edges in (left_edges, right_edges)
    )
    left_parts = _clip_edges_to_grid_columns(left_edges, cell_size).alias("a")
    right_parts = _clip_edges_to_grid_columns(right_edges, cell_size).alias("b")
    boxes_overlap = F.expr(
        "a.west < b.east AND b.west < a.east AND a.south < b.north AND b.south < a.north"
    )
    is_first_common_row = F.col("row") == grid_index(
        F.greatest("a.south", "b.south"), cell_size
    )
    edge_a, edge_b = F.col("e"), F.col("f")
    west = F.greatest(edge_a["west"], edge_b["west"])
    east = F.least(edge_a["east"], edge_b["east"])
    mean_gap = _area_between(
        _interpolate_y(edge_a, west) - _interpolate_y(edge_b, west),
        _interpolate_y(edge_a, east) - _interpolate_y(edge_b, east),
    )
    return (
        left_parts.join(right_parts.hint("merge"), ["column", "row"])
        .filter(boxes_overlap & is_first_common_row)
        .select(
            F.col("a.zone").alias("left"),
            F.col("b.zone").alias("right"),
            F.col("a.area").alias("left_area"),
            F.col("b.area").alias("right_area"),
            F.explode("a.edges").alias("e"),
            "b.edges",
        )
        .withColumn("f", F.explode("edges"))
        .filter(west < east)
        .groupBy("left", "right", "left_area", "right_area")
        .agg(
            (
                F.sum(edge_a["sign"] * edge_b["sign"] * (east - west) * mean_gap) / -2
            ).alias("area")
        )
    )


def _clip_edges_to_grid_columns(edges: DataFrame, cell_size: float) -> DataFrame:
    """Clip and group each zone's edges by grid column, replicating each group for every grid row it spans."""
    x1, y1, x2, y2, grid_column = map(F.col, ("x1", "y1", "x2", "y2", "column"))
    west = F.greatest(F.least(x1, x2), grid_column * cell_size)
    east = F.least(F.greatest(x1, x2), (grid_column + 1) * cell_size)
    edge = F.struct(
        west.alias("west"),
        east.alias("east"),
        x1,
        y1,
        ((y2 - y1) / (x2 - x1)).alias("slope"),
        (F.col("sign") * F.col("turn") * F.signum(x1 - x2)).alias("sign"),
    )
    return (
        edges.filter(x1 != x2)
        .withColumn("column", F.explode(grid_index_range(x1, x2, cell_size)))
        .groupBy("outline", "column", "zone", "area")
        .agg(
            F.collect_list(edge).alias("edges"),
            F.min(west).alias("west"),
            F.max(east).alias("east"),
            F.min(F.least(y1, y2)).alias("south"),
            F.max(F.greatest(y1, y2)).alias("north"),
        )
        .withColumn(
            "row",
            F.explode(grid_index_range(F.col("south"), F.col("north"), cell_size)),
        )
    )


def _interpolate_y(edge: Column, x: Column) -> Column:
    return edge["y1"] + edge["slope"] * (x - edge["x1"])


def _area_between(gap_west: Column, gap_east: Column) -> Column:
    """Return the area between two edges per unit width: a trapezoid, or two triangles if the edges cross."""
    gap_sum = F.abs(gap_west) + F.abs(gap_east)
    triangle_term = (gap_west * gap_west + gap_east * gap_east) / gap_sum
    return F.when(gap_west * gap_east < 0, triangle_term).otherwise(gap_sum) / 2
