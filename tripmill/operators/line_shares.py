"""Apportion straight lines among the zones they intersect."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.grids import cell_key, grid_index
from tripmill.operators.zone_index import ZoneIndex, entry_contains_point

# Tile width as a multiple of the layer's largest cell size.
_TILE_CELLS = 16


class _Line(NamedTuple):
    """A straight line parameterized by position, from 0 at its start to 1 at its end."""

    x1: Column
    y1: Column
    dx: Column
    dy: Column

    def at(self, position: Column) -> tuple[Column, Column]:
        return self.x1 + position * self.dx, self.y1 + position * self.dy

    def position(self, x: Column, y: Column) -> Column:
        dot_product = (x - self.x1) * self.dx + (y - self.y1) * self.dy
        return F.try_divide(dot_product, self.dx * self.dx + self.dy * self.dy)

    def side(self, x: Column, y: Column) -> Column:
        return self.dx * (y - self.y1) - self.dy * (x - self.x1)


def split_lines(
    df: DataFrame, index: ZoneIndex, x1: str, y1: str, x2: str, y2: str
) -> DataFrame:
    """Split straight lines into segments by zone, adding the zone's columns and ``fraction``.

    Each line produces rows for every cell it crosses and every zone in that cell. Its fractions for a
    zone sum to the share of its length strictly inside that zone. A line's endpoints must differ.

    Lines are split into coarse tiles first, then only at the cell sizes present in each tile.
    This avoids splitting an entire cross-country line at the resolution of city zones.
    """
    line = _Line(F.col(x1), F.col(y1), F.col(x2) - F.col(x1), F.col(y2) - F.col(y1))
    tile_size = index.sizes[-1] * _TILE_CELLS
    tile_indices = [
        grid_index(F.col(axis) * F.col("size"), tile_size) for axis in ("column", "row")
    ]
    tiles = index.cells.groupBy(
        cell_key(*tile_indices, tile_size).alias("_key"), F.col("size").alias("_size")
    ).agg(_min_max("column").alias("_columns"), _min_max("row").alias("_rows"))
    layer_extent = (
        F.lit(span).cast("array<bigint>")
        for span in index.cells.agg(*map(_min_max, tile_indices)).first()
    )

    full_lines = df.withColumns({"_from": F.lit(0.0), "_to": F.lit(1.0)})
    tile_segments = _split_by_grid(full_lines, line, tile_size, *layer_extent).join(
        index.as_join_side(tiles), "_key"
    )
    cell_segments = _split_by_grid(
        tile_segments, line, F.col("_size"), F.col("_columns"), F.col("_rows")
    )
    cells = index.as_join_side(
        index.cells.select("key", "entries").toDF("_key", "_entries")
    )
    zone_segments = cell_segments.join(cells, "_key").withColumn(
        "_entry", F.explode("_entries")
    )
    return _split_at_edges(zone_segments, line).select(
        *df.columns, "_entry.zone.*", "fraction"
    )


def _min_max(number: Column | str) -> Column:
    return F.array(F.min(number), F.max(number))


def _split_by_grid(
    segments: DataFrame,
    line: _Line,
    cell_size: Column | float,
    column_span: Column,
    row_span: Column,
) -> DataFrame:
    """Return one row per segment and grid cell it crosses, within the given column and row spans.

    A segment runs from position ``_from`` to ``_to``. Both are clipped to the cell identified by ``_key``.
    """
    for name, start, delta, span in (
        ("_column", line.x1, line.dx, column_span),
        ("_row", line.y1, line.dy, row_span),
    ):
        endpoint_indices = [
            grid_index(start + F.col(position) * delta, cell_size)
            for position in ("_from", "_to")
        ]
        first = F.greatest(F.least(*endpoint_indices), span[0])
        last = F.least(F.greatest(*endpoint_indices), span[1])
        crossed_indices = F.when(
            span[0].isNotNull() & (first <= last), F.sequence(first, last)
        )
        # A line parallel to the grid lines has null bounds, which ``least`` and ``greatest`` ignore.
        bounds = [
            F.try_divide((F.col(name) + offset) * cell_size - start, delta)
            for offset in (0, 1)
        ]
        segments = segments.withColumn(name, F.explode(crossed_indices)).withColumns(
            {
                "_from": F.greatest("_from", F.least(*bounds)),
                "_to": F.least("_to", F.greatest(*bounds)),
            }
        )
    return segments.filter("_from < _to").withColumn(
        "_key", cell_key(F.col("_column"), F.col("_row"), cell_size)
    )


def _find_edge_intersections(entry: Column, line: _Line) -> Column:
    """Return the ``first`` and ``last`` position on the line for each edge that intersects it.

    The two positions differ only when the edge is collinear with the line.
    """

    def get_endpoint_sides(edge: Column) -> tuple[Column, Column]:
        return line.side(edge["x1"], edge["y1"]), line.side(edge["x2"], edge["y2"])

    def intersects_line(edge: Column) -> Column:
        side1, side2 = get_endpoint_sides(edge)
        return side1 * side2 <= 0

    def compute_intersection(edge: Column) -> Column:
        side1, side2 = get_endpoint_sides(edge)
        pos1 = line.position(edge["x1"], edge["y1"])
        pos2 = line.position(edge["x2"], edge["y2"])
        crossing = pos1 + (pos2 - pos1) * F.try_divide(side1, side1 - side2)
        return F.struct(
            F.coalesce(crossing, F.least(pos1, pos2)).alias("first"),
            F.coalesce(crossing, F.greatest(pos1, pos2)).alias("last"),
        )

    return F.transform(
        F.filter(F.flatten(entry["rings"]["edges"]), intersects_line),
        compute_intersection,
    )


def _split_at_edges(segments: DataFrame, line: _Line) -> DataFrame:
    """Split segments at the edges of their ``_entry``, testing each piece for containment by its midpoint."""
    entry, intersections, start, end, midpoint = map(
        F.col, ("_entry", "_met", "_from", "_to", "_middle")
    )
    splits = F.filter(
        F.flatten(F.array(intersections["first"], intersections["last"])),
        lambda pos: (pos > start) & (pos < end),
    )
    sorted_ends = F.sort_array(F.array_union(splits, F.array(end)))
    x, y = line.at(midpoint)
    is_on_edge = F.exists(
        intersections,
        lambda overlap: midpoint.between(overlap["first"], overlap["last"]),
    )
    is_inside = ~is_on_edge & entry_contains_point(entry, F.col("_x"), F.col("_y"))
    return (
        segments.withColumn("_met", _find_edge_intersections(entry, line))
        .withColumn(
            "_ends",
            F.when(F.size(intersections) == 0, F.array(end)).otherwise(sorted_ends),
        )
        .select("*", F.posexplode_outer("_ends").alias("_at", "_end"))
        .withColumns(
            {
                "_from": F.coalesce(F.get("_ends", F.col("_at") - 1), start),
                "_to": F.col("_end"),
            }
        )
        .withColumn("_middle", (start + end) / 2)
        .withColumns({"_x": x, "_y": y})
        .withColumn(
            "fraction",
            F.when(is_inside, entry["copies"] * (end - start)).otherwise(0.0),
        )
    )
