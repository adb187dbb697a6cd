"""Point-in-polygon joins, implemented as equi-joins on grid cells.

Urban zones are small, rural zones are large, and most points are urban. Each zone is therefore split
into cells sized for its own geometry, and each point is looked up once per cell size in use.

Containment uses ray casting: a point is inside a ring if an eastward ray from it crosses the ring an
odd number of times. For each cell and ring, the index stores only the edges whose bounding box
intersects the cell, plus one parity bit for all edges further east. One bit is enough: those edges
form chains that begin and end on edges crossing the cell's eastern grid line, and a chain crosses the
ray an odd number of times if and only if exactly one of its endpoints is above the ray. Each point is
thus tested against only a few edges regardless of zone complexity, and against none in interior cells.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.functions.grids import cell_key, grid_index, grid_index_range
from tripmill.functions.text import as_column
from tripmill.operators.broadcasts import BROADCAST_LIMIT_BYTES, broadcast_if_small
from tripmill.operators.outlines import extract_edges, parse_layer
from tripmill.sources.files import Files
from tripmill.sources.scratch import checkpoint_with_metrics

_EDGES_PER_CELL = 4

# Prevents a zone with very few edges from getting cells larger than the zone itself.
_MIN_CELLS = 8

# Cell sizes are powers of four starting at about seven metres, so a layer has few distinct sizes.
_SIZE_STEP = 4.0
_MIN_CELL_SIZE = _SIZE_STEP**-7

# Estimated size of one indexed edge, and of one entry excluding its edges and zone attributes.
_EDGE_BYTES = 56
_ENTRY_BYTES = 256

_METADATA_FILE = "_index.json"


class ZoneIndex:
    """A grid-based spatial index over a zone layer. Build it once and reuse it across joins.

    ``cells`` has one row per cell, with its ``size``, ``column``, ``row`` and ``key``, and its
    candidate zones in ``entries``. It grows linearly with the layer's edge count, and its size is
    estimated during checkpointing. If it fits within ``broadcast_limit`` bytes it is broadcast, so
    the input rows are never shuffled.
    """

    def __init__(
        self,
        cells: DataFrame,
        sizes: list[float],
        size_bytes: int | None,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        self.cells = cells
        self.sizes = sorted(sizes) or [1.0]
        self._bytes = size_bytes or 0
        self._broadcast_limit = broadcast_limit

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        wkt_column: str,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> "ZoneIndex":
        """Index the geometries in ``wkt_column``. All other columns become zone attributes."""
        geometries = parse_layer(zones, wkt_column).withColumn(
            "size", _choose_cell_size(F.col("rings"))
        )
        cells, metrics = checkpoint_with_metrics(
            _build_cell_entries(extract_edges(geometries)),
            F.collect_set("size"),
            F.sum(_estimate_entry_bytes(F.col("entries"))),
        )
        return cls(cells, *metrics, broadcast_limit)

    @classmethod
    def stored(
        cls, spark: SparkSession, index_dir: str, build_index: Callable[[], "ZoneIndex"]
    ) -> "ZoneIndex":
        """Load the index from ``index_dir``, building and saving it first if none exists."""
        fs = Files(spark, index_dir)
        if not fs.matching(f"*/{_METADATA_FILE}"):
            # Concurrent jobs write to separate subdirectories, so none reads a partially written index.
            index, build_id = build_index(), uuid.uuid4().hex
            index.cells.write.parquet(fs.path(build_id))
            metadata = {
                "schema": index.cells.schema.jsonValue(),
                "sizes": index.sizes,
                "bytes": index._bytes,
            }
            fs.publish_text(json.dumps(metadata), f"{build_id}/{_METADATA_FILE}")
        metadata_path = fs.matching(f"*/{_METADATA_FILE}")[0]
        metadata = json.loads(fs.read_text(metadata_path))
        reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
        return cls(
            reader.parquet(fs.path(metadata_path.partition("/")[0])),
            metadata["sizes"],
            metadata["bytes"],
        )

    @property
    def fields(self) -> list[str]:
        """The names of the zone attributes."""
        return self.cells.schema["entries"].dataType.elementType["zone"].dataType.names

    def as_join_side(self, df: DataFrame) -> DataFrame:
        """Apply the index's join hint to ``df``, which must be derived from ``cells`` and be no larger."""
        return broadcast_if_small(df, self._bytes, self._broadcast_limit)

    def with_zones(
        self, df: DataFrame, x: Column | str, y: Column | str, output_column: str
    ) -> DataFrame:
        """Add an array column of the zones that strictly contain each point.

        Null points and points in holes, on edges or on vertices do not match. Each row is returned exactly once.
        """
        points = df.withColumns({"_x": as_column(x), "_y": as_column(y)})
        if self._bytes <= self._broadcast_limit:
            joined = self._look_up(points)
        else:
            # Without a broadcast, each cell size costs a shuffle, so look up only the distinct points.
            distinct_points = points.select("_x", "_y").distinct()
            joined = points.join(
                self._look_up(distinct_points), distinct_points.columns, "left"
            )
        return joined.select(
            *df.columns, F.coalesce("_found", F.array()).alias(output_column)
        )

    def join(
        self, df: DataFrame, x: Column | str, y: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join zone attributes to each point, returning one row per containing zone.

        A ``left`` join keeps an unmatched point once, with nulls; an ``inner`` join drops it.
        """
        inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]
        # The no-op slice stops Catalyst from inferring a filter on the array, which would repeat the lookup.
        zones = F.slice("_zones", 1, F.size("_zones"))
        return self.with_zones(df, x, y, "_zones").select(*df.columns, inline_fn(zones))

    def _look_up(self, points: DataFrame) -> DataFrame:
        x, y = F.col("_x"), F.col("_y")
        cells = self.as_join_side(self.cells.select("key", "entries"))
        candidates = []
        for level, size in enumerate(self.sizes):
            key_column = f"_key{level}"
            entries_column = f"_entries{level}"
            join_key = cell_key(grid_index(x, size), grid_index(y, size), size)
            points = points.join(
                cells.toDF(key_column, entries_column),
                join_key == F.col(key_column),
                "left",
            )
            candidates.append(F.coalesce(entries_column, F.array()))
        matched_entries = F.filter(
            "_entries", lambda entry: entry_contains_point(entry, x, y)
        )
        zones = F.transform(
            matched_entries,
            lambda entry: F.array_repeat(entry["zone"], entry["copies"]),
        )
        matched_zones = F.when(F.size("_entries") > 0, F.flatten(zones))
        return points.withColumn("_entries", F.concat(*candidates)).withColumn(
            "_found", matched_zones
        )


def entry_contains_point(entry: Column, x: Column, y: Column) -> Column:
    """Test whether a zone contains a point in the cell: inside more outer rings than holes, and on no edge."""

    def count_crossings(edge: Column) -> Column:
        """Count ray crossings for the edge and any chain it starts. Propagate null if the point is on the edge."""
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            F.when(y < y1, edge["passes_east"])
            .when(y > y2, 0)
            .when(
                (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)),
                None,
            )
            .when(y == y2, 0)
            .otherwise(
                (cross_product > 0).cast("int")
                + F.when(x2 > x1, edge["passes_east"]).otherwise(0)
            )
        )

    def add_ring_depth(depth: Column, ring: Column) -> Column:
        crossings = F.aggregate(
            ring["edges"], ring["above"], lambda acc, edge: acc + count_crossings(edge)
        )
        return depth + ring["sign"] * (crossings % 2)

    in_bbox = (
        (x > entry["west"])
        & (x < entry["east"])
        & (y > entry["south"])
        & (y < entry["north"])
    )
    return in_bbox & (F.aggregate(entry["rings"], F.lit(0), add_ring_depth) > 0)


def _choose_cell_size(rings: Column) -> Column:
    """Choose a cell size that gives a zone few edges per cell and few cells per edge."""

    def add_ring_area(area: Column, ring: Column) -> Column:
        """Accumulate the area to cover with cells: the ring's bounding box plus its squared edge lengths."""
        xs, ys = ring["xs"], ring["ys"]
        bbox_area = (F.array_max(xs) - F.array_min(xs)) * (
            F.array_max(ys) - F.array_min(ys)
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.size(xs) - 1),
            area + bbox_area,
            lambda acc, i: acc + (xs[i] - xs[i - 1]) ** 2 + (ys[i] - ys[i - 1]) ** 2,
        )

    cell_count = F.greatest(
        F.size(F.flatten(rings["xs"])) / _EDGES_PER_CELL, F.lit(_MIN_CELLS)
    )
    target_size = F.greatest(
        F.sqrt(F.aggregate(rings, F.lit(0.0), add_ring_area) / cell_count),
        F.lit(_MIN_CELL_SIZE),
    )
    return F.pow(_SIZE_STEP, F.rint(F.log(_SIZE_STEP, target_size)))


def _build_cell_entries(edges: DataFrame) -> DataFrame:
    """Return one row per cell, with an entry for each zone that may contain points in that cell."""
    x1, y1, x2, y2, size, column, row = map(
        F.col, ("x1", "y1", "x2", "y2", "size", "column", "row")
    )
    zone_keys = ["outline", "zone", "copies", "size"]
    bbox_columns = ["west", "east", "south", "north"]

    passes_east = (grid_index(F.greatest(x1, x2), size) > column).cast("int")
    is_upward = y1 <= y2
    edge = F.struct(
        F.when(is_upward, x1).otherwise(x2).alias("x1"),
        F.least(y1, y2).alias("y1"),
        F.when(is_upward, x2).otherwise(x1).alias("x2"),
        F.greatest(y1, y2).alias("y2"),
        passes_east.alias("passes_east"),
    )
    is_lowest_row = row == grid_index(F.least(y1, y2), size)
    boundary_cells = (
        edges.withColumn("column", F.explode(grid_index_range(x1, x2, size)))
        .withColumn("row", F.explode(grid_index_range(y1, y2, size)))
        .groupBy(
            "outline", "ring_no", "column", "row", *zone_keys[1:], "sign", *bbox_columns
        )
        .agg(
            F.collect_list(edge).alias("edges"),
            F.sum(F.when(is_lowest_row, passes_east).otherwise(0)).alias("passing"),
        )
    )

    # Scan each grid column top-down: after an odd number of east-line crossings, the cells below are interior.
    scanline_window = Window.partitionBy("outline", "ring_no", "column").orderBy(
        row.desc()
    )
    crossing_counts = boundary_cells.withColumns(
        {
            "passed": F.sum("passing").over(scanline_window),
            "next_row": F.lead(row).over(scanline_window),
        }
    )
    last_row = F.when(F.col("passed") % 2 == 1, F.col("next_row") + 1).otherwise(row)
    has_edges = F.col("cell_row") == row
    crossings_above = F.col("passed") - F.when(has_edges, F.col("passing")).otherwise(0)
    ring = F.struct(
        "sign",
        (crossings_above % 2).cast("int").alias("above"),
        F.when(has_edges, F.col("edges")).otherwise(F.array()).alias("edges"),
    )
    return (
        crossing_counts.withColumn("cell_row", F.explode(F.sequence(row, last_row)))
        .groupBy("column", "cell_row", *zone_keys)
        .agg(
            F.collect_list(ring).alias("rings"),
            F.min("west").alias("west"),
            F.max("east").alias("east"),
            F.min("south").alias("south"),
            F.max("north").alias("north"),
        )
        .groupBy("column", F.col("cell_row").alias("row"), "size")
        .agg(
            F.collect_list(F.struct("zone", "copies", *bbox_columns, "rings")).alias(
                "entries"
            )
        )
        .withColumn("key", cell_key(column, row, size))
    )


def _estimate_entry_bytes(entries: Column) -> Column:
    edges = F.flatten(F.flatten(entries["rings"])["edges"])
    attribute_bytes = F.octet_length(entries["zone"].cast("string"))
    return (
        F.size(entries) * _ENTRY_BYTES
        + F.size(edges) * _EDGE_BYTES
        + 2 * attribute_bytes
    )
