"""Parse zone outlines into rings and edges, and compute layer statistics."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.wkt import (
    parse_rings,
    ring_sign,
    rings_closed,
    signed_ring_area,
)

_EDGES_PER_CELL = 6
_MIN_CELLS = 4096


def with_rings(zones: DataFrame, wkt: str) -> DataFrame:
    """Add ``rings`` parsed from the WKT column, or null if the WKT is malformed or any ring is not closed."""
    parsed = zones.select("*", evaluate_once(rings=parse_rings(wkt)))
    return parsed.withColumn("rings", F.when(rings_closed("rings"), F.col("rings")))


def parse_layer(zones: DataFrame, wkt: str) -> DataFrame:
    """Repartition, deduplicate and parse a layer, dropping rows with invalid WKT.

    ``zone`` holds all columns except the WKT, and ``copies`` is the row's occurrence count. Rows
    are partitioned by ``outline``, a hash of the row, so grouping by it needs no further shuffle.
    """
    zone = F.struct(*(name for name in zones.columns if name != wkt))
    num_partitions = zones.sparkSession.sparkContext.defaultParallelism
    unique_zones = (
        zones.select(
            F.xxhash64(*zones.columns).alias("outline"), zone.alias("zone"), wkt
        )
        .repartition(num_partitions, "outline")
        .groupBy("outline", "zone", wkt)
        .agg(F.count("*").cast("int").alias("copies"))
    )
    return with_rings(unique_zones, wkt).filter(F.col("rings").isNotNull()).drop(wkt)


def extract_edges(outlines: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per edge, from (``x1``, ``y1``) to (``x2``, ``y2``).

    Each row keeps the other input columns and adds its ring's attributes: ``ring_no``, ``sign`` (-1 for a
    hole), ``turn`` (1 if counter-clockwise) and the bounding box ``west``, ``east``, ``south``, ``north``.
    """
    passthrough_columns = [name for name in outlines.columns if name != "rings"]
    ring = F.col("ring")
    rings = outlines.select(
        *passthrough_columns, F.posexplode("rings").alias("ring_no", "ring")
    ).select(
        *passthrough_columns,
        "ring_no",
        ring_sign(ring).alias("sign"),
        F.signum(signed_ring_area(ring)).alias("turn"),
        F.array_min(ring["xs"]).alias("west"),
        F.array_max(ring["xs"]).alias("east"),
        F.array_min(ring["ys"]).alias("south"),
        F.array_max(ring["ys"]).alias("north"),
        "ring.xs",
        "ring.ys",
    )
    xs = F.col("xs")
    ys = F.col("ys")
    edge_no = F.col("edge_no")
    return (
        rings.withColumn("edge_no", F.explode(F.sequence(F.lit(1), F.size(xs) - 1)))
        .withColumns(
            {
                "x1": xs[edge_no - 1],
                "y1": ys[edge_no - 1],
                "x2": xs[edge_no],
                "y2": ys[edge_no],
            }
        )
        .drop("xs", "ys")
    )


@dataclass(frozen=True)
class LayerSize:
    """Aggregate statistics of a layer's edges, used to choose a grid and bound the size of its index."""

    edges: int
    edge_spans: float
    edge_boxes: float
    ring_boxes: float
    zone_bytes: int
    west: float
    east: float
    south: float
    north: float

    @classmethod
    def measure(cls, edges: DataFrame) -> "LayerSize":
        width = F.abs(F.col("x2") - F.col("x1"))
        height = F.abs(F.col("y2") - F.col("y1"))
        ring_bbox_area = (F.col("east") - F.col("west")) * (
            F.col("north") - F.col("south")
        )
        is_first_edge = F.col("edge_no") == 1
        stats = edges.agg(
            F.count("*"),
            F.sum(width + height),
            F.sum(width * height),
            F.sum(F.when(is_first_edge, ring_bbox_area)),
            F.max(F.when(is_first_edge, 2 * F.octet_length(F.to_json("zone")))),
            F.min("x1"),
            F.max("x1"),
            F.min("y1"),
            F.max("y1"),
        ).first()
        return cls(*(value or 0 for value in stats))

    def cell_size(self) -> float:
        """Return a grid cell size that averages a few edges per cell across the layer."""
        target_cells = max(self.edges / _EDGES_PER_CELL, _MIN_CELLS)
        max_abs_coordinate = max(
            abs(self.west), abs(self.east), abs(self.south), abs(self.north), 1
        )
        size = max(
            math.sqrt(max(self.ring_boxes, self.edge_boxes) / target_cells),
            self.edge_spans / (target_cells * _EDGES_PER_CELL),
            max_abs_coordinate / 2**29,
        )
        return 2.0 ** round(math.log2(min(size, max_abs_coordinate / 2)))

    def edge_cells(self, cell_size: float) -> float:
        """Return an upper bound on the number of (edge, cell) pairs where the edge's bounding box touches the cell."""
        return (
            self.edge_boxes / cell_size / cell_size
            + 2 * self.edge_spans / cell_size
            + 4 * self.edges
        )
