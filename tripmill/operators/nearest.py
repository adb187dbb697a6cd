"""Exact nearest-neighbour joins within a distance limit."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.geometry import (
    EARTH_RADIUS_M,
    distance_to_segment,
    great_circle_m,
    is_valid_position,
    to_ecef,
)
from tripmill.functions.grids import grid_index, grid_index_range
from tripmill.operators.broadcasts import BROADCAST_LIMIT_BYTES, broadcast_if_small
from tripmill.operators.hot_keys import (
    NUM_PARTS_COLUMN,
    splittable_join,
    clear_partitioning,
)
from tripmill.operators.outlines import LayerSize, extract_edges, parse_layer
from tripmill.operators.tasks import runs_in_tasks
from tripmill.sources.scratch import checkpointed, checkpoint_with_metrics, stored

_FINEST_LEVEL = 5
_AXES = ("_x", "_y", "_z")
_HALF_WIDTHS = {axis: f"{axis}_half" for axis in _AXES}

# Padding added to search bounds so that rounding errors never exclude a site.
_TOLERANCE_M = 1e-3
_TOLERANCE_M2 = 1.0

# Space is divided into blocks. Dense blocks are recursively subdivided into patches of about this many points or sites.
_BLOCK_M = 16384.0
_CUTTINGS = 3
_POINTS_PER_PATCH = 8192
_SITES_PER_PATCH = 256

# How many of a patch's points a task processes at once, and how many point-site pairs it compares per batch.
_POINTS_PER_PART = 50_000
_PAIRS_AT_ONCE = 2**18

# Estimated sizes of a patch's subdivision or part-count row, all its search cubes, and an indexed edge without its zone.
_SPLIT_CUBE_BYTES = 32
_SEARCH_BYTES = 1024
_EDGE_BYTES = 80

# Patches have their own broadcast limit because they grow with the data and several tables are derived from them.
_PATCH_BROADCAST_BYTES = 64 * 2**20


def with_nearest_sites(
    df: DataFrame,
    sites: DataFrame,
    endpoints: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest ``site`` for each endpoint with no distance limit, or null if its coordinates are invalid.

    ``endpoints`` maps each output column to the prefix of an endpoint's ``_lon`` and ``_lat`` columns.
    Locations are deduplicated before the search.
    """
    positions = (
        F.struct(*(F.col(f"{prefix}_{axis}").alias(axis) for axis in ("lon", "lat")))
        for prefix in endpoints.values()
    )
    locations = (
        df.select(*within, F.inline(F.array(*positions)))
        .filter(is_valid_position("lon", "lat"))
        .distinct()
    )
    nearest = checkpointed(
        find_nearest_site(
            locations, sites, math.pi * EARTH_RADIUS_M, within=within
        ).drop("metres")
    )
    for output_column, prefix in endpoints.items():
        join_keys = [*within, f"{prefix}_lon", f"{prefix}_lat"]
        df = splittable_join(
            df, nearest.toDF(*join_keys, output_column), join_keys, "left"
        )
    return df


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    max_metres: float,
    tie_metres: float = 0.0,
    broadcast_limit: int = _PATCH_BROADCAST_BYTES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest ``site`` within the limit and its great-circle distance ``metres``, or nulls if there is none.

    Both inputs need ``lon`` and ``lat``, and point rows must be distinct. Sites within ``tie_metres`` of the
    minimum distance are tied, and the smallest ``site`` is chosen. Points and sites must match on ``within``.

    Both inputs grow with the data, and in a city every point has thousands of sites within the limit. Points are
    therefore grouped into patches of a few thousand neighbours, with smaller patches where points or sites are
    dense. One search per patch finds the candidate sites for all its points, and one shuffle co-locates them.
    Until only ties remain, distances are chord lengths, which rank the same as arcs and need no trigonometry.
    """
    ecef_columns = dict(zip(_AXES, to_ecef("lon", "lat")))
    unique_sites = checkpointed(
        sites.groupBy(*within, "lon", "lat").agg(F.min("site").alias("site"))
    )
    unique_sites = unique_sites.withColumns(ecef_columns)
    patch_points = _with_patches(
        stored(points).withColumns(ecef_columns), unique_sites, within
    )
    bounding_boxes = patch_points.groupBy(*within, "_patch").agg(
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _AXES),
        *(
            ((F.max(axis) - F.min(axis)) / 2).alias(name)
            for axis, name in _HALF_WIDTHS.items()
        ),
        F.ceil(F.count("*") / _POINTS_PER_PART).alias(NUM_PARTS_COLUMN),
    )
    is_skewed = F.col(NUM_PARTS_COLUMN) > 1
    patches, (num_patches, num_skewed) = checkpoint_with_metrics(
        bounding_boxes, F.count("*"), F.count_if(is_skewed)
    )

    # Salt patches that are still skewed to spread them across tasks, replicating their candidates to every part.
    part_counts = patches.filter(is_skewed).select("_patch", NUM_PARTS_COLUMN)
    salt = F.zeroifnull(F.pmod(F.xxhash64(*points.columns), NUM_PARTS_COLUMN)).alias(
        "_part"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(NUM_PARTS_COLUMN) - 1)).alias(
        "_part"
    )
    points_with_parts = patch_points.join(
        broadcast_if_small(
            part_counts, num_skewed * _SPLIT_CUBE_BYTES, _PATCH_BROADCAST_BYTES
        ),
        "_patch",
        "left",
    )
    candidates = _find_candidate_sites(
        patches,
        unique_sites,
        max_metres,
        tie_metres,
        num_patches * _SEARCH_BYTES,
        broadcast_limit,
        within,
    )
    shortlisted = _with_close_sites(
        points_with_parts.select(*points.columns, "_patch", salt),
        candidates.select("_site", "_patch", all_salts),
        _tie_tolerance_m2(max_metres, tie_metres),
    )
    nearest_site = _select_nearest_site(F.col("_close"), max_metres, tie_metres)
    nearest = shortlisted.select(*points.columns, evaluate_once(winner=nearest_site))
    return nearest.select(
        *points.columns, "winner.site", F.col("winner.distance").alias("metres")
    )


def _with_patches(
    points: DataFrame, sites: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add each point's ``_patch``. The lookup tables hold only cubes to subdivide, each covering many rows."""
    patch_key = _cube_key(F.col("_size"), within).alias("_patch")
    finer_size = (F.col("_size") / F.ceil(F.sqrt("patches"))).alias("_finer")
    weights = points.select(
        *within, *_AXES, F.lit(1 / _POINTS_PER_PATCH).alias("patches")
    ).union(sites.select(*within, *_AXES, F.lit(1 / _SITES_PER_PATCH)))
    sized_points, weights = (
        df.withColumn("_size", F.lit(_BLOCK_M)) for df in (points, weights)
    )

    def subdivide(df: DataFrame, subdivisions: DataFrame, how: str) -> DataFrame:
        joined_df = df.select("*", patch_key).join(subdivisions, "_patch", how)
        return joined_df.withColumn("_size", F.coalesce("_finer", "_size")).select(
            df.columns
        )

    for _ in range(_CUTTINGS):
        dense_cubes = (
            weights.groupBy(patch_key, "_size")
            .agg(F.sum("patches").alias("patches"))
            .filter("patches > 2")
        )
        subdivisions, (num_dense,) = checkpoint_with_metrics(
            dense_cubes.select("_patch", finer_size), F.count("*")
        )
        if not num_dense:
            break
        subdivisions = broadcast_if_small(
            subdivisions, num_dense * _SPLIT_CUBE_BYTES, _PATCH_BROADCAST_BYTES
        )
        sized_points, weights = subdivide(
            sized_points, subdivisions, "left"
        ), subdivide(weights, subdivisions, "inner")
    return sized_points.select(*points.columns, patch_key)


def _find_candidate_sites(
    patches: DataFrame,
    sites: DataFrame,
    max_metres: float,
    tie_metres: float,
    search_bytes: int,
    broadcast_limit: int,
    within: Sequence[str],
) -> DataFrame:
    """Pair each patch with every ``_site`` that could be nearest or tied anywhere in its bounding box.

    Sites are indexed in cubes of 2**level metres, which avoids special cases at the poles and the antimeridian.
    One sample site from each cube containing the patch centre bounds the search radius, and only a few cubes
    at the matching level are probed to find the site nearest the centre. A second search keeps the sites that
    could beat or tie with it. Patches are the small side of these joins, so only sample and candidate sites
    are shuffled.
    """
    max_level = math.ceil(math.log2(2 * (max_metres + tie_metres + _BLOCK_M)))
    cube_sizes = F.explode(
        F.lit([2.0**level for level in range(_FINEST_LEVEL, max_level + 1)])
    )
    cube_size = F.col("_size")
    search_radius = F.col("_reach")
    site_xyz = F.col("_at")
    half_widths = {axis: F.col(name) for axis, name in _HALF_WIDTHS.items()}
    patch_radius = _norm(half_widths.values())
    chord = _norm(F.col(axis) - site_xyz[axis] for axis in _AXES)
    cube_key = _cube_key(cube_size, within).alias("_cube")
    site_index = sites.withColumn("_size", cube_sizes).select(
        cube_key,
        F.struct(*_AXES).alias("_at"),
        F.struct("lon", "lat", "site").alias("_site"),
    )
    search_level = F.least(
        F.greatest(F.ceil(F.log2(2 * search_radius)), F.lit(_FINEST_LEVEL)),
        F.lit(max_level),
    )
    index_ranges = {
        f"{axis}_step": grid_index_range(
            F.col(axis) - search_radius, F.col(axis) + search_radius, cube_size
        )
        for axis in _AXES
    }

    def prepare_join_side(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            clear_partitioning(df, "_cube"), search_bytes, broadcast_limit
        )

    def find_sites_within(metres: Column, probes: DataFrame) -> DataFrame:
        probes = probes.withColumn("_reach", metres + _TOLERANCE_M).withColumn(
            "_size", F.pow(2.0, search_level)
        )
        for name, index_range in index_ranges.items():
            probes = probes.withColumn(name, F.explode(index_range))
        probes = probes.withColumn(
            "_cube", F.xxhash64(*within, cube_size, *index_ranges)
        ).drop("_size", *index_ranges)
        return site_index.join(prepare_join_side(probes), "_cube").filter(
            chord <= search_radius
        )

    # Skip cubes much smaller than the patch, since their samples would barely reduce the search radius.
    patch_cubes = (
        patches.withColumn("_size", cube_sizes)
        .filter(4 * cube_size >= patch_radius)
        .select(*patches.columns, cube_key)
    )
    matched_sites = site_index.join(
        prepare_join_side(patch_cubes.select("_cube").distinct()), "_cube", "left_semi"
    )
    samples = matched_sites.groupBy("_cube").agg(F.min(site_xyz).alias("_at"))
    patch_samples = patch_cubes.join(prepare_join_side(samples), "_cube", "left")
    min_chord = F.min(chord).alias("_least")
    upper_bounds = patch_samples.groupBy(patches.columns).agg(min_chord)
    min_distances = (
        find_sites_within(F.least("_least", patch_radius + max_metres), upper_bounds)
        .groupBy(patches.columns)
        .agg(min_chord)
    )
    central_sites = (
        find_sites_within(F.col("_least"), min_distances)
        .groupBy(*min_distances.columns)
        .agg(F.min(site_xyz).alias("_central"))
    )

    # The difference between the squared chords to two sites is linear in position, so its minimum is at a box corner.
    central_xyz = F.col("_central")
    excess_m2 = chord**2 - _norm(F.col(axis) - central_xyz[axis] for axis in _AXES) ** 2
    max_reduction_m2 = 2 * sum(
        half_width * F.abs(site_xyz[axis] - central_xyz[axis])
        for axis, half_width in half_widths.items()
    )
    box_distance = _norm(
        F.greatest(F.abs(site_xyz[axis] - F.col(axis)) - half_width, F.lit(0.0))
        for axis, half_width in half_widths.items()
    )
    candidate_radius = (
        F.least(F.col("_least") + patch_radius, F.lit(max_metres))
        + patch_radius
        + tie_metres
    )
    return find_sites_within(candidate_radius, central_sites).filter(
        (excess_m2 - max_reduction_m2 <= _tie_tolerance_m2(max_metres, tie_metres))
        & (box_distance <= max_metres + _TOLERANCE_M)
    )


def _tie_tolerance_m2(max_metres: float, tie_metres: float) -> float:
    """Return how far a tied site's squared chord length can exceed the minimum."""
    return 2 * (tie_metres * (max_metres + tie_metres) + _TOLERANCE_M2)


def _with_close_sites(
    points: DataFrame, candidates: DataFrame, tie_m2: float
) -> DataFrame:
    """Add ``_close``, the candidates from each point's patch that are nearest to it or may be tied."""
    schema = StructType(
        [
            *points.schema,
            StructField("_close", ArrayType(candidates.schema["_site"].dataType)),
        ]
    )
    cogrouped = points.groupBy("_patch", "_part").cogroup(
        candidates.groupBy("_patch", "_part")
    )
    return cogrouped.applyInArrow(
        lambda group_points, group_sites: _shortlist_sites(
            group_points, group_sites, tie_m2
        ),
        schema,
    )


@runs_in_tasks
def _shortlist_sites(points: pa.Table, candidates: pa.Table, tie_m2: float) -> pa.Table:
    """Shortlist sites by dot product, the cheapest comparison: it decreases by half the squared chord length."""
    sites = candidates["_site"].combine_chunks()
    pair_indices = [np.empty(0, np.int64)]
    if len(sites):
        point_xyz = _to_cartesian(points["lon"], points["lat"]).T
        site_xyz = _to_cartesian(sites.field("lon"), sites.field("lat"))
        batch_size = max(_PAIRS_AT_ONCE // len(sites), 1)
        for start in range(0, len(points), batch_size):
            dot_products = point_xyz[start : start + batch_size] @ site_xyz
            is_close = (
                dot_products >= dot_products.max(axis=1, keepdims=True) - tie_m2 / 2
            )
            pair_indices.append(np.flatnonzero(is_close) + start * len(sites))
    point_indices, site_indices = np.divmod(np.concatenate(pair_indices), len(sites))
    offsets = np.searchsorted(point_indices, np.arange(len(points) + 1))
    return points.append_column(
        "_close", pa.ListArray.from_arrays(offsets, sites.take(site_indices))
    )


def _to_cartesian(lon: pa.Array, lat: pa.Array) -> np.ndarray:
    lon, lat = (np.radians(np.asarray(degrees, np.float64)) for degrees in (lon, lat))
    return EARTH_RADIUS_M * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _select_nearest_site(sites: Column, max_metres: float, tie_metres: float) -> Column:
    """Return the nearest shortlisted ``site`` and its ``distance``, or null if none is within the limit."""

    def with_distance(site: Column) -> Column:
        distance = great_circle_m("lon", "lat", site["lon"], site["lat"])
        return F.struct(site["site"].alias("site"), distance.alias("distance"))

    def break_ties(candidates: Column) -> Column:
        tie_threshold = F.array_min(candidates["distance"]) + tie_metres
        return F.array_min(
            _evaluate_once(
                tie_threshold,
                lambda limit: F.filter(
                    candidates, lambda site: site["distance"] <= limit
                ),
            )
        )

    return _evaluate_once(
        F.filter(
            F.transform(sites, with_distance),
            lambda site: site["distance"] <= max_metres,
        ),
        break_ties,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. An array lambda would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _cube_key(cube_size: Column, within: Sequence[str]) -> Column:
    return F.xxhash64(
        *within, cube_size, *(grid_index(F.col(axis), cube_size) for axis in _AXES)
    )


def _norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def find_nearest_outline(
    points: DataFrame,
    zones: DataFrame,
    wkt: str,
    max_degrees: float,
    tie_degrees: float = 0.0,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add the ``zone`` with the nearest edge within the limit, and the minimum distance ``degrees``.

    Points must be distinct rows with ``lon`` and ``lat``; distances are planar. Zones within ``tie_degrees``
    of the minimum distance are tied, and the smallest ``zone`` value is chosen. Both columns are null if no
    zone is in range.
    """
    edges = extract_edges(parse_layer(zones, wkt))
    layer_stats = LayerSize.measure(edges)
    search_radius = max_degrees * (1 + 1e-9)
    cell_size = max(
        layer_stats.cell_size(), 2.0 ** math.floor(math.log2(search_radius))
    )
    x, y, x1, y1, x2, y2 = map(F.col, ("lon", "lat", "x1", "y1", "x2", "y2"))
    edge_index = (
        edges.withColumn("_edge_column", F.explode(grid_index_range(x1, x2, cell_size)))
        .withColumn("_edge_row", F.explode(grid_index_range(y1, y2, cell_size)))
        .select("_edge_column", "_edge_row", "zone", x1, y1, x2, y2)
    )
    max_index_bytes = layer_stats.edge_cells(cell_size) * (
        _EDGE_BYTES + layer_stats.zone_bytes
    )
    is_near_layer = x.between(
        layer_stats.west - search_radius, layer_stats.east + search_radius
    )
    is_near_layer &= y.between(
        layer_stats.south - search_radius, layer_stats.north + search_radius
    )

    def explode_nearby_indices(coordinate: Column) -> Column:
        indices = grid_index_range(
            coordinate - search_radius, coordinate + search_radius, cell_size
        )
        return F.explode_outer(F.when(is_near_layer, indices))

    degrees = distance_to_segment(x, y, x1, y1, x2, y2)
    same_cell = (F.col("_column") == F.col("_edge_column")) & (
        F.col("_row") == F.col("_edge_row")
    )
    candidates = (
        points.withColumn("_column", explode_nearby_indices(x))
        .withColumn("_row", explode_nearby_indices(y))
        .join(
            broadcast_if_small(edge_index, max_index_bytes, broadcast_limit),
            same_cell & (degrees <= search_radius),
            "left",
        )
        .groupBy(*points.columns, "zone")
        .agg(F.min(degrees).alias("distance"))
    )
    nearest = _select_nearest_per_point(
        candidates, points.columns, "zone", max_degrees, tie_degrees
    )
    return nearest.select(
        *points.columns, "winner.zone", F.col("least").alias("degrees")
    )


def _select_nearest_per_point(
    candidates: DataFrame,
    point_columns: Sequence[str],
    id_column: str,
    max_distance: float,
    tie_tolerance: float,
) -> DataFrame:
    """Return each point's minimum distance within the limit (``least``) and match after tie-breaking (``winner``)."""
    distance = F.when(F.col("distance") <= max_distance, F.col("distance"))
    tied_candidate = F.when(
        distance <= F.col("least") + tie_tolerance, F.struct(id_column, "distance")
    )
    return (
        candidates.withColumn(
            "least", F.min(distance).over(Window.partitionBy(*point_columns))
        )
        .groupBy(*point_columns)
        .agg(F.min("least").alias("least"), F.min(tied_candidate).alias("winner"))
    )
