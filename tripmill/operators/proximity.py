"""Proximity operators on the sphere: per-owner point clustering and visit co-location.

Both index positions in a 3D grid of cubes and compare chord lengths, which are monotonic in great-circle distance.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import epoch_seconds
from tripmill.functions.geometry import chord_m, to_ecef
from tripmill.functions.grids import grid_index, grid_index_range
from tripmill.operators.components import label_components
from tripmill.operators.hot_keys import NUM_PARTS_COLUMN, HotKeys, splittable_join
from tripmill.operators.tasks import runs_in_tasks
from tripmill.sources.scratch import checkpointed, store_with_metrics

_AXES = ("x", "y", "z")

# Neighbouring cubes are found by joining on blocks with this many cubes along each axis.
_CUBES_PER_BLOCK = 8

# Padding on the search radius, so that rounding errors cannot drop a match.
_TOLERANCE_M = 1e-3

# Visits are partitioned by day and tile. Tiles are wide enough that few visits are within range of a second tile.
_RADII_PER_TILE = 32
_DAY_SECONDS = 86_400

# Day indices wrap modulo this value, which caps the number of day buckets a long visit is replicated to.
_DAYS_IN_RING = 64

_CANDIDATES_PER_BATCH = 2**16
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
).view(np.int64)


def with_clusters(points: DataFrame, owner_col: str, radius_m: float) -> DataFrame:
    """Add a ``cluster`` ID by single-linkage clustering of each owner's points, linking those within ``radius_m``.

    Points need ``lon`` and ``lat`` columns. Cubes are small enough that all points in a cube are linked, so only
    edges between cubes are needed, and a cube has a bounded number of neighbours regardless of point count.
    The extreme points of two cubes nearly always determine whether they are linked. The remaining points are
    compared only when that check is inconclusive, stopping at the first match.
    """
    reach = chord_m(radius_m)
    cube_size = (reach - _TOLERANCE_M) / math.sqrt(3)
    position = F.col("_at")
    cube = _build_xyz_struct(lambda axis: grid_index(position[axis], cube_size))
    indexed_points = checkpointed(
        points.withColumn("_at", _cartesian_position()).withColumn("_cube", cube)
    )
    extreme_points = F.array(
        *(
            agg_fn(F.struct(position[axis], position))["_at"]
            for axis in _AXES
            for agg_fn in (F.min, F.max)
        )
    )
    cubes = checkpointed(
        indexed_points.groupBy(owner_col, "_cube")
        .agg(F.array_distinct(extreme_points).alias("outermost"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_points = splittable_join(
        indexed_points, cubes.drop("outermost"), [owner_col, "_cube"]
    )
    extremes_in_range = F.exists(
        "outermost",
        lambda a: F.exists(
            "other_outermost", lambda b: _euclidean_distance(a, b) <= reach
        ),
    )
    pairs = checkpointed(
        _find_nearby_cubes(cubes, owner_col, reach).withColumn(
            "linked", extremes_in_range
        )
    )
    edges = (
        pairs.filter("linked")
        .select("node", "other")
        .union(_filter_connected_pairs(pairs.filter("NOT linked"), node_points, reach))
    )
    clustered = splittable_join(node_points, label_components(edges), ["node"], "left")
    return clustered.select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def find_colocations(
    visits: DataFrame,
    radius_m: float,
    min_overlap_seconds: int,
    visits_per_task: int = 50_000,
) -> DataFrame:
    """Find each arrival of an ``owner`` within ``radius_m`` of an ``other`` where both stay ``min_overlap_seconds``.

    Visits need ``owner``, ``lon``, ``lat``, ``start`` and ``end`` columns. A co-location takes the ``start`` of the
    later visit; visits with the same start produce one row each. A cell is a (tile, day) pair. Each visit is an
    arrival in one cell and is replicated as a candidate match to every cell within its range. Arrivals in a hot
    cell are salted across tasks. Each task keeps only its arrivals in memory and streams the candidates.
    """
    reach = chord_m(radius_m)
    start = F.col("start")
    last_arrival = F.col("last_arrival")
    tile_size = _RADII_PER_TILE * (reach + _TOLERANCE_M)
    position = F.col("at")
    last_arrival_expr = (
        F.col("end") - F.make_dt_interval(secs=F.lit(min_overlap_seconds))
    ).alias("last_arrival")
    eligible_visits = (
        visits.select("owner", "lon", "lat", start, last_arrival_expr)
        .filter(start <= last_arrival)
        .dropna()
    )
    eligible_visits, (num_visits,) = store_with_metrics(
        eligible_visits.distinct(), F.count("*")
    )

    first_day, last_day = (
        grid_index(epoch_seconds(timestamp), _DAY_SECONDS)
        for timestamp in (start, last_arrival)
    )
    arrival_cell = F.xxhash64(
        F.pmod(first_day, F.lit(_DAYS_IN_RING)),
        *(grid_index(position[axis], tile_size) for axis in _AXES),
    )
    arrivals = eligible_visits.withColumn("at", _cartesian_position()).withColumn(
        "cell", arrival_cell
    )
    replicated = arrivals.withColumn(
        "day",
        F.explode(
            F.sequence(first_day, F.least(last_day, first_day + _DAYS_IN_RING - 1))
        ),
    )
    for axis in _AXES:
        tile_range = grid_index_range(
            position[axis] - reach - _TOLERANCE_M,
            position[axis] + reach + _TOLERANCE_M,
            tile_size,
        )
        replicated = replicated.withColumn(axis, F.explode(tile_range))
    cell = F.xxhash64(F.pmod("day", F.lit(_DAYS_IN_RING)), *_AXES)
    replicated = replicated.select(
        *eligible_visits.columns,
        cell.alias("cell"),
        (cell == F.col("cell")).alias("arrives"),
    )

    def salt_hot_cells(hot_df: DataFrame) -> DataFrame:
        salted = hot_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col(NUM_PARTS_COLUMN) - 1))
        )
        is_assigned_salt = F.col("salt") == F.pmod(
            F.xxhash64(*eligible_visits.columns), NUM_PARTS_COLUMN
        )
        return salted.withColumns(
            {
                "cell": F.xxhash64("cell", "salt"),
                "arrives": F.col("arrives") & is_assigned_salt,
            }
        )

    hot_cells = HotKeys(arrivals, "cell", visits_per_task)
    num_partitions = max(
        math.ceil(num_visits / visits_per_task),
        visits.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        hot_cells.apply(
            replicated,
            lambda regular_df: regular_df,
            lambda hot_df: salt_hot_cells(hot_df).drop("salt"),
        )
        .repartition(num_partitions, "cell")
        .sortWithinPartitions(F.desc("arrives"))
        .withColumns(dict(zip(_AXES, to_ecef("lon", "lat"))))
        .drop("lon", "lat")
        .mapInArrow(
            partial(_match_colocated_visits, reach),
            eligible_visits.select(
                "owner", F.col("owner").alias("other"), start
            ).schema,
        )
        .filter("owner <> other")
    )


@runs_in_tasks
def _match_colocated_visits(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join a partition's arrivals (build side) to all of its visits (probe side). Arrivals must be sorted first.

    Arrivals are indexed by small cube and start time, so each probe scans one contiguous range in each of eight cubes.
    """
    batches = filter(len, batches)
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if batch["arrives"].false_count:
            break
    if not buffered_batches or not buffered_batches[0]["arrives"].true_count:
        return
    arrivals = pa.concat_batches(
        [batch.filter(batch["arrives"]) for batch in buffered_batches]
    ).sort_by("start")
    cube_size = 2 * (reach + _TOLERANCE_M)
    start_times = arrivals["start"].to_numpy()
    num_arrivals = len(arrivals)
    cube_keys, arrival_cube_idx = np.unique(
        _cube_keys(arrivals, _get_positions(arrivals) / cube_size), return_inverse=True
    )
    sorted_index = np.sort(arrival_cube_idx * num_arrivals + np.arange(num_arrivals))
    arrivals = arrivals.take(sorted_index % num_arrivals)
    arrival_positions = _get_positions(arrivals)
    for probe_batch in chain(buffered_batches, batches):
        probe_positions = _get_positions(probe_batch)
        lower_corner_keys = _cube_keys(probe_batch, probe_positions / cube_size - 0.5)
        probe_keys = (
            lower_corner_keys[:, None]
            + np.array(list(product((0, 1), repeat=3))) @ _HASH_MULTIPLIERS
        ).ravel()
        cube_idx = np.searchsorted(cube_keys, probe_keys) % len(cube_keys)
        hits = np.flatnonzero(cube_keys[cube_idx] == probe_keys)
        hit_rows = hits // 8
        range_starts, range_ends = (
            np.searchsorted(
                sorted_index,
                cube_idx[hits] * num_arrivals
                + np.searchsorted(start_times, probe_batch[time_col].to_numpy(), side)[
                    hit_rows
                ],
            )
            for time_col, side in (("start", "left"), ("last_arrival", "right"))
        )
        for probe_idx, arrival_idx in _expand_ranges(
            hit_rows, range_starts, range_ends - range_starts
        ):
            in_range = (
                np.sqrt(
                    sum(
                        (arrival_coords[arrival_idx] - probe_coords[probe_idx]) ** 2
                        for arrival_coords, probe_coords in zip(
                            arrival_positions, probe_positions
                        )
                    )
                )
                <= reach
            )
            owner, start = (
                arrivals.select(["owner", "start"]).take(arrival_idx[in_range]).columns
            )
            yield pa.record_batch(
                {
                    "owner": owner,
                    "other": probe_batch["owner"].take(probe_idx[in_range]),
                    "start": start,
                }
            )


def _get_positions(visits: pa.RecordBatch) -> np.ndarray:
    return np.array([visits[axis].to_numpy() for axis in _AXES])


def _cube_keys(visits: pa.RecordBatch, grid_coords: np.ndarray) -> np.ndarray:
    return visits["cell"].to_numpy() + _HASH_MULTIPLIERS @ np.floor(grid_coords).astype(
        np.int64
    )


def _expand_ranges(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into parallel arrays of range IDs and indices, yielded in batches of bounded size."""
    batch_ids = np.cumsum(lengths) // _CANDIDATES_PER_BATCH
    for range_idx in np.split(
        np.arange(len(lengths)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        batch_lengths = lengths[range_idx]
        offsets = np.repeat(
            starts[range_idx] - (np.cumsum(batch_lengths) - batch_lengths),
            batch_lengths,
        )
        yield np.repeat(ids[range_idx], batch_lengths), offsets + np.arange(
            len(offsets)
        )


def _find_nearby_cubes(cubes: DataFrame, owner_col: str, reach: float) -> DataFrame:
    """Return ``node``/``other`` pairs whose points' bounding boxes are within ``reach`` (at most two cubes apart)."""
    cube, left_df = F.col("_cube"), cubes
    for axis in _AXES:
        left_df = left_df.withColumn(
            axis,
            F.explode(
                grid_index_range(cube[axis] - 2, cube[axis] + 2, _CUBES_PER_BLOCK)
            ),
        )
    right_df = cubes.select(
        owner_col,
        *(grid_index(cube[axis], _CUBES_PER_BLOCK).alias(axis) for axis in _AXES),
        F.col("node").alias("other"),
        F.col("outermost").alias("other_outermost"),
    )
    in_range = (
        _bounding_box_distance(F.col("outermost"), F.col("other_outermost")) <= reach
    )
    pairs = left_df.join(right_df, [owner_col, *_AXES]).filter(
        (F.col("node") < F.col("other")) & in_range
    )
    return pairs.select("node", "other", "outermost", "other_outermost")


def _filter_connected_pairs(
    pairs: DataFrame, points: DataFrame, reach: float
) -> DataFrame:
    """Keep the cube pairs where some point of one cube is within ``reach`` of a point of the other."""

    def get_candidate_points(
        node_col: str, opposite_extremes_col: str, position_col: str
    ) -> DataFrame:
        cube_points = splittable_join(
            points.select("node", "_at").toDF(node_col, position_col), pairs, [node_col]
        )
        return (
            cube_points.filter(
                _bounding_box_distance(
                    F.array(position_col), F.col(opposite_extremes_col)
                )
                <= reach
            )
            .select("node", "other", position_col)
            .distinct()
        )

    left_df = get_candidate_points("node", "other_outermost", "here")
    right_df = get_candidate_points("other", "outermost", "there").toDF(
        "same_node", "same_other", "there"
    )
    join_condition = F.expr("node = same_node AND other = same_other") & (
        _euclidean_distance(F.col("here"), F.col("there")) <= reach
    )
    return left_df.join(right_df, join_condition, "left_semi").select("node", "other")


def _build_xyz_struct(axis_expr: Callable[[str], Column]) -> Column:
    return F.struct(*(axis_expr(axis).alias(axis) for axis in _AXES))


def _cartesian_position() -> Column:
    return _build_xyz_struct(dict(zip(_AXES, to_ecef("lon", "lat"))).get)


def _norm(deltas: Iterable[Column]) -> Column:
    return F.sqrt(sum(delta**2 for delta in deltas))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return _norm(a[axis] - b[axis] for axis in _AXES)


def _bounding_box_distance(left: Column, right: Column) -> Column:
    """Return the distance between the bounding boxes of two arrays of points."""

    def signed_gap(a: Column, b: Column) -> Column:
        return F.array_min(a) - F.array_max(b)

    return _norm(
        F.greatest(
            signed_gap(left[axis], right[axis]),
            signed_gap(right[axis], left[axis]),
            F.lit(0.0),
        )
        for axis in _AXES
    )
