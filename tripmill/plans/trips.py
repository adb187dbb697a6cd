"""The trip base, from which most other tables are derived, and the monthly trip-level extracts."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import to_local_time, format_month, seconds_between
from tripmill.functions.numbers import parse_int
from tripmill.operators.hot_keys import (
    NUM_PARTS_COLUMN,
    HotKeys,
    DataFrameTransform,
    splittable_join,
)
from tripmill.operators.repeats import (
    CONTENT_KEY,
    with_content_key,
    deduplicate_by_content,
)
from tripmill.sources.feeds import Feeds, InputRoot

HOME_STATE = "1"
AGENT_DAY_KEYS = ["agent_id", "file_date"]
ZONE_LEVELS = ("state", "gcc", "sa4", "sa3")
UNIT_COLUMN_BY_END = {"origin": "start_geo_unit_id", "destination": "end_geo_unit_id"}

TRIP_ZONES = tuple(
    f"{end}_{level}" for end in UNIT_COLUMN_BY_END for level in ZONE_LEVELS
)
COARSE_TRIP_ZONES = tuple(name for name in TRIP_ZONES if not name.endswith("_sa3"))
_BASE_INPUTS = ("trips", "agent_weights", "geo_hierarchy")
_EXTRACT_COLUMNS = (
    "start_time_converted",
    "agent_id",
    "dominant_mode",
    *COARSE_TRIP_ZONES,
    "distance",
    "weight",
)

# Columns that a later delivery can update, in the order used to break ties within a delivery.
_MUTABLE_COLUMNS = (
    "end_time",
    "distance",
    "dominant_mode",
    "start_geo_unit_id",
    "end_geo_unit_id",
)

# Small enough that a task can group all of its trips' sub-legs in memory.
_TRIPS_PER_TASK = 50_000

# Joins rows to weights on agent and delivery date.
WeightJoiner = Callable[[DataFrame, DataFrame], DataFrame]


def period() -> Column:
    """Return the month in which a row was delivered."""
    return format_month("file_date").alias("period")


def local_start() -> Column:
    """Return the trip's start time in its origin's time zone. Requires the zone columns."""
    return to_local_time("start_time", "origin_state").alias("start_time_converted")


def local_date() -> Column:
    """Return a base trip's start date in its origin's time zone."""
    return F.col("start_time_converted").cast("date").alias("date")


def trip_seconds() -> Column:
    """Return the trip duration in whole seconds, or null if it is unknown or less than 1."""
    seconds = seconds_between("start_time", "end_time")
    return F.when(seconds >= 1, seconds)


def is_late() -> Column:
    """Return whether a trip was delivered two or more days after its UTC start date."""
    return F.datediff("file_date", F.col("start_time").cast("date")) >= 2


def is_multi_leg() -> Column:
    """Return whether a trip is split into multiple legs. Never null."""
    return F.coalesce(F.array_size("list_of_modes") >= 2, F.lit(False))


def touches_state(state: str) -> Column:
    """Return whether a trip starts or ends in ``state``. Requires the zone columns. Never null."""
    return F.col("origin_state").eqNullSafe(state) | F.col(
        "destination_state"
    ).eqNullSafe(state)


def with_trip_zones(
    trips: DataFrame,
    hierarchy: DataFrame,
    levels: Sequence[str] = ZONE_LEVELS,
    ends: Sequence[str] = tuple(UNIT_COLUMN_BY_END),
) -> DataFrame:
    """Add ``origin_<level>`` and ``destination_<level>``, null where the geo unit is unknown.

    No join hint is used: Spark broadcasts the hierarchy as long as its measured size is under the threshold.
    """
    for end in ends:
        zone_columns = [F.col(level).alias(f"{end}_{level}") for level in levels]
        zone_lookup = hierarchy.select(
            F.col("geo_hierarchy_base_id").alias("_unit"), *zone_columns
        )
        trips = trips.join(
            zone_lookup, F.col(UNIT_COLUMN_BY_END[end]) == F.col("_unit"), "left"
        ).drop("_unit")
    return trips


def filter_usable_weights(weights: DataFrame) -> DataFrame:
    """Parse the integer part of each expansion weight and drop rows where it is invalid or zero."""
    return weights.withColumn("weight", parse_int("weight")).filter(
        F.col("weight") != 0
    )


def filter_trips_by_state(
    trips: DataFrame, hierarchy: DataFrame, state: str | None
) -> DataFrame:
    """Add zone columns and keep trips that start or end in ``state``, or all trips if it is ``None``."""
    zoned_trips = with_trip_zones(trips, hierarchy)
    return zoned_trips if state is None else zoned_trips.filter(touches_state(state))


def join_trip_weights(zoned_trips: DataFrame, weights: DataFrame) -> DataFrame:
    """Join zone-enriched trips to every usable weight with the same agent and delivery date."""
    return _select_base_columns(
        splittable_join(zoned_trips, weights, AGENT_DAY_KEYS), zoned_trips, weights
    )


def _select_base_columns(
    joined: DataFrame, zoned_trips: DataFrame, weights: DataFrame
) -> DataFrame:
    trip_columns = [
        name for name in zoned_trips.columns if name not in ("file_date", *TRIP_ZONES)
    ]
    return joined.select(
        "file_date",
        *trip_columns,
        *(name for name in weights.columns if name not in AGENT_DAY_KEYS),
        *TRIP_ZONES,
        local_start(),
    )


def build_trip_base(
    trips: DataFrame,
    weights: DataFrame,
    hierarchy: DataFrame,
    state: str | None = HOME_STATE,
) -> DataFrame:
    """Return trips that start or end in ``state``, with weight, origin and destination zones and local start time.

    Duplicate trips and weights fan out in the join. The zone lookup and state filter run first
    to reduce the input to the only join that may shuffle.
    """
    return join_trip_weights(
        filter_trips_by_state(trips, hierarchy, state), filter_usable_weights(weights)
    )


def build_keyed_trip_base(
    trips: DataFrame,
    weights: DataFrame,
    hierarchy: DataFrame,
    state: str | None = HOME_STATE,
) -> DataFrame:
    """Build the trip base with a content key on each trip for downstream deduplication.

    Weights are deduplicated before the join, so duplicates never fan out the trips of a shared agent ID.
    """
    zoned_trips = filter_trips_by_state(with_content_key(trips), hierarchy, state)
    return join_trip_weights(zoned_trips, filter_usable_weights(weights).distinct())


def read_trip_base(feeds: Feeds, state: str | None = HOME_STATE) -> DataFrame:
    """Run ``build_keyed_trip_base`` on all deliveries. The content key is pruned if unused."""
    return build_keyed_trip_base(*map(feeds.read, _BASE_INPUTS), state)


def transform_by_agent(
    feeds: Feeds,
    trips: DataFrame,
    regular_transform: Callable[[DataFrame, WeightJoiner], DataFrame],
    skewed_transform: DataFrameTransform,
) -> DataFrame:
    """Transform regular and skewed agents' trips separately and union the results.

    Neither transform may combine rows from different agents. ``regular_transform`` receives a weight join
    that partitions by agent, so later aggregations by agent need no shuffle. ``skewed_transform`` receives
    the trips of agent IDs with too many trips or weights for a single task.
    """
    agent_id_dfs = [
        feeds.read(name).select("agent_id") for name in ("trips", "agent_weights")
    ]
    num_partitions = max(
        math.ceil(agent_id_dfs[0].count() / _TRIPS_PER_TASK),
        feeds.spark.sparkContext.defaultParallelism,
    )

    def join_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
        partitioned_weights = weights.withColumnRenamed(
            "file_date", "_weighed_on"
        ).repartition(num_partitions, "agent_id")
        joined = df.repartition(num_partitions, "agent_id").join(
            partitioned_weights.hint("merge"), "agent_id"
        )
        # Comparing the dates directly would make the date a join key, and Spark would shuffle on it.
        return joined.filter(F.datediff("file_date", "_weighed_on") == 0).drop(
            "_weighed_on"
        )

    hot_keys = HotKeys(agent_id_dfs[0].union(agent_id_dfs[1]), "agent_id")
    return hot_keys.apply(
        trips,
        lambda df: regular_transform(df, join_weights),
        lambda df: skewed_transform(df.drop(NUM_PARTS_COLUMN)),
    )


def read_by_agent(feeds: Feeds, transform: DataFrameTransform) -> DataFrame:
    """Apply ``transform`` to the same rows as ``read_trip_base``, using ``transform_by_agent``."""
    trips, weights, hierarchy = map(feeds.read, _BASE_INPUTS)

    def transform_regular_trips(
        regular_trips: DataFrame, join_weights: WeightJoiner
    ) -> DataFrame:
        zoned_trips = filter_trips_by_state(
            with_content_key(regular_trips), hierarchy, HOME_STATE
        )
        usable_weights = filter_usable_weights(weights).distinct()
        return transform(
            _select_base_columns(
                join_weights(zoned_trips, usable_weights), zoned_trips, usable_weights
            )
        )

    return transform_by_agent(
        feeds,
        trips,
        transform_regular_trips,
        lambda skewed_trips: transform(
            build_keyed_trip_base(skewed_trips, weights, hierarchy)
        ),
    )


def merge_weights(weights: DataFrame) -> DataFrame:
    """Aggregate usable weights per agent and day into the maximum ``weight`` and a row count, ``copies``."""
    return (
        filter_usable_weights(weights)
        .groupBy(AGENT_DAY_KEYS)
        .agg(F.max("weight").alias("weight"), F.count("*").alias("copies"))
    )


def read_merged_trip_base(feeds: Feeds) -> DataFrame:
    """Read the trip base with one row per delivered trip, using ``merge_weights``, for queries that aggregate anyway."""
    zoned_trips = filter_trips_by_state(
        feeds.read_spread("trips"), feeds.read("geo_hierarchy"), HOME_STATE
    )
    return join_trip_weights(zoned_trips, merge_weights(feeds.read("agent_weights")))


def weighted_trips(base: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``weight`` and the given columns for deduplicated base trips with a positive weight."""
    return deduplicate_by_content(base.filter(F.col("weight") > 0), "weight", *columns)


def read_monthly_trips(feeds: Feeds, *columns: Column | str) -> DataFrame:
    """Read the monthly extract's rows with a positive weight, selecting only the required columns."""
    return weighted_trips(read_trip_base(feeds), period(), *columns)


def deduplicate_monthly_trips(base: DataFrame) -> DataFrame:
    """Deduplicate base rows within each month, returning the extract columns and the remaining deduplication keys."""
    extra_keys = (CONTENT_KEY, "origin_sa3", "destination_sa3")
    return (
        with_content_key(base)
        .select(period(), *_EXTRACT_COLUMNS, local_date(), *extra_keys)
        .distinct()
    )


def select_extract_columns(month_trips: DataFrame) -> DataFrame:
    """Select the monthly extract columns from the output of ``deduplicate_monthly_trips``."""
    return month_trips.select("period", *_EXTRACT_COLUMNS, "date")


def extract_monthly_trips(base: DataFrame) -> DataFrame:
    """Deduplicate base trips within each month and select zones, mode, distance, weight and date.

    Deduplication uses all columns, so two trips that differ only in a dropped column are both kept.
    """
    return select_extract_columns(deduplicate_monthly_trips(base))


def retain_single_leg_trips(base: DataFrame) -> DataFrame:
    """Return the base trips that are not split into legs, deduplicated on the selected columns."""
    single_leg_trips = (
        base.filter(~is_multi_leg())
        .select(period(), *_EXTRACT_COLUMNS, "list_of_links")
        .distinct()
    )
    return single_leg_trips.select("*", F.lit("1").alias("retain"), local_date())


def has_trip_key() -> Column:
    """Return whether a row has the agent ID and start time that identify a trip across versions."""
    return F.col("agent_id").isNotNull() & F.col("start_time").isNotNull()


def build_trip_versions(trips: DataFrame) -> DataFrame:
    """Map trips with a non-null key to the current trip table's schema, using ``file_date`` for both delivery dates."""
    return trips.filter(has_trip_key()).select(
        "agent_id",
        "start_time",
        *_MUTABLE_COLUMNS,
        F.col("start_time").cast("date").alias("travel_date"),
        F.col("file_date").alias("first_delivered"),
        F.col("file_date").alias("last_delivered"),
    )


def get_latest_trip_versions(versions: DataFrame) -> DataFrame:
    """Return the last delivered version of each trip, regardless of input order, batching or duplicates."""
    latest = F.max(F.struct("last_delivered", *_MUTABLE_COLUMNS)).alias("latest")
    return (
        versions.groupBy("agent_id", "start_time", "travel_date")
        .agg(F.min("first_delivered").alias("first_delivered"), latest)
        .select("*", "latest.*")
        .select(versions.columns)
    )


def base_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return trips that start or end in the home state, with weight, zones and local start time.

    ``jobs.stages.write_base_trips`` writes one day of this result.
    """
    return build_trip_base(*map(Feeds(spark, root).read, _BASE_INPUTS))


def monthly_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the monthly trip extract, deduplicated across deliveries.

    ``jobs.stages.write_monthly_trips`` writes one month of this result.
    """
    return extract_monthly_trips(read_trip_base(Feeds(spark, root)))


def retained_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each month's single-leg trips, which are not split.

    ``jobs.stages.write_retained_trips`` writes one month of this result.
    """
    return retain_single_leg_trips(read_trip_base(Feeds(spark, root)))
