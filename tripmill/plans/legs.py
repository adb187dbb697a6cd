"""Explode trips into legs and sub-legs, and map leg endpoints to zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.clock import parse_date, parse_timestamp, seconds_between
from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.fingerprint import fingerprint
from tripmill.functions.geometry import format_location, point
from tripmill.operators.hot_keys import DataFrameTransform
from tripmill.operators.tasks import run_concurrently
from tripmill.operators.zone_index import ZoneIndex
from tripmill.plans.trips import (
    COARSE_TRIP_ZONES,
    HOME_STATE,
    TRIP_ZONES,
    WeightJoiner,
    base_trips,
    transform_by_agent,
    is_multi_leg,
    local_date,
    local_start,
    merge_weights,
    period,
    read_merged_trip_base,
    retained_trips,
    filter_trips_by_state,
    join_trip_weights,
)
from tripmill.sources.feeds import Feeds, InputRoot

_TRIP_COLUMNS = ("file_date", "agent_id", "start_time_converted", "dominant_mode")
_LEG_TIME_COLUMNS = ("leg_start_time", "leg_end_time", "leg_duration")
_MERGED_LEG_COLUMNS = ("leg_distance", "leg_links", "weight")


def explode_legs(trips: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``links_info`` into one row per leg, with its fields and a 1-based ``leg_no``."""
    legs = trips.select(*keep_cols, "links_info").select(
        "*", F.posexplode("links_info").alias("_at", "_leg")
    )
    numbered_legs = legs.select("*", (F.col("_at") + 1).alias("leg_no"), "_leg.*")
    return numbered_legs.drop("links_info", "_at", "_leg")


def explode_sublegs(legs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``route_taken`` into one row per sub-leg, with its fields and a 1-based ``subleg_no``."""
    subleg = routes.Subleg("_tokens")
    fields = evaluate_once(
        direction=subleg.direction,
        link_id=subleg.link,
        enter_time=subleg.enter_time,
        exit_time=subleg.exit_time,
        link_distance=subleg.metres,
    )
    return (
        legs.select(
            *keep_cols,
            F.posexplode(routes.split_route("route_taken")).alias("_at", "_piece"),
        )
        .withColumn("_tokens", routes.Subleg.parse("_piece").tokens)
        .select(*keep_cols, (F.col("_at") + 1).alias("subleg_no"), fields)
    )


def build_route_sublegs(base: DataFrame) -> DataFrame:
    """Return one row per link traversed by a base trip, with direction, times and distance."""
    trip_cols = ("file_date", "agent_id", "start_time", "weight")
    legs = explode_legs(base, *trip_cols).withColumnRenamed("mode", "leg_mode")
    return explode_sublegs(legs, *trip_cols, "leg_no", "leg_mode")


def _copy_count(base: DataFrame) -> Column:
    """Return how many trip base rows each row represents: ``copies`` for a merged base, otherwise 1."""
    return (F.col("copies") if "copies" in base.columns else F.lit(1)).alias("copies")


def _merge_duplicate_legs(
    legs: DataFrame,
    keys: Sequence[Column | str],
    weigh: DataFrameTransform | None = None,
) -> DataFrame:
    """Merge legs with the same keys and route into one row.

    Sums the distances, repeats the links once per copy and keeps the maximum weight. Routes are parsed
    before the shuffle and replaced by a fingerprint; duplicates are only counted, with map-side combining.
    """
    legs_with_route = legs.filter(F.col("route_taken").isNotNull())
    parsed_legs = legs_with_route.withColumn(
        "_sublegs", routes.route_tokens("route_taken")
    ).select(
        *keys,
        fingerprint(legs_with_route, ["route_taken"]).alias("_route"),
        F.col("mode").alias("leg_mode"),
        routes.route_start_text("route_taken").alias("leg_start_time"),
        routes.route_end_text("route_taken").alias("leg_end_time"),
        routes.total_length(routes.extract_lengths("_sublegs")).alias("leg_distance"),
        routes.extract_links("_sublegs").alias("leg_links"),
        *(() if weigh else ("weight", "copies")),
    )
    parsed_legs = weigh(parsed_legs) if weigh else parsed_legs
    merged_legs = parsed_legs.groupBy(parsed_legs.drop("weight", "copies").columns).agg(
        F.sum("copies").cast("int").alias("_copies"), F.max("weight").alias("weight")
    )
    return merged_legs.withColumns(
        {
            "leg_distance": F.col("leg_distance") * F.col("_copies"),
            "leg_links": F.flatten(F.array_repeat("leg_links", "_copies")),
        }
    )


def explode_all_trips(base: DataFrame) -> DataFrame:
    """Explode every base trip into legs with mode, times, distance and links, keeping the trip's zones."""
    trip_cols = (*_TRIP_COLUMNS, *TRIP_ZONES, "list_of_modes")
    links_fingerprint = fingerprint(base, ["list_of_links"]).alias("_links")
    legs = explode_legs(
        base, *trip_cols, "distance", "weight", _copy_count(base), links_fingerprint
    )
    return _merge_duplicate_legs(legs, [*trip_cols, "distance", "_links"]).select(
        *trip_cols,
        "leg_mode",
        parse_timestamp("leg_start_time").alias("leg_start_time"),
        parse_timestamp("leg_end_time").alias("leg_end_time"),
        F.col("distance").alias("original_trip_distance"),
        *_MERGED_LEG_COLUMNS,
        local_date(),
    )


def explode_multi_leg_trips(
    base: DataFrame, weigh: DataFrameTransform | None = None
) -> DataFrame:
    """Explode multi-leg base trips into legs, with endpoint coordinates and raw timestamp strings.

    For unweighted trips, ``weigh`` adds ``weight`` and ``copies`` to the legs after their routes are parsed.
    """
    weight_cols = () if weigh else ("weight", _copy_count(base))
    legs = explode_legs(
        base.filter(is_multi_leg()), *_TRIP_COLUMNS, *COARSE_TRIP_ZONES, *weight_cols
    )
    location_cols = [
        format_location(f"{endpoint}_lon", f"{endpoint}_lat").alias(f"{endpoint}_loc")
        for endpoint in ("start", "end")
    ]
    duration = seconds_between(
        parse_timestamp("leg_start_time"), parse_timestamp("leg_end_time")
    )
    return (
        _merge_duplicate_legs(
            legs, [*_TRIP_COLUMNS, *COARSE_TRIP_ZONES, *location_cols], weigh
        )
        .withColumn("leg_duration", duration)
        .select(
            *_TRIP_COLUMNS,
            "origin_sa4",
            "destination_sa4",
            F.substring("leg_start_time", 1, 10).alias("leg_start_date"),
            "leg_mode",
            *_LEG_TIME_COLUMNS,
            "start_loc",
            "end_loc",
            *_MERGED_LEG_COLUMNS,
        )
    )


def gather_monthly_legs(daily_legs: DataFrame) -> DataFrame:
    """Deduplicate each month's legs into a flat table with numeric coordinates and comma-separated links."""
    distinct_legs = (
        daily_legs.withColumn("period", period()).drop("file_date").distinct()
    )
    coordinates = [
        F.substring_index(f"{endpoint}_loc", ",", position)
        .try_cast("double")
        .alias(f"{endpoint}_{axis}")
        for endpoint in ("start", "end")
        for axis, position in (("lon", 1), ("lat", -1))
    ]
    return distinct_legs.select(
        "period",
        "agent_id",
        "leg_start_date",
        "leg_mode",
        *_LEG_TIME_COLUMNS,
        "leg_distance",
        "weight",
        *coordinates,
        F.concat_ws(",", "leg_links").alias("list_of_links"),
    )


def to_leg_points(month_legs: DataFrame) -> DataFrame:
    """Replace the four coordinate columns of monthly legs with start and end points."""
    return month_legs.select(
        "period",
        "agent_id",
        "leg_mode",
        "leg_start_date",
        *_LEG_TIME_COLUMNS,
        "leg_distance",
        "list_of_links",
        "weight",
        point("start_lon", "start_lat").alias("s_geom"),
        point("end_lon", "end_lat").alias("e_geom"),
    )


def build_zone_index(zones: DataFrame, level: str, *parent_levels: str) -> ZoneIndex:
    """Index ``sa4_zones`` or ``sa1_zones``, dropping the ``origin_`` prefix from the field names."""
    code_cols = [
        F.col(f"origin_{name}").alias(name) for name in (level, *parent_levels)
    ]
    return ZoneIndex.build(zones.select(*code_cols, "geom"), "geom")


def index_leg_zones(zones: DataFrame) -> ZoneIndex:
    """Index ``sa4_zones`` or ``sa1_zones`` with the zone, GCC and state codes needed for mapped legs."""
    return build_zone_index(
        zones, "sa1" if "origin_sa1" in zones.columns else "sa4", "gcc", "state"
    )


def map_legs_to_zones(points: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return one row per leg, start zone and end zone. An unmatched endpoint counts once, with null zones.

    Both endpoints are looked up in one pass over the legs. ``uuid`` identifies the rows of a leg that
    fans out across overlapping zones. It is generated after the last join and is never used as a key,
    so task retries cannot mismatch rows.
    """
    zoned_legs = index.with_zones(points, "s_geom.lon", "s_geom.lat", "origin")
    zoned_legs = index.with_zones(zoned_legs, "e_geom.lon", "e_geom.lat", "destination")
    return (
        zoned_legs.withColumn("uuid", F.uuid())
        .withColumn("origin", F.explode_outer("origin"))
        .withColumn("destination", F.explode_outer("destination"))
        .select(
            "period",
            "uuid",
            *points.drop("period", "s_geom", "e_geom").columns,
            *(
                F.col(endpoint)[field].alias(f"{endpoint}_{field}")
                for endpoint in ("origin", "destination")
                for field in index.fields
            ),
        )
    )


def combine_movements(single_leg_trips: DataFrame, mapped_legs: DataFrame) -> DataFrame:
    """Union single-leg trips with the SA4-mapped legs of multi-leg trips."""

    def to_movements(
        df: DataFrame, kind: str, date: Column, mode_col: str, distance_col: str
    ) -> DataFrame:
        return df.select(
            "period",
            F.lit(kind).alias("kind"),
            "agent_id",
            date.alias("date"),
            F.col(mode_col).alias("travel_mode"),
            *COARSE_TRIP_ZONES,
            F.col(distance_col).alias("distance"),
            "weight",
        )

    return to_movements(
        single_leg_trips, "trip", F.col("date"), "dominant_mode", "distance"
    ).unionByName(
        to_movements(
            mapped_legs, "leg", parse_date("leg_start_date"), "leg_mode", "leg_distance"
        )
    )


def read_monthly_legs(feeds: Feeds, with_links: bool = True) -> DataFrame:
    """Read the monthly legs from all deliveries.

    If ``with_links`` is false, ``list_of_links`` is empty and a fingerprint distinguishes legs instead. Routes are
    then parsed before shuffling, and one shuffle by agent covers the weight join, merge and deduplication.
    """
    if with_links:
        return gather_monthly_legs(
            explode_multi_leg_trips(read_merged_trip_base(feeds))
        )
    home_state_trips = filter_trips_by_state(
        feeds.read_spread("trips"), feeds.read("geo_hierarchy"), HOME_STATE
    )
    weights = merge_weights(feeds.read("agent_weights"))

    def build_monthly_legs(
        trips: DataFrame, weigh: DataFrameTransform | None = None
    ) -> DataFrame:
        daily_legs = explode_multi_leg_trips(trips, weigh)
        keyed_legs = daily_legs.withColumns(
            {
                "links_key": fingerprint(daily_legs, ["leg_links"]),
                "leg_links": F.lit(""),
            }
        )
        return gather_monthly_legs(keyed_legs)

    def transform_regular_trips(
        regular_trips: DataFrame, weigh: WeightJoiner
    ) -> DataFrame:
        return build_monthly_legs(
            regular_trips.select("*", local_start()), lambda legs: weigh(legs, weights)
        )

    return transform_by_agent(
        feeds,
        home_state_trips,
        transform_regular_trips,
        lambda hot_key_trips: build_monthly_legs(
            join_trip_weights(hot_key_trips, weights)
        ),
    )


def read_mapped_legs(feeds: Feeds, layer: str, with_links: bool = True) -> DataFrame:
    """Map monthly legs to the zones of ``layer``, building the zone index and the legs plan concurrently."""
    tasks = (
        lambda: to_leg_points(read_monthly_legs(feeds, with_links)),
        lambda: index_leg_zones(feeds.read(layer)),
    )
    return map_legs_to_zones(*run_concurrently(feeds.spark, lambda task: task(), tasks))


def route_sublegs(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return one row per link traversed by a base trip."""
    return build_route_sublegs(base_trips(spark, root))


def exploded_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the legs of all base trips, with trip-level zones and distance.

    ``jobs.stages.write_exploded_trips`` writes one day of this dataset.
    """
    return explode_all_trips(read_merged_trip_base(Feeds(spark, root)))


def exploded_legs(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the legs of multi-leg trips, with endpoint coordinates and duration.

    ``jobs.stages.write_exploded_legs`` writes one day of this dataset.
    """
    return explode_multi_leg_trips(read_merged_trip_base(Feeds(spark, root)))


def monthly_legs(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each month's distinct legs as a flat table.

    ``jobs.stages.write_monthly_legs`` writes one month of this dataset.
    """
    return read_monthly_legs(Feeds(spark, root))


def leg_points(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return monthly legs with start and end points.

    ``jobs.stages.write_leg_points`` writes one month of this dataset.
    """
    return to_leg_points(monthly_legs(spark, root))


def legs_mapped_sa4(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return monthly legs with their origin and destination SA4 zones.

    ``jobs.stages.write_legs_mapped_sa4`` writes one month of this dataset.
    """
    return read_mapped_legs(Feeds(spark, root), "sa4_zones")


def legs_mapped_sa1(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return monthly legs with their origin and destination SA1 zones.

    ``jobs.stages.write_legs_mapped_sa1`` writes one month of this dataset.
    """
    return read_mapped_legs(Feeds(spark, root), "sa1_zones")


def combined_movements(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return single-leg trips and mapped legs as one monthly table of movements.

    ``jobs.stages.write_combined_movements`` writes one month of this dataset.
    """
    mapped_legs = read_mapped_legs(Feeds(spark, root), "sa4_zones", with_links=False)
    return combine_movements(retained_trips(spark, root), mapped_legs)
