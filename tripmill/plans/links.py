"""Link-level traffic metrics: volumes, speeds, turning movements and route choice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.clock import epoch_hour, hour_start, seconds_between
from tripmill.functions.text import is_non_empty, normalise_label
from tripmill.operators.repeats import deduplicate_by_content
from tripmill.operators.totals import share_of
from tripmill.operators.weighting import exact_percentile
from tripmill.plans.legs import build_route_sublegs, explode_legs, explode_sublegs
from tripmill.plans.trips import (
    UNIT_COLUMN_BY_END,
    read_by_agent,
    read_trip_base,
    weighted_trips,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed

FREE_FLOW_PERCENTILE = 85

# An hour is congested when its speed is below this fraction of the link's median hourly speed,
# provided the link has enough observed hours for a reliable median.
SLOW_RATIO = 0.6
MIN_OBSERVED_HOURS = 5

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def speed_kmh(metres: Column, seconds: Column) -> Column:
    return 3.6 * metres / seconds


def distinct_links() -> Column:
    """Return a trip's distinct link IDs, excluding nulls and empty strings."""
    return F.array_except("list_of_links", F.array(F.lit(""), F.lit(None)))


def extract_timed_traversals(
    trips: DataFrame, *keep_cols: str, modes: Sequence[str] = ()
) -> DataFrame:
    """Return sub-legs with positive duration and distance, adding ``travel_mode`` and ``seconds``.

    If ``modes`` is non-empty, only those modes are included.
    """
    legs = explode_legs(trips, *keep_cols).withColumn(
        "travel_mode", normalise_label("mode")
    )
    if modes:
        legs = legs.filter(F.col("travel_mode").isin(*modes))
    return (
        explode_sublegs(legs, *keep_cols, "travel_mode")
        .filter(
            (F.col("exit_time") > F.col("enter_time")) & (F.col("link_distance") > 0)
        )
        .withColumn("seconds", seconds_between("enter_time", "exit_time"))
    )


def route_steps(route: Column | str) -> Column:
    """Parse a route into an array of (``link``, ``direction``) structs, one per sub-leg."""

    def parse_step(tokens: Column) -> Column:
        subleg = routes.Subleg(tokens)
        return F.struct(subleg.link.alias("link"), subleg.direction.alias("direction"))

    return F.transform(routes.route_tokens(route), parse_step)


def explode_turns(legs: DataFrame, steps_col: str, *keep_cols: str) -> DataFrame:
    """Explode ``route_steps`` into one row per step with a link ID, paired with the next step, if any."""
    return (
        legs.select(
            *keep_cols, steps_col, F.posexplode_outer(steps_col).alias("_at", "_from")
        )
        .withColumn("_to", F.get(steps_col, F.col("_at") + 1))
        .select(
            *keep_cols,
            F.col("_from.link").alias("from_link"),
            F.col("_from.direction").alias("from_direction"),
            F.col("_to.link").alias("to_link"),
            F.col("_to.direction").alias("to_direction"),
        )
        .filter(is_non_empty("from_link"))
    )


def compute_agent_link_volumes(sublegs: DataFrame) -> DataFrame:
    """Aggregate traversals, weighted volume and person-km by agent, date, link, direction and mode."""
    distance_km = F.when(F.col("link_distance") >= 0, F.col("link_distance") / 1000)
    return (
        sublegs.filter((F.col("weight") > 0) & is_non_empty("link_id"))
        .drop("file_date")
        .distinct()
        .groupBy(
            "agent_id",
            F.col("enter_time").cast("date").alias("date"),
            "link_id",
            "direction",
            normalise_label("leg_mode").alias("travel_mode"),
        )
        .agg(
            F.count("*").alias("traversals"),
            F.sum("weight").alias("volume"),
            F.sum(distance_km * F.col("weight")).alias("person_km"),
        )
    )


def compute_daily_link_volumes(agent_volumes: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_agent_link_volumes`` across agents and add an agent count."""
    return agent_volumes.groupBy("date", "link_id", "direction", "travel_mode").agg(
        F.sum("traversals").alias("traversals"),
        F.count("agent_id").alias("agents"),
        F.sum("volume").alias("volume"),
        F.sum("person_km").alias("person_km"),
    )


def extract_car_traversals(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and return their timed car traversals that have a link ID."""
    car_legs = F.filter("links_info", lambda leg: normalise_label(leg["mode"]) == "CAR")
    car_trips = deduplicate_by_content(
        trips.filter(F.size(car_legs) > 0), car_legs.alias("links_info")
    )
    return extract_timed_traversals(car_trips).filter(is_non_empty("link_id"))


def compute_hourly_car_speeds(trips: DataFrame) -> DataFrame:
    """Compute mean car speed and its ratio to free-flow speed by link, direction and hour of day."""
    link_keys = ["link_id", "direction"]
    traversal_counts = checkpointed(
        extract_car_traversals(trips)
        .groupBy(
            *link_keys,
            F.hour("enter_time").alias("local_hour"),
            "link_distance",
            "seconds",
        )
        .count()
    )
    metres, seconds, count = map(F.col, ("link_distance", "seconds", "count"))
    free_flow_speeds = exact_percentile(
        traversal_counts.withColumn("free_flow_kmh", speed_kmh(metres, seconds)),
        link_keys,
        "free_flow_kmh",
        FREE_FLOW_PERCENTILE,
    )
    return (
        traversal_counts.groupBy(*link_keys, "local_hour")
        .agg(
            F.sum(count).alias("traversals"),
            speed_kmh(F.sum(metres * count), F.sum(seconds * count)).alias("speed_kmh"),
        )
        .join(free_flow_speeds, link_keys)
        .withColumn("speed_ratio", F.col("speed_kmh") / F.col("free_flow_kmh"))
    )


def find_congestion_periods(
    trips: DataFrame,
    slow_ratio: float = SLOW_RATIO,
    min_observed_hours: int = MIN_OBSERVED_HOURS,
) -> DataFrame:
    """Find periods of consecutive congested hours for each link and direction.

    An hour is congested when its car speed is below ``slow_ratio`` times the link's median hourly
    speed. Links with car traffic in fewer than ``min_observed_hours`` hours have no reliable
    baseline and are excluded; pass 1 to include all links.

    ``delay_seconds`` is the total delay of the observed cars relative to ``usual_kmh``. Window
    partitions contain one row per hour, regardless of traffic volume.
    """
    link_window = Window.partitionBy("link_id", "direction")
    metres, seconds, median_speed = map(F.col, ("metres", "seconds", "usual_kmh"))
    hourly_speeds = (
        extract_car_traversals(trips)
        .groupBy("link_id", "direction", epoch_hour("enter_time").alias("hour"))
        .agg(
            F.count("*").alias("cars"),
            F.sum("link_distance").alias("metres"),
            F.sum(seconds).alias("seconds"),
        )
        .withColumn("speed", speed_kmh(metres, seconds))
        .withColumns(
            {
                "usual_kmh": F.median("speed").over(link_window),
                "hours": F.count("*").over(link_window),
            }
        )
    )
    # Durations are whole seconds, so ratios often equal the threshold exactly.
    # Round so that floating-point error does not affect the comparison.
    is_congested = F.round(F.col("speed") / median_speed, 6) < slow_ratio
    return (
        hourly_speeds.filter(is_congested & (F.col("hours") >= min_observed_hours))
        .withColumn(
            "spell", F.col("hour") - F.row_number().over(link_window.orderBy("hour"))
        )
        .groupBy("link_id", "direction", "spell", median_speed)
        .agg(
            hour_start(F.min("hour")).alias("spell_start"),
            hour_start(F.max("hour") + 1).alias("spell_end"),
            F.sum("cars").alias("traversals"),
            speed_kmh(F.sum(metres), F.sum(seconds)).alias("speed_kmh"),
            F.sum(seconds * (1 - F.col("speed") / median_speed)).alias("delay_seconds"),
        )
        .drop("spell")
    )


def compute_turn_volumes(trip_base: DataFrame) -> DataFrame:
    """Compute link-to-link turn volumes within legs, with each turn's share of its approach volume."""
    steps_by_leg = F.transform(
        "links_info", lambda leg: route_steps(leg["route_taken"])
    )
    legs = weighted_trips(trip_base, steps_by_leg.alias("legs")).withColumn(
        "steps", F.explode_outer("legs")
    )
    return (
        explode_turns(legs, "steps", "weight")
        .filter(is_non_empty("to_link"))
        .groupBy("from_link", "from_direction", "to_link", "to_direction")
        .agg(F.count("*").alias("turns"), F.sum("weight").alias("volume"))
        .withColumn("share", share_of("volume", "from_link", "from_direction"))
    )


def compute_busiest_link_flows(trip_base: DataFrame, top_n: int = 20) -> DataFrame:
    """Compute SA3 origin-destination flows for the ``top_n`` links by weighted volume."""
    od_cols = ("origin_sa3", "destination_sa3")
    trip_links = (
        weighted_trips(trip_base, *od_cols, distinct_links().alias("links"))
        .withColumn("link_id", F.explode_outer("links"))
        .dropna(subset="link_id")
    )
    volumes = trip_links.groupBy("link_id").agg(F.sum("weight").alias("link_volume"))
    top_links = volumes.orderBy(F.desc("link_volume"), "link_id").limit(top_n)
    sorted_links = F.sort_array(
        F.collect_list(F.struct(-F.col("link_volume"), *volumes.columns))
    )
    ranked_links = (
        top_links.agg(sorted_links.alias("ranking"))
        .select(F.posexplode("ranking"))
        .select("col.link_id", (F.col("pos") + 1).alias("place"), "col.link_volume")
    )
    return (
        trip_links.join(F.broadcast(ranked_links), "link_id")
        .groupBy(*ranked_links.columns, *od_cols)
        .agg(F.count("*").alias("trip_count"), F.sum("weight").alias("weighted_trips"))
        .withColumn("share", F.col("weighted_trips") / F.col("link_volume"))
    )


def summarize_route_choices(trips: DataFrame) -> DataFrame:
    """Count distinct routes per geo unit pair and mode, with the most frequent route and its share."""
    unit_cols = list(UNIT_COLUMN_BY_END.values())
    trip_routes = deduplicate_by_content(
        trips.dropna(subset=unit_cols),
        *unit_cols,
        normalise_label("dominant_mode").alias("travel_mode"),
        F.concat_ws(",", "list_of_links").alias("route"),
    )
    return (
        trip_routes.filter(F.col("route") != "")
        .groupBy(*unit_cols, "travel_mode", "route")
        .count()
        .groupBy(*unit_cols, "travel_mode")
        .agg(
            F.sum("count").alias("trip_count"),
            F.count("*").alias("routes"),
            F.min(F.struct(-F.col("count"), "route"))["route"].alias("usual_route"),
            (F.max("count") / F.sum("count")).alias("usual_share"),
        )
    )


def compute_speed_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate speed quantiles by mode and hour using mergeable, fixed-accuracy sketches."""
    probabilities = {"p15_kmh": 0.15, "p50_kmh": 0.5, "p85_kmh": 0.85}
    speed = speed_kmh(F.col("link_distance"), F.col("seconds"))
    quantiles = F.percentile_approx(
        speed, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        extract_timed_traversals(trips)
        .groupBy("travel_mode", F.hour("enter_time").alias("local_hour"))
        .agg(
            F.count("*").alias("traversals"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def find_busy_corridors(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find three-link corridors that account for at least ``1 / share_denominator`` of all passages.

    Counts are exact. The number of corridors is bounded by the network, so map-side aggregation
    shuffles about as little data as a heavy-hitter sketch would.
    """
    links = [F.get("list_of_links", F.col("pos") + offset) for offset in range(3)]
    counts = (
        trips.select("list_of_links", F.posexplode("list_of_links"))
        .filter(
            is_non_empty(links[0]) & is_non_empty(links[1]) & is_non_empty(links[2])
        )
        .groupBy(F.concat_ws(">", *links).alias("corridor"))
        .agg(F.count("*").alias("passages"))
    )
    counts_with_total = counts.withColumn(
        "all_passages", counts.select(F.sum("passages")).scalar()
    )
    return counts_with_total.filter(
        F.col("passages") * share_denominator >= F.col("all_passages")
    )


def link_volumes(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report weighted daily link volumes by direction and mode."""
    return compute_daily_link_volumes(
        read_by_agent(
            Feeds(spark, root),
            lambda trip_base: compute_agent_link_volumes(
                build_route_sublegs(trip_base)
            ),
        )
    )


def link_congestion(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report hourly car speeds per link relative to free-flow speed."""
    return compute_hourly_car_speeds(Feeds(spark, root).read("trips"))


def link_slowdowns(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report congestion periods on links with at least five observed hours."""
    return find_congestion_periods(Feeds(spark, root).read("trips"))


def link_turn_volumes(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report weighted turn volumes between consecutive links."""
    return compute_turn_volumes(read_trip_base(Feeds(spark, root)))


def select_link_flows(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report origin-destination flows for the 20 busiest links."""
    return compute_busiest_link_flows(read_trip_base(Feeds(spark, root)))


def od_route_choice(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the route count and most frequent route per geo unit pair and mode."""
    return summarize_route_choices(Feeds(spark, root).read("trips"))


def approx_speed_quantiles(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report approximate link speed quantiles by mode and hour."""
    return compute_speed_quantiles(Feeds(spark, root).read_spread("trips"))


def approx_busy_corridors(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report the most frequent sequences of three consecutive links."""
    return find_busy_corridors(Feeds(spark, root).read("trips"))
