"""Data quality checks for the input feeds, and the resulting attrition in the trip base."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.clock import exact_seconds_between
from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.numbers import (
    parse_double,
    is_finite_non_negative,
    is_finite_positive,
    parse_int,
)
from tripmill.functions.text import empty_to_null, is_non_empty
from tripmill.operators.hot_keys import splittable_join
from tripmill.operators.repeats import CONTENT_KEY, with_content_key
from tripmill.operators.totals import share_of
from tripmill.plans.legs import explode_legs, build_zone_index
from tripmill.plans.stays import NEAR_HOME_COLUMN
from tripmill.plans.trips import (
    AGENT_DAY_KEYS,
    HOME_STATE,
    is_late,
    is_multi_leg,
    touches_state,
    with_trip_zones,
)
from tripmill.sources.feeds import Feeds, InputRoot

TRIP_ERROR_FLAGS = (
    "no_agent",
    "bad_times",
    "unknown_unit",
    "bad_distance",
    "no_legs",
    "mode_mismatch",
)
STAY_ERROR_FLAGS = (
    "no_agent",
    "unknown_home",
    "bad_weight",
    "bad_times",
    "bad_duration",
    "bad_flag",
)

_DURATION_TOLERANCE_SECONDS = 60
_NEAR_HOME_METRES = 1000


def _fails_check(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def _array_size_or_zero(array_col: Column | str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0))


def with_trip_error_flags(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add a boolean column for each flag in ``TRIP_ERROR_FLAGS``."""
    known_units = hierarchy.withColumn("known", F.lit(True))
    return (
        with_trip_zones(trips, known_units, ["known"])
        .withColumns(
            {
                "no_agent": ~is_non_empty("agent_id"),
                "bad_times": _fails_check(F.col("end_time") >= F.col("start_time")),
                "unknown_unit": _fails_check(
                    F.col("origin_known") & F.col("destination_known")
                ),
                "bad_distance": _fails_check(is_finite_non_negative("distance")),
                "no_legs": _array_size_or_zero("links_info") == 0,
                "mode_mismatch": _array_size_or_zero("list_of_modes")
                != _array_size_or_zero("links_info"),
            }
        )
        .drop("origin_known", "destination_known")
    )


def with_stay_error_flags(stays: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add a boolean column for each flag in ``STAY_ERROR_FLAGS``."""
    known_zones = hierarchy.select(F.col("sa2").alias("_known")).distinct()
    duration_minutes = F.col("stay_dur_mins")
    duration_error = F.abs(
        exact_seconds_between("in_time_local", "out_time_local")
        - duration_minutes * 60.0
    )
    is_near_home = F.col("distance_from_home") <= _NEAR_HOME_METRES
    return (
        stays.join(known_zones, F.col("home_sa2") == F.col("_known"), "left")
        .withColumns(
            {
                "no_agent": ~is_non_empty("agent_id"),
                "unknown_home": F.col("_known").isNull(),
                "bad_weight": _fails_check(parse_double("w") >= 1),
                "bad_times": _fails_check(
                    F.col("out_time_local") >= F.col("in_time_local")
                ),
                "bad_duration": _fails_check(duration_minutes >= 0)
                | F.coalesce(
                    duration_error > _DURATION_TOLERANCE_SECONDS, F.lit(False)
                ),
                "bad_flag": _fails_check(F.col(NEAR_HOME_COLUMN) == is_near_home),
            }
        )
        .drop("_known")
    )


def get_invalid_rows(flagged_rows: DataFrame, error_flags: Sequence[str]) -> DataFrame:
    """Return rows with any error flag set, replacing the flags with a ``faults`` array of error names."""
    error_names = F.array_compact(
        F.array(*(F.when(F.col(flag), flag) for flag in error_flags))
    )
    return (
        flagged_rows.filter(F.greatest(*error_flags))
        .withColumn("faults", error_names)
        .drop(*error_flags)
    )


def _count_daily_errors(
    flagged_rows: DataFrame, error_flags: Sequence[str], *info_flags: str
) -> DataFrame:
    record_counts = flagged_rows.groupBy(
        "file_date", CONTENT_KEY, *error_flags, *info_flags
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return record_counts.groupBy("file_date").agg(
        F.sum("count").alias("rows_read"),
        *(count_rows_where(F.col(flag)).alias(flag) for flag in error_flags),
        count_rows_where(~F.greatest(*error_flags)).alias("clean"),
        F.sum(F.col("count") - 1).alias("repeats"),
        *(
            count_rows_where(F.col(info_flag)).alias(info_flag)
            for info_flag in info_flags
        ),
    )


def count_trip_errors(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count trips with each error, plus valid, duplicate and late-arriving trips, per file date."""
    flagged_trips = with_trip_error_flags(
        with_content_key(trips), hierarchy
    ).withColumn("late", is_late())
    return _count_daily_errors(flagged_trips, TRIP_ERROR_FLAGS, "late")


def count_stay_errors(stays: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count stays with each error, plus valid and duplicate stays, per file date."""
    return _count_daily_errors(
        with_stay_error_flags(with_content_key(stays), hierarchy), STAY_ERROR_FLAGS
    )


def with_route_status(legs: DataFrame) -> DataFrame:
    """Add a ``status`` column with each leg's first route validation error, or ``ok`` if none."""

    def extract_timestamps(tokens: Column) -> Column:
        return F.array(
            routes.Subleg(tokens).enter_time, routes.Subleg(tokens).exit_time
        )

    timestamps = F.col("_times")
    status = (
        F.when(~is_non_empty("route_taken"), "no_route")
        .when(
            F.exists(
                "_sublegs", lambda tokens: F.size(tokens) != routes.TOKENS_PER_SUBLEG
            ),
            "token_count",
        )
        .when(F.exists(timestamps, lambda ts: ts.isNull()), "bad_time")
        .when(
            F.exists(
                "_sublegs",
                lambda tokens: _fails_check(routes.Subleg(tokens).metres >= 0),
            ),
            "bad_distance",
        )
        .when(F.sort_array(timestamps) != timestamps, "time_order")
        .otherwise("ok")
    )
    return (
        legs.withColumn("_sublegs", routes.route_tokens("route_taken"))
        .withColumn("_times", F.flatten(F.transform("_sublegs", extract_timestamps)))
        .select(*legs.columns, evaluate_once(status=status))
    )


def validate_routes(trips: DataFrame) -> DataFrame:
    """Return every input leg with its trip keys, leg number, route and validation ``status``."""
    trip_keys = ("file_date", "agent_id", "start_time")
    return with_route_status(
        explode_legs(trips, *trip_keys).select(*trip_keys, "leg_no", "route_taken")
    )


def count_route_statuses(trips: DataFrame, invalid_legs: DataFrame) -> DataFrame:
    """Count legs by file date and route status, with each status's share of the daily total.

    The ``ok`` count is the total minus the invalid legs, which avoids reading the routes again.
    """
    leg_counts = trips.select(
        "file_date",
        F.lit("ok").alias("status"),
        _array_size_or_zero("links_info.mode").alias("legs"),
    )
    adjustments = invalid_legs.selectExpr(
        "file_date", "stack(2, status, 1, 'ok', -1) AS (status, legs)"
    )
    return (
        leg_counts.unionByName(adjustments)
        .groupBy("file_date", "status")
        .agg(F.sum("legs").alias("legs"))
        .filter(F.col("legs") > 0)
        .withColumn("share", share_of("legs", "file_date"))
    )


def validate_weights(weights: DataFrame) -> DataFrame:
    """Parse each weight row and add a ``status`` indicating how it would affect the agent's trips.

    Duplicate and conflicting rows are detected with an aggregate and a join. A window would cause
    skew by sending all rows for a shared ID to one task. The lookup side of the join contains only
    agent-days with multiple positive weights.
    """
    parsed_weights = weights.select(
        "file_date",
        empty_to_null("agent_id").alias("agent_id"),
        empty_to_null("weight").alias("weight_text"),
        parse_int("weight").alias("weight"),
    )
    weight = F.col("weight")
    duplicate_keys = (
        parsed_weights.filter(weight > 0)
        .groupBy(AGENT_DAY_KEYS)
        .agg(
            F.count("*").alias("rows"), (F.min(weight) != F.max(weight)).alias("differ")
        )
        .filter(F.col("rows") > 1)
    )
    status = (
        F.when(F.col("agent_id").isNull(), "no_agent")
        .when(weight.isNull(), "unreadable")
        .when(weight == 0, "zero")
        .when(weight < 0, "negative")
        .when(F.col("differ"), "conflict")
        .when(~F.col("differ"), "repeated")
        .otherwise("ok")
    )
    joined_weights = splittable_join(
        parsed_weights, duplicate_keys, AGENT_DAY_KEYS, "left"
    )
    return joined_weights.select(*parsed_weights.columns, status.alias("status"))


def compute_trip_attrition(
    trips: DataFrame, weights: DataFrame, hierarchy: DataFrame, state: str = HOME_STATE
) -> DataFrame:
    """Count dropped trips by reason, and trip base rows produced by retained trips, per file date.

    Both feeds are pre-aggregated to one row per agent-day before the join.
    """
    trip_counts = (
        with_trip_zones(trips, hierarchy, ["state"])
        .groupBy(AGENT_DAY_KEYS)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(touches_state(state)).alias("inside"),
            F.count_if(touches_state(state) & is_multi_leg()).alias("multi_leg"),
        )
    )
    weight_counts = weights.groupBy(AGENT_DAY_KEYS).agg(
        F.count_if(parse_int("weight") != 0).alias("usable")
    )
    total_trips, in_state_trips, multi_leg_trips, usable_weights = map(
        F.col, ("trips", "inside", "multi_leg", "usable")
    )
    metrics = {
        "trips_read": total_trips,
        "no_weight_row": F.when(usable_weights.isNull(), total_trips),
        "unusable_weight": F.when(usable_weights == 0, total_trips),
        "outside_state": F.when(usable_weights > 0, total_trips - in_state_trips),
        "kept": F.when(usable_weights > 0, in_state_trips),
        "base_rows": in_state_trips * usable_weights,
        "single_leg_rows": (in_state_trips - multi_leg_trips) * usable_weights,
        "multi_leg_rows": multi_leg_trips * usable_weights,
    }
    return (
        trip_counts.join(weight_counts, AGENT_DAY_KEYS, "left")
        .groupBy("file_date")
        .agg(
            *(
                F.zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def reconcile_routes(trips: DataFrame) -> DataFrame:
    """Compare each trip's reported distance and links with its parsed routes. Requires no shuffle."""
    sublegs_by_leg = F.transform(
        F.array_compact("links_info.route_taken"),
        lambda route: routes.route_tokens(route),
    )
    trip_cols = ("file_date", "agent_id", "start_time", "distance")
    reported_links = F.coalesce("list_of_links", F.array())
    return (
        trips.withColumn("_sublegs", F.coalesce(F.flatten(sublegs_by_leg), F.array()))
        .withColumn("_lengths", routes.extract_lengths("_sublegs"))
        .withColumn("route_distance", routes.total_length("_lengths"))
        .select(
            *trip_cols,
            F.size("_sublegs").alias("sublegs"),
            F.size(F.filter("_lengths", lambda metres: metres.isNull())).alias(
                "unread_sublegs"
            ),
            "route_distance",
            F.when(
                is_finite_positive("distance"), F.expr("route_distance / distance")
            ).alias("ratio"),
            (routes.extract_links("_sublegs") == reported_links).alias("links_agree"),
        )
    )


def compare_origin_zones(
    trips: DataFrame, hierarchy: DataFrame, sa4_zones: DataFrame
) -> DataFrame:
    """Count trips by the SA4 of their start geo unit and the SA4 polygon containing their start point."""
    first_leg = F.get("links_info", 0)
    origins = with_trip_zones(trips, hierarchy, ["sa4"], ["origin"]).select(
        F.col("origin_sa4").alias("lookup_sa4"),
        first_leg["start_lon"].alias("lon"),
        first_leg["start_lat"].alias("lat"),
    )
    return (
        build_zone_index(sa4_zones, "sa4")
        .with_zones(origins, "lon", "lat", "zones")
        .groupBy("lookup_sa4", F.array_min("zones.sa4").alias("outline_sa4"))
        .agg(F.count("*").alias("trip_count"))
        .withColumn("agree", ~_fails_check(F.col("lookup_sa4") == F.col("outline_sa4")))
    )


def trip_attrition(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report how many input trips are dropped, retained or duplicated by join fan-out."""
    feeds = Feeds(spark, root)
    return compute_trip_attrition(
        *map(feeds.read, ("trips", "agent_weights", "geo_hierarchy"))
    )


def trip_route_reconciliation(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Reconcile each trip's distance and link list with its leg routes."""
    return reconcile_routes(Feeds(spark, root).read("trips"))


def zone_assignment_agreement(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Report how often geo unit lookup and point-in-polygon matching assign the same origin SA4."""
    feeds = Feeds(spark, root)
    return compare_origin_zones(
        *map(feeds.read, ("trips", "geo_hierarchy", "sa4_zones"))
    )
