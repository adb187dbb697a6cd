"""Predict a trip's destination from the agent's history, the origin and the start time.

The model is a lookup table of the most frequent destination for each context seen in training.
Prediction backs off to the most specific context present in the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import is_weekend, to_local_time
from tripmill.models.holdout import is_held_out
from tripmill.plans.trips import with_trip_zones
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed, create_scratch_dir

# Backoff order, from the most specific context to the empty one, which matches every trip.
CONTEXTS = (
    ("agent_id", "origin_sa2", "part_of_week"),
    ("agent_id", "origin_sa2"),
    ("agent_id", "part_of_week"),
    ("agent_id",),
    ("origin_sa2",),
    (),
)

_HOURS_PER_PART = 12


def get_trips_with_zones(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return distinct trips with a non-null agent, start time, origin SA2 and destination SA2."""
    trips_with_zones = with_trip_zones(trips, hierarchy, ["sa2"])
    return (
        trips_with_zones.select(
            "agent_id", "start_time", "origin_sa2", "destination_sa2"
        )
        .dropna()
        .distinct()
    )


def fit_destination_model(train_df: DataFrame) -> DataFrame:
    """Return the most frequent destination per ``context`` as ``predicted_sa2``, breaking ties by lowest code."""
    return (
        train_df.select(
            F.explode(_build_context_structs()).alias("context"), "destination_sa2"
        )
        .groupBy("context", "destination_sa2")
        .count()
        .groupBy("context")
        .agg(
            F.min(F.struct(-F.col("count"), "destination_sa2"))[
                "destination_sa2"
            ].alias("predicted_sa2")
        )
    )


def with_predicted_destination(trips: DataFrame, output_root: str) -> DataFrame:
    """Add ``predicted_sa2`` using the saved model. Rows must be distinct, with agent, start time and origin SA2.

    The empty context is fetched with a scalar subquery: it matches every trip, so it would be a skewed join key.
    """
    model = trips.sparkSession.read.parquet(_model_path(output_root))
    global_fallback = model.filter(
        "context.agent_id IS NULL AND context.origin_sa2 IS NULL"
    ).select("predicted_sa2")
    specific_contexts = F.slice(_build_context_structs(), 1, len(CONTEXTS) - 1)
    matched_level = F.when(F.col("predicted_sa2").isNotNull(), F.col("vagueness"))
    return (
        trips.select("*", F.posexplode(specific_contexts).alias("vagueness", "context"))
        .join(model, "context", "left")
        .groupBy(trips.columns)
        .agg(F.min_by("predicted_sa2", matched_level).alias("best"))
        .select(
            *trips.columns,
            F.coalesce("best", global_fallback.scalar()).alias("predicted_sa2"),
        )
    )


def train_destinations(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Train on all but the last week, save the model, and predict destinations for the last week's trips."""
    feeds = Feeds(spark, input_root)
    trips = feeds.read("trips")
    labelled_trips = checkpointed(
        get_trips_with_zones(trips, feeds.read("geo_hierarchy"))
    )
    in_test_set = is_held_out(trips)
    fit_destination_model(labelled_trips.filter(~in_test_set)).write.parquet(
        _model_path(output_root), "overwrite"
    )
    return with_predicted_destination(labelled_trips.filter(in_test_set), output_root)


def predict_destinations(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Predict destinations for newly delivered trips with the saved model, using only data known at trip start."""
    feeds = Feeds(spark, input_root)
    trips_with_zones = with_trip_zones(
        feeds.read("trips", days), feeds.read("geo_hierarchy"), ["sa2"], ["origin"]
    )
    trip_starts = (
        trips_with_zones.select("agent_id", "start_time", "origin_sa2")
        .dropna()
        .distinct()
    )
    return with_predicted_destination(trip_starts, output_root)


def next_destination_model(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the last week's trips with their predicted destination SA2."""
    return train_destinations(spark, root, create_scratch_dir(spark, "destinations"))


def _model_path(output_root: str) -> str:
    return f"{output_root}/models/destinations"


def _build_context_structs() -> Column:
    """Build an array of a trip's ``CONTEXTS`` as structs sharing one schema, with unused fields set to null."""
    local_start = to_local_time("start_time", F.substring("origin_sa2", 1, 1))
    fields = {
        "agent_id": F.col("agent_id"),
        "origin_sa2": F.col("origin_sa2"),
        "part_of_week": F.concat_ws(
            " ", is_weekend(local_start), F.floor(F.hour(local_start) / _HOURS_PER_PART)
        ),
    }
    return F.array(
        *(
            F.struct(
                *(
                    F.when(F.lit(name in context_fields), value).alias(name)
                    for name, value in fields.items()
                )
            )
            for context_fields in CONTEXTS
        )
    )
