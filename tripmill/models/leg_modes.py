"""Classify a leg's travel mode from its speed, length and shape, to impute or validate reported modes."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import routes
from tripmill.functions.clock import parse_timestamp, seconds_between
from tripmill.functions.geometry import great_circle_m, is_valid_position
from tripmill.functions.text import empty_to_null, normalise_label
from tripmill.models.holdout import is_held_out
from tripmill.operators.repeats import (
    CONTENT_KEY,
    with_content_key,
    deduplicate_by_content,
)
from tripmill.plans.legs import explode_legs
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpoint_with_metrics, create_scratch_dir

_NUMERIC_FEATURES = (
    "trip_legs",
    "metres",
    "seconds",
    "speed",
    "link_metres",
    "directness",
)
FEATURES = ("leg_no", *_NUMERIC_FEATURES)

# Sentinel for missing features; a decision tree can split it from all valid values.
_MISSING_VALUE = -1.0


def build_leg_features(trips: DataFrame) -> DataFrame:
    """Build ``known_mode`` and ``FEATURES`` for each routed leg of the deduplicated trips with a start time.

    To avoid label leakage, no feature uses a mode, link id or link class.
    """
    legs = explode_legs(
        with_content_key(trips.dropna(subset="start_time")),
        CONTENT_KEY,
        "agent_id",
        "start_time",
        F.size("links_info").alias("trip_legs"),
    )
    has_valid_endpoints = is_valid_position(
        "start_lon", "start_lat"
    ) & is_valid_position("end_lon", "end_lat")
    start = routes.route_start_text("route_taken")
    end = routes.route_end_text("route_taken")
    leg_metrics = deduplicate_by_content(
        legs.dropna(subset="route_taken"),
        "agent_id",
        "start_time",
        "leg_no",
        "trip_legs",
        empty_to_null(normalise_label("mode")).alias("known_mode"),
        routes.route_metres("route_taken").alias("metres"),
        seconds_between(parse_timestamp(start), parse_timestamp(end)).alias("seconds"),
        F.size(routes.split_route("route_taken")).alias("sublegs"),
        F.when(
            has_valid_endpoints,
            great_circle_m("start_lon", "start_lat", "end_lon", "end_lat"),
        ).alias("direct"),
    )
    ratios = {
        "speed": F.try_divide("metres", "seconds"),
        "link_metres": F.try_divide("metres", "sublegs"),
        "directness": F.try_divide("direct", "metres"),
    }
    return (
        leg_metrics.withColumns(ratios)
        .drop("sublegs", "direct")
        .fillna(_MISSING_VALUE, FEATURES)
    )


def fit_mode_model(labelled_legs: DataFrame) -> PipelineModel:
    """Fit a decision tree pipeline on legs with a known mode. The model adds ``predicted_mode``."""
    label_indexer = StringIndexer(
        inputCol="known_mode", outputCol="label", handleInvalid="keep"
    ).fit(labelled_legs)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeClassifier(maxDepth=8, maxBins=64, minInstancesPerNode=5, seed=1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_mode",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(labelled_legs))


def train_leg_modes(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Train with the last week held out, save the model, and predict the mode of every leg.

    If there are no training examples, no model is saved and the predictions are null.
    """
    trips = Feeds(spark, input_root).read("trips")
    is_training_row = F.expr("NOT held_out AND known_mode IS NOT NULL")
    features, (training_count,) = checkpoint_with_metrics(
        build_leg_features(trips).withColumn("held_out", is_held_out(trips)),
        F.count_if(is_training_row),
    )
    if not training_count:
        return features.drop(*_NUMERIC_FEATURES).withColumn(
            "predicted_mode", F.lit(None).cast("string")
        )
    model = fit_mode_model(features.filter(is_training_row))
    model.write().overwrite().save(_model_path(output_root))
    return _predict_modes(model, features)


def predict_leg_modes(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Predict leg modes for later feed deliveries using the saved model."""
    features = build_leg_features(Feeds(spark, input_root).read("trips", days))
    return _predict_modes(PipelineModel.load(_model_path(output_root)), features)


def leg_mode_classifier(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each leg's reported mode and the mode predicted from its speed, length and shape."""
    return train_leg_modes(spark, root, create_scratch_dir(spark, "leg-modes"))


def _model_path(output_root: str) -> str:
    return f"{output_root}/models/leg_modes"


def _predict_modes(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        *features.drop(*_NUMERIC_FEATURES).columns, "predicted_mode"
    )
