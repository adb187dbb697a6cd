"""Trip duration model for imputing missing or invalid end times."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import is_weekend, to_local_time
from tripmill.functions.numbers import is_finite_positive
from tripmill.functions.text import normalise_label
from tripmill.models.holdout import is_held_out
from tripmill.operators.repeats import with_content_key, deduplicate_by_content
from tripmill.plans.trips import trip_seconds, with_trip_zones
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpoint_with_metrics, create_scratch_dir

_CATEGORICAL_FEATURES = ("mode_and_length", "mode_and_legs", "time_of_week", "region")
_MAX_LOG_SECONDS = 20.0
_ASSUMED_METRES_PER_SECOND = 8.0


def build_trip_features(trips: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Build features and the ``actual_seconds`` target for each distinct trip with a start time and valid distance."""
    valid_trips = trips.filter(
        F.col("start_time").isNotNull() & is_finite_positive("distance")
    )
    trips_with_zones = with_trip_zones(
        with_content_key(valid_trips), hierarchy, ["state", "gcc"], ["origin"]
    )
    mode = normalise_label("dominant_mode")
    local_start = to_local_time("start_time", "origin_state")
    category_parts = (
        (mode, F.floor(F.log2("distance"))),
        (mode, F.least(F.size("list_of_modes"), F.lit(6))),
        (is_weekend(local_start), F.hour(local_start)),
        (F.col("origin_gcc"),),
    )
    return deduplicate_by_content(
        trips_with_zones,
        "agent_id",
        "start_time",
        "distance",
        trip_seconds().alias("actual_seconds"),
        F.ln("distance").alias("log_distance"),
        *(
            F.concat_ws(" ", F.lit("class"), *parts).alias(name)
            for name, parts in zip(_CATEGORICAL_FEATURES, category_parts)
        ),
    )


def fit_duration_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log seconds, solved in one pass with the normal equations.

    The log scale makes effects multiplicative, keeps predictions positive, and limits the impact of outlier end times.
    """
    indexed_cols = [f"{name}_number" for name in _CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES,
            outputCols=indexed_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=indexed_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=["log_distance", *one_hot_cols], outputCol="features"
        ),
        LinearRegression(regParam=1e-3, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.ln("actual_seconds"))
    )


def train_trip_durations(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Train on all but the last week, save the model, and add ``predicted_seconds`` to every trip.

    If there are no training examples, no model is saved and predictions fall back to a constant speed.
    """
    feeds = Feeds(spark, input_root)
    trips = feeds.read("trips")
    in_train_set = F.expr("NOT held_out AND actual_seconds IS NOT NULL")
    features, (n_examples,) = checkpoint_with_metrics(
        build_trip_features(trips, feeds.read("geo_hierarchy")).withColumn(
            "held_out", is_held_out(trips)
        ),
        F.count_if(in_train_set),
    )
    if not n_examples:
        fallback_seconds = F.greatest(
            F.col("distance") / _ASSUMED_METRES_PER_SECOND, F.lit(1.0)
        )
        return features.drop("log_distance", *_CATEGORICAL_FEATURES).withColumn(
            "predicted_seconds", fallback_seconds
        )
    model = fit_duration_model(features.filter(in_train_set))
    model.write().overwrite().save(_model_path(output_root))
    return _predict_durations(model, features)


def predict_trip_durations(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Predict durations for newly delivered trips with the saved model."""
    feeds = Feeds(spark, input_root)
    features = build_trip_features(
        feeds.read("trips", days), feeds.read("geo_hierarchy")
    )
    return _predict_durations(PipelineModel.load(_model_path(output_root)), features)


def trip_duration_model(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return each trip's actual duration and the duration predicted from distance, mode, region and time."""
    return train_trip_durations(
        spark, root, create_scratch_dir(spark, "trip-durations")
    )


def _model_path(output_root: str) -> str:
    return f"{output_root}/models/trip_durations"


def _predict_durations(model: PipelineModel, features: DataFrame) -> DataFrame:
    predicted_seconds = F.exp(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_SECONDS))
    )
    passthrough_cols = features.drop("log_distance", *_CATEGORICAL_FEATURES).columns
    return model.transform(features).select(
        *passthrough_cols, predicted_seconds.alias("predicted_seconds")
    )
