"""Traveller segmentation: cluster agents by their mode shares."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.text import normalise_label
from tripmill.operators.repeats import deduplicate_by_content
from tripmill.operators.tasks import run_concurrently
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    create_scratch_dir,
)

MODES = ("WALK", "CYCLE", "CAR", "BUS", "TRAIN", "TRAM")
SHARE_COLUMNS = tuple(f"{mode.lower()}_share" for mode in MODES)
NUM_SEGMENTS = 5

_NUM_INITIALIZATIONS = 3


def build_mode_profiles(trips: DataFrame) -> DataFrame:
    """Compute each agent's trip count and mode shares over deduplicated trips with a known mode."""
    mode = normalise_label("dominant_mode")
    valid_trips = trips.filter(F.col("agent_id").isNotNull() & mode.isin(*MODES))
    return (
        deduplicate_by_content(valid_trips, "agent_id", mode.alias("mode"))
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("trip_count"),
            *(
                (F.count_if(F.col("mode") == mode_name) / F.count("*")).alias(share_col)
                for mode_name, share_col in zip(MODES, SHARE_COLUMNS)
            ),
        )
    )


def fit_segments(profiles: DataFrame) -> KMeansModel:
    """Fit k-means on distinct profiles weighted by agent count, returning the best of several initializations."""
    weighted_profiles = checkpointed(
        _with_features(profiles.groupBy(*SHARE_COLUMNS).count())
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_SEGMENTS, weightCol="count", maxIter=100, tol=1e-3, seed=seed
        ).fit(weighted_profiles)

    models = run_concurrently(profiles.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    return min(models, key=lambda model: model.summary.trainingCost)


def train_segments(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Assign each agent to a segment, and write each segment's centroid and size."""
    trips = Feeds(spark, input_root).read("trips")
    profiles, (agent_count,) = checkpoint_with_metrics(
        build_mode_profiles(trips), F.count("*")
    )
    if not agent_count:
        return profiles.withColumn("segment", F.lit(None).cast("int"))
    predictions = fit_segments(profiles).transform(_with_features(profiles))
    agents = predictions.select(*profiles.columns, F.col("prediction").alias("segment"))
    centroids = agents.groupBy("segment").agg(
        F.count("*").alias("agents"),
        *(F.avg(share_col).alias(share_col) for share_col in SHARE_COLUMNS),
    )
    centroids.write.parquet(f"{output_root}/models/segments", "overwrite")
    return agents


def agent_mode_segments(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Compute each agent's mode shares and assign the agent to one of five traveller segments."""
    return train_segments(spark, root, create_scratch_dir(spark, "segments"))


def _with_features(profiles: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        profiles
    )
