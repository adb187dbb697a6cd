"""Gravity model of the SA3 origin-destination matrix: flows grow with both zones' size and decay with distance."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite_positive
from tripmill.operators.weighting import weighted_mean
from tripmill.plans.trips import read_trip_base, weighted_trips
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed, create_scratch_dir

COEFFICIENTS = (
    "intercept",
    "origin_exponent",
    "destination_exponent",
    "distance_exponent",
)

_PREDICTORS = ("origin_trips", "destination_trips", "mean_km")

# Rounding tolerance: the log predictors' covariance matrix is treated as singular if an eigenvalue is below this.
_MIN_VARIANCE = 1e-12


def aggregate_sa3_flows(trip_base: DataFrame) -> DataFrame:
    """Aggregate weighted trips and mean distance between different SA3s, with origin and destination totals."""
    od_cols = ("origin_sa3", "destination_sa3")
    interzonal_trips = trip_base.filter(
        is_finite_positive("distance") & F.expr("origin_sa3 <> destination_sa3")
    )
    zone_totals = (
        F.sum("weighted_trips").over(Window.partitionBy(zone_col))
        for zone_col in od_cols
    )
    return (
        weighted_trips(interzonal_trips, *od_cols, "distance")
        .groupBy(*od_cols)
        .agg(
            F.sum("weight").alias("weighted_trips"),
            weighted_mean(F.col("distance") / 1000).alias("mean_km"),
        )
        .withColumns(dict(zip(_PREDICTORS, zone_totals)))
    )


def fit_gravity(flows: DataFrame) -> dict[str, float | None]:
    """Fit ``COEFFICIENTS`` by least squares on the log scale. All are ``None`` if there is no unique solution.

    Spark aggregates the flows to the means and covariances of the four log variables, which are sufficient for the fit.
    """
    log_cols = [F.ln(name) for name in (*_PREDICTORS, "weighted_trips")]
    moments = flows.agg(
        *map(F.avg, log_cols),
        *(F.covar_pop(a, b) for a, b in product(log_cols, log_cols)),
    ).first()
    means = np.array(moments[:4], float)
    covariances = np.array(moments[4:], float).reshape(4, 4)
    if (
        np.isnan(means).any()
        or np.linalg.eigvalsh(covariances[:3, :3])[0] < _MIN_VARIANCE
    ):
        return dict.fromkeys(COEFFICIENTS)
    exponents = np.linalg.solve(covariances[:3, :3], covariances[:3, 3])
    return dict(
        zip(COEFFICIENTS, map(float, (means[3] - exponents @ means[:3], *exponents)))
    )


def train_gravity(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Fit the gravity model, save its four coefficients, and return the fitted flow for each SA3 pair."""
    flows = checkpointed(aggregate_sa3_flows(read_trip_base(Feeds(spark, input_root))))
    coef_cols = [
        F.lit(value).cast("double").alias(name)
        for name, value in fit_gravity(flows).items()
    ]
    spark.range(1, numPartitions=1).select(coef_cols).write.parquet(
        f"{output_root}/models/gravity", "overwrite"
    )
    log_fitted = coef_cols[0] + sum(
        exponent * F.ln(name) for exponent, name in zip(coef_cols[1:], _PREDICTORS)
    )
    return flows.select(
        *flows.drop(*_PREDICTORS[:2]).columns,
        F.exp(log_fitted).alias("fitted_trips"),
        coef_cols[-1],
    )


def od_gravity_model(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return the observed and fitted flow for each SA3 pair, with the distance decay exponent."""
    return train_gravity(spark, root, create_scratch_dir(spark, "gravity"))
