"""Weighted statistics, where a row's weight is the number of people it represents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.hot_keys import splittable_join
from tripmill.operators.ranges import explode_range

_BANDS_PER_DOUBLING = 256


def weighted_mean(value: Column, weight_col: str = "weight") -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values, or null if there are none."""
    return F.sum(value * F.col(weight_col)) / F.sum(
        F.when(value.isNotNull(), F.col(weight_col))
    )


def replicate_rows(df: DataFrame, weight_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``weight_col`` times, numbering the copies from 1. Rows with a weight below 1 are dropped."""
    return explode_range(df, index_col, F.lit(1), F.col(weight_col))


def weighted_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact statistics of an integer column, using ``weight_col`` as a frequency weight.

    Returns the keys, ``rows`` and ``weight`` over all rows, plus ``total``, ``mean`` and each named
    percentile over the non-null values. A percentile is the smallest value whose cumulative weight
    reaches that share of the total. Weights must be positive. The window runs over a histogram, whose
    size depends on the value range (minutes, seconds) rather than the row count.
    """
    histogram = df.groupBy(*keys, F.col(value_col).alias("_value")).agg(
        F.count("*").alias("_rows"), F.sum(weight_col).alias("_weight")
    )
    non_null_weight = F.when(F.col("_value").isNotNull(), F.col("_weight"))
    cumulative = histogram.withColumns(
        _cumulative_and_total_weights(non_null_weight, keys, "_value")
    )
    weighted_sum = F.sum(F.col("_value") * F.col("_weight"))
    return cumulative.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_weight").alias("weight"),
        weighted_sum.alias("total"),
        (weighted_sum / F.sum(non_null_weight)).alias("mean"),
        *(
            F.min(
                F.when(_reaches_percentile(F.col("_running"), percent), F.col("_value"))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's value at ascending rank ceil(n * percent / 100). Values must be positive reals.

    Real values may all be distinct, so this avoids sorting entire groups. A histogram over narrow
    logarithmic bands locates the band containing the rank, and only its distinct values are sorted.
    The ``count`` column holds each row's frequency. Keys must not be null.
    """
    banded = df.withColumn("_band", F.floor(F.log2(value_col) * _BANDS_PER_DOUBLING))
    count_below = F.col("_running") - F.col("count")
    target_bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumns(_cumulative_and_total_weights(F.col("count"), keys, "_band"))
        .filter(
            _reaches_percentile(F.col("_running"), percent)
            & ~_reaches_percentile(count_below, percent)
        )
        .select(*keys, "_band", "_total", count_below.alias("_below"))
    )
    value_counts = (
        splittable_join(banded, target_bands, [*keys, "_band"])
        .groupBy(*keys, value_col, "_total", "_below")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.col("_below") + F.sum("count").over(
        Window.partitionBy(*keys).orderBy(value_col)
    )
    return (
        value_counts.withColumn("_rank", rank)
        .filter(_reaches_percentile(F.col("_rank"), percent))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(value_col))
    )


def _cumulative_and_total_weights(
    weight: Column, keys: Sequence[str], order_col: str
) -> dict[str, Column]:
    running_window = Window.partitionBy(*keys).orderBy(order_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "_running": F.sum(weight).over(running_window),
        "_total": F.sum(weight).over(full_window),
    }


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= F.col("_total") * percent
