"""One-week forecast of daily trips per origin SA4, backtested on the latest week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import is_weekend
from tripmill.models.holdout import TEST_DAYS, get_first_test_day
from tripmill.plans.trips import local_date, read_monthly_trips
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import checkpointed, create_scratch_dir

# Half-life of the exponential decay that weights past days by recency.
_HALF_LIFE_DAYS = 28

# Weight of a zone's weekday or weekend share when blended with its share across all days.
_DAY_TYPE_WEIGHT = 0.7


def aggregate_daily_demand(monthly_trips: DataFrame) -> DataFrame:
    """Sum weighted ``trips`` per origin SA4 and local date."""
    valid_trips = monthly_trips.filter(F.col("weight") > 0).dropna(
        subset=["origin_sa4", "date"]
    )
    return valid_trips.groupBy("origin_sa4", "date").agg(F.sum("weight").alias("trips"))


def forecast_week(demand: DataFrame, first_day: Column) -> DataFrame:
    """Forecast seven days per zone from demand before ``first_day``, returning forecasts alongside actuals.

    Each forecast is the median daily total across all zones for the day type (weekday or weekend), times
    the zone's share for that day type. Unlike a seasonal naive forecast that repeats last week, this pooling
    averages out the noise that one heavily weighted agent adds to a zone's daily total.
    """
    date, trips = F.col("date"), F.col("trips")
    history = demand.filter(date < first_day)
    decayed_trips = trips * F.pow(0.5, F.datediff(first_day, date) / _HALF_LIFE_DAYS)
    day_types = {
        "weekday": ~is_weekend(date),
        "weekend": is_weekend(date),
        "any": F.lit(True),
    }

    daily_totals = history.groupBy("date").agg(
        F.sum(trips).alias("trips"), F.sum(decayed_trips).alias("recent")
    )
    global_stats = daily_totals.agg(
        *(
            F.median(F.when(condition, trips)).alias(f"{name}_day")
            for name, condition in day_types.items()
        ),
        *(
            F.sum(F.when(condition, F.col("recent"))).alias(f"{name}_sum")
            for name, condition in day_types.items()
        ),
    ).first()
    zone_shares = history.groupBy("origin_sa4").agg(
        *(
            F.try_divide(
                F.sum(F.when(condition, decayed_trips).otherwise(0.0)),
                F.lit(global_stats[f"{name}_sum"]),
            ).alias(name)
            for name, condition in day_types.items()
        )
    )

    def estimate_trips(day_type: str) -> Column:
        share = _DAY_TYPE_WEIGHT * F.coalesce(day_type, "any") + (
            1 - _DAY_TYPE_WEIGHT
        ) * F.col("any")
        return F.zeroifnull(share) * (
            global_stats[f"{day_type}_day"] or global_stats["any_day"] or 0.0
        )

    forecast = F.when(is_weekend(date), estimate_trips("weekend")).otherwise(
        estimate_trips("weekday")
    )
    actuals = demand.withColumnRenamed("trips", "actual_trips")
    naive_baseline = demand.select(
        "origin_sa4",
        F.date_add(date, 7).alias("date"),
        trips.alias("week_before_trips"),
    )
    return (
        zone_shares.withColumn(
            "date",
            F.explode(F.sequence(first_day, F.date_add(first_day, TEST_DAYS - 1))),
        )
        .join(actuals, ["origin_sa4", "date"], "left")
        .join(naive_baseline, ["origin_sa4", "date"], "left")
        .select(
            "origin_sa4",
            date,
            *(
                F.zeroifnull(name).alias(name)
                for name in ("actual_trips", "week_before_trips")
            ),
            forecast.alias("forecast_trips"),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the seasonal naive (previous week) baseline."""
    return forecast.agg(
        F.sum("actual_trips").alias("actual_trips"),
        F.sum(F.expr("abs(forecast_trips - actual_trips)")).alias("forecast_error"),
        F.sum(F.expr("abs(week_before_trips - actual_trips)")).alias(
            "week_before_error"
        ),
    )


def forecast_zone_demand(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Forecast the latest week from earlier days, and save the forecast and baseline errors."""
    feeds = Feeds(spark, input_root)
    first_day = get_first_test_day(feeds.read("trips"))
    demand = checkpointed(
        aggregate_daily_demand(read_monthly_trips(feeds, "origin_sa4", local_date()))
    )
    forecast = checkpointed(forecast_week(demand, first_day))
    compute_forecast_errors(forecast).write.parquet(
        f"{output_root}/models/demand_errors", "overwrite"
    )
    return forecast


def zone_demand_forecast(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Return actual, previous-week and forecast daily trips per origin SA4 for the latest week."""
    return forecast_zone_demand(spark, root, create_scratch_dir(spark, "forecast"))
