"""Streaming jobs that incrementally update the trip base, the monthly extract and agent journeys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.fingerprint import fingerprint
from tripmill.operators.sequences import merge_intervals
from tripmill.plans.trips import (
    HOME_STATE,
    deduplicate_monthly_trips,
    select_extract_columns,
    build_keyed_trip_base,
    filter_trips_by_state,
    filter_usable_weights,
    join_trip_weights,
)
from tripmill.sources.feeds import InputRoot
from tripmill.sources.scratch import cached
from tripmill.streaming.runner import StreamJob, replay

MAX_JOURNEY_GAP_SECONDS = 30 * 60


class BaseTripStream(StreamJob):
    """Build the trip base by joining the trip and weight streams, regardless of arrival order.

    Any trip may still match a later weight, so a stream-stream join would keep every trip in the state
    store indefinitely. Instead, both sides are stored in Parquet partitioned by day, and each batch appends
    only the new matches: new trips joined to all weights so far, and earlier trips joined to new weights.
    """

    name = "stream_base_trips"

    def partition(self) -> Column:
        return F.col("file_date")

    def stream(self) -> DataFrame:
        trips = self.arriving("trips").withColumn("is_trip", F.lit(True))
        weights = filter_usable_weights(self.arriving("agent_weights")).withColumn(
            "is_trip", F.lit(False)
        )
        return trips.unionByName(weights, allowMissingColumns=True).dropna(
            subset="agent_id"
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        trips_table = self.stored_table("seen_trips", self.partition())
        weights_table = self.stored_table("seen_weights", self.partition())
        trips = batch_df.filter("is_trip").drop("is_trip", "weight")
        trips = filter_trips_by_state(
            trips, self.feeds.read("geo_hierarchy"), HOME_STATE
        )
        weights = batch_df.filter("NOT is_trip").select(
            "agent_id", "file_date", "weight"
        )
        trips, trip_days = trips_table.append(version, trips)
        weights, weight_days = weights_table.append(version, weights)

        earlier_trips = trips_table.stored(trips.schema, weight_days, before=version)
        all_weights = weights_table.stored(
            weights.schema, trip_days, before=version + 1
        )
        weighted_trips = join_trip_weights(trips, all_weights).unionByName(
            join_trip_weights(earlier_trips, weights)
        )
        self.table.append(version, weighted_trips)


class MonthlyTripStream(StreamJob):
    """Append new trips to the monthly extract, deduplicating within each month.

    Each stored row includes ``row_key``, a fingerprint of its base row. Each batch is anti-joined
    on that key, reading only that column from the affected months.
    """

    name = "stream_monthly_trips"

    def partition(self) -> Column:
        return F.col("period")

    def stream(self) -> DataFrame:
        return self.arriving("trips")

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_days = self.days_in(batch_df)
        weights = self.feeds.read("agent_weights", batch_days)
        base_trips = build_keyed_trip_base(
            batch_df, weights, self.feeds.read("geo_hierarchy")
        )
        deduped_df = deduplicate_monthly_trips(base_trips)
        keyed_df = deduped_df.select(
            *select_extract_columns(deduped_df).columns,
            fingerprint(deduped_df, deduped_df.columns).alias("row_key")
        )
        affected_months = {day[:6] for day in batch_days}
        existing_keys = self.table.stored(
            keyed_df.select("row_key").schema, affected_months, before=version
        )
        self.table.append(version, keyed_df.join(existing_keys, "row_key", "left_anti"))


class JourneyStream(StreamJob):
    """Sessionize each agent's trips into journeys, merging journeys when a late trip closes the gap between them.

    Journeys are partitioned by end date, and the commit metadata records the date range each partition
    covers. Each batch uses those ranges to prune partitions, merges only the affected journeys, and
    rewrites only the partitions that contain them.
    """

    name = "stream_agent_journeys"

    def partition(self) -> Column:
        return F.col("journey_end").cast("date")

    def stream(self) -> DataFrame:
        trips = self.arriving("trips").select("agent_id", "start_time", "end_time")
        return trips.dropna().filter(F.col("end_time") >= F.col("start_time"))

    def store(self, batch_df: DataFrame, version: int) -> None:
        trips_table = self.stored_table(
            "seen_trips", (F.col("start_time") - _max_gap_interval()).cast("date")
        )
        existing_trips = trips_table.stored(
            batch_df.schema,
            trips_table.partitions_of(batch_df, before=version),
            before=version,
        )
        new_trips = batch_df.distinct().join(
            existing_trips, batch_df.columns, "left_anti"
        )
        new_trips = trips_table.append(version, new_trips, scattered=True).rows

        new_journeys = new_trips.toDF(
            "agent_id", "journey_start", "journey_end"
        ).withColumn("trip_count", F.lit(1).cast("bigint"))
        day_ranges = self.table.notes(before=version)
        candidates_df = self.table.stored(
            new_journeys.schema,
            _find_overlapping_partitions(new_journeys, day_ranges),
            before=version,
        )
        with cached(
            _find_affected_journeys(new_journeys, candidates_df)
        ) as affected_df:
            affected_days = self.table.partitions_of(affected_df, before=version)
            unchanged_df = self.table.stored(
                new_journeys.schema, affected_days, before=version
            ).join(affected_df, new_journeys.columns, "left_anti")
            merged_df = merge_intervals(
                new_journeys.union(affected_df),
                ["agent_id"],
                "journey_start",
                "journey_end",
                "trip_count",
                MAX_JOURNEY_GAP_SECONDS,
            )
            with cached(merged_df) as journeys:
                self.table.replace(
                    version,
                    journeys.union(unchanged_df),
                    affected_days,
                    self._widened(day_ranges, journeys),
                )

    def _widened(
        self, day_ranges: dict[str, list[int]], journeys: DataFrame
    ) -> dict[str, list[int]]:
        """Return each partition's ``[first, last]`` epoch day range, extended to cover the given journeys."""
        bounds = journeys.groupBy(self.partition().cast("string")).agg(
            F.min(_epoch_day(F.col("journey_start"))),
            F.max(_epoch_day(F.col("journey_end"))),
        )
        return day_ranges | {
            key: [min([first, *day_ranges.get(key, ())]), last]
            for key, first, last in bounds.collect()
        }


def _max_gap_interval() -> Column:
    return F.make_dt_interval(secs=F.lit(MAX_JOURNEY_GAP_SECONDS))


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _compute_overlap_windows(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute, per key and day, the ``[since, until]`` window a journey must overlap to merge with these trips."""
    since = F.min("journey_start") - _max_gap_interval()
    until = F.max("journey_end") + _max_gap_interval()
    return trips.groupBy(*keys, F.col("journey_start").cast("date").alias("day")).agg(
        since.alias("since"), until.alias("until")
    )


def _find_overlapping_partitions(
    trips: DataFrame, day_ranges: dict[str, list[int]]
) -> list[str]:
    windows = (
        _compute_overlap_windows(trips)
        .select(_epoch_day(F.col("since")), _epoch_day(F.col("until")))
        .collect()
        if day_ranges
        else []
    )
    return [
        key
        for key, (first, last) in day_ranges.items()
        if any(since <= last and first <= until for since, until in windows)
    ]


def _find_affected_journeys(trips: DataFrame, journeys: DataFrame) -> DataFrame:
    windows = _compute_overlap_windows(trips, "agent_id").withColumnRenamed(
        "agent_id", "traveller"
    )
    overlap_condition = F.expr(
        "agent_id = traveller AND journey_end >= since AND journey_start <= until"
    )
    return journeys.join(windows, overlap_condition, "left_semi")


def stream_base_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the trip and weight feeds and return the trip base."""
    return replay(BaseTripStream, spark, root)


def stream_monthly_trips(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the trip feed and return the monthly trip extract."""
    return select_extract_columns(replay(MonthlyTripStream, spark, root))


def stream_agent_journeys(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the trip feed and return each agent's journeys, split on gaps of more than 30 minutes."""
    return replay(JourneyStream, spark, root)
