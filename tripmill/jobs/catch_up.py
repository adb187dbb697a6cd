"""Resumable backfill and month-end jobs.

A partition is rebuilt only if it is incomplete or its inputs have changed. All stale partitions
of a stage are written by a single Spark job.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.jobs.stages import (
    BASE_TRIPS,
    STAGES,
    StagePipeline,
    Stage,
    get_stage_partition,
)
from tripmill.operators.tasks import run_concurrently
from tripmill.plans.trips import period
from tripmill.sources.empty import create_empty_df
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.periods import days_between, days_in_month
from tripmill.sources.scratch import create_scratch_dir


def backfill_base_trips(
    spark: SparkSession,
    first_day: str,
    last_day: str,
    input_root: InputRoot,
    output_root: str,
) -> DataFrame:
    """Backfill base trips for a date range and return a summary for each delivered day.

    A day missing either of its two feeds gets an empty partition, which is rebuilt when that feed arrives.
    A hierarchy change alone does not trigger a rebuild.
    """
    return _backfill(
        StagePipeline(spark, input_root, output_root), days_between(first_day, last_day)
    )


def run_month_end(
    spark: SparkSession, months: Sequence[str], input_root: InputRoot, output_root: str
) -> DataFrame:
    """Refresh all stages for the given months and return row counts and total weights by month and stage.

    Changes to trips, weights, zone boundaries or the hierarchy rebuild all dependent partitions.
    """
    days = [day for month in months for day in days_in_month(month)]
    pipeline = StagePipeline(spark, input_root, output_root)
    trip_stamps = pipeline.feeds.deliveries("trips", days)
    if missing_months := set(months) - {day[:6] for day in trip_stamps}:
        raise FileNotFoundError(
            f"no trips were delivered for {', '.join(sorted(missing_months))}"
        )
    return _run_month_end(pipeline, trip_stamps)


def base_trips_backfill(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Backfill all delivered days into a scratch directory and return the summary."""
    return _backfill(
        StagePipeline(spark, root, create_scratch_dir(spark, "backfill")), days=None
    )


def month_end_run(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Run the month-end job for all delivered months in a scratch directory and return the summary."""
    trip_stamps = Feeds(spark, root).deliveries("trips")
    return _run_month_end(
        StagePipeline(spark, root, create_scratch_dir(spark, "month-end")), trip_stamps
    )


def _find_stale_partitions(
    pipeline: StagePipeline, stage: Stage, stamps: Mapping[str, str]
) -> dict[str, str]:
    committed_stamps = pipeline.folders(stage).finished()
    return {
        key: stamp
        for key, stamp in stamps.items()
        if committed_stamps.get(key) != stamp
    }


def _refresh_base(pipeline: StagePipeline, stamps: Mapping[str, str]) -> None:
    if stale_partitions := _find_stale_partitions(pipeline, BASE_TRIPS, stamps):
        pipeline.replace(
            BASE_TRIPS, pipeline.trip_base(list(stale_partitions)), stale_partitions
        )


def _refresh_downstream(
    pipeline: StagePipeline, source: Stage, source_stamps: Mapping[str, str]
) -> None:
    """Refresh all stages downstream of ``source``. Stages with the same source run concurrently."""

    def refresh_stage(stage: Stage) -> None:
        stamps = pipeline.stamps(stage, source_stamps)
        if stale_partitions := _find_stale_partitions(pipeline, stage, stamps):
            source_keys = [
                key
                for key in source_stamps
                if get_stage_partition(stage, key) in stale_partitions
            ]
            pipeline.replace(stage, pipeline.rows(stage, source_keys), stale_partitions)
        _refresh_downstream(pipeline, stage, stamps)

    run_concurrently(
        pipeline.spark,
        refresh_stage,
        [stage for stage in STAGES if stage.source is source],
    )


def _run_month_end(
    pipeline: StagePipeline, trip_stamps: Mapping[str, int]
) -> DataFrame:
    days = list(trip_stamps)
    if not days:
        schema_ddl = (
            "period string, stage string, row_count bigint, weight_total bigint"
        )
        return create_empty_df(pipeline.spark, StructType.fromDDL(schema_ddl))
    stamps = pipeline.delivery_stamps(days, trip_stamps)
    _refresh_base(pipeline, stamps)
    _refresh_downstream(pipeline, BASE_TRIPS, stamps)

    def read_stage(stage: Stage) -> DataFrame:
        df = pipeline.folders(stage).read(
            {get_stage_partition(stage, day) for day in days}
        )
        month = period() if stage.grain == "day" else "period"
        return df.select(
            month, F.lit(stage.name).alias("stage"), F.lit(1).alias("row"), "weight"
        )

    expected_groups = (
        pipeline.spark.range(1)
        .select(F.explode(F.lit(sorted({day[:6] for day in days}))).alias("period"))
        .withColumn("stage", F.explode(F.lit([stage.name for stage in STAGES])))
    )
    return (
        _union_all([expected_groups, *map(read_stage, STAGES)])
        .groupBy("period", "stage")
        .agg(
            F.count("row").alias("row_count"),
            F.zeroifnull(F.sum("weight")).alias("weight_total"),
        )
    )


def _backfill(pipeline: StagePipeline, days: list[str] | None) -> DataFrame:
    feeds = pipeline.feeds
    trip_stamps = feeds.deliveries("trips", days)
    days = sorted({*trip_stamps, *feeds.deliveries("agent_weights", days)})
    committed = {
        day: stamp.partition("-")[0]
        for day, stamp in pipeline.folders(BASE_TRIPS).finished().items()
    }
    stamps = pipeline.delivery_stamps(days, trip_stamps).items()
    _refresh_base(
        pipeline,
        {
            day: stamp
            for day, stamp in stamps
            if stamp.partition("-")[0] != committed.get(day)
        },
    )

    base_trips = (
        pipeline.folders(BASE_TRIPS).read(days) if days else pipeline.trip_base(days)
    )
    dfs = [
        feeds.read("trips", days).select("file_date", F.lit(1).alias("trip")),
        feeds.read("agent_weights", days).select(
            "file_date", F.lit(1).alias("weight_row")
        ),
        base_trips.select("file_date", "agent_id", "weight"),
    ]
    return (
        _union_all(dfs)
        .groupBy("file_date")
        .agg(
            F.count("trip").alias("trips_read"),
            F.count("weight_row").alias("weights_read"),
            F.count("weight").alias("rows_written"),
            F.count_distinct("agent_id").alias("agents"),
            F.zeroifnull(F.sum("weight")).alias("weight_total"),
        )
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
