"""Materialized pipeline stages, from raw trips to zone-mapped legs.

Each stage is a table at ``<output root>/<stage>/``, partitioned by day or month and built from the
stored output of its upstream stage. Each job in this module runs one stage for one period.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import format_day
from tripmill.jobs.indexes import get_or_build_index
from tripmill.plans import legs, trips
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.folders import PeriodPartitionedTable, fingerprint_inputs
from tripmill.sources.periods import checked_day, checked_month


@dataclass(frozen=True)
class Stage:
    """A materialized table. ``build`` takes the ``source`` DataFrame, then the spatial indexes of ``layers``."""

    name: str
    grain: str
    source: "Stage | None" = None
    build: Callable[..., DataFrame] | None = None
    layers: tuple[str, ...] = ()


BASE_TRIPS = Stage("base_trips", "day")
MONTHLY_TRIPS = Stage("monthly_trips", "month", BASE_TRIPS, trips.extract_monthly_trips)
EXPLODED_TRIPS = Stage("exploded_trips", "day", BASE_TRIPS, legs.explode_all_trips)
RETAINED_TRIPS = Stage(
    "retained_trips", "month", BASE_TRIPS, trips.retain_single_leg_trips
)
EXPLODED_LEGS = Stage("exploded_legs", "day", BASE_TRIPS, legs.explode_multi_leg_trips)
MONTHLY_LEGS = Stage("monthly_legs", "month", EXPLODED_LEGS, legs.gather_monthly_legs)
LEG_POINTS = Stage("leg_points", "month", MONTHLY_LEGS, legs.to_leg_points)
LEGS_MAPPED_SA4 = Stage(
    "legs_mapped_sa4", "month", LEG_POINTS, legs.map_legs_to_zones, ("sa4_zones",)
)
LEGS_MAPPED_SA1 = Stage(
    "legs_mapped_sa1", "month", LEG_POINTS, legs.map_legs_to_zones, ("sa1_zones",)
)

STAGES = (
    BASE_TRIPS,
    MONTHLY_TRIPS,
    EXPLODED_TRIPS,
    RETAINED_TRIPS,
    EXPLODED_LEGS,
    MONTHLY_LEGS,
    LEG_POINTS,
    LEGS_MAPPED_SA4,
    LEGS_MAPPED_SA1,
)


class StagePipeline:
    """Builds and writes stages for a given input root and output root."""

    def __init__(self, spark: SparkSession, input_root: InputRoot, output_root: str):
        self.spark = spark
        self.feeds = Feeds(spark, input_root)
        self._output_root = output_root

    def folders(self, stage: Stage) -> PeriodPartitionedTable:
        return PeriodPartitionedTable(
            self.spark, f"{self._output_root}/{stage.name}", stage.grain
        )

    def trip_base(self, days: list[str]) -> DataFrame:
        """Build base trips from the given days' deliveries. Fails if a trip column is missing."""
        daily_dfs = (self.feeds.read(name, days) for name in ("trips", "agent_weights"))
        return trips.build_trip_base(*daily_dfs, self.feeds.read("geo_hierarchy"))

    def delivery_stamps(
        self, days: list[str], trip_deliveries: Mapping[str, int]
    ) -> dict[str, str]:
        """Return each day's input fingerprint, formatted as ``<trips and weights>-<hierarchy>``."""
        weight_deliveries = self.feeds.deliveries("agent_weights", days)
        hierarchy_fingerprint = fingerprint_inputs(self.feeds.stamp("geo_hierarchy"))
        return {
            day: f"{fingerprint_inputs(trip_deliveries.get(day), weight_deliveries.get(day))}-{hierarchy_fingerprint}"
            for day in days
        }

    def rows(self, stage: Stage, source_periods: list[str]) -> DataFrame:
        """Build a stage's DataFrame from the given partitions of its source."""
        df = self.folders(stage.source).read(source_periods)
        return stage.build(
            df,
            *(
                get_or_build_index(self.feeds, name, self._output_root)
                for name in stage.layers
            ),
        )

    def stamps(
        self, stage: Stage, source_fingerprints: Mapping[str, str]
    ) -> dict[str, str]:
        """Return the input fingerprint of each stage partition derived from the given source partitions."""
        layer_fingerprints = [self.feeds.stamp(name) for name in stage.layers]
        inputs: dict[str, list[tuple[str, str]]] = {}
        for period, fingerprint in sorted(source_fingerprints.items()):
            inputs.setdefault(get_stage_partition(stage, period), []).append(
                (period, fingerprint)
            )
        return {
            period: fingerprint_inputs(sources, layer_fingerprints)
            for period, sources in inputs.items()
        }

    def replace(
        self, stage: Stage, df: DataFrame, fingerprints: Mapping[str, str]
    ) -> None:
        period = format_day("file_date") if stage.grain == "day" else F.col("period")
        self.folders(stage).replace(df, period, fingerprints)

    def run(self, stage: Stage, period: str, replace: bool) -> None:
        """Build and write one partition of a stage. Fails if it exists, unless ``replace`` is true."""
        source_fingerprints = self.folders(stage.source).finished_within(period)
        df = self.rows(stage, list(source_fingerprints))
        fingerprints = self.stamps(stage, source_fingerprints)
        if replace:
            self.replace(stage, df, fingerprints)
        else:
            self.folders(stage).create(df, period, fingerprints[period])


def get_stage_partition(stage: Stage, period: str) -> str:
    """Return the stage partition that contains the given day or month."""
    return period if stage.grain == "day" else period[:6]


def write_base_trips(
    spark: SparkSession, day: str, input_root: InputRoot, output_root: str
) -> None:
    """Build one day's base trips from its trips and weights, overwriting only that partition."""
    pipeline = StagePipeline(spark, input_root, output_root)
    days = [checked_day(day)]
    pipeline.feeds.require_delivery("agent_weights", days)
    fingerprints = pipeline.delivery_stamps(
        days, pipeline.feeds.require_delivery("trips", days)
    )
    pipeline.replace(BASE_TRIPS, pipeline.trip_base(days), fingerprints)


def write_exploded_trips(spark: SparkSession, day: str, output_root: str) -> None:
    """Explode one day's stored base trips into legs, overwriting only that partition."""
    StagePipeline(spark, output_root, output_root).run(
        EXPLODED_TRIPS, checked_day(day), replace=True
    )


def write_exploded_legs(spark: SparkSession, day: str, output_root: str) -> None:
    """Explode one day's stored multi-leg trips into legs. Fails if the partition exists."""
    StagePipeline(spark, output_root, output_root).run(
        EXPLODED_LEGS, checked_day(day), replace=False
    )


def write_monthly_trips(spark: SparkSession, month: str, output_root: str) -> None:
    """Build one month's trip extract from its daily partitions. Fails if the output partition exists."""
    StagePipeline(spark, output_root, output_root).run(
        MONTHLY_TRIPS, checked_month(month), replace=False
    )


def write_retained_trips(spark: SparkSession, month: str, output_root: str) -> None:
    """Select one month's single-leg trips from its daily partitions. Fails if the output partition exists."""
    StagePipeline(spark, output_root, output_root).run(
        RETAINED_TRIPS, checked_month(month), replace=False
    )


def write_monthly_legs(spark: SparkSession, month: str, output_root: str) -> None:
    """Combine one month's daily leg partitions. Fails if the output partition exists."""
    StagePipeline(spark, output_root, output_root).run(
        MONTHLY_LEGS, checked_month(month), replace=False
    )


def write_leg_points(spark: SparkSession, month: str, output_root: str) -> None:
    """Add endpoints to one month's stored legs, overwriting only that partition."""
    StagePipeline(spark, output_root, output_root).run(
        LEG_POINTS, checked_month(month), replace=True
    )


def write_legs_mapped_sa4(
    spark: SparkSession, month: str, input_root: InputRoot, output_root: str
) -> None:
    """Map one month's stored leg points to SA4 zones, overwriting only that partition."""
    StagePipeline(spark, input_root, output_root).run(
        LEGS_MAPPED_SA4, checked_month(month), replace=True
    )


def write_legs_mapped_sa1(
    spark: SparkSession, month: str, input_root: InputRoot, output_root: str
) -> None:
    """Map one month's stored leg points to SA1 zones, overwriting only that partition."""
    StagePipeline(spark, input_root, output_root).run(
        LEGS_MAPPED_SA1, checked_month(month), replace=True
    )


def write_combined_movements(spark: SparkSession, month: str, output_root: str) -> None:
    """Union one month's stored single-leg trips and SA4 legs, overwriting only that partition."""
    checked_month(month)
    pipeline = StagePipeline(spark, output_root, output_root)
    source_tables = [
        pipeline.folders(stage) for stage in (RETAINED_TRIPS, LEGS_MAPPED_SA4)
    ]
    fingerprint = fingerprint_inputs(
        *(table.finished_within(month) for table in source_tables)
    )
    movements = legs.combine_movements(
        *(table.read([month]) for table in source_tables)
    )
    pipeline.replace(
        Stage("combined_movements", "month"), movements, {month: fingerprint}
    )
