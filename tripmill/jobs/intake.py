"""Ingestion jobs: write valid rows to typed tables and invalid rows to ``quarantine/`` with a reason."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import format_day
from tripmill.jobs.indexes import get_or_build_index
from tripmill.operators.tasks import run_concurrently
from tripmill.plans import quality
from tripmill.plans.cells import parse_inventory
from tripmill.plans.zones import BOUNDARY_METRICS, validate_boundaries
from tripmill.sources.empty import create_empty_df
from tripmill.sources.feeds import Feeds, Inputs, InputRoot
from tripmill.sources.folders import PeriodPartitionedTable, fingerprint_inputs
from tripmill.sources.schemas import LAYERS
from tripmill.sources.scratch import cached, create_scratch_dir

Days = Sequence[str] | None

_OK, _NOT_OK = "status = 'ok'", "status <> 'ok'"
_UNDATED = "undated"


def overwrite_delivery_partitions(
    df: DataFrame, path: str, deliveries: Mapping[str, object]
) -> DataFrame:
    """Overwrite the daily partitions of the given deliveries, including those with no rows in ``df``.

    Returns the written rows, read back from storage to avoid recomputing them.
    """
    if not deliveries:
        return create_empty_df(df.sparkSession, df.schema)
    table = PeriodPartitionedTable(df.sparkSession, path, "day")
    fingerprints = {
        day: fingerprint_inputs(fingerprint) for day, fingerprint in deliveries.items()
    }
    day = F.coalesce(format_day("file_date"), F.lit(_UNDATED))
    table.replace(df.hint("rebalance", "file_date"), day, fingerprints)
    return table.read(fingerprints, df.schema)


def load_weights(
    spark: SparkSession, input_root: InputRoot, output_root: str, days: Days = None
) -> DataFrame:
    """Write valid weights to a typed daily table, quarantine the rest, and return counts by day and status."""
    weights = _ingest_weights(Feeds(spark, input_root), output_root, days)
    return weights.groupBy("file_date", "status").count()


def load_cell_inventory(
    spark: SparkSession, input_root: InputRoot, output_root: str, days: Days = None
) -> DataFrame:
    """Write valid inventory lines by snapshot, quarantine the rest, and return counts by day and status."""
    lines = _ingest_inventory(Feeds(spark, input_root), output_root, days)
    return lines.groupBy("file_date", "status").count()


def load_boundaries(
    spark: SparkSession, input_root: InputRoot, output_root: str
) -> DataFrame:
    """Write valid boundaries and their codes, quarantine the rest, and return counts by layer and status.

    Any job can use ``<output root>/boundaries/<layer>.parquet`` as the input location for that layer.
    Each layer's spatial index is also persisted, so jobs with the same output root need not rebuild it.
    """
    boundaries = ingest_boundaries(Feeds(spark, input_root), output_root)
    reader = Feeds(spark, Inputs(locations=get_boundary_paths(output_root)))
    run_concurrently(
        spark, lambda layer: get_or_build_index(reader, layer, output_root), LAYERS
    )
    return boundaries.groupBy("layer", "status").count()


def get_boundary_paths(output_root: str) -> dict[str, str]:
    """Map each layer to the path where ``load_boundaries`` writes its valid boundaries."""
    return {layer: f"{output_root}/boundaries/{layer}.parquet" for layer in LAYERS}


def check_trips(
    spark: SparkSession, input_root: InputRoot, output_root: str, days: Days = None
) -> DataFrame:
    """Enforce the trip schema, quarantine invalid rows, and return daily error counts."""
    reader = Feeds(spark, input_root)
    trips, deliveries = _read_checked_deliveries(reader, "trips", days)
    hierarchy = reader.read("geo_hierarchy")
    invalid_df = quality.get_invalid_rows(
        quality.with_trip_error_flags(trips, hierarchy), quality.TRIP_ERROR_FLAGS
    )
    overwrite_delivery_partitions(
        invalid_df, f"{output_root}/quarantine/trips", deliveries
    )
    return quality.count_trip_errors(trips, hierarchy)


def check_stays(
    spark: SparkSession, input_root: InputRoot, output_root: str, days: Days = None
) -> DataFrame:
    """Enforce the stay schema, quarantine invalid rows, and return daily error counts."""
    reader = Feeds(spark, input_root)
    stays, deliveries = _read_checked_deliveries(reader, "stays", days)
    hierarchy = reader.read("geo_hierarchy")
    invalid_df = quality.get_invalid_rows(
        quality.with_stay_error_flags(stays, hierarchy), quality.STAY_ERROR_FLAGS
    )
    overwrite_delivery_partitions(
        invalid_df, f"{output_root}/quarantine/stays", deliveries
    )
    return quality.count_stay_errors(stays, hierarchy)


def check_routes(
    spark: SparkSession, input_root: InputRoot, output_root: str, days: Days = None
) -> DataFrame:
    """Quarantine legs with an invalid route and count all legs by day and status."""
    trips, deliveries = _read_checked_deliveries(
        Feeds(spark, input_root), "trips", days
    )
    invalid_df = quality.validate_routes(trips).filter(_NOT_OK)
    quarantined_df = overwrite_delivery_partitions(
        invalid_df, f"{output_root}/quarantine/routes", deliveries
    )
    return quality.count_route_statuses(trips, quarantined_df)


def weights_load(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Load weights into a scratch directory and return all rows, flagging any that would drop or distort trips."""
    return _ingest_weights(
        Feeds(spark, root), create_scratch_dir(spark, "weights"), days=None
    )


def cell_inventory_load(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Load the inventory into a scratch directory and return each line's 28 fields, date and status."""
    return _ingest_inventory(
        Feeds(spark, root), create_scratch_dir(spark, "inventory"), days=None
    )


def boundaries_load(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Load all four layers into a scratch directory and return each boundary's size, extent and area."""
    return ingest_boundaries(
        Feeds(spark, root), create_scratch_dir(spark, "boundaries")
    )


def trip_feed_check(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Count incomplete, inconsistent, duplicate and late trips per day, quarantining to a scratch directory."""
    return check_trips(spark, root, create_scratch_dir(spark, "trip-check"))


def stay_feed_check(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Count stays per day that the stay metrics would drop or miscount, quarantining to a scratch directory."""
    return check_stays(spark, root, create_scratch_dir(spark, "stay-check"))


def route_check(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Count legs by day and route validation status, quarantining to a scratch directory."""
    return check_routes(spark, root, create_scratch_dir(spark, "route-check"))


def _ingest_weights(reader: Feeds, output_root: str, days: Days) -> DataFrame:
    deliveries = reader.deliveries("agent_weights", days)
    validated_df = quality.validate_weights(
        reader.read("agent_weights", list(deliveries))
    )
    outputs = (
        (validated_df.filter(_OK), f"{output_root}/weights", deliveries),
        (validated_df.filter(_NOT_OK), f"{output_root}/quarantine/weights", deliveries),
    )
    valid_df, invalid_df = run_concurrently(
        reader.spark, lambda args: overwrite_delivery_partitions(*args), outputs
    )
    return valid_df.unionByName(invalid_df)


def _ingest_inventory(reader: Feeds, output_root: str, days: Days) -> DataFrame:
    snapshots = reader.deliveries("cell_lines", days)
    lines = reader.read("cell_lines", days)
    parsed_df = parse_inventory(lines)
    outputs = (
        (
            parsed_df.filter(_OK).drop(*lines.columns, "status"),
            f"{output_root}/cell_inventory",
            snapshots,
        ),
        (
            parsed_df.filter(_NOT_OK).select("file_date", *lines.columns, "status"),
            f"{output_root}/quarantine/cell_lines",
            snapshots if days is not None else snapshots | {_UNDATED: None},
        ),
    )
    valid_df, invalid_df = run_concurrently(
        reader.spark, lambda args: overwrite_delivery_partitions(*args), outputs
    )
    malformed_df = parse_inventory(invalid_df.select(lines.columns)).drop(
        *lines.columns
    )
    return malformed_df.unionByName(valid_df.withColumn("status", F.lit("ok")))


def ingest_boundaries(
    reader: Feeds, output_root: str, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Write or quarantine each boundary in the given layers and return its status and metrics."""

    def materialize(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path, mode="overwrite")
        return reader.spark.read.schema(df.schema).parquet(path)

    def ingest_layer(layer: str) -> DataFrame:
        with cached(validate_boundaries(reader.read(layer))) as df:
            valid_df = materialize(
                df.filter(_OK).drop("status"), get_boundary_paths(output_root)[layer]
            )
            invalid_df = materialize(
                df.filter(_NOT_OK).drop(*BOUNDARY_METRICS),
                f"{output_root}/quarantine/{layer}",
            )
        combined_df = valid_df.withColumn("status", F.lit("ok")).unionByName(
            invalid_df, allowMissingColumns=True
        )
        code = F.col(combined_df.columns[0]).alias("code")
        return combined_df.select(
            F.lit(layer).alias("layer"), code, "status", *BOUNDARY_METRICS
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(reader.spark, ingest_layer, layers)
    )


def _read_checked_deliveries(
    reader: Feeds, feed_name: str, days: Days
) -> tuple[DataFrame, dict[str, int]]:
    reader.require_schema(feed_name, days)
    deliveries = reader.deliveries(feed_name, days)
    return reader.read(feed_name, list(deliveries)), deliveries
