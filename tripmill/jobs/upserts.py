"""Upsert jobs for the current trips, cell registry and cell history tables.

All three tables are versioned, so a merge that fails midway leaves the previous version intact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.jobs.intake import overwrite_delivery_partitions
from tripmill.plans import cells
from tripmill.plans.trips import (
    has_trip_key,
    get_latest_trip_versions,
    build_trip_versions,
)
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import create_scratch_dir
from tripmill.sources.versioned import VersionedTable


def current_trip_table(spark: SparkSession, output_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_root}/current_trips", F.col("travel_date"))


def cell_registry_table(spark: SparkSession, output_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_root}/cell_registry")


def cell_history_table(spark: SparkSession, output_root: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_root}/cell_history")


def merge_trips(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> None:
    """Upsert trip deliveries into the current trip table, rewriting only the affected travel date partitions.

    Rows missing an agent or start time are quarantined. The merge is idempotent and order-independent.
    """
    reader = Feeds(spark, input_root)
    table = current_trip_table(spark, output_root)
    deliveries = reader.deliveries("trips", days)
    incoming_df = reader.read("trips", list(deliveries))
    missing_key_df = incoming_df.filter(~has_trip_key())
    overwrite_delivery_partitions(
        missing_key_df, f"{output_root}/quarantine/unidentified_trips", deliveries
    )

    versions = build_trip_versions(incoming_df)
    affected_partitions = table.partitions_of(versions)
    merged_df = get_latest_trip_versions(
        versions.unionByName(table.stored(versions.schema, affected_partitions))
    )
    table.replace(table.next_version(), merged_df, affected_partitions)


def merge_cell_registry(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> None:
    """Upsert inventory snapshots into the registry of all cells seen to date. Snapshots may arrive in any order."""
    table = cell_registry_table(spark, output_root)
    lines = Feeds(spark, input_root).read("cell_lines", days)
    entries = cells.build_registry_entries(cells.get_valid_cells(lines))
    merged_df = cells.merge_registry(entries.unionByName(table.stored(entries.schema)))
    table.replace(table.next_version(), merged_df)


def extend_cell_history(
    spark: SparkSession,
    input_root: InputRoot,
    output_root: str,
    days: Sequence[str] | None = None,
) -> None:
    """Apply new or changed snapshots to the cell history table (SCD Type 2).

    If one predates the latest applied snapshot, the history is rolled back to it and later snapshots are
    replayed. Their source files must still exist.
    """
    reader = Feeds(spark, input_root)
    table = cell_history_table(spark, output_root)
    applied = table.notes().get("stamps", {})
    changed_days = [
        day
        for day, fingerprint in reader.deliveries("cell_lines", days).items()
        if applied.get(day) != fingerprint
    ]
    if applied and not changed_days:
        return
    pending_days = sorted(
        {*changed_days, *(day for day in applied if day > changed_days[0])}
    )
    fingerprints = reader.deliveries("cell_lines", pending_days)
    if missing_days := [day for day in pending_days if day not in fingerprints]:
        raise FileNotFoundError(
            f"snapshot {changed_days[0]} is older than {missing_days[0]}, whose files are gone"
        )

    valid_df = cells.get_valid_cells(reader.read("cell_lines", pending_days))
    snapshots = sorted(
        day for (day,) in valid_df.select("file_date").distinct().collect()
    )
    states = cells.build_snapshot_states(valid_df, snapshots)
    if applied:
        prior_states = table.stored(states.schema).filter(
            F.col("valid_from") < pending_days[0]
        )
        valid_to = F.when(
            F.col("valid_to") < pending_days[0], F.col("valid_to")
        ).otherwise(min(snapshots, default=None))
        states = states.unionByName(prior_states.withColumn("valid_to", valid_to))
    table.replace(
        table.next_version(),
        cells.merge_consecutive_states(states),
        notes={"stamps": applied | fingerprints},
    )


def late_trips_merge(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Merge all deliveries in a scratch directory and return the current trip table."""
    output_root = create_scratch_dir(spark, "current-trips")
    merge_trips(spark, root, output_root)
    return current_trip_table(spark, output_root).read()


def cell_registry_upsert(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Merge all snapshots in a scratch directory and return the cell registry."""
    output_root = create_scratch_dir(spark, "cell-registry")
    merge_cell_registry(spark, root, output_root)
    return cell_registry_table(spark, output_root).read()


def cell_history(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Build the SCD Type 2 history of each cell's status and position in a scratch directory and return it."""
    output_root = create_scratch_dir(spark, "cell-history")
    extend_cell_history(spark, root, output_root)
    return cell_history_table(spark, output_root).read()
