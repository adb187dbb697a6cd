"""Streaming change detection over cell inventory snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.plans.cells import (
    get_snapshot_statuses,
    detect_status_changes,
    get_valid_cells,
)
from tripmill.sources.feeds import InputRoot
from tripmill.streaming.runner import StreamJob, replay


class CellStatusStream(StreamJob):
    """Append an event whenever a cell first appears or changes status.

    A cell's latest event holds its last known status, so a new snapshot is compared only with earlier
    events. Each snapshot's statuses are also stored: if a snapshot is split across batches or arrives
    out of order, the events from that day onwards are recomputed.
    """

    name = "stream_cell_status_changes"

    def partition(self) -> Column:
        return F.col("file_date")

    def stream(self) -> DataFrame:
        return get_valid_cells(self.arriving("cell_lines")).select(
            "cgi", "file_date", "cell_status"
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        snapshots_table = self.stored_table("snapshots", self.partition())
        _, batch_days = snapshots_table.append(version, batch_df)
        known_days = snapshots_table.partitions(before=version + 1)
        affected_days = {
            day for day in known_days if batch_days and day >= batch_days[0]
        }

        statuses = get_snapshot_statuses(
            snapshots_table.stored(batch_df.schema, affected_days, before=version + 1)
        )
        prior_events = self.table.stored(
            statuses.schema, known_days.keys() - affected_days, before=version
        )
        events = detect_status_changes(prior_events.unionByName(statuses)).filter(
            F.col("file_date").isin(affected_days)
        )
        self.table.replace(
            version,
            events.select("cgi", "file_date", "old_status", "new_status"),
            affected_days,
        )


def stream_cell_status_changes(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the cell inventory and return each cell's initial status and subsequent changes."""
    return replay(CellStatusStream, spark, root)
