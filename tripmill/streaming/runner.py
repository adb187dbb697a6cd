"""Shared streaming job infrastructure: output tables, checkpoints and exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.clock import format_day
from tripmill.sources.feeds import Feeds, InputRoot
from tripmill.sources.scratch import cached, create_scratch_dir
from tripmill.sources.versioned import VersionedTable


class StreamJob:
    """Base class for streaming jobs that maintain a table at ``<output root>/<name>/table``.

    Each micro-batch commits with its batch ID as the table version and reads only earlier versions.
    Replaying a batch after a restart therefore neither loses nor duplicates rows.
    """

    name: str
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        input_root: InputRoot,
        output_root: str,
        files_per_batch: int | None = None,
    ):
        self.feeds = Feeds(spark, input_root)
        self._folder = f"{output_root}/{self.name}"
        self._files_per_batch = files_per_batch
        self.table = self.stored_table("table", self.partition())

    def partition(self) -> Column:
        """Return the partition key expression for the output table."""
        raise NotImplementedError

    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""
        raise NotImplementedError

    def store(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the table."""
        raise NotImplementedError

    def arriving(self, feed: str) -> DataFrame:
        return self.feeds.stream(feed, self._files_per_batch)

    def days_in(self, batch_df: DataFrame) -> list[str]:
        """Return the sorted, distinct file dates in a micro-batch."""
        return sorted(
            day
            for (day,) in batch_df.select(format_day("file_date")).distinct().collect()
        )

    def stored_table(self, name: str, partition: Column) -> VersionedTable:
        return VersionedTable(self.feeds.spark, f"{self._folder}/{name}", partition)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``5 minutes``.

        Without an interval, the query processes all available files and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.table.read()


def replay(
    job_factory: Callable[..., StreamJob], spark: SparkSession, root: InputRoot
) -> DataFrame:
    """Run a job over all files under ``root`` and return its output table, stored in a scratch directory."""
    return job_factory(spark, root, create_scratch_dir(spark, "stream")).catch_up()


def upsert(
    table: VersionedTable, version: int, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert rows into the table, matching on ``keys`` with null-safe equality."""
    with cached(updates_df):
        affected_partitions = table.partitions_of(updates_df, before=version)
        join_conditions = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
        ]
        existing_df = table.stored(
            updates_df.schema, affected_partitions, before=version
        ).alias("old")
        unchanged_df = existing_df.join(
            updates_df.alias("new"), join_conditions, "left_anti"
        )
        table.replace(
            version, unchanged_df.unionByName(updates_df), affected_partitions
        )
