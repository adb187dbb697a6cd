"""Parquet tables partitioned by day or month."""

import hashlib
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.sources.files import Files

_MARKER_PREFIX = "_FINISHED_"
_MARKER_THREADS = 8


def fingerprint_inputs(*inputs: object) -> str:
    """Return a short hash of the inputs that a partition is built from."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:20]


class UnfinishedFolder(RuntimeError):
    """Raised when a partition directory exists but its write has not completed."""


class PeriodPartitionedTable:
    """A table partitioned as ``<root>/day=<YYYYMMDD>/`` or ``<root>/month=<YYYYMM>/``.

    A partition is complete once it contains a marker file, written after all its data. The marker's name
    includes a fingerprint of the inputs, so a later run can detect whether the partition is stale.
    Overwriting a partition also deletes its marker.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str):
        self._spark = spark
        self._files = Files(spark, root)
        self._grain = grain

    def path(self, period: str) -> str:
        return self._files.path(self._folder(period))

    def started(self) -> list[str]:
        """Return the periods that have a partition directory, complete or not."""
        return [self._period(path) for path in self._files.matching(self._folder("*"))]

    def finished(self) -> dict[str, str]:
        """Return the input fingerprint of each complete partition, keyed by period."""
        marker_paths = self._files.matching(f"{self._folder('*')}/{_MARKER_PREFIX}*")
        return {
            self._period(path): path.rpartition(_MARKER_PREFIX)[2]
            for path in marker_paths
        }

    def finished_within(self, period: str) -> dict[str, str]:
        """Return the input fingerprints of the partitions within a day or month.

        At least one partition must exist, and all of them must be complete.
        """
        fingerprints = {
            key: fingerprint
            for key, fingerprint in self.finished().items()
            if key.startswith(period)
        }
        for key in self.started():
            if key.startswith(period) and key not in fingerprints:
                raise UnfinishedFolder(self.path(key))
        if not fingerprints:
            raise FileNotFoundError(f"{self._files.root} holds nothing for {period}")
        return fingerprints

    def read(
        self, periods: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given periods, inferring the schema from the files if none is provided."""
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(*(self.path(period) for period in periods))

    def create(self, df: DataFrame, period: str, fingerprint: str) -> None:
        """Write a new partition for one period. Fail without making changes if it already exists."""
        if self._files.exists(self._folder(period)):
            raise FileExistsError(self.path(period))
        df.write.parquet(self.path(period), mode="errorifexists")
        self._mark(period, fingerprint)

    def replace(
        self, df: DataFrame, period_col: Column, fingerprints: Mapping[str, str]
    ) -> None:
        """Overwrite the partitions for the periods in ``fingerprints`` in a single pass over the data.

        All rows must belong to those periods. A period with no rows is written as an empty partition.
        """
        if len(fingerprints) == 1:
            df.write.parquet(self.path(*fingerprints), mode="overwrite")
        elif fingerprints:
            self._replace_many(df, period_col, set(fingerprints))
        with ThreadPoolExecutor(_MARKER_THREADS) as pool:
            list(pool.map(self._mark, fingerprints, fingerprints.values()))

    def _replace_many(
        self, df: DataFrame, period_col: Column, periods: set[str]
    ) -> None:
        # Dynamic partition overwrite skips partitions that receive no rows. Leftover sentinel files identify them.
        sentinel = "_REPLACING"
        for period in periods & set(self.started()):
            self._files.touch(self._folder(period), sentinel)
        writer = df.withColumn(self._grain, period_col).write.partitionBy(self._grain)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._files.root, "overwrite"
        )
        remaining_sentinels = self._files.matching(f"{self._folder('*')}/{sentinel}")
        written_periods = set(self.started()) - {
            self._period(path) for path in remaining_sentinels
        }
        for period in periods - written_periods:
            df.limit(0).write.parquet(self.path(period), mode="overwrite")

    def _mark(self, period: str, fingerprint: str) -> None:
        self._files.touch(self._folder(period), _MARKER_PREFIX + fingerprint)

    def _folder(self, period: str) -> str:
        return f"{self._grain}={period}"

    def _period(self, path: str) -> str:
        return path.partition("/")[0].removeprefix(self._folder(""))
