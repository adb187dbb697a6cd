"""A versioned, partitioned Parquet table with atomic commits."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.sources.empty import create_empty_df
from tripmill.sources.files import Files

_PARTITION_COLUMN = "part"

# Number of directories compacted at a time. Applies to both appended and previously compacted directories.
_FOLDERS_PER_MERGE = 8
_MERGED_PREFIX = "merged-"


class WriteResult(NamedTuple):
    """The rows written by one commit, read back from storage, and their sorted partition keys."""

    rows: DataFrame
    partitions: list[str]


class VersionedTable:
    """A table with atomic, crash-safe upserts.

    Overwriting a partition in place with rows derived from it loses data if the job fails mid-write.
    Instead, each version writes its changed partitions to new directories ``data/<version>/part=<key>/``
    and then publishes ``versions/<version>.json``, a manifest of all current directories. Readers see a
    consistent snapshot, and no data is ever deleted. Committing an existing version is a no-op, so
    micro-batch replays are idempotent when the batch ID is the version. Concurrent writers are not supported.

    After n appends, compaction leaves a partition with O(log n) directories and each row rewritten O(log n) times.
    """

    def __init__(self, spark: SparkSession, root: str, partition: Column | None = None):
        """``partition`` is the partition key expression. Values may contain only letters, digits and dashes."""
        self._spark = spark
        self._files = Files(spark, root)
        partition_key = F.lit("all") if partition is None else partition.cast("string")
        self._partition = F.coalesce(partition_key, F.lit("none"))

    def versions(self) -> list[int]:
        return list(range(self.next_version()))

    def next_version(self) -> int:
        """Find the next version number by exponential search, relying on versions being contiguous."""

        def is_unused(version: int) -> bool:
            return not self._files.exists(_manifest_path(version))

        upper_bound = next(filter(is_unused, (2**exponent - 1 for exponent in count())))
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def partitions(self, before: int | None = None) -> dict[str, list[str]]:
        """Return each partition's data directories, relative to the table root."""
        return self._listing(before).get("partitions", {})

    def notes(self, before: int | None = None) -> dict:
        """Return the custom metadata committed with the latest version, or the one preceding ``before``."""
        return self._listing(before).get("notes", {})

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """List data directories not referenced by the latest ``versions_kept`` versions, for manual cleanup.

        A stream needs two versions to replay a batch. Call this only when no write is in progress.
        """
        next_version = self.next_version()
        retained_snapshots = (
            self.partitions(before=next_version - offset)
            for offset in range(versions_kept)
        )
        used_dirs = {
            path
            for partitions in retained_snapshots
            for paths in partitions.values()
            for path in paths
        }
        data_dirs = self._files.matching(f"data/*/{_PARTITION_COLUMN}=*")
        return [
            self._files.path(data_dir)
            for data_dir in data_dirs
            if data_dir not in used_dirs
        ]

    def partitions_of(self, df: DataFrame, before: int | None = None) -> list[str]:
        """Return the sorted partition keys of ``df`` that already exist in the table."""
        existing_partitions = self.partitions(before)
        if not existing_partitions:
            return []
        keys = df.select(self._partition).distinct().collect()
        return sorted(key for (key,) in keys if key in existing_partitions)

    def read(self) -> DataFrame:
        """Read the latest version of the whole table."""
        manifest = self._listing(None)
        if not manifest:
            raise FileNotFoundError(f"{self._files.root} holds no version yet")
        return self.stored(StructType.fromJson(manifest["schema"]))

    def stored(
        self,
        schema: StructType,
        partitions: Iterable[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the ``schema`` columns of the given partitions as of the version preceding ``before``.

        Return an empty DataFrame if none of the partitions existed.
        """
        partition_dirs = self.partitions(before)
        keys = partition_dirs if partitions is None else partitions
        return self._load(
            schema, [path for key in keys for path in partition_dirs.get(key, [])]
        )

    def append(
        self, version: int, df: DataFrame, scattered: bool = False
    ) -> WriteResult:
        """Append rows and commit them as the given version.

        Rows are written without a shuffle by default. Set ``scattered`` to rebalance them first when
        every task would otherwise write a small file to every partition.
        """
        if scattered:
            return self.replace(version, df, partitions=())
        return self._commit(
            version, df.withColumn(_PARTITION_COLUMN, self._partition), (), None
        )

    def replace(
        self,
        version: int,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        notes: dict | None = None,
    ) -> WriteResult:
        """Overwrite the given partitions (all by default) as ``version``, rebalancing for even file sizes."""
        keyed_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return self._commit(version, keyed_df, partitions, notes)

    def _commit(
        self,
        version: int,
        keyed_df: DataFrame,
        partitions: Iterable[str] | None,
        notes: dict | None,
    ) -> WriteResult:
        schema = keyed_df.drop(_PARTITION_COLUMN).schema
        if self._files.exists(_manifest_path(version + 1)):
            raise ValueError(f"{self._files.root} is already past version {version}")
        if not self._files.exists(_manifest_path(version)):
            partition_dirs = self.partitions(before=version)
            for key in list(partition_dirs) if partitions is None else partitions:
                partition_dirs.pop(key, None)
            self._merge_folders(version, schema, partition_dirs)
            self._write(f"{version}", keyed_df, partition_dirs)
            manifest = {
                "schema": schema.jsonValue(),
                "partitions": partition_dirs,
                "notes": notes or {},
            }
            self._files.publish_text(json.dumps(manifest), _manifest_path(version))
        latest_dirs = {
            key: paths[-1] for key, paths in self.partitions(before=version + 1).items()
        }
        written_dirs = {
            key: path
            for key, path in latest_dirs.items()
            if path.startswith(f"data/{version}-")
        }
        return WriteResult(
            self._load(schema, list(written_dirs.values())), sorted(written_dirs)
        )

    def _merge_folders(
        self, version: int, schema: StructType, partitions: dict[str, list[str]]
    ) -> None:
        """Compact each partition's latest ``_FOLDERS_PER_MERGE`` directories if they share a compaction level."""
        for level in count():
            dirs_to_compact = []
            for paths in partitions.values():
                latest_dirs = paths[-_FOLDERS_PER_MERGE:]
                if [path.count(_MERGED_PREFIX) for path in latest_dirs] == [
                    level
                ] * _FOLDERS_PER_MERGE:
                    dirs_to_compact += latest_dirs
                    del paths[-_FOLDERS_PER_MERGE:]
            if not dirs_to_compact:
                return
            keyed_df = (
                self._load(schema, dirs_to_compact)
                .withColumn(_PARTITION_COLUMN, self._partition)
                .hint("rebalance", _PARTITION_COLUMN)
            )
            self._write(
                f"{_MERGED_PREFIX * (level + 1)}{version}", keyed_df, partitions
            )

    def _write(
        self, prefix: str, keyed_df: DataFrame, partitions: dict[str, list[str]]
    ) -> None:
        """Write to a directory unique to this attempt and add its partition directories to ``partitions``."""
        output_dir = f"data/{prefix}-{uuid.uuid4().hex}"
        keyed_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._files.path(output_dir)
        )
        for path in self._files.matching(f"{output_dir}/{_PARTITION_COLUMN}=*"):
            partitions.setdefault(path.rpartition("=")[2], []).append(path)

    def _load(self, schema: StructType, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *map(self._files.path, data_dirs)
        )

    def _listing(self, before: int | None) -> dict:
        version = (self.next_version() if before is None else before) - 1
        return (
            json.loads(self._files.read_text(_manifest_path(version)))
            if version >= 0
            else {}
        )


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"
