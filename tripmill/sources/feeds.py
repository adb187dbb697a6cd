"""Input feed readers shared by all jobs.

Each input is stored under a common root folder or at its own location. It is either a consolidated
Parquet table, whose name ends in ``.parquet``, or a folder in the raw delivery layout:

========================================= =====================================================
``trips/<YYYYMMDD>/``                     Parquet
``stays/<YYYYMMDD>/``                     Parquet
``agent_weights/<YYYYMMDD>/``             CSV without header
``cell_lines/<YYYYMMDD>/``                lines of 28 fields separated by ``|``, without header
``geo_hierarchy/latest/``                 Parquet
``sa4_zones/``, ``sa1_zones/``            Parquet
``network_links/``, ``network_nodes/``    Parquet
``sa1_boundaries/``                       CSV separated by ``|``, with header
``suburb_boundaries/``                    CSV separated by ``|``, with header
========================================= =====================================================

Both layouts produce the same columns, so every query and job runs on either. Each Parquet delivery is read
with its own column names and types. A delivery with a missing column is rejected rather than null-filled.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.functions.clock import parse_day, extract_day_from_path, format_day
from tripmill.operators.tasks import run_concurrently
from tripmill.sources.conforming import (
    conform_columns,
    with_camel_case_variants,
    find_type_mismatches,
    with_ntz_timestamps,
)
from tripmill.sources.empty import create_empty_df
from tripmill.sources.files import Files
from tripmill.sources.periods import to_date
from tripmill.sources.schemas import SCHEMAS, delivered_schema

# The file format of each daily feed.
_DAILY_FORMATS = {
    "trips": "parquet",
    "stays": "parquet",
    "agent_weights": "csv",
    "cell_lines": "text",
}
_BOUNDARY_FILES = ("sa1_boundaries", "suburb_boundaries")


@dataclass(frozen=True)
class Inputs:
    """Input paths: per-input ``locations``, falling back to ``root``.

    If ``days`` is set, deliveries on other days are neither read nor counted.
    """

    root: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    days: Sequence[str] | None = None


# A plain path selects all deliveries under that folder.
InputRoot = str | Inputs


class SchemaMismatch(ValueError):
    """Raised when a delivery is missing a required column or has a column of the wrong type."""


class Feeds:
    """Reads inputs as batch or streaming DataFrames, conformed to their declared schemas."""

    def __init__(self, spark: SparkSession, root: InputRoot):
        self.spark = spark
        self.inputs = root if isinstance(root, Inputs) else Inputs(str(root))

    def has(self, name: str) -> bool:
        location = self._location(name)
        return location is not None and Files(self.spark, location).exists()

    def read(self, name: str, days: Sequence[str] | None = None) -> DataFrame:
        """Read an input, optionally filtered to the rows delivered on ``days``."""
        fs, days = self._place(name), self._counted(days)
        if name in _BOUNDARY_FILES and not _is_consolidated(fs):
            df = self.spark.read.csv(fs.root, sep="|", header=True, escape='"')
            return df.select(
                *(F.col(column).alias(column) for column in SCHEMAS[name].names)
            )
        if name not in _DAILY_FORMATS or _is_consolidated(fs):
            (actual_schema,) = self._by_schema([fs.root], SCHEMAS[name])
            df = self.spark.read.schema(actual_schema).parquet(fs.root)
            df = (
                df
                if actual_schema == SCHEMAS[name]
                else df.select(conform_columns(actual_schema, SCHEMAS[name]))
            )
            return (
                df
                if days is None or name not in _DAILY_FORMATS
                else df.filter(_is_delivered_on(name, days))
            )
        declared_schema = delivered_schema(name)
        folders = _list_day_folders(fs, days)
        if not folders:
            return create_empty_df(self.spark, SCHEMAS[name])
        paths_by_schema = (
            self._by_schema(folders, declared_schema)
            if _DAILY_FORMATS[name] == "parquet"
            else {declared_schema: folders}
        )
        deliveries = (
            self.spark.read.load(
                paths, _DAILY_FORMATS[name], actual_schema, recursiveFileLookup=True
            )
            for actual_schema, paths in paths_by_schema.items()
        )
        return reduce(
            DataFrame.union, (_with_delivery_date(df, name, fs) for df in deliveries)
        )

    def read_spread(self, name: str, days: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but for expensive per-row work such as route parsing or point-in-polygon lookups.

        Repartitions across all cores only if the input has so few partitions that most cores would be idle.
        """
        df = self.read(name, days)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if 2 * df.rdd.getNumPartitions() < parallelism
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream all files of a daily input, oldest first.

        Column names may be snake_case or camelCase, but types must match the declared schema or the stream fails.
        """
        fs = self._place(name)
        file_format = _DAILY_FORMATS[name]
        # By default Spark ignores files over a week older than the newest, which could skip late-arriving copies.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if _is_consolidated(fs) or file_format == "parquet":
            self.require_schema(name)
        if _is_consolidated(fs):
            df = reader.schema(with_camel_case_variants(SCHEMAS[name])).parquet(
                fs.as_stream_source()
            )
            return df.select(conform_columns(df.schema, SCHEMAS[name]))
        declared_schema = delivered_schema(name)
        read_schema = (
            with_camel_case_variants(declared_schema)
            if file_format == "parquet"
            else declared_schema
        )
        return _with_delivery_date(
            reader.load(fs.root, file_format, read_schema, recursiveFileLookup=True),
            name,
            fs,
        )

    def deliveries(
        self, name: str, days: Sequence[str] | None = None
    ) -> dict[str, int]:
        """Map each delivery day of an input to a fingerprint that changes when that day's files change."""
        fs = self._place(name)
        if _is_consolidated(fs):
            files = self.read(name, days).select(
                _delivery_day(name).alias("day"),
                F.xxhash64(
                    "_metadata.file_path",
                    "_metadata.file_size",
                    "_metadata.file_modification_time",
                ).alias("stamp"),
            )
        elif folders := _list_day_folders(fs, self._counted(days)):
            day = extract_day_from_path(_relative_path(fs, F.col("path")))
            files = self._stamped_files(folders).select(day.alias("day"), "stamp")
        else:
            return {}
        fingerprints = files.dropna().distinct().groupBy("day").agg(F.bit_xor("stamp"))
        return dict(sorted(fingerprints.collect()))

    def stamp(self, name: str) -> int:
        """Return a fingerprint that changes when any of the input's files change."""
        return (
            self._stamped_files([self._place(name).root])
            .agg(F.bit_xor("stamp"))
            .first()[0]
        )

    def require_delivery(self, name: str, days: Sequence[str]) -> dict[str, int]:
        """Like ``deliveries``, but raise ``FileNotFoundError`` if none of the days has a delivery."""
        deliveries = self.deliveries(name, days)
        if not deliveries:
            date_range = days[0] if len(days) == 1 else f"{days[0]} to {days[-1]}"
            raise FileNotFoundError(f"no {name} were delivered for {date_range}")
        return deliveries

    def require_schema(self, name: str, days: Sequence[str] | None = None) -> None:
        """Raise ``SchemaMismatch`` unless every Parquet delivery matches the declared types without casting."""
        fs = self._place(name)
        if _is_consolidated(fs):
            self._by_schema([fs.root], SCHEMAS[name], casts=False)
        else:
            self._by_schema(
                _list_day_folders(fs, self._counted(days)),
                delivered_schema(name),
                casts=False,
            )

    def _location(self, name: str) -> str | None:
        if name in self.inputs.locations or self.inputs.root is None:
            return self.inputs.locations.get(name)
        root = Files(self.spark, self.inputs.root)
        return root.path(f"{name}.parquet" if root.exists(f"{name}.parquet") else name)

    def _place(self, name: str) -> Files:
        location = self._location(name)
        if location is None or not (fs := Files(self.spark, location)).exists():
            raise FileNotFoundError(
                f"there is no input {name} at {location or 'any of the given locations'}"
            )
        if name == "geo_hierarchy" and fs.exists("latest"):
            return Files(self.spark, fs.path("latest"))
        return fs

    def _counted(self, days: Sequence[str] | None) -> Sequence[str] | None:
        if days is None or self.inputs.days is None:
            return self.inputs.days if days is None else days
        return sorted(set(days) & set(self.inputs.days))

    def _by_schema(
        self, paths: list[str], declared_schema: StructType, casts: bool = True
    ) -> dict[StructType, list[str]]:
        """Group Parquet paths by schema, raising ``SchemaMismatch`` if any is incompatible with the declared one."""

        def infer_schema(path: str) -> StructType:
            # Column naming may vary between the files of a delivery. A consolidated table has a single schema.
            is_delivery = not path.endswith(".parquet")
            df = self.spark.read.parquet(
                path, mergeSchema=is_delivery, recursiveFileLookup=is_delivery
            )
            return with_ntz_timestamps(df.schema)

        paths_by_schema = defaultdict(list)
        for path, actual_schema in zip(
            paths, run_concurrently(self.spark, infer_schema, paths)
        ):
            if mismatches := list(
                find_type_mismatches(actual_schema, declared_schema, casts)
            ):
                raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
            paths_by_schema[actual_schema].append(path)
        return paths_by_schema

    def _stamped_files(self, paths: list[str]) -> DataFrame:
        """Return the path and metadata fingerprint of each file without opening it."""
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.select(
            "path", F.xxhash64("path", "length", "modificationTime").alias("stamp")
        )


def _is_consolidated(fs: Files) -> bool:
    return fs.root.endswith(".parquet")


def _list_day_folders(fs: Files, days: Sequence[str] | None) -> list[str]:
    """List the non-empty folders for ``days``, or for all days if ``None``. Other folders are not scanned."""
    folders = fs.matching("[!._]*")
    if days is not None:
        requested_days = set(days)
        folders = [
            folder
            for folder in folders
            if _parse_day_from_path(folder) in requested_days
        ]
    return [fs.path(folder) for folder in folders if fs.holds_data(folder)]


def _parse_day_from_path(path: str) -> str | None:
    match = re.search("[0-9]{8}", path)
    return match and match.group()


def _delivery_day(name: str) -> Column:
    return (
        extract_day_from_path("source_path")
        if name == "cell_lines"
        else format_day("file_date")
    )


def _is_delivered_on(name: str, days: Sequence[str]) -> Column:
    if name == "cell_lines":
        return _delivery_day(name).isin(list(days))
    return F.col("file_date").isin(
        [F.lit(str(to_date(day))).cast("date") for day in days]
    )


def _relative_path(fs: Files, path: Column) -> Column:
    """Return the path relative to the input folder, so digits in parent folders are not parsed as a date."""
    return F.regexp_replace(path, f"^[^/]*(//[^/]*)?(/[^/]+){{{fs.depth()}}}", "")


def _with_delivery_date(df: DataFrame, name: str, fs: Files) -> DataFrame:
    """Conform delivered rows to the consolidated table's schema, taking the delivery date from the file path."""
    path = _relative_path(fs, F.col("_metadata.file_path"))
    if name == "cell_lines":
        return df.select(F.concat(F.lit(name), path).alias("source_path"), "raw_line")
    file_date = parse_day(extract_day_from_path(path)).alias("file_date")
    return df.select(*conform_columns(df.schema, delivered_schema(name)), file_date)
