"""Helpers for applying NumPy functions to a partition in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

Built = TypeVar("Built")

# As Python objects, words and tokens use about 20 times the memory of the raw text.
MAX_BATCH_BYTES = 2**20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``MAX_BATCH_BYTES`` each. A row over the limit is yielded as its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def map_columns(
    df: DataFrame, func: Callable, input_cols: Sequence[str], output_ddl: str
) -> DataFrame:
    """Replace ``input_cols`` with the tuple ``func`` returns for each row, as declared in ``output_ddl``."""
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = passthrough_schema.names
    output_cols = output_schema.names
    types = to_arrow_schema(output_schema).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = map(
                pa.array, _apply_to_rows(batch.select(input_cols), func), types
            )
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *columns],
                passthrough_cols + output_cols,
            )

    return df.mapInArrow(
        map_partition, StructType(passthrough_schema.fields + output_schema.fields)
    )


def flat_map_rows(df: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Expand each row into many. ``func`` takes a row's values and returns one NumPy array per output column."""
    output_cols = StructType.fromDDL(output_ddl).names

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                list(map(np.concatenate, _apply_to_rows(batch, func))), output_cols
            )

    return df.mapInArrow(flat_map_partition, output_ddl)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: int | tuple
) -> np.ndarray:
    """Sum the fixed-shape arrays ``func`` returns for each batch. Only the total is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, split_batches(batches)), np.zeros(shape)).ravel()
        yield pa.record_batch({"at": np.flatnonzero(total), "value": total[total != 0]})

    indices, values = map(
        np.asarray,
        df.mapInArrow(sum_partition, "at long, value double")
        .groupBy("at")
        .sum("value")
        .toArrow(),
    )
    return np.bincount(indices, values, np.prod(shape)).reshape(shape)


def _apply_to_rows(batch: pa.RecordBatch, func: Callable) -> Iterator[tuple]:
    return zip(*map(func, *map(_column_values, batch.columns)))


def _column_values(column: pa.Array) -> Iterable:
    """Return a column's values, using NumPy arrays for null-free numeric lists to avoid per-element objects."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        if not column.values.null_count:
            return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter for tasks that calls ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(*worker_cache["arguments"])
        return worker_cache["built"]

    return get_or_create


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
