"""Checkpointing and scratch storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmill.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            if checkpoint_dir is None:
                local_fs = Files(spark, f"file:{tempfile.gettempdir()}")
                checkpoint_dir = local_fs.make_temporary(f"tripmill-{uuid.uuid4().hex}")
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    return Files(spark, get_checkpoint_dir(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like ``checkpointed``, but as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits the plan's size estimate, which every join multiplies. With iterative self-joins,
    the estimate soon has so many digits that query planning takes longer than execution.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(scratch_dir, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Checkpoint a DataFrame and return it with the aggregate metrics observed during the write."""
    return _materialize_with_metrics(checkpointed, rows, metrics)


def store_with_metrics(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, tuple]:
    return _materialize_with_metrics(stored, rows, metrics)


def _materialize_with_metrics(
    materialize: Callable, rows: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, tuple]:
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"figure{index}") for index, metric in enumerate(metrics)
    )
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    return materialized_df, tuple(observation.get.values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
