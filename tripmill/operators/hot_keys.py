"""Handle data skew by splitting hot keys across tasks without adding overhead for other keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.evaluation import evaluate_once
from tripmill.operators.broadcasts import BROADCAST_LIMIT_BYTES, broadcast_if_small
from tripmill.sources.scratch import checkpoint_with_metrics

# More rows than one person generates in years, but still few enough to sort quickly.
ROWS_PER_PART = 10_000

# Column holding the number of parts to split a hot key's rows into.
NUM_PARTS_COLUMN = "_parts"

_ROW_BYTES = 64

DataFrameTransform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The values of a key column that have more than ``rows_per_part`` rows.

    Detection scans only the key column and uses map-side aggregation. Results never depend on which keys
    are detected, so a raw table can be used in place of a DataFrame that is expensive to derive from it.
    """

    def __init__(self, df: DataFrame, key: str, rows_per_part: int | None = None):
        self.key = key
        num_parts = F.ceil(F.count("*") / (rows_per_part or ROWS_PER_PART))
        hot_df = (
            df.dropna(subset=key)
            .groupBy(key)
            .agg(num_parts.alias(NUM_PARTS_COLUMN))
            .filter(F.col(NUM_PARTS_COLUMN) > 1)
        )
        hot_df, (size_bytes,) = checkpoint_with_metrics(
            hot_df, F.sum(F.octet_length(F.col(key).cast("string")) + _ROW_BYTES)
        )
        self._hot = (
            broadcast_if_small(hot_df, size_bytes, BROADCAST_LIMIT_BYTES)
            if size_bytes
            else None
        )

    def apply(
        self, df: DataFrame, whole: DataFrameTransform, in_parts: DataFrameTransform
    ) -> DataFrame:
        """Apply ``whole`` to regular keys and ``in_parts`` to hot keys, then union the results.

        The two transforms must be equivalent, but only ``whole`` may process all rows of a key in one task.
        ``in_parts`` receives the hot-key rows with the extra column ``NUM_PARTS_COLUMN``.
        """
        if self._hot is None:
            return whole(df)
        regular_df = df.join(self._hot, self.key, "left_anti").select(df.columns)
        return whole(regular_df).unionByName(
            in_parts(df.join(self._hot, self.key)).drop(NUM_PARTS_COLUMN)
        )


def splittable_join(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for AQE skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. An aggregation on the same keys, before or after the join, silently prevents this.
    """
    joined_df = df.join(clear_partitioning(other, join_keys[0]), list(join_keys), how)
    return clear_partitioning(joined_df, join_keys[0])


def clear_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with their partitioning by ``key`` hidden from the query planner."""
    return df.select(*df.drop(key).columns, evaluate_once(**{key: F.col(key)})).select(
        df.columns
    )
