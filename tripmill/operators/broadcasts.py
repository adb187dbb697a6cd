"""Size-aware broadcast join hints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every executor holds a full copy of a broadcast table.
BROADCAST_LIMIT_BYTES = 512 * 2**20


def broadcast_if_small(
    df: DataFrame, upper_bound_bytes: float, limit_bytes: int
) -> DataFrame:
    """Add a broadcast hint if the upper bound on the DataFrame's size is within the limit.

    Otherwise hint a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if upper_bound_bytes <= limit_bytes else df.hint("merge")
