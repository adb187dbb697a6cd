"""Global ordering and running totals without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.sources.scratch import checkpointed


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total for each column in ``amounts``. The ordering must have no ties.

    Rows are range-partitioned and summed in parallel, then offset by the total of the preceding partitions.
    Spark samples range boundaries randomly, so the partitioned data is checkpointed before being used twice.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_totals = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        )
    )
    # Small enough to broadcast: one row per shuffle partition.
    offsets = F.broadcast(totals.select("_range", preceding_totals.alias("_before")))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range", "_before")
    )


def file_row_order() -> Column:
    """Return a sort key that restores write order, which scans do not preserve. Rows must come directly from files."""
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    return F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
