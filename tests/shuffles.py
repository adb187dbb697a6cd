"""Helpers for reading shuffle metrics from an executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written since the last materialization. The DataFrame must already be collected."""
    return _sum_shuffle_records_written(
        collected_df._jdf.queryExecution().executedPlan()
    )


def _sum_shuffle_records_written(node) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _sum_shuffle_records_written(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _sum_shuffle_records_written(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        _sum_shuffle_records_written(node.children().apply(i))
        for i in range(node.children().size())
    )
