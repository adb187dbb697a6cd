"""Time-ordered operations per key that avoid sorting a hot key in a single task.

One agent ID can account for a third of all rows, so ``Window.partitionBy(agent)`` is only used for
non-skewed agents. Hot keys are split into time slices. Windows run within each slice, and only per-slice
aggregates, whose number is bounded by the date range, are combined per key. Keys and times must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.clock import epoch_seconds
from tripmill.operators.hot_keys import NUM_PARTS_COLUMN, HotKeys
from tripmill.sources.scratch import checkpointed

# Slice width assumes a hot key's rows span one week. A different span only changes the number of slices.
_ASSUMED_SPAN_SECONDS = 7 * 24 * 3600

_MERGE_SLICE_SECONDS = 300


@dataclass(frozen=True)
class Fold:
    """A column aggregate whose partial results can be combined. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def count(cls, condition: Column) -> "Fold":
        """Count the rows matching ``condition``. The result is 0 for empty input."""
        return cls(
            condition.cast("bigint"),
            F.sum,
            lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        )

    @classmethod
    def greatest(cls, value: Column) -> "Fold":
        return cls(value, F.max, F.greatest)

    @classmethod
    def least(cls, value: Column) -> "Fold":
        return cls(value, F.min, F.least)


def with_preceding_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[str],
    *steps: Mapping[str, Fold],
    backwards: bool = False,
) -> DataFrame:
    """Add a column for each named fold, aggregated over all preceding rows with the same key.

    Folds may reference the results of earlier steps. The first of ``order_cols`` must be the timestamp.
    ``backwards`` reverses the sort order. Non-skewed keys are shuffled and sorted only once.
    """

    def preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if backwards else F.asc, sort_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def running_aggregate(
        fold: Fold, partition_cols: Sequence[str], initial_value: Column
    ) -> Column:
        return fold.combine(
            fold.aggregate(fold.value).over(
                preceding_window(partition_cols, order_cols)
            ),
            initial_value,
        )

    def aggregate_regular_keys(regular_df: DataFrame) -> DataFrame:
        for folds in steps:
            regular_df = regular_df.withColumns(
                {
                    name: running_aggregate(fold, [hot_keys.key], F.lit(None))
                    for name, fold in folds.items()
                }
            )
        return regular_df

    def aggregate_hot_keys(hot_df: DataFrame) -> DataFrame:
        slice_seconds = F.greatest(
            _ASSUMED_SPAN_SECONDS / F.col(NUM_PARTS_COLUMN), F.lit(1)
        )
        sliced = hot_df.withColumn(
            "_slice", _time_slice_index(order_cols[0], slice_seconds)
        )
        slice_keys = [hot_keys.key, "_slice"]
        preceding_slices = preceding_window([hot_keys.key], ["_slice"])
        prefix = F.col("_carried")
        for folds in steps:
            sliced = checkpointed(sliced)
            prefix_aggs = (
                fold.aggregate(fold.aggregate(fold.value))
                .over(preceding_slices)
                .alias(name)
                for name, fold in folds.items()
            )
            slice_prefixes = sliced.groupBy(slice_keys).agg(
                F.struct(*prefix_aggs).alias("_carried")
            )
            running_aggs = {
                name: running_aggregate(fold, slice_keys, prefix[name])
                for name, fold in folds.items()
            }
            sliced = (
                sliced.join(slice_prefixes, slice_keys)
                .withColumns(running_aggs)
                .drop("_carried")
            )
        return sliced.drop("_slice")

    return hot_keys.apply(df, aggregate_regular_keys, aggregate_hot_keys)


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    event_cols: Sequence[Column | str],
    tolerance_seconds: int,
) -> DataFrame:
    """Forward as-of join: add ``next``, the first event with the same key strictly after each row's time.

    ``event_cols`` lists the fields of that struct. The first is the event time; ties are broken by the
    remaining fields in ascending order. ``next`` is null if no event occurs within ``tolerance_seconds``.
    """
    left_df = df.select(
        hot_keys.key,
        F.col(time_col).alias("_time"),
        F.struct(*df.columns).alias("_row"),
    )
    right_df = events.select(hot_keys.key, F.struct(*event_cols).alias("_event"))
    event_time_field = right_df.schema["_event"].dataType.names[0]
    timeline = left_df.withColumn("_asked", F.lit(True)).unionByName(
        right_df.withColumns(
            {"_time": F.col("_event")[event_time_field], "_asked": F.lit(False)}
        ),
        allowMissingColumns=True,
    )
    folds = {"next": Fold.least(F.col("_event"))}
    matched = with_preceding_aggregates(
        timeline, hot_keys, ["_time", "_asked"], folds, backwards=True
    )
    within_tolerance = F.col("next")[event_time_field] <= F.col(
        "_time"
    ) + _seconds_to_interval(tolerance_seconds)
    return matched.filter("_asked").select(
        "_row.*", F.when(within_tolerance, F.col("next")).alias("next")
    )


def count_overlaps(
    intervals: DataFrame, hot_keys: HotKeys, start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlaps``, the number of other intervals with the same key that overlap for a nonzero duration.

    Intervals must be distinct and non-empty. A sweep line avoids a self-join: count the intervals that
    start before this one ends, then subtract those that end at or before its start, and the interval itself.
    """
    endpoints = F.array(
        F.struct(F.col(start_col).alias("_time"), F.lit(True).alias("_opens")),
        F.struct(F.col(end_col).alias("_time"), F.lit(False).alias("_opens")),
    )
    is_start = F.col("_opens")
    running_counts = with_preceding_aggregates(
        intervals.select(hot_keys.key, start_col, end_col, F.inline(endpoints)),
        hot_keys,
        ["_time", "_opens"],
        {"_opened": Fold.count(is_start), "_closed": Fold.count(~is_start)},
    )
    signed_count = F.when(is_start, -F.col("_closed")).otherwise(F.col("_opened"))
    return running_counts.groupBy(hot_keys.key, start_col, end_col).agg(
        (F.sum(signed_count) - 1).alias("overlaps")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    count_col: str,
    gap_seconds: int = 0,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart, summing ``count_col``.

    Intervals are first merged within each time slice. That leaves each slice's intervals disjoint, so the
    input to the second pass is bounded by the time range: the denser a key's intervals, the more are already merged.
    """

    def merge_within_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
        max_previous_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_run = F.col(start_col) > max_previous_end + _seconds_to_interval(
            gap_seconds
        )
        return (
            df.withColumn("_apart", starts_new_run)
            .withColumn("_run", F.count_if("_apart").over(window))
            .groupBy(*group_cols, "_run")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                F.sum(count_col).alias(count_col),
            )
            .select(*keys, start_col, end_col, count_col)
        )

    sliced = intervals.withColumn(
        "_slice", _time_slice_index(start_col, _MERGE_SLICE_SECONDS)
    )
    return merge_within_groups(merge_within_groups(sliced, [*keys, "_slice"]), keys)


def _time_slice_index(time_col: str, slice_seconds: Column | int) -> Column:
    return F.floor(epoch_seconds(time_col) / slice_seconds)


def _seconds_to_interval(seconds: int) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))
