"""Tests for sequence and weighting operators against brute force, with and without hot key splitting."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.samples import at, create_df
from tripmill.operators import hot_keys
from tripmill.operators.hot_keys import HotKeys
from tripmill.operators.sequences import (
    count_overlaps,
    merge_intervals,
    with_next_event,
)
from tripmill.operators.weighting import (
    exact_percentile,
    replicate_rows,
    weighted_summary,
)
from tripmill.plans import agents, agents_sql

INTERVAL_SCHEMA = "key string, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    """Return distinct intervals on a 30-minute grid, so many share endpoints. One key has about a third of them."""
    rng = random.Random(3)

    def make_interval(key: str) -> tuple:
        start = at("00:00") + timedelta(minutes=30 * rng.randrange(400))
        return (
            key,
            start,
            start + timedelta(minutes=30 * rng.choice((1, 1, 1, 2, 3, 25))),
        )

    return sorted(
        {
            make_interval(key)
            for key in ["hot"] * 200 + list("abcdefghijklmnopqrst") * 20
        }
    )


def test_only_hot_keys_are_split(spark, intervals):
    df = create_df(spark, INTERVAL_SCHEMA, [*intervals, *[(None, None, None)] * 50])

    def tag_with(label: str):
        return lambda subset_df: subset_df.select("key", F.lit(label).alias("way"))

    result_df = HotKeys(df, "key", rows_per_part=20).apply(
        df, tag_with("whole"), tag_with("split")
    )
    keys = [key for key, *_ in intervals] + [None] * 50
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(key, "split" if key == "hot" else "whole") for key in keys],
    )


@pytest.mark.parametrize("rows_per_part", [20, 1000], ids=["split", "whole"])
def test_overlap_counts_match_brute_force(spark, intervals, rows_per_part):
    df = create_df(spark, INTERVAL_SCHEMA, intervals)
    result_df = count_overlaps(df, HotKeys(df, "key", rows_per_part), "start", "end")
    expected = [
        (
            key,
            start,
            end,
            sum(
                other_key == key and a < end and start < b
                for other_key, a, b in intervals
            )
            - 1,
        )
        for key, start, end in intervals
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize("rows_per_part", [20, 1000], ids=["split", "whole"])
def test_next_event_is_strictly_later_and_within_max_gap(
    spark, intervals, rows_per_part
):
    df = create_df(spark, INTERVAL_SCHEMA, intervals)
    max_gap = timedelta(hours=2)
    skewed_keys = HotKeys(df, "key", rows_per_part)
    result_df = with_next_event(
        df, df, skewed_keys, "end", ["start", "end"], max_gap.seconds
    )

    def find_next_event(key: str, end) -> tuple | None:
        candidates = [
            (a, b)
            for other_key, a, b in intervals
            if other_key == key and end < a <= end + max_gap
        ]
        return min(candidates, default=None)

    expected = [
        (key, start, end, find_next_event(key, end)) for key, start, end in intervals
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize(
    "gap", [timedelta(0), timedelta(minutes=30)], ids=["touching", "paused"]
)
def test_intervals_merge_across_time_buckets(spark, intervals, gap):
    expected = []
    for key, start, end in intervals:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    df = create_df(spark, INTERVAL_SCHEMA, intervals).withColumn("count", F.lit(1))
    assert_same_rows(
        collect_sorted_tuples(
            merge_intervals(df, ["key"], "start", "end", "count", gap.seconds)
        ),
        expected,
    )


AGENT_PARTITIONED_QUERIES = {
    agents.agent_activity_space: agents_sql.ACTIVITY_SPACES,
    agents.agent_tours: agents_sql.TOURS,
    agents.overlapping_trips: agents_sql.OVERLAPPING_TRIPS,
    agents.trip_next_stay: agents_sql.NEXT_STAYS,
}


@pytest.mark.parametrize(
    "query", AGENT_PARTITIONED_QUERIES, ids=lambda query: query.__name__
)
def test_splitting_hot_agent_id_preserves_results(spark, awkward, monkeypatch, query):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 30)
    assert_matches_sql(query(spark, awkward), AGENT_PARTITIONED_QUERIES[query], awkward)


def test_weighted_summary_matches_statistics_of_expanded_rows(spark):
    rows = [
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 3, 1),
        ("a", 4, 1),
        ("b", 5, 9),
        ("b", 7, 1),
        ("b", None, 90),
    ]
    weighted_df = create_df(
        spark, "key string, value int, weight int", [*rows, (None, None, 2)]
    )
    summary_df = weighted_summary(
        weighted_df, ["key"], "value", "weight", {"median": 50, "p95": 95}
    )
    expected = [
        ("a", 4, 4, 10, 2.5, 2, 4),
        ("b", 3, 100, 52, 5.2, 5, 7),
        (None, 1, 2, *[None] * 4),
    ]
    assert_same_rows(collect_sorted_tuples(summary_df), expected)


def test_exact_percentile_handles_closely_spaced_values(spark):
    rng = random.Random(4)
    values = {"wide": [rng.lognormvariate(3, 2) for _ in range(500)], "one": [7.5]}
    values["narrow"] = [50 + rng.randrange(40) / 1000 for _ in range(200)]
    counts = Counter((key, value) for key, group in values.items() for value in group)
    df = create_df(
        spark,
        "key string, value double, count bigint",
        [(*k, n) for k, n in counts.items()],
    )
    expected = [
        (key, sorted(group)[(85 * len(group) + 99) // 100 - 1])
        for key, group in values.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(exact_percentile(df, ["key"], "value", 85)), expected
    )


def test_replicate_rows_expands_large_weights_and_drops_null_or_non_positive_weights(
    spark,
):
    df = create_df(spark, "weight int", [(250_001,), (1,), (0,), (-3,), (None,)])
    replicas_by_weight = replicate_rows(df, "weight", "number").groupBy("weight")
    result_df = replicas_by_weight.agg(
        F.count("*"), F.count_distinct("number"), F.min("number"), F.max("number")
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(1, 1, 1, 1, 1), (250_001, 250_001, 250_001, 1, 250_001)],
    )
