"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tripmill.plans import agents, demand, legs, quality, stays, trips
from tripmill.session import changed_settings
from tripmill.sources.feeds import Feeds
from tripmill.sources.scratch import checkpointed


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_plan


def shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_stay_metrics_use_predicate_pushdown_and_column_pruning(spark, tables, plan_of):
    plan = plan_of(stays.stay_metrics(spark, tables))
    assert (
        "StringStartsWith(home_sa2,1)" in plan
        and "EqualTo(distance_from_home_1000,true)" in plan
    )
    assert "coords" not in plan and "in_time_local" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, tables, plan_of):
    assert "In(file_date" in plan_of(
        Feeds(spark, tables).read("trips", ["20240401", "20240402"])
    )


def test_deduplication_does_not_shuffle_routes(spark, tables, plan_of):
    shuffles = shuffled_columns(plan_of(trips.monthly_trips(spark, tables)))
    assert shuffles and not any(
        {"links_info", "list_of_links"} & columns for columns in shuffles
    )


def test_checkpointed_trips_explode_to_legs_in_one_shuffle_without_routes_or_sort(
    spark, tables, plan_of
):
    base_trips_df = checkpointed(trips.base_trips(spark, tables))
    for explode in (legs.explode_all_trips, legs.explode_multi_leg_trips):
        plan = plan_of(explode(base_trips_df))
        (columns,) = shuffled_columns(plan)
        assert not {"links_info", "route_taken"} & columns and "Sort" not in plan


@pytest.mark.parametrize(
    "query",
    [demand.leg_od_matrix_sa1, legs.combined_movements],
    ids=lambda q: q.__name__,
)
def test_reports_without_link_output_shuffle_links_only_for_leg_merge(
    spark, awkward, plan_of, query
):
    assert (
        sum(
            "leg_links" in columns
            for columns in shuffled_columns(plan_of(query(spark, awkward)))
        )
        == 1
    )


def test_leg_zone_mapping_uses_broadcast_join_without_shuffle_or_python_udf(
    spark, tables, plan_of
):
    points_df = checkpointed(legs.leg_points(spark, tables))
    zone_index = legs.index_leg_zones(Feeds(spark, tables).read("sa1_zones"))
    plan = plan_of(legs.map_legs_to_zones(points_df, zone_index))
    assert (
        "BroadcastHashJoin" in plan
        and not shuffled_columns(plan)
        and "Python" not in plan
    )


def test_routes_are_reconciled_without_a_shuffle(spark, tables, plan_of):
    assert not shuffled_columns(
        plan_of(quality.trip_route_reconciliation(spark, tables))
    )


def test_agent_tours_use_single_sort_without_hot_keys(spark, tables, plan_of):
    plan = plan_of(agents.agent_tours(spark, tables))
    assert (
        len(shuffled_columns(plan)) == 2
        and len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1
    )
