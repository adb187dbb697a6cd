"""Tests that each agent's legs and sub-legs are merged and counted in the same task that joins their weights."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.samples import DAY, make_leg, route, trip, write_tables
from tests.shuffles import count_shuffled_rows
from tripmill.operators import hot_keys
from tripmill.plans import legs, links, links_sql
from tripmill.sources.feeds import Feeds


def test_sublegs_are_not_shuffled(spark, tmp_path):
    agents = [f"agent {n}" for n in range(400)]
    link_ids = [f"L{n}" for n in range(50)]
    root = write_tables(
        tmp_path,
        trips=[
            trip(agent_id=agent, links_info=[make_leg(route(*link_ids))])
            for agent in agents
        ]
        * 2,
        agent_weights=[
            {"agent_id": agent, "weight": "3", "file_date": DAY} for agent in agents
        ],
        geo_hierarchy=[{"geo_hierarchy_base_id": 1, "state": "1"}],
    )
    volumes_df = links.link_volumes(spark, root).select(
        "link_id", "traversals", "agents", "volume"
    )
    assert sorted(volumes_df.collect()) == sorted(
        (link_id, 400, 400, 1200) for link_id in link_ids
    )
    assert count_shuffled_rows(volumes_df) < len(agents) * len(link_ids) / 2


def test_legs_without_links_are_shuffled_once(spark, tmp_path):
    agents = [f"agent {n}" for n in range(20)]
    trip_legs = [make_leg(route(f"L{n}")) for n in range(50)]
    root = write_tables(
        tmp_path,
        trips=[
            trip(agent_id=agent, list_of_modes=["CAR"] * 50, links_info=trip_legs)
            for agent in agents
        ],
        agent_weights=[
            {"agent_id": agent, "weight": "3", "file_date": DAY} for agent in agents
        ],
        geo_hierarchy=[{"geo_hierarchy_base_id": 1, "state": "1"}],
    )
    monthly_legs_df = legs.read_monthly_legs(Feeds(spark, root), with_links=False)
    assert (
        len(monthly_legs_df.collect()) == 1000
        and count_shuffled_rows(monthly_legs_df) < 1500
    )


@pytest.mark.parametrize("rows_per_part", [1, 30])
def test_splitting_hot_keys_does_not_change_volumes_or_legs(
    spark, awkward, monkeypatch, rows_per_part
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", rows_per_part)
    assert_matches_sql(
        links.link_volumes(spark, awkward), links_sql.LINK_VOLUMES, awkward
    )
    no_links_df, with_links_df = (
        legs.read_monthly_legs(Feeds(spark, awkward), with_links)
        for with_links in (False, True)
    )
    assert_same_rows(
        collect_sorted_tuples(no_links_df.drop("list_of_links")),
        collect_sorted_tuples(with_links_df.drop("list_of_links")),
    )
