"""Tests for place clustering and contacts where grid cells, time buckets or data skew could cause missed matches."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.samples import DAY, at, create_feed_df, create_df, write_tables
from tests.shuffles import count_shuffled_rows
from tripmill.operators.partners import count_daily_partners
from tripmill.operators.proximity import find_colocations
from tripmill.plans import visits, visits_sql

METRES_PER_DEGREE = 111_194.93


def stay(agent_id: str, metres_north: float, start: datetime, minutes: int) -> dict:
    times = {
        "in_time_local": start,
        "out_time_local": start + timedelta(minutes=minutes),
        "stay_dur_mins": minutes,
    }
    return {
        "agent_id": agent_id,
        "coords": f"150,{metres_north / METRES_PER_DEGREE:.10f}",
        "file_date": DAY,
        **times,
    }


def test_clusters_stays_transitively_and_breaks_ties_by_smallest_point(spark):
    chain = [
        stay("a", 199.0 * step, at("08:00", DAY + timedelta(step // 2)), 10)
        for step in range(4)
    ]
    others = [
        stay("a", 199.0 * 3 + 201, at("09:00"), 40),
        stay("b", 700, at("09:00"), 5),
        stay("b", 0, at("10:00"), 0),
    ]
    places_df = visits.rank_places(
        create_feed_df(
            spark,
            "stays",
            [*chain, *others, {**chain[0], "file_date": DAY + timedelta(1)}],
        )
    )
    result_df = places_df.withColumn(
        "centre_lat", F.round(F.col("centre_lat") * METRES_PER_DEGREE, 1)
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", 1, 4, 2, 40, 0.5, 150.0, 298.5),
        ("a", 2, 1, 1, 40, 0.5, 150.0, 798.0),
        ("b", 1, 1, 1, 5, 1.0, 150.0, 700.0),
    ]


def test_contact_requires_15_minute_overlap_and_counts_on_start_date(spark):
    later_day = DAY + timedelta(4000)
    stays = [
        stay("host", 0, at("08:00"), 2_000_000_000),
        stay("guest", 49, at("23:50"), 15),
        stay("guest", -49, at("10:00", later_day), 600),
        stay("brief", 0, at("09:00"), 14),
        stay("far", 51, at("11:00", later_day), 60),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            visits.count_contacts(create_feed_df(spark, "stays", stays * 2))
        ),
        [
            (agent, day, 1, int(day == DAY))
            for agent in ("host", "guest")
            for day in (DAY, later_day)
        ]
        + [("brief", DAY, 0, 0), ("far", later_day, 0, 0)],
    )


def test_clusters_at_distance_threshold_near_pole_and_antimeridian(spark, tmp_path):
    rng, stays = random.Random(1), []
    for lon, lat, lon_span in (
        (151.0, -33.0, 0.03),
        (179.99, 10.0, 0.03),
        (0.0, 89.99, 360.0),
    ):
        for _ in range(60):
            cluster_lon = lon + rng.random() * lon_span
            cluster_lat = min(lat + rng.random() * 0.01, 89.9995)
            for _ in range(8):
                x = (cluster_lon + rng.random() * 6e-4 + 180) % 360 - 180
                y = cluster_lat + rng.random() * 5e-4
                start = at("00:00") + timedelta(minutes=15 * rng.randrange(200))
                visit = stay(
                    rng.choice("aaaabcd"), 0, start, 15 * rng.choice([1, 2, 9, 40, 200])
                )
                stays.append({**visit, "coords": f"{x:.7f},{y:.7f}"})
    root = write_tables(tmp_path, stays=stays)
    assert_matches_sql(visits.agent_places(spark, root), visits_sql.RANKED_PLACES, root)
    assert_matches_sql(
        visits.stay_contacts(spark, root), visits_sql.DAILY_CONTACTS, root
    )


def test_skewed_location_split_across_tasks_yields_each_pair_once(spark):
    rows = [
        (n, 150.0, -33.0, at("08:00") + timedelta(seconds=n), at("12:00"))
        for n in range(60)
    ]
    visits_df = create_df(
        spark,
        "owner int, lon double, lat double, start timestamp_ntz, end timestamp_ntz",
        rows,
    )
    pairs = collect_sorted_tuples(
        find_colocations(visits_df, 50, 900, visits_per_task=7), "owner", "other"
    )
    assert_same_rows(
        pairs, [(later, earlier) for later in range(60) for earlier in range(later)]
    )


def test_counts_contacts_without_shuffling_one_row_per_pair(spark):
    agents = [f"agent {n}" for n in range(1100)]
    days = [DAY, DAY + timedelta(64)]
    stays = [
        stay(agent, n % 40, at("08:00", day), 60)
        for n, agent in enumerate(agents)
        for day in days
    ]
    contacts_df = visits.count_contacts(create_feed_df(spark, "stays", stays))
    expected = [
        (agent, day, 1099, 1099 * (day == DAY)) for agent in agents for day in days
    ]
    assert sorted(contacts_df.collect()) == sorted(expected)
    assert count_shuffled_rows(contacts_df) < 20 * len(stays)


def test_counts_partners_across_wide_id_and_date_ranges(spark):
    max_id = 2**31 - 1
    early_day = DAY - timedelta(40_000)
    pairs = [(0, 1, DAY), (1, 0, DAY), (0, max_id, DAY), (max_id, 0, early_day)]
    assert_same_rows(
        collect_sorted_tuples(
            count_daily_partners(
                create_df(spark, "owner int, other int, date date", pairs)
            )
        ),
        [
            (0, DAY, 2, 1),
            (0, early_day, 1, 1),
            (1, DAY, 1, 1),
            (max_id, DAY, 1, 0),
            (max_id, early_day, 1, 1),
        ],
    )
