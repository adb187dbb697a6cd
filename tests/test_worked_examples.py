"""Tests for the business rules of the main tables and reports, using small inputs with hand-calculated results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.samples import (
    DAY,
    at,
    wkt_box,
    create_feed_df,
    create_df,
    make_leg,
    route,
    trip,
    write_tables,
)
from tripmill.plans import (
    access,
    demand,
    gaps,
    legs,
    links,
    modes,
    release,
    residence,
    routines,
    sectors,
    stays,
    trips,
)

HIERARCHY = [
    {
        "geo_hierarchy_base_id": unit_id,
        "state": sa3[0],
        "gcc": f"{sa3[0]}CITY",
        "sa4": sa3[:3],
        "sa3": sa3,
        "sa2": f"{sa3}1",
    }
    for unit_id, sa3 in enumerate(
        ["10101", "10102", "10103", "10201", "50101"], start=1
    )
]


def day(offset: int):
    return DAY + timedelta(offset)


def weight(raw_weight: str, agent_id: str = "a", offset: int = 0) -> dict:
    return {"agent_id": agent_id, "weight": raw_weight, "file_date": day(offset)}


@pytest.fixture
def inputs(tmp_path):
    """Return a function that writes the given input tables plus the geo hierarchy and returns their root path."""
    return lambda **tables: write_tables(tmp_path, geo_hierarchy=HIERARCHY, **tables)


def test_trips_starting_or_ending_in_state_yield_one_row_per_valid_weight(
    spark, inputs
):
    from_perth = trip(start_geo_unit_id=5)
    excluded_trips = [
        trip(start_geo_unit_id=5, end_geo_unit_id=None),
        trip(agent_id="A"),
        trip(file_date=day(1)),
    ]
    weights = [weight(raw_weight) for raw_weight in ("12.7", "12", "-1", "0.4", "n/a")]
    base_df = trips.base_trips(
        spark, inputs(trips=[from_perth, *excluded_trips], agent_weights=weights)
    )
    assert_same_rows(
        collect_sorted_tuples(base_df, "weight", "start_time_converted"),
        [(w, at("16:00")) for w in (12, 12, -1)],
    )


def test_duplicate_trips_and_weights_aggregate_into_one_longer_leg(spark, inputs):
    duplicates = [
        trip(
            list_of_modes=["CAR", "CAR"],
            links_info=[make_leg(route("A", "B")), make_leg(None), None],
        )
    ] * 2
    root = inputs(trips=duplicates, agent_weights=[weight("2"), weight("7")])
    for merged_df in (
        legs.exploded_legs(spark, root),
        legs.exploded_trips(spark, root),
    ):
        assert collect_sorted_tuples(
            merged_df, "leg_distance", "leg_links", "weight"
        ) == [(800.0, ["A", "B"] * 4, 7)]


def test_monthly_trips_deduplicate_before_projection_and_retained_trips_after(
    spark, inputs
):
    trip_rows = [trip(), trip(file_date=day(1)), trip(end_time=at("09:00"))]
    root = inputs(
        trips=trip_rows, agent_weights=[weight("3"), weight("3"), weight("3", offset=1)]
    )
    assert (
        trips.monthly_trips(spark, root).count(),
        trips.retained_trips(spark, root).count(),
    ) == (2, 1)


def test_recent_day_counts_are_scaled_by_historical_completeness(spark):
    trip_rows = [
        trip(
            agent_id=str(n),
            start_time=at("08:00", day(offset)),
            file_date=day(offset + delay),
        )
        for offset in range(5)
        for n, delay in enumerate([0, 0, 0, 2])
        if offset + delay < 5
    ]
    result_df = gaps.estimate_completeness(
        create_feed_df(spark, "trips", trip_rows * 2)
    )
    expected = [
        (age, 3, 0.75, 4.0) if age < 2 else (age, 4, 1.0, 4.0) for age in range(5)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            result_df, "age_days", "trip_count", "completeness", "expected_trips"
        ),
        expected,
    )


def test_completeness_reflects_long_delays_and_is_null_before_first_delivery(spark):
    trip_rows = [
        trip(
            agent_id=str(delay),
            start_time=at("08:00", day(offset)),
            file_date=day(offset + delay),
        )
        for offset in range(-1, 25)
        for delay in (0, 20)
        if 0 <= offset + delay < 25
    ]
    result_df = gaps.estimate_completeness(create_feed_df(spark, "trips", trip_rows))
    expected = [(age, True, 0.5 if age < 20 else 1.0, 2.0) for age in range(25)] + [
        (25, False, None, None)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            result_df, "age_days", "covered", "completeness", "expected_trips"
        ),
        expected,
    )


def test_imputes_missing_weight_from_nearest_day_within_window(spark):
    trips_df = create_feed_df(
        spark, "trips", [trip(file_date=day(offset)) for offset in (0, 2, 3, 12)]
    )
    weights_df = create_feed_df(
        spark,
        "agent_weights",
        [weight("5"), weight("0", offset=3), weight("9", offset=4)],
    )
    actual = collect_sorted_tuples(
        gaps.impute_weights(trips_df, weights_df),
        "file_date",
        "weight",
        "borrowed_from",
    )
    assert_same_rows(
        actual, [(day(2), 5, day(0)), (day(3), 9, day(4)), (day(12), None, None)]
    )


def test_flows_below_privacy_threshold_are_rolled_up_or_withheld(spark, inputs):
    destination_by_agent = {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4}
    root = inputs(
        trips=[
            trip(agent_id=agent, end_geo_unit_id=unit_id)
            for agent, unit_id in destination_by_agent.items()
        ],
        agent_weights=[weight("10", agent) for agent in destination_by_agent],
    )
    flows_df = release.build_release_flows(
        trips.base_trips(spark, root), least_agents=2
    )
    assert_same_rows(
        collect_sorted_tuples(flows_df.drop("period")),
        [
            ("sa3", "10101", "10101", 2, 20, 0.5**0.5),
            ("sa4", "101", "101", 2, 20, 0.5**0.5),
            ("withheld", None, None, 1, 10, 1.0),
        ],
    )


def test_relocation_requires_stable_home_zone_before_and_after(spark):
    home_zones = enumerate("AAAXAAABBBC")
    weighted_stays = [
        {"agent_id": "a", "w": "4", "home_sa2": zone, "file_date": day(n)}
        for n, zone in home_zones
    ]
    unweighted_stays = [{**row, "agent_id": "b", "w": "n/a"} for row in weighted_stays]
    result_df = residence.find_relocations(
        create_feed_df(spark, "stays", weighted_stays + unweighted_stays)
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", "A", "B", day(6), day(7), 4),
        ("b", "A", "B", day(6), day(7), None),
    ]


def test_multi_day_stay_counts_once_per_night(spark, inputs):
    times = {"in_time_local": at("03:00"), "out_time_local": at("03:00", day(2))}
    boundary_wkt = f"POLYGON ({wkt_box(0, 0, 2, 2)})"
    stay = {
        "agent_id": "a",
        "w": "4",
        "home_sa2": "501011",
        "coords": "1,1",
        "file_date": DAY,
        **times,
    }
    root = inputs(
        stays=[stay, {**stay, "agent_id": "b", "w": "n/a"}],
        sa1_boundaries=[
            {"sa1_main16": "1", "sa2_main16": "101011", "geometry": boundary_wkt}
        ],
    )
    assert collect_sorted_tuples(residence.overnight_visitors(spark, root)) == [
        (day(n), "101", 1, 4, 4, 4) for n in (0, 1)
    ]
    assert collect_sorted_tuples(residence.home_zone_check(spark, root)) == [
        (a, 2, 0, "501011", "101011", False) for a in "ab"
    ]


def test_classifies_each_travel_motif(spark, inputs):
    path_by_motif = {"open": [1, 2, 3], "loop": [1, 2, 3, 1], "star": [1, 2, 1, 3, 1]}
    path_by_motif["network"] = [1, 2, 3, 2, 1, 3, 1]
    trip_rows = [
        trip(agent_id=motif, start_geo_unit_id=origin, end_geo_unit_id=destination)
        for motif, path in path_by_motif.items()
        for origin, destination in zip(path, path[1:])
    ]
    result_df = routines.daily_travel_motifs(spark, inputs(trips=trip_rows))
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [("weekday", motif, 3, 1, 0.25) for motif in path_by_motif],
    )


def test_catchment_counts_only_walk_leg_immediately_before_boarding(spark, inputs):
    def make_bus_trip(access_mode: str, metres: float) -> dict:
        return trip(
            links_info=[
                make_leg(route("F", metres=metres), access_mode),
                make_leg(route("R1", "R2"), "bus "),
            ]
        )

    bus_trips = [
        make_bus_trip("WALK", 200.9),
        make_bus_trip("WALK", 900),
        make_bus_trip("CAR", 5000),
    ]
    result_df = access.stop_catchments(
        spark, inputs(trips=bus_trips, agent_weights=[weight("2")])
    )
    assert collect_sorted_tuples(result_df) == [("BUS", "R1", 3, 6, 200, 900)]


def test_consecutive_slow_hours_merge_into_one_congestion_period(spark):
    seconds_by_hour = {6: 10, 7: 10, 8: 40, 9: 20, 10: 10, 11: 50, 12: 10}
    routes = [
        route("R", start=at(f"{hour:02}:15"), seconds=seconds)
        for hour, seconds in seconds_by_hour.items()
    ]
    periods_df = links.find_congestion_periods(
        create_feed_df(spark, "trips", [trip(links_info=[make_leg(r)]) for r in routes])
    )
    actual = collect_sorted_tuples(
        periods_df, "spell_start", "spell_end", "delay_seconds"
    )
    assert_same_rows(
        actual, [(at("08:00"), at("10:00"), 40.0), (at("11:00"), at("12:00"), 40.0)]
    )


def test_assigns_stays_to_sectors_by_azimuth_and_preserves_total_hours(spark):
    azimuths = {"north": "350", "south": "180", "south too": "180.5", "unknown": None}
    cells = [(cgi, 150.0, -33.0, azimuth) for cgi, azimuth in azimuths.items()]
    minutes_by_coords = {"150.001,-32.99": 60, "150,-33.01": 120, "151,-33": 30}
    rows = [
        {"coords": coords, "stay_dur_mins": minutes, "w": "3"}
        for coords, minutes in minutes_by_coords.items()
    ]
    result_df = sectors.compute_sector_loads(
        create_df(
            spark, "cgi string, lon double, lat double, antenna_azimuth string", cells
        ),
        create_feed_df(spark, "stays", rows),
    )
    assert_same_rows(
        collect_sorted_tuples(
            result_df, "site_lon", "azimuth", "cells", "person_hours"
        ),
        [
            (150.0, 350, 1, 3.0),
            (150.0, 180, 2, 6.0),
            (150.0, None, 1, 0.0),
            (None, None, 0, 1.5),
        ],
    )


def test_reachable_jobs_include_multi_hop_destinations_and_origin_zone(spark):
    minutes_by_od_pair = {(1, 2): 10, (2, 3): 15, (1, 3): 50, (3, 4): 36}
    car_trips = [
        trip(
            start_geo_unit_id=origin,
            end_geo_unit_id=destination,
            end_time=at(f"08:{minutes}"),
            dominant_mode="CAR",
        )
        for (origin, destination), minutes in minutes_by_od_pair.items()
    ]
    jobs_df = create_df(
        spark,
        "work_sa3 string, jobs bigint",
        [("10101", 1), ("10102", 20), ("10103", 300), ("10201", 4000)],
    )
    result_df = access.count_reachable_jobs(
        create_feed_df(spark, "trips", car_trips),
        jobs_df,
        create_feed_df(spark, "geo_hierarchy", HIERARCHY),
    )
    actual = {
        (zone, mode_group): metrics
        for zone, mode_group, *metrics in collect_sorted_tuples(result_df)
    }
    assert len(actual) == 15
    assert actual["10101", "car"] == [3, 21, 321, 321] and actual["10102", "car"] == [
        3,
        320,
        320,
        4320,
    ]
    assert actual["10101", "transit"] == [1, 1, 1, 1] and actual["50101", "active"] == [
        1,
        0,
        0,
        0,
    ]


def test_car_accumulation_carries_forward_through_hours_without_trips(spark, inputs):
    outbound = trip(start_time=at("00:10"), end_time=at("00:40"), dominant_mode="CAR")
    inbound = {
        **outbound,
        "start_geo_unit_id": 2,
        "end_geo_unit_id": 1,
        "start_time": at("04:10"),
        "end_time": at("04:40"),
    }
    result_df = routines.car_accumulation(
        spark, inputs(trips=[outbound, inbound], agent_weights=[weight("5")])
    )
    cars_by_hour = dict(
        collect_sorted_tuples(
            result_df.filter("sa3 = '10102'"), "local_hour", "accumulation"
        )
    )
    assert cars_by_hour == {hour: 5 * (11 <= hour < 15) for hour in range(24)}


def test_stay_metrics_handle_null_duration_even_count_and_zone_name_variants(spark):
    stay_values = [
        ("a", "1", 10),
        ("a", "2.9", 20),
        ("b", "2", 100),
        ("c", "3", None),
        ("d", "0.9", 7),
    ]
    near_home = {"home_sa2": "11", "distance_from_home_1000": True, "file_date": DAY}
    rows = [
        {"agent_id": agent, "w": w, "stay_dur_mins": minutes, **near_home}
        for agent, w, minutes in stay_values
    ]
    rows += [
        {**rows[0], "distance_from_home_1000": False},
        {**rows[0], "home_sa2": "19"},
    ]
    zone_rows = [
        {"sa2": "11", "sa2_name": name} for name in ("St Ives", "St. Ives", "St Ives")
    ]
    result_df = stays.compute_daily_stay_metrics(
        create_feed_df(spark, "stays", rows),
        create_feed_df(spark, "geo_hierarchy", zone_rows),
    )
    assert collect_sorted_tuples(result_df, *result_df.columns[:6], "sa2_name") == [
        ("11", "20240401", 7, 260, 65.0, 30, name) for name in ("St Ives", "St. Ives")
    ]


@pytest.fixture
def commutes(inputs) -> str:
    """Write a duplicated 2 km, 30 min drive (weight 3), a 6.5 km, 1 h drive (weight 1) and a walk (weight 4)."""
    short = trip(dominant_mode="CAR", distance=2000.0)
    long = trip(
        agent_id="b",
        dominant_mode="car ",
        distance=6500.0,
        end_geo_unit_id=3,
        end_time=at("09:00"),
    )
    walk = trip(
        agent_id="c",
        dominant_mode="WALK",
        distance=-1.0,
        end_geo_unit_id=5,
        start_time=at("07:00"),
    )
    weights = [weight("3"), weight("1", "b"), weight("4", "c"), weight("-9", "d")]
    return inputs(
        trips=[short, short, long, walk, {**short, "agent_id": "d"}],
        agent_weights=weights,
    )


def test_od_matrix_and_travel_times_use_weights_instead_of_row_counts(spark, commutes):
    assert collect_sorted_tuples(
        demand.od_matrix_sa4(spark, commutes).drop("period")
    ) == [
        ("101", "101", "CAR", 2, 2, 4, 12.5, 3.125),
        ("101", "501", "WALK", 1, 1, 4, None, None),
    ]
    assert collect_sorted_tuples(demand.od_travel_time_reliability(spark, commutes))[
        0
    ] == ("101", "101", "CAR", 2, 4, 1800, 3600, 2.0)


def test_computes_mode_trip_length_and_destination_shares(spark, commutes):
    shares = collect_sorted_tuples(
        demand.mode_share_rollup(spark, commutes), "zone_level", "travel_mode", "share"
    )
    assert shares == [
        (level, mode, 0.5)
        for level in ("all", "gcc", "sa4", "state")
        for mode in ("CAR", "WALK")
    ]
    lengths = collect_sorted_tuples(
        demand.trip_length_distribution(spark, commutes),
        "band_km",
        "share",
        "cumulative_share",
    )
    assert lengths == [(2, 0.75, 0.75), (6, 0.25, 1.0)]
    destinations = collect_sorted_tuples(
        demand.top_destinations(spark, commutes), "place", "destination_sa3", "share"
    )
    assert destinations == [(1, "50101", 0.5), (2, "10102", 0.375), (3, "10103", 0.125)]


def test_peak_tie_resolves_to_earlier_hour_and_interstate_flows_are_netted(
    spark, commutes
):
    profile_df = demand.hourly_departure_profile(spark, commutes)
    assert profile_df.count() == 24
    active_hours = collect_sorted_tuples(
        profile_df.filter("share > 0"), "local_hour", "weighted_trips", "is_peak"
    )
    assert active_hours == [(18, 4, True), (19, 4, False)]
    assert collect_sorted_tuples(
        demand.interstate_flows(spark, commutes), "destination_state", "net_trips"
    ) == [("1", 0), ("5", 4)]


def test_derives_walk_legs_transfers_and_mode_chain_for_multimodal_trip(spark, inputs):
    leg_specs = [
        ("WALK", "08:00", 100),
        ("BUS", "08:10", 900),
        ("walk", "08:12", 40),
        ("WALK", "08:13", 60),
    ]
    leg_specs += [("TRAIN", "08:20", 9000), ("WALK", "08:25", 300)]
    trip_legs = [
        make_leg(route("L", start=at(start), metres=metres), mode)
        for mode, start, metres in leg_specs
    ]
    multimodal_trip = trip(
        end_geo_unit_id=4,
        links_info=trip_legs,
        list_of_modes=[mode for mode, *_ in leg_specs],
    )
    root = inputs(trips=[multimodal_trip] * 2, agent_weights=[weight("2")])
    assert collect_sorted_tuples(modes.walk_access_egress(spark, root)) == [
        ("101", "access", "BUS", 1, 2, 100.0),
        ("101", "transfer", "TRAIN", 2, 4, 50.0),
        ("102", "egress", "TRAIN", 1, 2, 300.0),
    ]
    assert collect_sorted_tuples(modes.mode_transfers(spark, root)) == [
        ("BUS", "TRAIN", 8, 1, 2, 540.0, 540)
    ]
    assert collect_sorted_tuples(modes.mode_chain_patterns(spark, root)) == [
        ("1CITY", "WALK>BUS>WALK>TRAIN>WALK", 1, 2, 1.0)
    ]


def test_computes_link_volumes_turn_shares_and_speeds_at_junction(spark, inputs):
    trip_to_b = trip(links_info=[make_leg(route("A", "B", seconds=10))])
    trip_to_c = trip(
        agent_id="b",
        links_info=[make_leg(route("A", "C", start=at("09:00"), seconds=40))],
    )
    root = inputs(
        trips=[trip_to_b, trip_to_b, trip_to_c],
        agent_weights=[weight("3"), weight("1", "b")],
    )
    volumes = collect_sorted_tuples(
        links.link_volumes(spark, root), "link_id", "traversals", "volume", "person_km"
    )
    assert_same_rows(volumes, [("A", 2, 4, 0.4), ("B", 1, 3, 0.3), ("C", 1, 1, 0.1)])
    assert collect_sorted_tuples(
        links.link_turn_volumes(spark, root), "to_link", "share"
    ) == [("B", 0.75), ("C", 0.25)]
    speeds_df = links.link_congestion(spark, root).filter("link_id = 'A'")
    assert collect_sorted_tuples(
        speeds_df, "local_hour", "speed_kmh", "speed_ratio"
    ) == [(8, 36.0, 1.0), (9, 9.0, 0.25)]
