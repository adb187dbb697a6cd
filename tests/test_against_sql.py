"""Test every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from tests.comparing import assert_matches_sql
from tripmill.jobs import catch_up, catch_up_sql, intake, upserts
from tripmill.plans import (
    access,
    access_sql,
    agents,
    agents_sql,
    cells,
    cells_sql,
    demand,
    demand_sql,
    gaps,
    gaps_sql,
    legs,
    legs_sql,
    links,
    links_sql,
    modes,
    modes_sql,
    quality,
    quality_sql,
    release,
    release_sql,
    residence,
    residence_sql,
    routines,
    routines_sql,
    sectors,
    sectors_sql,
    stays,
    stays_sql,
    trips,
    trips_sql,
    visits,
    visits_sql,
    zones,
    zones_sql,
)
from tripmill.sources.scratch import checkpointed
from tripmill.streaming import (
    cell_streams,
    stay_streams,
    traffic_streams,
    traffic_streams_sql,
    trip_streams,
    trip_streams_sql,
)

SQL_REFERENCES = {
    access.job_accessibility: access_sql.JOBS_WITHIN_REACH,
    access.stop_catchments: access_sql.WALKS_TO_BOARDINGS,
    agents.agent_activity_space: agents_sql.ACTIVITY_SPACES,
    agents.agent_tours: agents_sql.TOURS,
    agents.overlapping_trips: agents_sql.OVERLAPPING_TRIPS,
    agents.panel_turnover: agents_sql.PANEL_TURNOVER,
    agents.resident_trip_rates: agents_sql.TRIP_RATES,
    agents.trip_next_stay: agents_sql.NEXT_STAYS,
    catch_up.base_trips_backfill: catch_up_sql.DAILY_BASE_TOTALS,
    catch_up.month_end_run: catch_up_sql.STAGE_TOTALS,
    cell_streams.stream_cell_status_changes: cells_sql.CELL_STATUS_CHANGES,
    cells.cells_enriched: cells_sql.ENRICHED_CELLS,
    demand.hourly_departure_profile: demand_sql.DEPARTURE_PROFILE,
    demand.interstate_flows: demand_sql.STATE_FLOWS,
    demand.leg_od_matrix_sa1: demand_sql.SA1_LEG_MATRIX,
    demand.mode_share_rollup: demand_sql.MODE_SHARES,
    demand.od_matrix_sa4: demand_sql.SA4_TRIP_MATRIX,
    demand.od_month_change: demand_sql.MONTH_ON_MONTH,
    demand.od_travel_time_reliability: demand_sql.TRAVEL_TIME_RELIABILITY,
    demand.top_destinations: demand_sql.TOP_DESTINATIONS,
    demand.trip_length_distribution: demand_sql.LENGTH_DISTRIBUTION,
    gaps.delivery_completeness: gaps_sql.DAY_COMPLETENESS,
    gaps.weight_gap_fill: gaps_sql.IMPUTED_WEIGHTS,
    intake.boundaries_load: zones_sql.BOUNDARY_METRICS,
    intake.cell_inventory_load: cells_sql.CELL_INVENTORY,
    intake.route_check: quality_sql.ROUTE_STATUS_COUNTS,
    intake.stay_feed_check: quality_sql.STAY_ERROR_COUNTS,
    intake.trip_feed_check: quality_sql.TRIP_ERROR_COUNTS,
    intake.weights_load: quality_sql.WEIGHT_STATUSES,
    legs.combined_movements: legs_sql.COMBINED_MOVEMENTS,
    legs.exploded_legs: legs_sql.EXPLODED_LEGS,
    legs.exploded_trips: legs_sql.EXPLODED_TRIPS,
    legs.leg_points: legs_sql.LEG_POINTS,
    legs.monthly_legs: legs_sql.MONTHLY_LEGS,
    legs.route_sublegs: legs_sql.ROUTE_SUBLEGS,
    links.approx_busy_corridors: links_sql.BUSY_CORRIDORS,
    links.link_congestion: links_sql.HOURLY_CAR_SPEEDS,
    links.link_slowdowns: links_sql.CONGESTION_PERIODS,
    links.link_turn_volumes: links_sql.TURN_VOLUMES,
    links.link_volumes: links_sql.LINK_VOLUMES,
    links.od_route_choice: links_sql.ROUTE_CHOICES,
    links.select_link_flows: links_sql.BUSIEST_LINK_FLOWS,
    modes.mode_chain_patterns: modes_sql.MODE_CHAINS,
    modes.mode_transfers: modes_sql.TRANSFERS,
    modes.walk_access_egress: modes_sql.ACCESS_EGRESS_WALKS,
    quality.trip_attrition: quality_sql.TRIP_ATTRITION,
    quality.trip_route_reconciliation: quality_sql.ROUTE_RECONCILIATION,
    quality.zone_assignment_agreement: quality_sql.ORIGIN_ZONE_AGREEMENT,
    release.od_matrix_release: release_sql.RELEASED_FLOWS,
    residence.home_relocations: residence_sql.RELOCATIONS,
    residence.home_zone_check: residence_sql.HOME_AGREEMENT,
    residence.overnight_visitors: residence_sql.NIGHTLY_POPULATION,
    routines.car_accumulation: routines_sql.CAR_BALANCES,
    routines.daily_travel_motifs: routines_sql.MOTIF_COUNTS,
    sectors.cell_sector_load: sectors_sql.SECTOR_LOADS,
    stay_streams.stream_stay_metrics: stays_sql.HOME_ZONE_TOTALS,
    stays.commute_matrix: stays_sql.COMMUTE_MATRIX,
    stays.home_episodes: stays_sql.HOME_EPISODES,
    stays.population_expansion: stays_sql.EXPANDED_POPULATION,
    stays.stay_at_home_trend: stays_sql.HOME_SHARE_TREND,
    stays.stay_metrics: stays_sql.STAY_METRICS,
    stays.stay_metrics_work_zone: stays_sql.WORK_ZONE_STAY_METRICS,
    stays.stay_quantiles_all_states: stays_sql.STAY_QUANTILES,
    traffic_streams.stream_leg_zone_flows: traffic_streams_sql.LEG_ZONE_FLOWS,
    traffic_streams.stream_link_speeds: traffic_streams_sql.SLIDING_LINK_SPEEDS,
    traffic_streams.stream_zone_departures: traffic_streams_sql.HOURLY_DEPARTURES,
    trip_streams.stream_agent_journeys: trip_streams_sql.JOURNEYS,
    trip_streams.stream_base_trips: trips_sql.BASE_TRIPS,
    trip_streams.stream_monthly_trips: trips_sql.MONTHLY_TRIPS,
    trips.base_trips: trips_sql.BASE_TRIPS,
    trips.monthly_trips: trips_sql.MONTHLY_TRIPS,
    trips.retained_trips: trips_sql.RETAINED_TRIPS,
    upserts.cell_history: cells_sql.CELL_HISTORY,
    upserts.cell_registry_upsert: cells_sql.CELL_REGISTRY,
    upserts.late_trips_merge: trips_sql.CURRENT_TRIPS,
    visits.agent_places: visits_sql.RANKED_PLACES,
    visits.stay_contacts: visits_sql.DAILY_CONTACTS,
    zones.zone_adjacency: zones_sql.ADJACENT_SA1S,
}


@pytest.mark.parametrize("query", SQL_REFERENCES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, root, query):
    assert_matches_sql(query(spark, root), SQL_REFERENCES[query], root)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (legs.legs_mapped_sa4, legs_sql.LEGS_WITH_SA4),
        (legs.legs_mapped_sa1, legs_sql.LEGS_WITH_SA1),
    ],
    ids=["sa4", "sa1"],
)
def test_mapped_legs_match_reference_sql_with_one_id_per_leg(spark, root, query, sql):
    mapped_df = checkpointed(query(spark, root))
    assert_matches_sql(mapped_df.drop("uuid"), sql, root)
    zone_columns = [
        name for name in mapped_df.columns if name.startswith(("origin", "destination"))
    ]
    assert (
        mapped_df.drop(*zone_columns).distinct().count()
        == legs.leg_points(spark, root).count()
    )
    assert (
        mapped_df.select("uuid").dropna().distinct().count()
        == legs.leg_points(spark, root).count()
    )
