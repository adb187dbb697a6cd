"""Registry of the jobs, streams and reports available as CLI commands."""

from tripmill.jobs import (
    catch_up,
    conformed,
    exports,
    intake,
    monthly_reports,
    stages,
    upserts,
    visitors,
)
from tripmill.models import (
    anomalies,
    destinations,
    durations,
    forecast,
    gravity,
    leg_modes,
    purposes,
    route_repair,
    segments,
)
from tripmill.plans import (
    access,
    agents,
    assignment,
    demand,
    gaps,
    legs,
    links,
    modes,
    networks,
    places,
    quality,
    release,
    residence,
    routines,
    sectors,
    stays,
    visits,
    zones,
)
from tripmill.streaming import cell_streams, stay_streams, traffic_streams, trip_streams

# Jobs manage their own tables under the output root. Their parameters map to CLI arguments.
JOBS = {
    "base_trips": stages.write_base_trips,
    "exploded_trips": stages.write_exploded_trips,
    "exploded_legs": stages.write_exploded_legs,
    "monthly_trips": stages.write_monthly_trips,
    "retained_trips": stages.write_retained_trips,
    "monthly_legs": stages.write_monthly_legs,
    "leg_points": stages.write_leg_points,
    "legs_mapped_sa4": stages.write_legs_mapped_sa4,
    "legs_mapped_sa1": stages.write_legs_mapped_sa1,
    "combined_movements": stages.write_combined_movements,
    "base_trips_backfill": catch_up.backfill_base_trips,
    "month_end_run": catch_up.run_month_end,
    "monthly_report_run": monthly_reports.publish_month,
    "cells_enriched": exports.export_enriched_cells,
    "stay_metrics": exports.export_stay_metrics,
    "weights_load": intake.load_weights,
    "cell_inventory_load": intake.load_cell_inventory,
    "boundaries_load": intake.load_boundaries,
    "mixed_deliveries_load": conformed.load_mixed_deliveries,
    "trip_feed_check": intake.check_trips,
    "stay_feed_check": intake.check_stays,
    "route_check": intake.check_routes,
    "late_trips_merge": upserts.merge_trips,
    "cell_registry_upsert": upserts.merge_cell_registry,
    "cell_history": upserts.extend_cell_history,
    "approx_zone_visitors": visitors.sketch_zone_visitors,
    "leg_mode_classifier": leg_modes.train_leg_modes,
    "leg_mode_predictions": leg_modes.predict_leg_modes,
    "trip_duration_model": durations.train_trip_durations,
    "trip_duration_predictions": durations.predict_trip_durations,
    "next_destination_model": destinations.train_destinations,
    "next_destination_predictions": destinations.predict_destinations,
    "od_gravity_model": gravity.train_gravity,
    "agent_mode_segments": segments.train_segments,
    "zone_demand_forecast": forecast.forecast_zone_demand,
}

STREAMS = (
    trip_streams.BaseTripStream,
    trip_streams.MonthlyTripStream,
    trip_streams.JourneyStream,
    traffic_streams.ZoneDepartureStream,
    traffic_streams.LegFlowStream,
    traffic_streams.LinkSpeedStream,
    stay_streams.StayMetricStream,
    cell_streams.CellStatusStream,
)

# Reports query one period's deliveries or all of them. Each command is named after its function.
REPORTS = (
    quality.trip_attrition,
    quality.trip_route_reconciliation,
    quality.zone_assignment_agreement,
    gaps.delivery_completeness,
    gaps.weight_gap_fill,
    demand.od_matrix_sa4,
    demand.leg_od_matrix_sa1,
    demand.mode_share_rollup,
    demand.hourly_departure_profile,
    demand.trip_length_distribution,
    demand.od_travel_time_reliability,
    demand.od_month_change,
    demand.top_destinations,
    demand.interstate_flows,
    release.od_matrix_release,
    routines.daily_travel_motifs,
    routines.car_accumulation,
    access.job_accessibility,
    access.stop_catchments,
    modes.walk_access_egress,
    modes.mode_transfers,
    modes.mode_chain_patterns,
    legs.route_sublegs,
    links.link_volumes,
    links.link_congestion,
    links.link_slowdowns,
    links.link_turn_volumes,
    links.select_link_flows,
    links.od_route_choice,
    links.approx_speed_quantiles,
    links.approx_busy_corridors,
    assignment.car_traffic_assignment,
    agents.panel_turnover,
    agents.agent_tours,
    agents.overlapping_trips,
    agents.resident_trip_rates,
    agents.trip_next_stay,
    agents.agent_activity_space,
    visits.agent_places,
    visits.stay_contacts,
    stays.population_expansion,
    stays.stay_quantiles_all_states,
    stays.stay_metrics_work_zone,
    stays.stay_at_home_trend,
    stays.home_episodes,
    stays.commute_matrix,
    residence.home_zone_check,
    residence.overnight_visitors,
    residence.home_relocations,
    places.suburb_hourly_presence,
    places.suburb_cell_load,
    sectors.cell_sector_load,
    places.leg_start_nearest_cell,
    places.unmapped_point_snap,
    places.zone_person_km,
    places.stay_hotspots,
    zones.zone_adjacency,
    zones.sa1_suburb_correspondence,
    networks.od_matrix_balancing,
    networks.unit_flow_rank,
    networks.link_network_components,
    networks.hub_travel_times,
    networks.travel_regions,
    networks.similar_route_agents,
    route_repair.route_gap_repair,
    purposes.trip_purpose_inference,
    anomalies.agent_anomaly_scores,
)
