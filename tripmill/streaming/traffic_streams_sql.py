"""Batch equivalents of the streaming traffic tables, in DuckDB SQL."""

from tripmill.functions.parsing_sql import normalise_label
from tripmill.operators.outlines_sql import build_point_in_polygon_sql
from tripmill.plans.legs_sql import BASE_LEGS
from tripmill.plans.links_sql import timed_traversals_sql

HOURLY_DEPARTURES = """
SELECT date_trunc('hour', start_time) AS window_start, sa4 AS origin_sa4, count(*) AS trip_count,
    count(*) FILTER (file_date - start_time::DATE >= 2) AS late_trips,
    sum(if(distance >= 0 AND isfinite(distance), distance / 1000, 0)) AS total_km
FROM trips LEFT JOIN geo_hierarchy ON geo_hierarchy_base_id = start_geo_unit_id
WHERE start_time IS NOT NULL GROUP BY ALL
"""

_LEG_ENDPOINTS = """(
    SELECT unnest([leg.start_lon, leg.end_lon]) AS lon, unnest([leg.start_lat, leg.end_lat]) AS lat
    FROM routed)"""

LEG_ZONE_FLOWS = f"""
WITH routed AS MATERIALIZED (
    SELECT file_date, weight, leg FROM {BASE_LEGS}
    WHERE len(list_of_modes) >= 2 AND leg.route_taken IS NOT NULL),
placed AS MATERIALIZED {build_point_in_polygon_sql(_LEG_ENDPOINTS, "sa4_zones", "geom")}
SELECT file_date, o.origin_sa4, d.origin_sa4 AS destination_sa4, {normalise_label("leg.mode")} AS travel_mode,
    count(*) AS legs, sum(weight)::BIGINT AS weighted_legs
FROM routed
LEFT JOIN placed o ON o.lon = leg.start_lon AND o.lat = leg.start_lat
LEFT JOIN placed d ON d.lon = leg.end_lon AND d.lat = leg.end_lat
GROUP BY ALL
"""

SLIDING_LINK_SPEEDS = f"""
SELECT window_start, link_id, count(*) AS traversals,
    3.6 * sum(link_distance) / sum(took) AS speed_kmh
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, enter_time) - to_minutes(unnest([0, 30]))
        AS window_start
    FROM {timed_traversals_sql("trips")} WHERE travel_mode IN ('CAR', 'BUS') AND link_id <> '')
GROUP BY ALL
"""
