"""DuckDB SQL implementations of the link traffic reports."""

from tripmill.functions.parsing_sql import (
    normalise_label,
    unnest_legs,
    seconds,
    unnest_sublegs,
)
from tripmill.plans.legs_sql import ROUTE_SUBLEGS
from tripmill.plans.trips_sql import DISTINCT_TRIPS, WEIGHTED_TRIPS


def timed_traversals_sql(trips: str) -> str:
    """Build a subquery for sub-legs with positive duration and distance.

    Adds ``travel_mode``, ``took`` (duration in seconds) and ``speed`` (km/h).
    """
    return f"""(
        SELECT link_id, direction, enter_time, link_distance, {normalise_label("leg.mode")} AS travel_mode,
            {seconds("enter_time", "exit_time")} AS took, 3.6 * link_distance / took AS speed
        FROM {unnest_sublegs(unnest_legs(trips))} WHERE exit_time > enter_time AND link_distance > 0)"""


LINK_VOLUMES = f"""
SELECT enter_time::DATE AS date, link_id, direction, {normalise_label("leg_mode")} AS travel_mode,
    count(*) AS traversals, count(DISTINCT agent_id) AS agents, sum(weight)::BIGINT AS volume,
    sum(weight * link_distance / 1000) FILTER (link_distance >= 0) AS person_km
FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM ({ROUTE_SUBLEGS}))
WHERE weight > 0 AND link_id <> '' GROUP BY ALL
"""

HOURLY_CAR_SPEEDS = f"""
WITH driven AS (
    SELECT * FROM {timed_traversals_sql(DISTINCT_TRIPS)} WHERE travel_mode = 'CAR' AND link_id <> ''),
free_flow AS (
    SELECT link_id, direction,
        list(speed ORDER BY speed)[ceil(85 * count(*) / 100)::BIGINT] AS free_flow_kmh
    FROM driven GROUP BY ALL),
hourly AS (
    SELECT link_id, direction, hour(enter_time)::INTEGER AS local_hour, count(*) AS traversals,
        3.6 * sum(link_distance) / sum(took) AS speed_kmh
    FROM driven GROUP BY ALL)
SELECT *, speed_kmh / free_flow_kmh AS speed_ratio
FROM hourly JOIN free_flow USING (link_id, direction)
"""

CONGESTION_PERIODS = f"""
WITH hourly AS (
    SELECT link_id, direction, date_trunc('hour', enter_time) AS hour, count(*) AS cars,
        sum(link_distance) AS metres, sum(took) AS spent, 3.6 * metres / spent AS mean_speed
    FROM {timed_traversals_sql(DISTINCT_TRIPS)} WHERE travel_mode = 'CAR' AND link_id <> '' GROUP BY 1, 2, 3),
slow AS (
    SELECT *, median(mean_speed) OVER way AS usual_kmh FROM hourly
    WINDOW way AS (PARTITION BY link_id, direction)
    QUALIFY count(*) OVER way >= 5 AND round(mean_speed / usual_kmh, 6) < 0.6),
opened AS (
    SELECT *, if(lag(hour) OVER (PARTITION BY link_id, direction ORDER BY hour) = hour - INTERVAL 1 HOUR,
        NULL, hour) AS opening
    FROM slow)
SELECT link_id, direction, usual_kmh, spell_start, max(hour) + INTERVAL 1 HOUR AS spell_end,
    sum(cars)::BIGINT AS traversals, 3.6 * sum(metres) / sum(spent) AS speed_kmh,
    sum(spent - 3.6 * metres / usual_kmh) AS delay_seconds
FROM (SELECT *, max(opening) OVER (PARTITION BY link_id, direction ORDER BY hour) AS spell_start FROM opened)
GROUP BY ALL
"""

_NUMBERED_LEGS = f"(SELECT weight, leg, row_number() OVER () AS id FROM {unnest_legs(WEIGHTED_TRIPS)})"

TURN_VOLUMES = f"""
SELECT from_link, from_direction, to_link, to_direction, count(*) AS turns,
    sum(weight)::BIGINT AS volume,
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY from_link, from_direction) AS share
FROM (
    SELECT weight, link_id AS from_link, direction AS from_direction,
        lead(link_id) OVER route AS to_link, lead(direction) OVER route AS to_direction
    FROM {unnest_sublegs(_NUMBERED_LEGS)} WINDOW route AS (PARTITION BY id ORDER BY subleg_no))
WHERE from_link <> '' AND to_link <> ''
GROUP BY from_link, from_direction, to_link, to_direction
"""

BUSIEST_LINK_FLOWS = f"""
WITH uses AS (
    SELECT origin_sa3, destination_sa3, weight, unnest(list_distinct(list_of_links)) AS link_id
    FROM {WEIGHTED_TRIPS}),
ranked AS (
    SELECT link_id, (row_number() OVER (ORDER BY sum(weight) DESC, link_id))::INTEGER AS place,
        sum(weight)::BIGINT AS link_volume
    FROM uses WHERE link_id <> '' GROUP BY link_id)
SELECT ranked.*, origin_sa3, destination_sa3, count(*) AS trip_count,
    sum(weight)::BIGINT AS weighted_trips, sum(weight) / max(link_volume) AS share
FROM ranked JOIN uses USING (link_id) WHERE place <= 20 GROUP BY ALL
"""

ROUTE_CHOICES = f"""
SELECT start_geo_unit_id, end_geo_unit_id, travel_mode, sum(taken)::BIGINT AS trip_count,
    count(*) AS routes, first(route ORDER BY taken DESC, route) AS usual_route,
    max(taken) / sum(taken) AS usual_share
FROM (
    SELECT start_geo_unit_id, end_geo_unit_id, {normalise_label("dominant_mode")} AS travel_mode,
        list_aggregate(list_of_links, 'string_agg', ',') AS route, count(*) AS taken
    FROM {DISTINCT_TRIPS} GROUP BY ALL)
WHERE start_geo_unit_id IS NOT NULL AND end_geo_unit_id IS NOT NULL AND route <> ''
GROUP BY ALL
"""

RANKED_SPEEDS = f"""
SELECT travel_mode, hour(enter_time)::INTEGER AS local_hour, list(speed ORDER BY speed) AS speeds
FROM {timed_traversals_sql("trips")} GROUP BY ALL
"""

BUSY_CORRIDORS = """
SELECT a || '>' || b || '>' || c AS corridor, count(*) AS passages,
    (sum(count(*)) OVER ())::BIGINT AS all_passages
FROM (
    SELECT unnest(list_of_links) AS a, unnest(list_of_links[2:]) AS b, unnest(list_of_links[3:]) AS c
    FROM trips)
WHERE a <> '' AND b <> '' AND c <> '' GROUP BY corridor
QUALIFY passages * 1000 >= all_passages
"""
