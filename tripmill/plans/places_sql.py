"""Brute-force DuckDB SQL implementations of the presence, coverage and nearest-neighbour reports."""

from tripmill.functions.parsing_sql import (
    great_circle,
    unnest_legs,
    is_valid_position,
    with_position,
)
from tripmill.operators.outlines_sql import build_edges_sql, build_point_in_polygon_sql
from tripmill.plans.cells_sql import ACTIVE_CELLS
from tripmill.plans.stays_sql import WEIGHTED_STAYS


def _join_suburbs_sql(points: str) -> str:
    return f"{points} JOIN {build_point_in_polygon_sql(points, 'suburb_boundaries', 'geometry')} USING (lon, lat)"


HOURLY_PRESENCE = f"""
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', in_time_local), out_time_local, INTERVAL 1 HOUR))
        AS at_hour
    FROM {with_position(WEIGHTED_STAYS)}
    WHERE agent_id IS NOT NULL AND {is_valid_position("lon", "lat")})
SELECT suburb_code, at_hour, count(*) AS agents, sum(heaviest)::BIGINT AS people,
    sum(if(at_home, 0, heaviest))::BIGINT AS visitors
FROM (
    SELECT ssc_code16 AS suburb_code, at_hour, agent_id, max(weight) AS heaviest,
        bool_or(distance_from_home_1000) AS at_home
    FROM {_join_suburbs_sql("hours")} WHERE at_hour >= in_time_local GROUP BY ALL)
GROUP BY ALL
"""

SUBURB_CELL_LOAD = f"""
WITH active AS {ACTIVE_CELLS},
visits AS (
    SELECT DISTINCT * EXCLUDE (file_date) FROM {with_position(WEIGHTED_STAYS)}
    WHERE stay_dur_mins > 0)
SELECT ssc_code16 AS suburb_code, ssc_name16 AS suburb_name, coalesce(counted, 0) AS cells,
    coalesce(spent, 0) AS person_hours, person_hours / counted AS hours_per_cell
FROM suburb_boundaries
LEFT JOIN (
    SELECT ssc_code16, count(DISTINCT cgi) AS counted FROM {_join_suburbs_sql("active")} GROUP BY ALL)
    USING (ssc_code16)
LEFT JOIN (
    SELECT ssc_code16, sum(weight::BIGINT * stay_dur_mins) / 60 AS spent
    FROM {_join_suburbs_sql("visits")} GROUP BY ALL)
    USING (ssc_code16)
"""

NEAREST_CELLS = f"""
WITH starts AS (
    SELECT leg.start_lon, leg.start_lat, count(*) AS legs FROM {unnest_legs("trips")}
    WHERE abs(leg.start_lon) <= 180 AND abs(leg.start_lat) <= 90 GROUP BY ALL),
in_range AS (
    SELECT *, {great_circle("start_lon", "start_lat", "lon", "lat")} AS metres
    FROM starts JOIN {ACTIVE_CELLS} ON lat BETWEEN start_lat - 0.05 AND start_lat + 0.05
    WHERE metres <= 5000),
tied AS (
    SELECT * FROM in_range
    QUALIFY metres <= min(metres) OVER (PARTITION BY start_lon, start_lat) + 1e-6)
SELECT starts.*, min(cgi) AS cgi, first(metres ORDER BY cgi, metres) AS distance_m
FROM starts LEFT JOIN tied USING (start_lon, start_lat) GROUP BY ALL
"""

SNAPPED_ENDPOINTS = f"""
WITH ends AS (
    SELECT lon, lat, count(*) AS leg_ends
    FROM (
        SELECT unnest([leg.start_lon, leg.end_lon]) AS lon, unnest([leg.start_lat, leg.end_lat]) AS lat
        FROM {unnest_legs("trips")})
    WHERE isfinite(lon) AND isfinite(lat) GROUP BY ALL),
unmapped AS MATERIALIZED (
    SELECT * FROM ends ANTI JOIN {build_point_in_polygon_sql("ends", "sa1_zones", "geom")} USING (lon, lat)),
sides AS MATERIALIZED (
    SELECT origin_sa1, x1, y1, x2, y2, x2 - x1 AS dx, y2 - y1 AS dy
    FROM {build_edges_sql("sa1_zones", "geom")} JOIN sa1_zones ON outline = md5_number(geom)),
near AS (
    SELECT lon, lat, origin_sa1,
        ((lon - x1) * dx + (lat - y1) * dy) / nullif(dx * dx + dy * dy, 0) AS foot,
        least(greatest(foot, 0), 1) AS along,
        sqrt((x1 + along * dx - lon) ** 2 + (y1 + along * dy - lat) ** 2) AS away
    FROM unmapped JOIN sides
        ON lon BETWEEN least(x1, x2) - 0.03 AND greatest(x1, x2) + 0.03
        AND lat BETWEEN least(y1, y2) - 0.03 AND greatest(y1, y2) + 0.03),
tied AS (
    SELECT * FROM near WHERE away <= 0.02
    QUALIFY away <= min(away) OVER (PARTITION BY lon, lat) + 1e-9)
SELECT unmapped.*, min(origin_sa1) AS sa1, if(min(away) < 1e-9, 0, min(away)) AS distance_deg
FROM unmapped LEFT JOIN tied USING (lon, lat) GROUP BY ALL
"""

DENSE_GRID_SQUARES = f"""
SELECT floor(256 * lon)::INTEGER AS grid_x, floor(256 * lat)::INTEGER AS grid_y,
    count(DISTINCT agent_id) AS agents
FROM {with_position("stays")} WHERE agent_id IS NOT NULL AND {is_valid_position("lon", "lat")}
GROUP BY grid_x, grid_y
QUALIFY 2 * agents * count(*) OVER () >= 3 * sum(agents) OVER ()
"""
