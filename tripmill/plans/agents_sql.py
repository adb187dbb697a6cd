"""DuckDB reference queries for the longitudinal agent reports, using plain self-joins."""

from tripmill.functions.parsing_sql import (
    PERIOD,
    great_circle,
    is_valid_position,
    parse_int,
    with_position,
)
from tripmill.plans.stays_sql import WEIGHTED_STAYS
from tripmill.plans.trips_sql import BASE_TRIPS

PANEL_TURNOVER = f"""
WITH panel AS (
    SELECT file_date, agent_id, max({parse_int("weight")})::BIGINT AS people FROM agent_weights
    WHERE agent_id <> '' GROUP BY ALL HAVING people > 0),
daily AS (
    SELECT file_date, count(*) AS agents, sum(people)::BIGINT AS population,
        sum(people) ** 2 / sum(people * people) AS effective_size,
        count(*) FILTER (last_seen IS NULL) AS first_timers,
        count(*) FILTER (last_seen IS DISTINCT FROM file_date - 1) AS joined
    FROM (
        SELECT *, (SELECT max(file_date) FROM panel o
            WHERE o.agent_id = p.agent_id AND o.file_date < p.file_date) AS last_seen
        FROM panel p)
    GROUP BY file_date)
SELECT d.*, coalesce(y.agents, 0) + d.joined - d.agents AS dropped
FROM daily d LEFT JOIN daily y ON y.file_date = d.file_date - 1
"""

TOURS = """
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY start_time, end_time, a, b) AS step
    FROM (
        SELECT DISTINCT agent_id, start_time, end_time, start_geo_unit_id AS a, end_geo_unit_id AS b
        FROM trips)
    WHERE COLUMNS(*) IS NOT NULL),
walked AS (
    SELECT *, 1 AS tour_no, a AS base_unit FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, w.tour_no + (s.a <> w.b OR w.b = w.base_unit)::INTEGER,
        if(s.a <> w.b OR w.b = w.base_unit, s.a, w.base_unit)
    FROM walked w JOIN steps s ON s.agent_id = w.agent_id AND s.step = w.step + 1)
SELECT agent_id, tour_no, base_unit, min(start_time) AS tour_start, max(end_time) AS tour_end,
    count(*) AS trip_count, arg_max(b, step) = base_unit AS closed
FROM walked GROUP BY agent_id, tour_no, base_unit
"""

OVERLAPPING_TRIPS = """
WITH spans AS (SELECT DISTINCT agent_id, start_time, end_time FROM trips WHERE end_time > start_time)
SELECT a.*, count(*) - 1 AS other_trips
FROM spans a JOIN spans b
    ON a.agent_id = b.agent_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL HAVING count(*) > 1
"""

TRIP_RATES = f"""
WITH residents AS (
    SELECT * FROM {WEIGHTED_STAYS} WHERE agent_id <> '' AND home_sa2 <> ''
    QUALIFY row_number() OVER (PARTITION BY agent_id, file_date ORDER BY weight DESC, home_sa2) = 1),
travel AS (
    SELECT agent_id, file_date, count(*) AS made, sum(greatest(metres, 0)) / 1000 AS km
    FROM (
        SELECT agent_id, file_date, start_time, max(distance) FILTER (isfinite(distance)) AS metres
        FROM trips WHERE start_time IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT file_date, home_sa2, sum(weight)::BIGINT AS people,
    sum(if(made IS NULL, weight, 0))::BIGINT AS people_not_travelling,
    weighted_avg(coalesce(made, 0), weight) AS trips_per_person,
    weighted_avg(coalesce(km, 0), weight) AS km_per_person
FROM residents LEFT JOIN travel USING (agent_id, file_date) GROUP BY ALL
"""

NEXT_STAYS = f"""
SELECT t.*, in_time_local, stay_dur_mins, distance_from_home_1000 AS near_home
FROM (
    SELECT DISTINCT agent_id, start_time_converted FROM ({BASE_TRIPS})
    WHERE start_time_converted IS NOT NULL) t
LEFT JOIN stays s ON s.agent_id = t.agent_id AND in_time_local > start_time_converted
    AND in_time_local <= start_time_converted + INTERVAL 6 HOURS
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.agent_id, start_time_converted
    ORDER BY in_time_local, stay_dur_mins DESC NULLS LAST, near_home DESC NULLS LAST)
"""

ACTIVITY_SPACES = f"""
WITH located AS (
    SELECT DISTINCT {PERIOD} AS period, * EXCLUDE (file_date) FROM {with_position("stays")}
    WHERE agent_id IS NOT NULL AND stay_dur_mins > 0 AND {is_valid_position("lon", "lat")}),
centres AS (
    SELECT period, agent_id, count(*) AS stay_count, sum(stay_dur_mins)::BIGINT AS total_mins,
        weighted_avg(lon, stay_dur_mins) AS centre_lon,
        weighted_avg(lat, stay_dur_mins) AS centre_lat
    FROM located GROUP BY ALL),
spread AS (
    SELECT centres.*, sqrt(weighted_avg(
        ({great_circle("lon", "lat", "centre_lon", "centre_lat")}) ** 2, stay_dur_mins)) AS radius_m
    FROM centres JOIN located USING (period, agent_id) GROUP BY ALL)
SELECT * REPLACE (if(radius_m < 0.01, 0, radius_m) AS radius_m) FROM spread
"""
