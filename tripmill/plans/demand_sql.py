"""DuckDB SQL for the travel demand reports."""

from tripmill.functions.parsing_sql import PERIOD, normalise_label, seconds
from tripmill.plans.legs_sql import LEGS_WITH_SA1
from tripmill.plans.trips_sql import (
    ALL_STATES_BASE,
    WEIGHTED_MONTHLY_TRIPS,
    WEIGHTED_TRIPS,
)

_WEIGHTED_TRIPS_AGG = "sum(weight)::BIGINT AS weighted_trips"
_HAS_VALID_DISTANCE = "distance >= 0 AND isfinite(distance)"

SA4_TRIP_MATRIX = f"""
SELECT period, origin_sa4, destination_sa4, travel_mode, count(*) AS trip_count,
    count(DISTINCT agent_id) AS agents, {_WEIGHTED_TRIPS_AGG},
    sum(weight * distance / 1000) FILTER ({_HAS_VALID_DISTANCE}) AS person_km,
    person_km / sum(weight) FILTER ({_HAS_VALID_DISTANCE}) AS mean_km
FROM {WEIGHTED_MONTHLY_TRIPS} GROUP BY period, origin_sa4, destination_sa4, travel_mode
"""

SA1_LEG_MATRIX = f"""
SELECT period, origin_sa1, destination_sa1, {normalise_label("leg_mode")} AS travel_mode, count(*) AS legs,
    sum(weight)::BIGINT AS weighted_legs,
    weighted_avg(if(leg_distance >= 0, leg_distance, NULL), weight) AS mean_metres,
    weighted_avg(if(leg_duration >= 0, leg_duration, NULL), weight) AS mean_seconds
FROM ({LEGS_WITH_SA1}) WHERE weight > 0 GROUP BY ALL
"""

MODE_SHARES = f"""
SELECT period, zone_level, state AS origin_state, gcc AS origin_gcc, sa4 AS origin_sa4, travel_mode,
    {_WEIGHTED_TRIPS_AGG},
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY period, zone_level, state, gcc, sa4) AS share
FROM (
    SELECT period, travel_mode, weight, unnest(['all', 'state', 'gcc', 'sa4']) AS zone_level,
        unnest([NULL, origin_state, origin_state, origin_state]) AS state,
        unnest([NULL, NULL, origin_gcc, origin_gcc]) AS gcc,
        unnest([NULL, NULL, NULL, origin_sa4]) AS sa4
    FROM {WEIGHTED_MONTHLY_TRIPS})
GROUP BY period, zone_level, state, gcc, sa4, travel_mode
"""

DEPARTURE_PROFILE = f"""
SELECT *, weighted_trips / sum(weighted_trips) OVER day AS share,
    row_number() OVER (day ORDER BY weighted_trips DESC, local_hour) = 1 AS is_peak
FROM (
    SELECT origin_sa4, if(isodow(start_time_converted) >= 6, 'weekend', 'weekday') AS day_type,
        local_hour,
        sum(if(hour(start_time_converted) = local_hour, weight, 0))::BIGINT AS weighted_trips
    FROM (SELECT *, unnest(range(24))::INTEGER AS local_hour FROM {WEIGHTED_MONTHLY_TRIPS})
    WHERE start_time_converted IS NOT NULL GROUP BY ALL)
WINDOW day AS (PARTITION BY origin_sa4, day_type)
"""

LENGTH_DISTRIBUTION = f"""
SELECT *, weighted_trips / sum(weighted_trips) OVER by_mode AS share,
    sum(weighted_trips) OVER (by_mode ORDER BY band_km) / sum(weighted_trips) OVER by_mode
        AS cumulative_share
FROM (
    SELECT period, travel_mode, floor(distance / 1000)::BIGINT AS band_km, count(*) AS trip_count,
        {_WEIGHTED_TRIPS_AGG}
    FROM {WEIGHTED_MONTHLY_TRIPS} WHERE {_HAS_VALID_DISTANCE} GROUP BY ALL)
WINDOW by_mode AS (PARTITION BY period, travel_mode)
"""

TRAVEL_TIME_RELIABILITY = f"""
SELECT origin_sa4, destination_sa4, travel_mode, trip_count, len(ranked) AS weighted_trips,
    ranked[ceil(len(ranked) * 50 / 100)::BIGINT] AS median_seconds,
    ranked[ceil(len(ranked) * 95 / 100)::BIGINT] AS p95_seconds,
    p95_seconds / median_seconds AS planning_index
FROM (
    SELECT origin_sa4, destination_sa4, {normalise_label("dominant_mode")} AS travel_mode,
        count(*) AS trip_count, list_sort(flatten(list(repeat([took], weight)))) AS ranked
    FROM (SELECT *, {seconds("start_time", "end_time")} AS took FROM {WEIGHTED_TRIPS})
    WHERE took >= 1 GROUP BY ALL)
"""

MONTH_ON_MONTH = f"""
WITH months AS (
    SELECT *, lag(period) OVER (ORDER BY period) AS earlier
    FROM (SELECT {PERIOD} AS period, count(DISTINCT file_date) AS days FROM trips GROUP BY ALL)),
flows AS (
    SELECT period, origin_sa4, destination_sa4, sum(weight) / max(days) AS daily
    FROM {WEIGHTED_MONTHLY_TRIPS} JOIN months USING (period) GROUP BY ALL),
compared AS (
    SELECT m.period, origin_sa4, destination_sa4,
        sum(if(f.period = m.period, daily, 0)) AS daily_trips,
        sum(if(f.period = m.earlier, daily, 0)) AS previous_daily_trips
    FROM months m JOIN flows f ON f.period IN (m.period, m.earlier)
    WHERE m.earlier IS NOT NULL GROUP BY ALL)
SELECT *, daily_trips / nullif(previous_daily_trips, 0) AS ratio,
    CASE 0 WHEN previous_daily_trips THEN 'new' WHEN daily_trips THEN 'gone'
        ELSE 'continuing' END AS status
FROM compared
"""

TOP_DESTINATIONS = f"""
SELECT origin_sa3,
    (row_number() OVER (origin ORDER BY weighted_trips DESC, destination_sa3))::INTEGER AS place,
    destination_sa3,
    (SELECT min(sa3_name) FROM geo_hierarchy WHERE sa3 = destination_sa3) AS destination_name,
    weighted_trips, weighted_trips / sum(weighted_trips) OVER origin AS share
FROM (
    SELECT origin_sa3, destination_sa3, {_WEIGHTED_TRIPS_AGG} FROM {WEIGHTED_TRIPS}
    WHERE origin_sa3 <> destination_sa3 GROUP BY ALL)
WINDOW origin AS (PARTITION BY origin_sa3)
QUALIFY place <= 5
"""

STATE_FLOWS = f"""
WITH flows AS (
    SELECT start_time_converted::DATE AS date, origin_state, destination_state,
        count(*) AS trip_count, count(DISTINCT agent_id) AS agents, {_WEIGHTED_TRIPS_AGG}
    FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM ({ALL_STATES_BASE}) WHERE weight > 0)
    GROUP BY ALL)
SELECT f.*, f.weighted_trips - coalesce(r.weighted_trips, 0) AS net_trips
FROM flows f LEFT JOIN flows r ON f.date IS NOT DISTINCT FROM r.date
    AND f.origin_state IS NOT DISTINCT FROM r.destination_state
    AND f.destination_state IS NOT DISTINCT FROM r.origin_state
"""
