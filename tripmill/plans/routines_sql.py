"""Daily travel motifs and car accumulation in DuckDB SQL."""

from tripmill.functions.parsing_sql import normalise_label, to_local_time, seconds
from tripmill.plans.trips_sql import ALL_STATES_BASE

MOTIF_COUNTS = f"""
WITH moves AS (
    SELECT agent_id, {to_local_time("start_time", "state")}::DATE AS day,
        start_geo_unit_id AS a, end_geo_unit_id AS b
    FROM trips LEFT JOIN geo_hierarchy ON geo_hierarchy_base_id = start_geo_unit_id
    WHERE agent_id IS NOT NULL AND start_time IS NOT NULL AND a <> b),
units AS (
    SELECT agent_id, day, unit, count(DISTINCT b) FILTER (a = unit) AS ways_out,
        count(DISTINCT a) FILTER (b = unit) AS ways_in
    FROM (SELECT *, unnest([a, b]) AS unit FROM moves) GROUP BY ALL),
days AS (
    SELECT if(isodow(day) >= 6, 'weekend', 'weekday') AS day_type, count(*) AS places,
        if(bool_and(ways_in = ways_out),
            ['loop', 'star', 'network'][least(count(*) FILTER (ways_out > 1), 2) + 1], 'open') AS motif
    FROM units GROUP BY agent_id, day)
SELECT day_type, motif, places, count(*) AS agent_days,
    agent_days / sum(agent_days) OVER (PARTITION BY day_type) AS share
FROM days GROUP BY day_type, motif, places
"""

CAR_BALANCES = f"""
WITH driven AS (
    SELECT DISTINCT * EXCLUDE (file_date) FROM ({ALL_STATES_BASE})
    WHERE weight > 0 AND {normalise_label("dominant_mode")} = 'CAR' AND origin_sa3 <> destination_sa3
        AND {seconds("start_time", "end_time")} >= 1),
ends AS (
    SELECT origin_sa3 AS sa3, start_time_converted AS moment, -weight AS change FROM driven
    UNION ALL
    SELECT destination_sa3, {to_local_time("end_time", "destination_state")}, weight FROM driven)
SELECT *, (sum(arrivals - departures) OVER (PARTITION BY sa3, date ORDER BY local_hour))::BIGINT
    AS accumulation
FROM (
    SELECT sa3, moment::DATE AS date, local_hour::INTEGER AS local_hour,
        sum(if(hour(moment) = local_hour, greatest(change, 0), 0))::BIGINT AS arrivals,
        sum(if(hour(moment) = local_hour, greatest(-change, 0), 0))::BIGINT AS departures
    FROM (SELECT *, unnest(range(24)) AS local_hour FROM ends) GROUP BY ALL)
"""
