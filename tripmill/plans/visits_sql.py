"""Agent places and contacts in DuckDB SQL, computed by pairwise comparison of stays."""

from tripmill.functions.parsing_sql import (
    great_circle,
    is_valid_position,
    with_position,
)

_PAIR_DISTANCE = great_circle("a.lon", "a.lat", "b.lon", "b.lat")

RANKED_PLACES = f"""
WITH RECURSIVE located AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY agent_id, lon, lat) AS point
    FROM {with_position("(SELECT DISTINCT * EXCLUDE (file_date) FROM stays)")}
    WHERE agent_id IS NOT NULL AND stay_dur_mins > 0 AND {is_valid_position("lon", "lat")}),
links AS MATERIALIZED (
    SELECT DISTINCT a.point, b.point AS onward FROM located a JOIN located b USING (agent_id)
    WHERE {_PAIR_DISTANCE} <= 200),
reached AS (
    SELECT point, point AS place FROM links GROUP BY point HAVING point = min(onward)
    UNION
    SELECT onward, place FROM reached JOIN links USING (point)),
places AS (
    SELECT agent_id, place, count(*) AS stay_count, count(DISTINCT in_time_local::DATE) AS days,
        sum(stay_dur_mins)::BIGINT AS total_mins,
        sum(stay_dur_mins * lon) / total_mins AS centre_lon, sum(stay_dur_mins * lat) / total_mins AS centre_lat
    FROM located JOIN (SELECT point, min(place) AS place FROM reached GROUP BY point) USING (point)
    GROUP BY agent_id, place)
SELECT agent_id, (row_number() OVER (PARTITION BY agent_id ORDER BY total_mins DESC, place))::INTEGER AS place_no,
    stay_count, days, total_mins, total_mins / sum(total_mins) OVER (PARTITION BY agent_id) AS time_share,
    centre_lon, centre_lat
FROM places
"""

DAILY_CONTACTS = f"""
WITH located AS MATERIALIZED (
    FROM {with_position("stays")}
    WHERE agent_id IS NOT NULL AND out_time_local > in_time_local AND {is_valid_position("lon", "lat")}),
met AS (
    SELECT DISTINCT a.agent_id, b.agent_id AS other, greatest(a.in_time_local, b.in_time_local)::DATE AS date
    FROM located a JOIN located b ON a.in_time_local < b.out_time_local AND b.in_time_local < a.out_time_local
    WHERE a.agent_id <> b.agent_id AND {_PAIR_DISTANCE} <= 50 AND least(a.out_time_local, b.out_time_local)
        >= greatest(a.in_time_local, b.in_time_local) + INTERVAL 15 MINUTE)
SELECT agent_id, date, count(other) AS contacts, count(other) FILTER (is_new) AS new_contacts
FROM (
    SELECT *, date = min(date) OVER (PARTITION BY agent_id, other) AS is_new FROM met
    UNION ALL BY NAME
    SELECT agent_id, in_time_local::DATE AS date FROM located)
GROUP BY ALL
"""
