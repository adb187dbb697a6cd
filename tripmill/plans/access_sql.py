"""DuckDB reference queries for job accessibility and walking catchments."""

from tripmill.functions.parsing_sql import (
    PERIOD,
    normalise_label,
    unnest_legs,
    route_lengths,
    seconds,
)
from tripmill.plans.stays_sql import COMMUTE_MATRIX
from tripmill.plans.trips_sql import DISTINCT_TRIPS, WEIGHTED_TRIPS

JOBS_WITHIN_REACH = f"""
WITH RECURSIVE workplaces AS (
    SELECT sa3, sum(workers) AS jobs FROM ({COMMUTE_MATRIX})
    JOIN (SELECT sa2, min(sa3) AS sa3 FROM geo_hierarchy GROUP BY sa2) ON sa2 = work_sa2
    WHERE period = (SELECT max({PERIOD}) FROM stays) GROUP BY sa3),
timed AS (
    SELECT o.sa3 AS origin_sa3, d.sa3, {seconds("start_time", "end_time")} AS took,
        CASE WHEN {normalise_label("dominant_mode")} = 'CAR' THEN 'car'
            WHEN {normalise_label("dominant_mode")} IN ('BUS', 'TRAIN', 'TRAM') THEN 'transit'
            WHEN {normalise_label("dominant_mode")} IN ('WALK', 'CYCLE') THEN 'active' END AS mode_group
    FROM {DISTINCT_TRIPS}
    JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = start_geo_unit_id
    JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = end_geo_unit_id),
times AS (
    SELECT origin_sa3, sa3, mode_group, quantile_disc(took, 0.5) AS usual FROM timed
    WHERE took >= 1 AND origin_sa3 || sa3 || mode_group IS NOT NULL GROUP BY ALL),
chains AS (
    SELECT sa3 AS origin_sa3, unnest(['car', 'transit', 'active']) AS mode_group, sa3, 0::BIGINT AS took
    FROM geo_hierarchy WHERE sa3 IS NOT NULL
    UNION
    SELECT c.origin_sa3, c.mode_group, t.sa3, took + usual
    FROM chains c JOIN times t ON t.origin_sa3 = c.sa3 AND t.mode_group = c.mode_group
    WHERE took + usual <= 3600 AND t.sa3 <> c.sa3),
quickest AS (SELECT origin_sa3, mode_group, sa3, min(took) / 60 AS minutes FROM chains GROUP BY ALL)
SELECT origin_sa3, mode_group, count(*) AS zones_reached,
    coalesce(sum(jobs) FILTER (minutes <= 15), 0)::BIGINT AS jobs_15_mins,
    coalesce(sum(jobs) FILTER (minutes <= 30), 0)::BIGINT AS jobs_30_mins,
    coalesce(sum(jobs) FILTER (minutes <= 60), 0)::BIGINT AS jobs_60_mins
FROM quickest LEFT JOIN workplaces USING (sa3) GROUP BY ALL
"""

WALKS_TO_BOARDINGS = f"""
WITH rides AS (
    SELECT weight, {normalise_label("leg.mode")} AS ride_mode,
        string_split(string_split(leg.route_taken, '->')[1], '/')[2] AS link_id,
        if({normalise_label("earlier.mode")} = 'WALK',
            TRY_CAST(trunc(list_sum({route_lengths("earlier.route_taken")})) AS INTEGER), NULL) AS walked
    FROM (SELECT *, links_info[nullif(leg_no - 1, 0)] AS earlier FROM {unnest_legs(WEIGHTED_TRIPS)}))
SELECT ride_mode, link_id, count(*) FILTER (person = 0) AS rides, count(*) AS boardings,
    quantile_disc(walked, 0.5) FILTER (walked >= 0) AS median_walk_m,
    quantile_disc(walked, 0.85) FILTER (walked >= 0) AS p85_walk_m
FROM (SELECT *, unnest(range(weight)) AS person FROM rides)
WHERE ride_mode IN ('BUS', 'TRAIN', 'TRAM') AND link_id <> '' GROUP BY ALL
"""
