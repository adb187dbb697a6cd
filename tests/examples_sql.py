"""DuckDB reference queries for the models' training and test data, excluding predictions."""

from tripmill.functions.parsing_sql import normalise_label, unnest_legs, seconds
from tripmill.plans.trips_sql import (
    DISTINCT_TRIPS,
    WEIGHTED_MONTHLY_TRIPS,
    WEIGHTED_TRIPS,
)

_FIRST_TEST_DAY = "(SELECT max(file_date) - 6 FROM trips)"
_IS_HELD_OUT = f"start_time::DATE >= {_FIRST_TEST_DAY}"
_DURATION_SECONDS = seconds("start_time", "end_time")

LABELLED_LEGS = f"""
SELECT agent_id, start_time, leg_no, nullif({normalise_label("leg.mode")}, '') AS known_mode, {_IS_HELD_OUT} AS held_out
FROM {unnest_legs(DISTINCT_TRIPS)} WHERE start_time IS NOT NULL AND leg.route_taken IS NOT NULL
"""

TIMED_TRIPS = f"""
SELECT agent_id, start_time, distance, if({_DURATION_SECONDS} >= 1, {_DURATION_SECONDS}, NULL) AS actual_seconds,
    {_IS_HELD_OUT} AS held_out
FROM {DISTINCT_TRIPS} WHERE start_time IS NOT NULL AND distance > 0 AND isfinite(distance)
"""

_ZONED_TRIPS = """
SELECT DISTINCT agent_id, start_time, o.sa2 AS origin_sa2, d.sa2 AS destination_sa2 FROM trips
JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = start_geo_unit_id
JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = end_geo_unit_id
WHERE agent_id IS NOT NULL AND o.sa2 IS NOT NULL AND d.sa2 IS NOT NULL
"""

TRAINING_ZONED_TRIPS = f"{_ZONED_TRIPS} AND NOT {_IS_HELD_OUT}"

HELD_OUT_ZONED_TRIPS = f"{_ZONED_TRIPS} AND {_IS_HELD_OUT}"

SA3_FLOWS = f"""
SELECT origin_sa3, destination_sa3, sum(weight)::BIGINT AS weighted_trips,
    weighted_avg(distance / 1000, weight) AS mean_km
FROM {WEIGHTED_TRIPS} WHERE distance > 0 AND isfinite(distance) AND origin_sa3 <> destination_sa3
GROUP BY ALL
"""

MODE_PROFILES = f"""
SELECT agent_id, count(*) AS trip_count,
    avg((mode = 'WALK')::INTEGER) AS walk_share, avg((mode = 'CYCLE')::INTEGER) AS cycle_share,
    avg((mode = 'CAR')::INTEGER) AS car_share, avg((mode = 'BUS')::INTEGER) AS bus_share,
    avg((mode = 'TRAIN')::INTEGER) AS train_share, avg((mode = 'TRAM')::INTEGER) AS tram_share
FROM (SELECT agent_id, {normalise_label("dominant_mode")} AS mode FROM {DISTINCT_TRIPS})
WHERE agent_id IS NOT NULL AND mode IN ('WALK', 'CYCLE', 'CAR', 'BUS', 'TRAIN', 'TRAM')
GROUP BY agent_id
"""

TEST_WEEK_DEMAND = f"""
SELECT origin_sa4, day AS date, sum(if(t.date = day, weight, 0))::BIGINT AS actual_trips,
    sum(if(t.date = day - 7, weight, 0))::BIGINT AS week_before_trips
FROM (SELECT *, {_FIRST_TEST_DAY} + unnest(range(7))::INTEGER AS day FROM {WEIGHTED_MONTHLY_TRIPS}) t
WHERE origin_sa4 IS NOT NULL GROUP BY origin_sa4, day HAVING min(t.date) < {_FIRST_TEST_DAY}
"""

IDENTIFIED_TRIPS = """
SELECT DISTINCT agent_id, start_time FROM trips WHERE agent_id IS NOT NULL AND start_time IS NOT NULL
"""

MALFORMED_LEGS = f"""
SELECT agent_id, start_time, leg_no FROM {unnest_legs(DISTINCT_TRIPS)}
WHERE len(string_split(string_split(coalesce(leg.route_taken, ''), '->')[-1], '/')) < 6
"""
