"""DuckDB SQL implementations of the access/egress walk, transfer and mode chain reports."""

from tripmill.functions.parsing_sql import (
    parse_timestamp,
    normalise_label,
    unnest_legs,
    route_lengths,
    seconds,
)
from tripmill.plans.trips_sql import WEIGHTED_TRIPS

_NUMBERED_TRIPS = f"(SELECT *, row_number() OVER () AS trip FROM {WEIGHTED_TRIPS})"

_LEGS = f"""(
    SELECT *, {normalise_label("leg.mode")} AS leg_mode, if(leg_mode IN ('', 'WALK'), NULL, leg_mode) AS ride,
        leg.route_taken AS route
    FROM {unnest_legs(_NUMBERED_TRIPS)})"""

ACCESS_EGRESS_WALKS = f"""
SELECT if(next_ride IS NULL, destination_sa4, origin_sa4) AS sa4,
    CASE WHEN next_ride IS NULL THEN 'egress' WHEN last_ride IS NULL THEN 'access'
        ELSE 'transfer' END AS walk_role,
    coalesce(next_ride, last_ride) AS ride_mode, count(*) AS walks,
    sum(weight)::BIGINT AS weighted_walks, weighted_avg(metres, weight) AS mean_metres
FROM (
    SELECT *, list_sum({route_lengths("route")}) AS metres,
        lag(ride IGNORE NULLS) OVER legs AS last_ride, lead(ride IGNORE NULLS) OVER legs AS next_ride
    FROM {_LEGS} WINDOW legs AS (PARTITION BY trip ORDER BY leg_no))
WHERE leg_mode = 'WALK' AND metres IS NOT NULL AND ride_mode IS NOT NULL
GROUP BY ALL
"""

TRANSFERS = f"""
SELECT from_mode, to_mode, hour(got_off)::INTEGER AS local_hour, count(*) AS transfers,
    sum(weight)::BIGINT AS weighted_transfers,
    weighted_avg({seconds("got_off", "got_on")}, weight) AS mean_seconds,
    max({seconds("got_off", "got_on")}) AS max_seconds
FROM (
    SELECT weight, ride AS from_mode, lead(ride) OVER rides AS to_mode,
        {parse_timestamp("string_split(route, '/')[-3]")} AS got_off,
        lead({parse_timestamp("string_split(route, '/')[3]")}) OVER rides AS got_on
    FROM {_LEGS} WHERE ride IS NOT NULL WINDOW rides AS (PARTITION BY trip ORDER BY leg_no))
WHERE got_on >= got_off GROUP BY ALL
"""

MODE_CHAINS = f"""
SELECT origin_gcc, mode_chain, count(*) AS trip_count, sum(weight)::BIGINT AS weighted_trips,
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY origin_gcc) AS share
FROM (
    SELECT *, [{normalise_label("m")} FOR m IN list_of_modes IF {normalise_label("m")} <> ''] AS modes,
        list_filter(modes, lambda m, i: i = 1 OR m <> modes[i - 1]) AS changes,
        coalesce(array_to_string(changes, '>'), '') AS mode_chain
    FROM {WEIGHTED_TRIPS})
GROUP BY origin_gcc, mode_chain
"""
