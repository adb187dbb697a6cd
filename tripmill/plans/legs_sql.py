"""DuckDB SQL for legs, sub-legs and their zones."""

from tripmill.functions.parsing_sql import (
    PERIOD,
    parse_timestamp,
    unnest_legs,
    route_lengths,
    route_links,
    seconds,
    unnest_sublegs,
)
from tripmill.operators.outlines_sql import build_point_in_polygon_sql
from tripmill.plans.trips_sql import BASE_TRIPS, RETAINED_TRIPS

BASE_LEGS = unnest_legs(f"({BASE_TRIPS})")

ROUTE_SUBLEGS = f"""
SELECT file_date, agent_id, start_time, weight, leg_no, leg.mode AS leg_mode, subleg_no, direction,
    link_id, enter_time, exit_time, link_distance
FROM {unnest_sublegs(BASE_LEGS)}
"""

_ROUTED_LEGS = f"""(
    SELECT *, leg.route_taken AS route, leg.mode AS leg_mode,
        string_split(route, '/')[3] AS start_text, string_split(route, '/')[-3] AS end_text,
        leg.start_lon || ',' || leg.start_lat AS start_loc,
        leg.end_lon || ',' || leg.end_lat AS end_loc
    FROM {BASE_LEGS} WHERE leg.route_taken IS NOT NULL)"""

_MERGED_LEG_AGGS = f"""sum(list_sum({route_lengths("route")})) AS leg_distance,
    flatten(list({route_links("route")})) AS leg_links, max(weight) AS weight"""

_TRIP_COLUMNS = "file_date, agent_id, start_time_converted, dominant_mode"
_ZONE_COLUMNS = """origin_state, origin_gcc, origin_sa4, origin_sa3,
    destination_state, destination_gcc, destination_sa4, destination_sa3"""
_COARSE_ZONE_COLUMNS = """origin_state, origin_gcc, origin_sa4,
    destination_state, destination_gcc, destination_sa4"""

EXPLODED_TRIPS = f"""
SELECT {_TRIP_COLUMNS}, {_ZONE_COLUMNS}, list_of_modes, leg_mode,
    {parse_timestamp("start_text")} AS leg_start_time, {parse_timestamp("end_text")} AS leg_end_time,
    distance AS original_trip_distance, {_MERGED_LEG_AGGS}, start_time_converted::DATE AS date
FROM {_ROUTED_LEGS}
GROUP BY {_TRIP_COLUMNS}, {_ZONE_COLUMNS}, list_of_modes, leg_mode, start_text, end_text, distance, route,
    list_of_links
"""

EXPLODED_LEGS = f"""
SELECT {_TRIP_COLUMNS}, origin_sa4, destination_sa4, left(start_text, 10) AS leg_start_date, leg_mode,
    start_text AS leg_start_time, end_text AS leg_end_time,
    {seconds(parse_timestamp("start_text"), parse_timestamp("end_text"))} AS leg_duration, start_loc, end_loc, {_MERGED_LEG_AGGS}
FROM {_ROUTED_LEGS} WHERE len(list_of_modes) >= 2
GROUP BY {_TRIP_COLUMNS}, {_COARSE_ZONE_COLUMNS}, leg_mode, start_text, end_text, start_loc, end_loc, route
"""

_LEG_TIME_COLUMNS = "leg_start_time, leg_end_time, leg_duration"

MONTHLY_LEGS = f"""
SELECT period, agent_id, leg_start_date, leg_mode, {_LEG_TIME_COLUMNS}, leg_distance, weight,
    string_split(start_loc, ',')[1]::DOUBLE AS start_lon,
    string_split(start_loc, ',')[2]::DOUBLE AS start_lat,
    string_split(end_loc, ',')[1]::DOUBLE AS end_lon,
    string_split(end_loc, ',')[2]::DOUBLE AS end_lat,
    coalesce(array_to_string(leg_links, ','), '') AS list_of_links
FROM (SELECT DISTINCT {PERIOD} AS period, * EXCLUDE (file_date) FROM ({EXPLODED_LEGS}))
"""

LEG_POINTS = f"""
SELECT period, agent_id, leg_mode, leg_start_date, {_LEG_TIME_COLUMNS}, leg_distance, list_of_links, weight,
    CASE WHEN abs(start_lon) < 10000 AND abs(start_lat) < 10000
        THEN struct_pack(lon := start_lon, lat := start_lat) END AS s_geom,
    CASE WHEN abs(end_lon) < 10000 AND abs(end_lat) < 10000
        THEN struct_pack(lon := end_lon, lat := end_lat) END AS e_geom
FROM ({MONTHLY_LEGS})
"""


def _mapped_legs_sql(level: str) -> str:
    endpoints_sql = "(SELECT unnest([s_geom, e_geom], recursive := true) FROM points)"
    return f"""
    WITH points AS MATERIALIZED ({LEG_POINTS}),
    placed AS MATERIALIZED {build_point_in_polygon_sql(endpoints_sql, f"{level}_zones", "geom")}
    SELECT points.* EXCLUDE (s_geom, e_geom), o.origin_{level}, o.origin_gcc, o.origin_state,
        d.origin_{level} AS destination_{level}, d.origin_gcc AS destination_gcc,
        d.origin_state AS destination_state
    FROM points
    LEFT JOIN placed o ON o.lon = s_geom.lon AND o.lat = s_geom.lat
    LEFT JOIN placed d ON d.lon = e_geom.lon AND d.lat = e_geom.lat
    """


# All columns except the non-deterministic ``uuid``.
LEGS_WITH_SA4 = _mapped_legs_sql("sa4")
LEGS_WITH_SA1 = _mapped_legs_sql("sa1")

COMBINED_MOVEMENTS = f"""
SELECT period, 'trip' AS kind, agent_id, date, dominant_mode AS travel_mode, {_COARSE_ZONE_COLUMNS},
    distance, weight
FROM ({RETAINED_TRIPS})
UNION ALL
SELECT period, 'leg', agent_id, ({parse_timestamp("(leg_start_date || ' 00:00:00')")})::DATE, leg_mode,
    {_COARSE_ZONE_COLUMNS}, leg_distance, weight
FROM ({LEGS_WITH_SA4})
"""
