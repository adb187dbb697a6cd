"""Data quality checks for the input feeds, in DuckDB SQL."""

from tripmill.functions.parsing_sql import (
    unnest_legs,
    parse_double,
    route_lengths,
    route_links,
    unnest_sublegs,
    parse_int,
)
from tripmill.operators.outlines_sql import build_point_in_polygon_sql
from tripmill.plans.trips_sql import BASE_TRIPS

WEIGHT_STATUSES = f"""
SELECT *, CASE WHEN agent_id IS NULL THEN 'no_agent' WHEN weight IS NULL THEN 'unreadable'
    WHEN weight = 0 THEN 'zero' WHEN weight < 0 THEN 'negative'
    WHEN count(DISTINCT weight) OVER (PARTITION BY agent_id, file_date, weight > 0) > 1
        THEN 'conflict'
    WHEN count(*) OVER (PARTITION BY agent_id, file_date, weight) > 1 THEN 'repeated'
    ELSE 'ok' END AS status
FROM (
    SELECT file_date, nullif(agent_id, '') AS agent_id, nullif(w.weight, '') AS weight_text,
        {parse_int("w.weight")} AS weight
    FROM agent_weights w)
"""


def _error_counts_sql(
    table: str, error_conditions: dict[str, str], extra_columns: str = ""
) -> str:
    flags = {
        name: f"coalesce({condition}, true)"
        for name, condition in error_conditions.items()
    }
    counts = ", ".join(
        f"count(*) FILTER ({flag}) AS {name}" for name, flag in flags.items()
    )
    return f"""
    SELECT file_date, count(*) AS rows_read, {counts},
        count(*) FILTER (NOT ({" OR ".join(flags.values())})) AS clean,
        count(*) - count(DISTINCT t) AS repeats {extra_columns}
    FROM {table} t GROUP BY file_date
    """


_UNITS = "(SELECT geo_hierarchy_base_id FROM geo_hierarchy)"

TRIP_ERROR_COUNTS = _error_counts_sql(
    "trips",
    {
        "no_agent": "agent_id = ''",
        "bad_times": "end_time < start_time",
        "unknown_unit": f"start_geo_unit_id NOT IN {_UNITS} OR end_geo_unit_id NOT IN {_UNITS}",
        "bad_distance": "distance < 0 OR NOT isfinite(distance)",
        "no_legs": "len(links_info) = 0",
        "mode_mismatch": "coalesce(len(list_of_modes), 0) <> coalesce(len(links_info), 0)",
    },
    ", count(*) FILTER (file_date - start_time::DATE >= 2) AS late",
)

STAY_ERROR_COUNTS = _error_counts_sql(
    "stays",
    {
        "no_agent": "agent_id = ''",
        "unknown_home": "home_sa2 NOT IN (SELECT sa2 FROM geo_hierarchy)",
        "bad_weight": f"{parse_double('w')} < 1",
        "bad_times": "out_time_local < in_time_local",
        "bad_duration": """stay_dur_mins < 0 OR coalesce(
            abs(epoch_us(out_time_local) - epoch_us(in_time_local) - stay_dur_mins * 6e7) > 6e7,
            false)""",
        "bad_flag": "distance_from_home_1000 <> (distance_from_home <= 1000)",
    },
)

ROUTE_STATUS_COUNTS = f"""
WITH legs AS MATERIALIZED (SELECT file_date, leg, row_number() OVER () AS id FROM {unnest_legs("trips")}),
pieces AS (
    SELECT *, lag(exit_time) OVER (PARTITION BY id ORDER BY subleg_no) AS previous_exit
    FROM {unnest_sublegs("legs")} WHERE leg.route_taken <> ''),
judged AS (
    SELECT id, CASE WHEN bool_or(len(tokens) <> 6) THEN 'token_count'
        WHEN bool_or(enter_time IS NULL OR exit_time IS NULL) THEN 'bad_time'
        WHEN bool_or(link_distance IS NULL OR link_distance < 0) THEN 'bad_distance'
        WHEN bool_or(exit_time < enter_time OR enter_time < previous_exit) THEN 'time_order'
        ELSE 'ok' END AS finding
    FROM pieces GROUP BY id)
SELECT file_date, coalesce(finding, 'no_route') AS status, count(*) AS legs,
    count(*) / sum(count(*)) OVER (PARTITION BY file_date) AS share
FROM legs LEFT JOIN judged USING (id) GROUP BY file_date, status
"""

_HOME_STATE_UNITS = (
    "(SELECT geo_hierarchy_base_id FROM geo_hierarchy WHERE state = '1')"
)
_MATCHING_WEIGHTS = "SELECT * FROM agent_weights w WHERE w.agent_id = t.agent_id AND w.file_date = t.file_date"

TRIP_ATTRITION = f"""
WITH fates AS (
    SELECT file_date, CASE WHEN NOT EXISTS ({_MATCHING_WEIGHTS}) THEN 'no row'
        WHEN NOT EXISTS ({_MATCHING_WEIGHTS} AND {parse_int("weight")} <> 0) THEN 'unusable'
        WHEN start_geo_unit_id IN {_HOME_STATE_UNITS} OR end_geo_unit_id IN {_HOME_STATE_UNITS} THEN 'kept'
        ELSE 'outside' END AS fate, NULL AS modes
    FROM trips t
    UNION ALL SELECT file_date, NULL, coalesce(len(list_of_modes), 0) FROM ({BASE_TRIPS}))
SELECT file_date, count(fate) AS trips_read, count(*) FILTER (fate = 'no row') AS no_weight_row,
    count(*) FILTER (fate = 'unusable') AS unusable_weight,
    count(*) FILTER (fate = 'outside') AS outside_state, count(*) FILTER (fate = 'kept') AS kept,
    count(modes) AS base_rows, count(*) FILTER (modes < 2) AS single_leg_rows,
    count(*) FILTER (modes >= 2) AS multi_leg_rows
FROM fates GROUP BY file_date
"""

ROUTE_RECONCILIATION = f"""
SELECT file_date, agent_id, start_time, distance, len(lengths)::INTEGER AS sublegs,
    (len(lengths) - list_count(lengths))::INTEGER AS unread_sublegs,
    list_sum(lengths) AS route_distance,
    CASE WHEN distance > 0 AND isfinite(distance) THEN route_distance / distance END AS ratio,
    links IS NOT DISTINCT FROM coalesce(list_of_links, []) AS links_agree
FROM (
    SELECT *,
        list_aggregate([leg.route_taken FOR leg IN links_info], 'string_agg', '->') AS route,
        coalesce({route_lengths("route")}, []) AS lengths,
        coalesce({route_links("route")}, []) AS links
    FROM trips)
"""

ORIGIN_ZONE_AGREEMENT = f"""
WITH starts AS (
    SELECT start_geo_unit_id, links_info[1].start_lon AS lon, links_info[1].start_lat AS lat
    FROM trips),
placed AS (
    SELECT lon, lat, min(origin_sa4) AS outline_sa4
    FROM {build_point_in_polygon_sql("starts", "sa4_zones", "geom")} GROUP BY ALL)
SELECT sa4 AS lookup_sa4, outline_sa4, count(*) AS trip_count,
    coalesce(sa4 = outline_sa4, false) AS agree
FROM starts
LEFT JOIN placed USING (lon, lat)
LEFT JOIN geo_hierarchy ON geo_hierarchy_base_id = start_geo_unit_id
GROUP BY ALL
"""
