"""The trip base and its extracts in DuckDB SQL."""

from tripmill.functions.parsing_sql import (
    PERIOD,
    normalise_label,
    to_local_time,
    parse_int,
)

ALL_STATES_BASE = f"""
SELECT t.file_date, t.* EXCLUDE (file_date), w.weight,
    o.state AS origin_state, o.gcc AS origin_gcc, o.sa4 AS origin_sa4, o.sa3 AS origin_sa3,
    d.state AS destination_state, d.gcc AS destination_gcc,
    d.sa4 AS destination_sa4, d.sa3 AS destination_sa3,
    {to_local_time("t.start_time", "o.state")} AS start_time_converted
FROM trips t
JOIN (SELECT * REPLACE ({parse_int("weight")} AS weight) FROM agent_weights) w
    ON t.agent_id = w.agent_id AND t.file_date = w.file_date AND w.weight <> 0
LEFT JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = t.start_geo_unit_id
LEFT JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = t.end_geo_unit_id
"""

BASE_TRIPS = (
    f"SELECT * FROM ({ALL_STATES_BASE}) WHERE '1' IN (origin_state, destination_state)"
)

DISTINCT_TRIPS = "(SELECT DISTINCT * EXCLUDE (file_date) FROM trips)"

WEIGHTED_TRIPS = (
    f"(SELECT DISTINCT * EXCLUDE (file_date) FROM ({BASE_TRIPS}) WHERE weight > 0)"
)

_EXTRACT_COLUMNS = """start_time_converted, agent_id, dominant_mode, origin_state, origin_gcc, origin_sa4,
    destination_state, destination_gcc, destination_sa4, distance, weight"""

MONTHLY_TRIPS = f"""
SELECT period, {_EXTRACT_COLUMNS}, start_time_converted::DATE AS date
FROM (SELECT DISTINCT {PERIOD} AS period, * EXCLUDE (file_date) FROM ({BASE_TRIPS}))
"""

WEIGHTED_MONTHLY_TRIPS = f"""(
    SELECT *, {normalise_label("dominant_mode")} AS travel_mode FROM ({MONTHLY_TRIPS}) WHERE weight > 0)"""

RETAINED_TRIPS = f"""
SELECT DISTINCT {PERIOD} AS period, {_EXTRACT_COLUMNS}, list_of_links, '1' AS retain,
    start_time_converted::DATE AS date
FROM ({BASE_TRIPS}) WHERE coalesce(len(list_of_modes), 0) < 2
"""

CURRENT_TRIPS = """
SELECT agent_id, start_time, end_time, distance, dominant_mode, start_geo_unit_id, end_geo_unit_id,
    start_time::DATE AS travel_date,
    min(file_date) OVER trip AS first_delivered, max(file_date) OVER trip AS last_delivered
FROM trips WHERE agent_id IS NOT NULL AND start_time IS NOT NULL
WINDOW trip AS (PARTITION BY agent_id, start_time)
QUALIFY 1 = row_number() OVER (
    PARTITION BY agent_id, start_time
    ORDER BY file_date DESC, end_time DESC NULLS LAST, distance DESC NULLS LAST,
        dominant_mode DESC NULLS LAST, start_geo_unit_id DESC NULLS LAST,
        end_geo_unit_id DESC NULLS LAST)
"""
