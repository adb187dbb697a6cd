"""DuckDB SQL for the exact counts that the visitor sketches approximate."""

from tripmill.functions.parsing_sql import PERIOD

EXACT_VISITORS = f"""
SELECT sa3, span, count(*) AS trip_count, count(DISTINCT agent_id) AS visitors
FROM (
    SELECT sa3, agent_id, unnest([strftime(file_date, '%Y%m%d'), {PERIOD}, 'all']) AS span
    FROM trips JOIN geo_hierarchy ON geo_hierarchy_base_id = end_geo_unit_id)
WHERE sa3 IS NOT NULL AND agent_id IS NOT NULL GROUP BY ALL
"""
