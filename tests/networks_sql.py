"""DuckDB SQL for the input edges and matrix entries of the network analyses."""

from tripmill.functions.parsing_sql import PERIOD, seconds
from tripmill.plans.trips_sql import BASE_TRIPS, DISTINCT_TRIPS

UNIT_MOVES = f"""
SELECT start_geo_unit_id AS a, end_geo_unit_id AS b, {seconds("start_time", "end_time")} AS took
FROM {DISTINCT_TRIPS} WHERE a <> b
"""

SA2_MOVES = f"""
SELECT o.sa2, d.sa2 FROM ({UNIT_MOVES})
JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = a
JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = b WHERE o.sa2 <> d.sa2
"""

MONTHLY_SA3_FLOWS = f"""
SELECT period, origin_sa3, destination_sa3, sum(weight)
FROM (SELECT DISTINCT {PERIOD} AS period, * EXCLUDE (file_date) FROM ({BASE_TRIPS}))
WHERE weight > 0 AND origin_sa3 IS NOT NULL AND destination_sa3 IS NOT NULL
GROUP BY ALL ORDER BY period
"""
