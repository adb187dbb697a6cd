"""OD matrix for external release in DuckDB SQL, with the zone level assigned per trip."""

from tripmill.functions.parsing_sql import PERIOD
from tripmill.plans.trips_sql import BASE_TRIPS


def _assign_cells_sql(trips: str, level: str) -> str:
    """Build SQL that sets ``cell`` for unassigned trips whose OD pair at ``level`` meets the agent threshold."""
    origin = f"origin_{level}"
    destination = f"destination_{level}"
    agent_count = f"count(DISTINCT agent_id) OVER (PARTITION BY period, cell, {origin}, {destination})"
    return f"""(
        SELECT * REPLACE (coalesce(cell, CASE WHEN {agent_count} >= 5 AND {origin} || {destination} IS NOT NULL
            THEN ['{level}', {origin}, {destination}] END) AS cell)
        FROM {trips})"""


RELEASED_FLOWS = f"""
WITH unplaced AS (
    SELECT DISTINCT {PERIOD} AS period, * EXCLUDE (file_date), NULL::VARCHAR[] AS cell
    FROM ({BASE_TRIPS}) WHERE weight > 0),
by_sa3 AS {_assign_cells_sql("unplaced", "sa3")},
by_sa4 AS {_assign_cells_sql("by_sa3", "sa4")},
by_gcc AS {_assign_cells_sql("by_sa4", "gcc")},
by_state AS {_assign_cells_sql("by_gcc", "state")}
SELECT period, coalesce(cell[1], 'withheld') AS zone_level, cell[2] AS origin, cell[3] AS destination,
    count(*) AS agents, sum(own)::BIGINT AS weighted_trips, sqrt(sum(own * own)) / sum(own) AS relative_error
FROM (SELECT period, cell, agent_id, sum(weight) AS own FROM by_state GROUP BY ALL)
GROUP BY period, cell
"""
