"""DuckDB SQL that sessionizes all trips into per-agent journeys in a single batch."""

from tripmill.plans.stays_sql import merged_intervals_sql

_TRIP_INTERVALS = "(SELECT agent_id, start_time AS opens, end_time AS closes FROM trips WHERE closes >= opens)"

JOURNEYS = f"""
SELECT agent_id, opens AS journey_start, closes AS journey_end, members AS trip_count
FROM {merged_intervals_sql(_TRIP_INTERVALS, "30 minutes")}
"""
