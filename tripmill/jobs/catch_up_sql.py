"""DuckDB reference queries for the backfill and month-end summaries."""

from tripmill.functions.parsing_sql import PERIOD
from tripmill.plans import legs_sql, trips_sql

_STAGES = {
    "base_trips": (trips_sql.BASE_TRIPS, PERIOD),
    "monthly_trips": (trips_sql.MONTHLY_TRIPS, "period"),
    "exploded_trips": (legs_sql.EXPLODED_TRIPS, PERIOD),
    "retained_trips": (trips_sql.RETAINED_TRIPS, "period"),
    "exploded_legs": (legs_sql.EXPLODED_LEGS, PERIOD),
    "monthly_legs": (legs_sql.MONTHLY_LEGS, "period"),
    "leg_points": (legs_sql.LEG_POINTS, "period"),
    "legs_mapped_sa4": (legs_sql.LEGS_WITH_SA4, "period"),
    "legs_mapped_sa1": (legs_sql.LEGS_WITH_SA1, "period"),
}

STAGE_TOTALS = " UNION ALL ".join(f"""
    SELECT period, '{stage}' AS stage, count(weight) AS row_count,
        coalesce(sum(weight), 0)::BIGINT AS weight_total
    FROM (SELECT DISTINCT {PERIOD} AS period FROM trips)
    LEFT JOIN (SELECT {period} AS period, weight FROM ({query})) USING (period) GROUP BY period
    """ for stage, (query, period) in _STAGES.items())

DAILY_BASE_TOTALS = f"""
SELECT file_date,
    (SELECT count(*) FROM trips t WHERE t.file_date = days.file_date) AS trips_read,
    (SELECT count(*) FROM agent_weights w WHERE w.file_date = days.file_date) AS weights_read,
    count(weight) AS rows_written, count(DISTINCT agent_id) AS agents,
    coalesce(sum(weight), 0)::BIGINT AS weight_total
FROM (SELECT file_date FROM trips UNION SELECT file_date FROM agent_weights) days
LEFT JOIN ({trips_sql.BASE_TRIPS}) USING (file_date) GROUP BY days.file_date
"""
