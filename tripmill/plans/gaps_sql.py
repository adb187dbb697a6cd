"""DuckDB SQL for travel date completeness and weight imputation."""

from tripmill.functions.parsing_sql import parse_int

DAY_COMPLETENESS = """
WITH firsts AS (
    SELECT start_time::DATE AS travel_date, min(file_date) AS delivered,
        delivered - travel_date AS delay, max(delivered) OVER () - travel_date AS age_days,
        travel_date >= min(delivered) OVER () AS covered
    FROM trips WHERE agent_id IS NOT NULL AND start_time IS NOT NULL GROUP BY agent_id, start_time),
shares AS (
    SELECT reached, nullif(count_if(delay < reached), 0) / count(*) AS share
    FROM firsts JOIN (SELECT DISTINCT delay AS reached FROM firsts WHERE delay > 0)
        ON reached BETWEEN delay AND age_days
    WHERE covered GROUP BY reached),
days AS (
    SELECT travel_date, count(*) AS trip_count, count_if(delay >= 2)::BIGINT AS late_trips,
        age_days::INTEGER AS age_days, covered
    FROM firsts GROUP BY ALL)
SELECT *, trip_count / completeness AS expected_trips
FROM (
    SELECT *, if(covered, coalesce((SELECT product(share) FROM shares WHERE reached > age_days), 1), NULL)
        AS completeness
    FROM days)
"""

IMPUTED_WEIGHTS = f"""
WITH weighted AS (
    FROM (SELECT * REPLACE ({parse_int("weight")} AS weight) FROM agent_weights) WHERE weight > 0),
lacking AS (
    SELECT agent_id, file_date, count(*) AS trip_count
    FROM trips ANTI JOIN weighted USING (agent_id, file_date) WHERE agent_id <> '' GROUP BY ALL)
SELECT l.*, w.weight, w.file_date AS borrowed_from
FROM lacking l LEFT JOIN weighted w ON w.agent_id = l.agent_id AND abs(w.file_date - l.file_date) <= 7
QUALIFY 1 = row_number() OVER (
    PARTITION BY l.agent_id, l.file_date
    ORDER BY abs(w.file_date - l.file_date), w.file_date, w.weight DESC)
"""
