"""Stay reports in DuckDB SQL. Weighted statistics are computed by replicating rows by weight."""

from tripmill.functions.parsing_sql import PERIOD, parse_int

WEIGHTED_STAYS = f"(SELECT *, {parse_int('w')} AS weight FROM stays WHERE weight >= 1)"


def _expanded_population_sql(zone_col: str, condition: str) -> str:
    return f"""(
        SELECT *, unnest(range(1, weight + 1))::INTEGER AS dup_id
        FROM (
            SELECT file_date, agent_id, {zone_col}, sum(stay_dur_mins)::BIGINT AS minutes,
                max({parse_int("w")}) AS weight
            FROM stays WHERE distance_from_home_1000 AND ({condition}) GROUP BY ALL))"""


_DURATION_AGGS = """sum(minutes)::BIGINT AS total_duration_mins, avg(minutes) AS mean_stay_duration,
    quantile_disc(minutes, 0.5) AS median_stay_duration"""

_HOME_ZONE_DAYS = f"""(
    SELECT file_date, home_sa2, count(*) AS unique_agents, {_DURATION_AGGS}
    FROM {_expanded_population_sql("home_sa2", "home_sa2 LIKE '1%'")} GROUP BY ALL)"""

HOME_ZONE_TOTALS = f"SELECT * EXCLUDE (median_stay_duration) FROM {_HOME_ZONE_DAYS}"

STAY_METRICS = f"""
SELECT home_sa2, strftime(file_date, '%Y%m%d') AS date, unique_agents, total_duration_mins,
    mean_stay_duration, median_stay_duration, '1km within home_sa2' AS category,
    sa2_name, sa3_name, sa4_name, gcc_name
FROM {_HOME_ZONE_DAYS}
JOIN (SELECT DISTINCT sa2, sa2_name, sa3_name, sa4_name, gcc_name FROM geo_hierarchy)
    ON sa2 = home_sa2
"""

STAY_QUANTILES = f"""
SELECT file_date, home_sa2, left(home_sa2, 1) AS state, people,
    ranked[ceil(people * 25 / 100)::BIGINT] AS p25_mins,
    ranked[ceil(people * 50 / 100)::BIGINT] AS median_mins,
    ranked[ceil(people * 75 / 100)::BIGINT] AS p75_mins,
    ranked[ceil(people * 90 / 100)::BIGINT] AS p90_mins
FROM (
    SELECT file_date, home_sa2, count(*) AS people, list(minutes ORDER BY minutes) AS ranked
    FROM {_expanded_population_sql("home_sa2", "home_sa2 <> ''")} WHERE minutes IS NOT NULL GROUP BY ALL)
"""

WORK_ZONE_STAY_METRICS = f"""
SELECT file_date, work_sa2, sa2_name, count(*) AS people, {_DURATION_AGGS}
FROM {_expanded_population_sql("work_sa2", "work_sa2 LIKE '1%'")}
JOIN (SELECT sa2, min(sa2_name) AS sa2_name FROM geo_hierarchy GROUP BY sa2) ON sa2 = work_sa2
WHERE minutes IS NOT NULL GROUP BY ALL
"""

EXPANDED_POPULATION = f"""
SELECT file_date, agent_id, home_sa2, dup_id, agent_id || '_' || dup_id AS new_id, weight AS w,
    minutes AS stay_dur_mins
FROM {_expanded_population_sql("home_sa2", "home_sa2 LIKE '1%' OR work_sa2 LIKE '1%'")}
"""

HOME_SHARE_TREND = f"""
WITH daily AS (
    SELECT home_sa2, file_date, sum(weight::BIGINT * stay_dur_mins)::BIGINT AS all_mins,
        sum(if(distance_from_home_1000, weight::BIGINT * stay_dur_mins, 0))::BIGINT AS home_mins
    FROM (SELECT DISTINCT * FROM {WEIGHTED_STAYS})
    WHERE home_sa2 <> '' AND distance_from_home_1000 IS NOT NULL AND stay_dur_mins > 0
    GROUP BY ALL)
SELECT d.*, d.home_mins / d.all_mins AS home_share,
    sum(e.home_mins) FILTER (e.file_date > d.file_date - 7)
        / sum(e.all_mins) FILTER (e.file_date > d.file_date - 7) AS home_share_7d,
    max(e.home_mins / e.all_mins) FILTER (e.file_date = d.file_date - 7) AS week_before_share
FROM daily d JOIN daily e ON d.home_sa2 = e.home_sa2 AND e.file_date <= d.file_date
GROUP BY ALL
"""


def merged_intervals_sql(intervals: str, max_gap: str) -> str:
    """Build SQL that merges each agent's distinct ``[opens, closes]`` intervals at most ``max_gap`` apart."""
    return f"""(
        WITH spans AS (SELECT DISTINCT * FROM {intervals} WHERE agent_id IS NOT NULL),
        firsts AS (
            SELECT DISTINCT agent_id, opens FROM spans s
            WHERE NOT EXISTS (
                SELECT * FROM spans o WHERE o.agent_id = s.agent_id
                    AND o.opens < s.opens AND s.opens <= o.closes + INTERVAL '{max_gap}'))
        SELECT s.agent_id, f.opens, max(closes) AS closes, count(*) AS members
        FROM spans s ASOF JOIN firsts f ON s.agent_id = f.agent_id AND s.opens >= f.opens
        GROUP BY ALL)"""


_HOME_STAYS = """(
    SELECT agent_id, in_time_local AS opens, out_time_local AS closes FROM stays
    WHERE distance_from_home_1000 AND closes > opens)"""

HOME_EPISODES = f"""
SELECT agent_id, opens AS episode_start, closes AS episode_end, members AS stay_count,
    (epoch_us(closes) - epoch_us(opens)) / 6e7 AS episode_mins
FROM {merged_intervals_sql(_HOME_STAYS, "0 seconds")}
"""

COMMUTE_MATRIX = f"""
SELECT period, home_sa2, work_sa2, count(*) AS agents, sum(weight)::BIGINT AS workers,
    workers / sum(workers) OVER (PARTITION BY period, home_sa2) AS share
FROM (
    SELECT *, {PERIOD} AS period FROM {WEIGHTED_STAYS}
    WHERE agent_id <> '' AND home_sa2 <> '' AND work_sa2 <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY period, agent_id
        ORDER BY file_date DESC, in_time_local DESC NULLS LAST, weight DESC,
            home_sa2 DESC, work_sa2 DESC))
GROUP BY period, home_sa2, work_sa2
"""
