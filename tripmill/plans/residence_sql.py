"""Home zone validation, overnight population and relocations in DuckDB SQL."""

from tripmill.functions.parsing_sql import is_valid_position, parse_int, with_position
from tripmill.operators.outlines_sql import build_point_in_polygon_sql
from tripmill.plans.stays_sql import WEIGHTED_STAYS

_ALL_STAYS = (
    f"(SELECT *, nullif(greatest({parse_int('w')}, 0), 0) AS weight FROM stays)"
)


def _agent_nights_sql(stays: str) -> str:
    return f"""(
    WITH covering AS (
        SELECT *, unnest(range(in_time_local::DATE + INTERVAL 3 HOUR, out_time_local, INTERVAL 1 DAY))
            AS instant
        FROM {with_position(stays)}
        WHERE agent_id IS NOT NULL AND {is_valid_position("lon", "lat")}),
    places AS (
        SELECT lon, lat, min(sa2_main16) AS night_sa2
        FROM {build_point_in_polygon_sql("covering", "sa1_boundaries", "geometry")}
        WHERE sa2_main16 IS NOT NULL GROUP BY ALL)
    SELECT agent_id, instant::DATE AS night, night_sa2, nullif(home_sa2, '') AS home, weight
    FROM covering JOIN places USING (lon, lat) WHERE instant >= in_time_local
    QUALIFY 1 = row_number() OVER (
        PARTITION BY agent_id, night
        ORDER BY in_time_local DESC, night_sa2 DESC, weight DESC NULLS LAST, home DESC NULLS LAST))"""


HOME_AGREEMENT = f"""
SELECT agent_id, count(*) AS nights, count(*) FILTER (night_sa2 = home) AS nights_in_home_sa2,
    first(home ORDER BY times_stated DESC, home) AS stated_sa2,
    first(night_sa2 ORDER BY times_slept DESC, night_sa2) AS observed_sa2,
    coalesce(stated_sa2 = observed_sa2, false) AS agree
FROM (
    SELECT *, count(home) OVER (PARTITION BY agent_id, home) AS times_stated,
        count(*) OVER (PARTITION BY agent_id, night_sa2) AS times_slept
    FROM {_agent_nights_sql(_ALL_STAYS)})
GROUP BY agent_id
"""

NIGHTLY_POPULATION = f"""
WITH parents AS (SELECT sa2, min(sa4) AS sa4, min(state) AS state FROM geo_hierarchy GROUP BY sa2)
SELECT night, host.sa4, count(*) AS agents, sum(weight)::BIGINT AS people,
    sum(if(own.sa4 <> host.sa4, weight, 0))::BIGINT AS visitors,
    sum(if(own.state <> host.state, weight, 0))::BIGINT AS interstate_visitors
FROM {_agent_nights_sql(WEIGHTED_STAYS)}
LEFT JOIN parents host ON host.sa2 = night_sa2
LEFT JOIN parents own ON own.sa2 = home
GROUP BY ALL
"""

RELOCATIONS = f"""
WITH daily AS (
    SELECT agent_id, file_date, first(home_sa2 ORDER BY stated DESC, home_sa2) AS home,
        max(heaviest) AS weight
    FROM (
        SELECT agent_id, file_date, home_sa2, count(*) AS stated, max(weight) AS heaviest
        FROM {_ALL_STAYS} WHERE agent_id <> '' AND home_sa2 <> '' GROUP BY ALL)
    GROUP BY ALL),
spells AS (
    SELECT agent_id, home, min(file_date) AS first_day, max(file_date) AS last_day, max(weight) AS weight
    FROM (
        SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY file_date)
            - row_number() OVER (PARTITION BY agent_id, home ORDER BY file_date) AS spell
        FROM daily)
    GROUP BY agent_id, home, spell HAVING count(*) >= 3)
SELECT a.agent_id, a.home AS from_sa2, b.home AS to_sa2, a.last_day AS last_day_before,
    b.first_day AS first_day_after, b.weight
FROM spells b JOIN spells a ON a.agent_id = b.agent_id AND a.last_day < b.first_day
QUALIFY a.last_day = max(a.last_day) OVER (PARTITION BY b.agent_id, b.first_day) AND a.home <> b.home
"""
