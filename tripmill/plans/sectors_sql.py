"""Antenna sector load in DuckDB SQL, comparing each stay location with every nearby sector."""

from tripmill.functions.parsing_sql import (
    great_circle,
    is_valid_position,
    parse_int,
    with_position,
)
from tripmill.plans.cells_sql import ACTIVE_CELLS
from tripmill.plans.stays_sql import WEIGHTED_STAYS

SECTOR_LOADS = f"""
WITH sectors AS (
    SELECT lon AS site_lon, lat AS site_lat, ({parse_int("antenna_azimuth")} % 360 + 360) % 360 AS azimuth,
        count(DISTINCT cgi) AS antennas
    FROM {ACTIVE_CELLS} GROUP BY ALL),
places AS (
    SELECT lon, lat, sum(weight::BIGINT * stay_dur_mins) / 60 AS hours
    FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM {with_position(WEIGHTED_STAYS)})
    WHERE stay_dur_mins > 0 AND {is_valid_position("lon", "lat")} GROUP BY ALL),
nearest AS (
    SELECT *, {great_circle("lon", "lat", "site_lon", "site_lat")} AS metres,
        round(degrees(atan2(
            sin(radians(lon - site_lon)) * cos(radians(lat)),
            cos(radians(site_lat)) * sin(radians(lat))
                - sin(radians(site_lat)) * cos(radians(lat)) * cos(radians(lon - site_lon))))) AS bearing,
        abs(azimuth - bearing) % 360 AS turn
    FROM places JOIN sectors ON site_lat BETWEEN lat - 0.05 AND lat + 0.05
    WHERE metres <= 5000 QUALIFY metres <= min(metres) OVER (PARTITION BY lon, lat) + 1e-6),
chosen AS (
    SELECT lon, lat, site_lon, site_lat, azimuth FROM nearest
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lon, lat ORDER BY site_lon, site_lat, least(turn, 360 - turn) NULLS LAST, azimuth))
SELECT site_lon, site_lat, azimuth, coalesce(sum(antennas), 0)::BIGINT AS cells,
    coalesce(sum(hours), 0) AS person_hours, person_hours / nullif(cells, 0) AS hours_per_cell
FROM (FROM sectors UNION ALL BY NAME FROM places LEFT JOIN chosen USING (lon, lat))
GROUP BY site_lon, site_lat, azimuth
"""
