"""Boundary metrics and zone adjacency in DuckDB SQL."""

from tripmill.operators.outlines_sql import build_edges_sql
from tripmill.sources.schemas import LAYERS, SCHEMAS


def _boundary_metrics_sql(layer: str) -> str:
    code_column, *_, wkt_column = SCHEMAS[layer].names
    return rf"""
    SELECT '{layer}' AS layer, {code_column} AS code,
        CASE WHEN outline IS NOT NULL THEN 'ok'
            WHEN regexp_full_match(coalesce({wkt_column}, ''), '\s*') THEN 'missing'
            WHEN regexp_full_match(lower({wkt_column}), '\s*(multi)?polygon\s+empty\s*') THEN 'empty'
            ELSE 'unreadable' END AS status,
        m.* EXCLUDE (outline)
    FROM {layer} LEFT JOIN (
        SELECT outline, count_if(ring_no = 1)::INTEGER AS polygons,
            count_if(ring_no > 1)::INTEGER AS holes, sum(sides)::INTEGER AS edges,
            min(west) AS min_lon, min(south) AS min_lat, max(east) AS max_lon, max(north) AS max_lat,
            sum(if(ring_no = 1, size, -size)) AS area
        FROM (
            SELECT outline, part, ring_no, count(*) AS sides,
                min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north,
                abs(fsum((x1 - x2) * (y1 + y2))) / 2 AS size
            FROM {build_edges_sql(layer, wkt_column)} GROUP BY ALL)
        GROUP BY outline) m ON outline = md5_number({wkt_column})
    """


BOUNDARY_METRICS = " UNION ALL ".join(map(_boundary_metrics_sql, LAYERS))

ADJACENT_SA1S = f"""
WITH sides AS (
    SELECT DISTINCT sa1_main16, sa2_main16,
        least([x1, y1], [x2, y2]) AS low, greatest([x1, y1], [x2, y2]) AS high
    FROM {build_edges_sql("sa1_boundaries", "geometry")}
    JOIN sa1_boundaries ON outline = md5_number(geometry)
    WHERE low <> high)
SELECT a.sa1_main16 AS sa1_a, b.sa1_main16 AS sa1_b, count(*) AS shared_edges,
    sum(list_distance(low, high)) AS shared_length,
    coalesce(a.sa2_main16 = b.sa2_main16, false) AS same_sa2
FROM sides a JOIN sides b USING (low, high) WHERE sa1_a < sa1_b GROUP BY ALL
"""
