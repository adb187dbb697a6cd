"""DuckDB SQL for zone outlines. Points are tested against entire rings, without a grid index."""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"
_POINT_PATTERN = rf"\s*{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}\s*"
_RING_PATTERN = rf"\s*\({_POINT_PATTERN}(,{_POINT_PATTERN})*\)\s*"
_POLYGON_PATTERN = rf"\s*\({_RING_PATTERN}(,{_RING_PATTERN})*\)\s*"
_OUTLINE_PATTERN = rf"\s*(polygon{_POLYGON_PATTERN}|multipolygon\s*\({_POLYGON_PATTERN}(,{_POLYGON_PATTERN})*\))\s*"


def build_rings_sql(layer: str, wkt: str) -> str:
    """Build SQL returning one row per ring of each distinct valid outline: ``wkt``, ``part``, ``ring_no``, ``points``."""
    return rf"""(
        WITH parts AS (
            SELECT wkt, generate_subscripts(texts, 1) AS part, unnest(texts) AS text
            FROM (
                SELECT DISTINCT {wkt} AS wkt, string_split_regex({wkt}, '\)\s*\)\s*,') AS texts
                FROM {layer} WHERE regexp_full_match(lower({wkt}), '{_OUTLINE_PATTERN}'))),
        rings AS (
            SELECT wkt, part, generate_subscripts(texts, 1) AS ring_no, unnest(texts) AS text
            FROM (SELECT *, regexp_extract_all(text, '\(\s*([^()\s][^()]*)', 1) AS texts FROM parts))
        SELECT wkt, part, ring_no,
            [regexp_extract_all(p, '\S+')::DOUBLE[] FOR p IN string_split(text, ',')] AS points
        FROM rings
        QUALIFY bool_and(len(points) >= 4 AND points[1] = points[-1]) OVER (PARTITION BY wkt))"""


def build_edges_sql(layer: str, wkt: str) -> str:
    """Build SQL returning one row per edge, where ``outline`` is the numeric MD5 hash of the WKT."""
    return f"""(
        SELECT outline, part, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (
            SELECT md5_number(wkt) AS outline, part, ring_no,
                unnest(points[:-2]) AS a, unnest(points[2:]) AS b
            FROM {build_rings_sql(layer, wkt)}))"""


def build_point_in_polygon_sql(points: str, layer: str, wkt: str) -> str:
    """Build SQL joining each distinct (``lon``, ``lat``) to every layer row that strictly contains it."""
    return f"""(
        WITH edges AS MATERIALIZED {build_edges_sql(layer, wkt)},
        boxes AS (
            SELECT outline, part, ring_no,
                min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
            FROM edges GROUP BY ALL),
        near AS MATERIALIZED (
            SELECT lon, lat, outline, part, ring_no
            FROM (SELECT DISTINCT lon, lat FROM {points}) JOIN boxes
                ON lon BETWEEN west AND east AND lat BETWEEN south AND north),
        sides AS (
            SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
            FROM near JOIN edges USING (outline, part, ring_no)
            WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)),
        by_ring AS (
            SELECT lon, lat, outline, part, ring_no,
                count_if((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1 AS within,
                bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge
            FROM sides GROUP BY ALL),
        held AS (
            SELECT DISTINCT lon, lat, outline FROM by_ring GROUP BY lon, lat, outline, part
            HAVING bool_or(within AND ring_no = 1)
                AND NOT bool_or(on_edge OR within AND ring_no > 1))
        SELECT lon, lat, z.* EXCLUDE ({wkt})
        FROM held JOIN {layer} z ON md5_number(z.{wkt}) = outline)"""
