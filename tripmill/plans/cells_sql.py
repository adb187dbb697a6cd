"""DuckDB SQL for the cell inventory, registry and history."""

from tripmill.functions.parsing_sql import normalise_label, parse_double
from tripmill.operators.outlines_sql import build_point_in_polygon_sql
from tripmill.sources.schemas import INVENTORY_FIELDS

_FIELD_EXPRESSIONS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(INVENTORY_FIELDS, start=1)
)

CELL_INVENTORY = f"""
SELECT file_date, '505-02-' || lac || '-' || cell_id AS cgi,
    CASE WHEN field_count <> 28 THEN 'field_count' WHEN file_date IS NULL THEN 'no_date'
        WHEN cgi IS NULL THEN 'no_cgi'
        WHEN abs(gda_94_longitude) <= 180 AND abs(gda_94_latitude) <= 90 THEN 'ok'
        ELSE 'bad_position' END AS status,
    * EXCLUDE (file_date, field_count)
FROM (
    SELECT * REPLACE (
        {parse_double("gda_94_longitude")} AS gda_94_longitude,
        {parse_double("gda_94_latitude")} AS gda_94_latitude)
    FROM (
        SELECT nullif(regexp_extract(source_path, '[0-9]{{8}}'), '') AS file_date,
            len(fields) AS field_count, {_FIELD_EXPRESSIONS}
        FROM (SELECT source_path, string_split(raw_line, '|') AS fields FROM cell_lines)))
"""

_VALID_CELLS = f"(SELECT * FROM ({CELL_INVENTORY}) WHERE status = 'ok')"

ACTIVE_CELLS = f"""(
    SELECT cgi, gda_94_longitude AS lon, gda_94_latitude AS lat, antenna_azimuth FROM {_VALID_CELLS}
    QUALIFY file_date = max(file_date) OVER () AND {normalise_label("cell_status")} = 'ACTIVE')"""

ENRICHED_CELLS = f"""
WITH cells AS (SELECT *, gda_94_longitude AS lon, gda_94_latitude AS lat FROM ({CELL_INVENTORY}))
SELECT cgi, site_name, cell_name, cell_status, lga_name, sa3_code, site_type, gda_94_longitude,
    gda_94_latitude, file_date, sa1_main16 AS sa1, sa2_main16 AS sa2, sa2_name16 AS sa2_name,
    ste_code16 AS state, ste_name16 AS state_name, ssc_name16 AS suburb_name,
    ssc_code16 AS suburb_code
FROM cells
JOIN {build_point_in_polygon_sql("cells", "sa1_boundaries", "geometry")} USING (lon, lat)
JOIN {build_point_in_polygon_sql("cells", "suburb_boundaries", "geometry")} USING (lon, lat)
"""

_STATE_COLUMNS = "cell_status, gda_94_longitude, gda_94_latitude"
_STATE_ORDER_DESC = (
    "cell_status DESC NULLS LAST, gda_94_longitude DESC, gda_94_latitude DESC"
)

CELL_REGISTRY = f"""
SELECT cgi, {_STATE_COLUMNS}, site_name, technology, min(file_date) OVER (PARTITION BY cgi) AS first_seen,
    file_date AS last_seen, file_date = max(file_date) OVER () AS in_latest
FROM {_VALID_CELLS}
QUALIFY 1 = row_number() OVER (
    PARTITION BY cgi
    ORDER BY file_date DESC, {_STATE_ORDER_DESC},
        site_name DESC NULLS LAST, technology DESC NULLS LAST)
"""

CELL_HISTORY = f"""
WITH snapshots AS (
    SELECT file_date, row_number() OVER days AS number, lead(file_date) OVER days AS next_day
    FROM (SELECT DISTINCT file_date FROM {_VALID_CELLS}) WINDOW days AS (ORDER BY file_date)),
states AS (
    SELECT * FROM {_VALID_CELLS} JOIN snapshots USING (file_date)
    QUALIFY row_number() OVER (PARTITION BY cgi, file_date ORDER BY {_STATE_ORDER_DESC}) = 1),
runs AS (
    SELECT cgi, {_STATE_COLUMNS}, min(file_date) AS valid_from, last(next_day ORDER BY number) AS valid_to,
        min(number) AS first_number, max(number) AS last_number
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY cgi, {_STATE_COLUMNS} ORDER BY number) AS run
        FROM states)
    GROUP BY cgi, {_STATE_COLUMNS}, run)
SELECT cgi, valid_from, valid_to,
    CASE coalesce(first_number - lag(last_number) OVER (PARTITION BY cgi ORDER BY valid_from), 0)
        WHEN 0 THEN 'new' WHEN 1 THEN 'changed' ELSE 'returned' END AS opened_by,
    {_STATE_COLUMNS}
FROM runs
"""

CELL_STATUS_CHANGES = f"""
SELECT cgi, file_date, lag(new_status) OVER (PARTITION BY cgi ORDER BY file_date) AS old_status,
    new_status
FROM (
    SELECT cgi, file_date, max({normalise_label("cell_status")}) AS new_status FROM {_VALID_CELLS}
    WHERE {normalise_label("cell_status")} <> '' GROUP BY ALL)
QUALIFY old_status IS DISTINCT FROM new_status
"""
