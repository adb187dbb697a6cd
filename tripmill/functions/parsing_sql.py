"""DuckDB SQL fragments for parsing numbers, timestamps and routes, shared by the ``_sql`` modules."""

PERIOD = "strftime(file_date, '%Y%m')"


def parse_double(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_int(text: str) -> str:
    return f"TRY_CAST(trunc({parse_double(text)}) AS INTEGER)"


def parse_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def normalise_label(text: str) -> str:
    return f"upper(trim({text}, ' '))"


def seconds(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def to_local_time(utc: str, state: str) -> str:
    return f"""timezone(
        'Australia/' || CASE {state}
            WHEN '2' THEN 'Melbourne' WHEN '3' THEN 'Brisbane' WHEN '4' THEN 'Adelaide'
            WHEN '5' THEN 'Perth' WHEN '6' THEN 'Hobart' WHEN '7' THEN 'Darwin' ELSE 'Sydney' END,
        timezone('UTC', {utc}))"""


def great_circle(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return f"""2 * 6371000 * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))"""


def is_valid_position(lon: str, lat: str) -> str:
    return f"(abs({lon}) <= 180 AND abs({lat}) <= 90 AND NOT ({lon} = 0 AND {lat} = 0))"


def unnest_legs(trips: str) -> str:
    """Unnest ``links_info`` into one row per leg, adding ``leg_no`` and ``leg`` columns."""
    return f"""(
        SELECT *, generate_subscripts(links_info, 1)::INTEGER AS leg_no, unnest(links_info) AS leg
        FROM {trips})"""


def unnest_sublegs(legs: str) -> str:
    """Unnest ``leg.route_taken`` into one row per sub-leg and parse its tokens."""
    return f"""(
        SELECT *, tokens[1] AS direction, tokens[2] AS link_id,
            {parse_timestamp("tokens[3]")} AS enter_time, {parse_timestamp("tokens[4]")} AS exit_time,
            {parse_double("tokens[5]")} AS link_distance
        FROM (
            SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1)::INTEGER AS subleg_no,
                string_split(unnest(pieces), '/') AS tokens
            FROM (SELECT *, string_split(leg.route_taken, '->') AS pieces FROM {legs})))"""


def route_links(route: str) -> str:
    return f"[string_split(p, '/')[2] FOR p IN string_split({route}, '->') IF contains(p, '/')]"


def route_lengths(route: str) -> str:
    length_token = "string_split(p, '/')[5]"
    return f"[{parse_double(length_token)} FOR p IN string_split({route}, '->')]"


def with_position(stays: str) -> str:
    """Filter to stays whose ``coords`` has two parts and parse them as ``lon`` and ``lat``."""
    return f"""(
        SELECT * EXCLUDE (parts), {parse_double("parts[1]")} AS lon, {parse_double("parts[2]")} AS lat
        FROM (SELECT *, string_split(coords, ',') AS parts FROM {stays})
        WHERE len(parts) = 2)"""
