"""Unit tests for the column expressions. All malformed input strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_dicts
from tests.samples import INF, NAN, wkt_box, create_df
from tripmill.functions import clock, geometry, numbers, routes, wkt
from tripmill.functions.fingerprint import fingerprint


@pytest.fixture
def results(spark):
    """Evaluate an expression for each case, which is a value or a tuple of values."""

    def evaluate(schema: str, expression, cases) -> dict:
        rows = [
            (i, *(case if isinstance(case, tuple) else [case]))
            for i, case in enumerate(cases)
        ]
        result_df = create_df(spark, f"at int, {schema}", rows).select(
            "at", expression.alias("result")
        )
        by_position = {row["at"]: row["result"] for row in collect_dicts(result_df)}
        return {case: by_position[i] for i, case in enumerate(cases)}

    return evaluate


def test_parse_double_accepts_only_finite_decimals(results):
    valid = {"12.7": 12.7, " -3 ": -3.0, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    valid |= {
        "1e100": 1e100,
        "1" + "0" * 250: 1e250,
        "1" + "0" * 400 + "e-399": 10.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "1 2",
        "1,5",
        "3\n",
        "٣",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert results("text string", numbers.parse_double("text"), cases) == cases


def test_parse_int_truncates_toward_zero_and_returns_null_on_overflow(results):
    cases = {
        "12.7": 12,
        "0.4": 0,
        "-2.9": -2,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "x": None,
    }
    cases |= {
        "12.99999999999999999": 12,
        " -0.99999999999999999999 ": 0,
        "12999999999999999999.9e-18": 12,
    }
    cases |= {
        "0" * 30 + "13": 13,
        "13" + "0" * 30 + "e-30": 13,
        "0e1234567890123456789": 0,
        "1e100": None,
    }
    assert results("text string", numbers.parse_int("text"), cases) == cases


def test_format_decimal_avoids_scientific_notation(results):
    cases = {
        147.25: "147.25",
        -31.0: "-31.0",
        0.0: "0.0",
        -1.5e-5: "-0.000015",
        1e-4: "0.0001",
    }
    cases |= {1e7: "10000000.0", 12345678.5: "12345678.5", None: None}
    assert results("number double", numbers.format_decimal("number"), cases) == cases


def test_parse_timestamp_requires_exact_format_and_allows_dst_gap(results):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-04-01T10:00:00",
        "2024-4-1 8:00:00",
        "2024-04-01 24:00:00",
    ]
    invalid += [
        "2024-04-01 10:00:00.5",
        " 2024-04-01 10:00:00",
        "2024-04-01",
        "null",
        "",
        None,
    ]
    cases = {"2024-10-06 02:30:00": datetime(2024, 10, 6, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert results("text string", clock.parse_timestamp("text"), cases) == cases


def test_to_local_time_applies_state_time_zone_and_dst(results):
    summer = datetime(2024, 4, 6, 15, 30)
    winter = datetime(2024, 4, 6, 16, 30)
    cases = {
        (summer, "1"): datetime(2024, 4, 7, 2, 30),
        (winter, "1"): datetime(2024, 4, 7, 2, 30),
        (summer, "3"): datetime(2024, 4, 7, 1, 30),
        (summer, "4"): datetime(2024, 4, 7, 2, 0),
        (summer, "5"): datetime(2024, 4, 6, 23, 30),
        (summer, "7"): datetime(2024, 4, 7, 1, 0),
        (summer, "9"): datetime(2024, 4, 7, 2, 30),
        (summer, None): datetime(2024, 4, 7, 2, 30),
        (None, "1"): None,
    }
    assert (
        results(
            "utc timestamp_ntz, state string",
            clock.to_local_time("utc", "state"),
            cases,
        )
        == cases
    )


def test_seconds_between_ignores_session_time_zone(results):
    dst_interval = datetime(2024, 4, 7, 1), datetime(2024, 4, 7, 4)
    cases = {
        dst_interval: 10_800,
        dst_interval[::-1]: -10_800,
        (dst_interval[0], None): None,
    }
    assert (
        results(
            "a timestamp_ntz, b timestamp_ntz", clock.seconds_between("a", "b"), cases
        )
        == cases
    )


def test_path_date_is_parsed_from_first_eight_digit_sequence(results):
    cases = {
        "in/20240401/cells_99887766.txt": date(2024, 4, 1),
        "in/2024/04": None,
        "in/20241301/a": None,
    }
    assert (
        results(
            "path string", clock.parse_day(clock.extract_day_from_path("path")), cases
        )
        == cases
    )


def test_route_parsing_tolerates_malformed_input(results):
    cases = {
        "1/R1/a/b/10.5/m->-1/R2/c/d/4/s": [["R1", "R2"], 14.5, "a", "d"],
        "1/R1/a/b/n/a/m->1/R2": [["R1", "R2"], None, "a", "a"],
        "1/R1/a/b/10/m/": [["R1"], 10.0, "a", "10"],
        "1/R1/a/b/10/m->": [["R1"], 10.0, "a", "b"],
        "1//a": [[""], None, "a", "1"],
        "": [[], None, None, None],
        None: [None, None, None, None],
    }
    parsed_route = F.struct(
        routes.extract_links(routes.route_tokens("route")),
        routes.route_metres("route"),
        routes.route_start_text("route"),
        routes.route_end_text("route"),
    )
    actual = results("route string", parsed_route, cases)
    assert {route: list(fields.values()) for route, fields in actual.items()} == cases


def test_point_is_null_if_either_coordinate_is_invalid(results):
    valid = {
        (x, y): {"lon": x, "lat": y}
        for x, y in [(0.0, 0.0), (-33.9, 151.2), (9999.5, 1.0)]
    }
    cases = valid | dict.fromkeys(
        [(10_000.0, 1.0), (1.0, None), (NAN, 1.0), (1.0, -INF)]
    )
    assert results("x double, y double", geometry.point("x", "y"), cases) == cases


def test_great_circle_distances_and_bearings(results):
    schema = "x1 double, y1 double, x2 double, y2 double"
    coord_cols = ("x1", "y1", "x2", "y2")
    bearings = {
        (0.0, 0.0, 0.0, 1.0): 0,
        (179.5, 0.0, -179.5, 0.0): 90,
        (9.0, -33.0, 9.0, -34.0): 180,
    }
    assert results(
        schema, geometry.bearing_degrees(*coord_cols), bearings
    ) == pytest.approx(bearings)
    one_degree_metres = dict.fromkeys(bearings, 111_194.93)
    assert results(
        schema, geometry.great_circle_m(*coord_cols), bearings
    ) == pytest.approx(one_degree_metres)


def test_polygon_area_excludes_holes_regardless_of_winding_order(results):
    cases = {
        f"POLYGON ({wkt_box(0, 0, 4, 4)}, {wkt_box(1, 1, 2, 2)})": 15.0,
        f"multipolygon(({wkt_box(4, 0, 0, 4)},{wkt_box(1, 1, 2, 2)}) , ({wkt_box(5, 5, 6, 7)}))": 17.0,
        f"POLYGON ({wkt_box(0, 0, '1e100', '0' * 60 + '1')})": 1e100,
        "POLYGON EMPTY": None,
        "POLYGON ((0 0, 1 0, 1 1, 0": None,
        "POINT (1 2)": None,
    }
    assert (
        results("text string", wkt.polygon_area(wkt.parse_rings("text")), cases)
        == cases
    )


def test_ring_is_not_closed_if_coordinates_overflow_double(results):
    cases = {
        f"POLYGON ({wkt_box(0, 0, east, 1)})": east == "1e300"
        for east in ("1e300", "1e999", "-1e999")
    }
    assert (
        results("text string", wkt.rings_closed(wkt.parse_rings("text")), cases)
        == cases
    )


def test_fingerprint_is_unique_per_distinct_row(spark):
    arrays = [
        None,
        [],
        [None],
        [""],
        ["a"],
        ["a", None],
        [None, "a"],
        ["a", "b"],
        ["ab"],
    ]
    points = [
        None,
        [None],
        [{}],
        [{"x": 1.0}],
        [{"y": 1.0}],
        [{"x": 0.0}],
        [{"x": -0.0}],
        [{"x": NAN}],
    ]
    combinations = [(a, b, c) for a in arrays for b in arrays for c in points]
    schema = "a array<string>, b array<string>, c array<struct<x:double,y:double>>"
    df = create_df(spark, schema, combinations * 2)
    assert (
        df.select(fingerprint(df, df.columns)).distinct().count()
        == df.distinct().count()
    )
