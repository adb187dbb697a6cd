"""The spatial operators and queries against brute-force geometry."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import shapes
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_tuples
from tests.samples import wkt_box, create_df, wkt_ring
from tests.shuffles import count_shuffled_rows
from tripmill.operators.line_shares import split_lines
from tripmill.operators.nearest import find_nearest_outline, find_nearest_site
from tripmill.operators.overlay import compute_intersection_areas
from tripmill.operators.zone_index import ZoneIndex
from tripmill.plans import zones
from tripmill.plans.legs_sql import MONTHLY_LEGS


def random_star_ring(
    chance: random.Random, x: int, y: int, radius: int, corners: int
) -> str:
    """A spiky ring on whole coordinates, so that many test points fall exactly on its edges."""
    reach = [chance.uniform(radius / 2, radius) for _ in range(corners)]
    turns = [2 * math.pi * corner / corners for corner in range(corners)]
    points = [
        (x + round(r * math.cos(t)), y + round(r * math.sin(t)))
        for r, t in zip(reach, turns)
    ]
    return wkt_ring(*points[:: chance.choice((1, -1))])


@pytest.fixture(scope="module")
def outlines() -> list[tuple[str, str | None]]:
    chance = random.Random(5)
    holed = f"POLYGON ({random_star_ring(chance, 0, 0, 30, 40)}, {random_star_ring(chance, 1, 2, 9, 7)})"
    island_in_lake = f"MULTIPOLYGON (({wkt_box(-20, -20, 20, 20)}, {wkt_box(-8, -8, 8, 8)}), ({wkt_box(-2, -2, 2, 2)}))"
    return [
        ("holed", holed),
        ("holed", holed),
        ("island", island_in_lake),
        ("sliver", f"POLYGON ({wkt_ring((-32, -31), (32, 30), (31, 32))})"),
        ("nothing", None),
        *(
            (
                f"small {n}",
                f"POLYGON ({random_star_ring(chance, 9 * n - 25, 20 - 7 * n, 8, 8)})",
            )
            for n in range(6)
        ),
    ]


@pytest.mark.parametrize("broadcast_limit", [2**30, 0], ids=["broadcast", "shuffled"])
def test_points_get_exactly_the_zones_that_hold_them(spark, outlines, broadcast_limit):
    points = [(x / 2, float(y)) for x in range(-68, 69) for y in range(-34, 35)]
    odd = [(None, 1.0), (1.0, None), (math.nan, 1.0), (math.inf, 1.0), (1e300, -1e300)]
    index = ZoneIndex.build(
        create_df(spark, "code string, wkt string", outlines), "wkt", broadcast_limit
    )
    placed = index.join(
        create_df(spark, "x double, y double", points + odd), "x", "y", "left"
    )

    parsed = [(code, shapes.parse(wkt)) for code, wkt in outlines]
    expected = [(x, y, None) for x, y in odd]
    for x, y in points:
        codes = [
            code for code, polygons in parsed if shapes.contains_point(polygons, x, y)
        ]
        expected += [(x, y, code) for code in codes or [None]]
    assert_same_rows(collect_sorted_tuples(placed), expected)


def test_a_layer_without_any_outline_holds_nothing(spark):
    index = ZoneIndex.build(
        create_df(spark, "code string, wkt string", [("a", "POLYGON EMPTY")]), "wkt"
    )
    points = create_df(spark, "x double, y double", [(0.0, 0.0)])
    assert collect_sorted_tuples(index.join(points, "x", "y", "left")) == [
        (0.0, 0.0, None)
    ]
    assert collect_sorted_tuples(index.join(points, "x", "y")) == []


def test_an_outline_of_a_hundred_thousand_vertices(spark):
    turns = np.linspace(0, 2 * math.pi, 100_000, endpoint=False)
    circle = (
        f"POLYGON ({wkt_ring(*zip(np.cos(turns).tolist(), np.sin(turns).tolist()))})"
    )
    index = ZoneIndex.build(
        create_df(spark, "code string, wkt string", [("disc", circle)]), "wkt"
    )
    points = create_df(
        spark, "x double, y double", [(0.0, 0.0), (0.7071, 0.7071), (0.7072, 0.7072)]
    )
    assert collect_sorted_tuples(index.join(points, "x", "y"), "x") == [
        (0.0,),
        (0.7071,),
    ]


def test_a_city_among_vast_zones_is_cut_as_finely_as_it_needs(spark):
    blocks = [(x / 1000, y / 1000) for x in range(30) for y in range(30)]
    city = [
        ("city", f"POLYGON ({wkt_box(x, y, x + 0.001, y + 0.001)})") for x, y in blocks
    ]
    country = [
        ("country", f"POLYGON ({wkt_box(10 * n + 1, 0, 10 * n + 11, 10)})")
        for n in range(5)
    ]
    index = ZoneIndex.build(
        create_df(spark, "code string, wkt string", city + country), "wkt"
    )
    cells, most_zones = index.cells.agg(F.count("*"), F.max(F.size("entries"))).first()
    assert cells < 4 * len(city) and most_zones <= 4

    across = create_df(
        spark,
        "x1 double, y1 double, x2 double, y2 double",
        [(-40.0, 0.0105, 60.0, 0.0105)],
    )
    stretches = split_lines(across, index, *across.columns)
    assert stretches.count() < 300
    assert_same_rows(
        collect_sorted_tuples(stretches.groupBy("code").sum("fraction")),
        [("city", 0.0003), ("country", 0.5)],
    )


def test_lines_are_shared_out_by_the_length_strictly_inside(spark, outlines):
    chance = random.Random(6)
    lines = {
        tuple(float(chance.randint(-36, 36)) for _ in range(4)) for _ in range(150)
    }
    lines |= {(-30.0, 8.0, 30.0, 8.0), (20.0, -40.0, 20.0, 0.0)}
    lines |= {(0.0, -36.0, 0.0, 36.0), (-8.0, -8.0, 8.0, 8.0)}
    border = shapes.parse(outlines[0][1])[0][0].tolist()
    lines |= {(*border[n], *border[n + step]) for n in range(30) for step in (1, 2, 9)}
    lines = [line for line in lines if line[:2] != line[2:]]
    ends = ("x1", "y1", "x2", "y2")
    index = ZoneIndex.build(
        create_df(spark, "code string, wkt string", outlines), "wkt"
    )
    stretches = split_lines(
        create_df(spark, " double, ".join(ends) + " double", lines), index, *ends
    )
    shares = stretches.groupBy(*ends, "code").agg(F.sum("fraction").alias("share"))

    expected = Counter()
    for code, wkt in outlines:
        polygons = shapes.parse(wkt)
        for line in lines:
            expected[*line, code] += float(
                shapes.fraction_inside(polygons, *np.reshape(line, (2, 2)))
            )
    inside = [(*key, share) for key, share in expected.items() if share > 1e-9]
    assert_same_rows(collect_sorted_tuples(shares.filter("share > 1e-9")), inside)


def test_common_areas_equal_those_found_by_clipping(spark, outlines):
    layer = create_df(spark, "code string, wkt string", outlines[1:])
    found = compute_intersection_areas(layer, "wkt", layer, "wkt").filter("area > 1e-9")
    parsed = [(code, shapes.parse(wkt)) for code, wkt in outlines[1:] if wkt]
    expected = [
        (a, b, shapes.intersection_area(one, other))
        for a, one in parsed
        for b, other in parsed
    ]
    assert_same_rows(
        collect_sorted_tuples(
            found.select(F.col("left.code").alias("a"), "right.code", "area")
        ),
        [row for row in expected if row[2] > 1e-9],
    )


@pytest.mark.parametrize("broadcast_limit", [2**30, 0], ids=["broadcast", "shuffled"])
def test_nearest_site_across_clusters_poles_and_the_date_line(spark, broadcast_limit):
    chance = random.Random(7)

    def scatter(count: int) -> list[tuple[float, float]]:
        clusters = [
            (151.0, -33.0, 0.0005),
            (151.01, -33.0, 0.05),
            (180.0, 10.0, 0.03),
            (0.0, 0.0, 0.03),
        ]
        near = [
            (x + chance.gauss(0, s), y + chance.gauss(0, s))
            for x, y, s in clusters * count
        ]
        polar = [
            (chance.uniform(-180, 180), 90 - chance.random() / 20) for _ in range(count)
        ]
        return [((x + 180) % 360 - 180, y) for x, y in near] + polar

    def metres(a: tuple, b: tuple) -> float:
        (x1, y1), (x2, y2) = np.radians([a[:2], b[:2]])
        half = (
            math.sin((y2 - y1) / 2) ** 2
            + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        )
        return 2 * 6_371_000 * math.asin(math.sqrt(half))

    points = scatter(60)
    sites = [
        (x, y, f"{n}{twin}") for n, (x, y) in enumerate(scatter(12)) for twin in "ba"
    ]
    found = find_nearest_site(
        create_df(spark, "lon double, lat double", points),
        create_df(spark, "lon double, lat double, site string", sites),
        max_metres=3000.0,
        broadcast_limit=broadcast_limit,
    )
    assert found.count() == len(points)
    for lon, lat, site, distance in collect_sorted_tuples(found):
        least, name = min((metres((lon, lat), other), other[2]) for other in sites)
        assert (site, distance) == (
            (name, pytest.approx(least)) if least <= 3000 else (None, None)
        )


def test_crowded_points_find_their_sites_and_ties_in_about_one_shuffled_row_each(spark):
    chance = np.random.default_rng(3)
    points, sites = (
        (151, -33) + chance.random((count, 2)) / 50 for count in (20_000, 60)
    )
    named = create_df(
        spark,
        "lon double, lat double, site int",
        [(*at, n) for n, at in enumerate(sites.tolist())],
    )
    found = find_nearest_site(
        create_df(spark, "lon double, lat double", points.tolist()),
        named,
        400.0,
        20.0,
        broadcast_limit=0,
    )
    winners = {(row.lon, row.lat): row.site for row in found.collect()}
    assert count_shuffled_rows(found) < 3 * len(points)

    (x1, y1), (x2, y2) = np.radians(points).T[:, :, None], np.radians(sites).T
    half = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    metres = 2 * 6_371_000 * np.arcsin(np.sqrt(half))
    tied = metres <= np.minimum(metres.min(axis=1, keepdims=True) + 20, 400)
    assert winners == {
        tuple(at): own.argmax() if own.any() else None
        for at, own in zip(points.tolist(), tied)
    }


@pytest.mark.parametrize("cuttings", [0, 3], ids=["in parts", "cut again"])
def test_a_hub_inside_a_ring_of_sites_finds_what_all_pairs_find(
    spark, monkeypatch, cuttings
):
    sizes = {
        "_CUTTINGS": cuttings,
        "_POINTS_PER_PATCH": 20,
        "_POINTS_PER_PART": 100,
        "_PAIRS_AT_ONCE": 1000,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(f"tripmill.operators.nearest.{name}", size)
    chance = np.random.default_rng(5)
    points = (151, -33) + np.concatenate(
        [chance.normal(0, spread, (700, 2)) for spread in (1e-6, 1e-3, 2e-2)]
    )
    angles = chance.random(400) * 2 * math.pi
    sites = (151, -33) + np.column_stack(
        [np.cos(angles) / math.cos(math.radians(33)), np.sin(angles)]
    ) / 100
    named = create_df(
        spark,
        "lon double, lat double, site int",
        [(*at, n) for n, at in enumerate(sites.tolist())],
    )
    unplaced = [(None, None), (151.0, None), (None, -33.0)]
    found = find_nearest_site(
        create_df(spark, "lon double, lat double", [*points.tolist(), *unplaced]),
        named,
        1500.0,
        0.5,
    )

    (x1, y1), (x2, y2) = np.radians(points).T[:, :, None], np.radians(sites).T
    half = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    metres = 2 * 6_371_000 * np.arcsin(np.sqrt(half))
    tied = metres <= np.minimum(metres.min(axis=1, keepdims=True) + 0.5, 1500)
    expected = [
        (*at, int(own.argmax()) if own.any() else None)
        for at, own in zip(points.tolist(), tied)
    ]
    assert Counter(collect_sorted_tuples(found, "lon", "lat", "site")) == Counter(
        expected + [(*at, None) for at in unplaced]
    )


@pytest.mark.parametrize("broadcast_limit", [2**30, 0], ids=["broadcast", "shuffled"])
def test_nearest_outline_counts_holes_breaks_ties_and_keeps_far_points(
    spark, broadcast_limit
):
    layer = [
        ("b", f"POLYGON ({wkt_box(0, 0, 8, 8)}, {wkt_box(2, 2, 6, 6)})"),
        ("a", f"POLYGON ({wkt_box(8, 0, 9, 8)})"),
    ]
    points = [(2.25, 4.0), (4.0, 4.0), (8.0, 1.0), (-0.375, -0.5), (1e300, 0.0)]
    found = find_nearest_outline(
        create_df(spark, "lon double, lat double", points),
        create_df(spark, "code string, wkt string", layer),
        "wkt",
        max_degrees=1.0,
        broadcast_limit=broadcast_limit,
    )
    nearest = [("b", 0.25), (None, None), ("a", 0.0), ("b", 0.625), (None, None)]
    assert_same_rows(
        collect_sorted_tuples(found, "lon", "lat", "zone.code", "degrees"),
        map(tuple.__add__, points, nearest),
    )


def test_sa1_suburb_correspondence(spark, root):
    def layer(columns: str) -> list:
        rows = connect_duckdb(root).sql(f"SELECT {columns} ORDER BY 1").fetchall()
        return [
            (code, polygons) for code, wkt in rows if (polygons := shapes.parse(wkt))
        ]

    sa1s = layer("sa1_main16, geometry FROM sa1_boundaries")
    suburbs = layer("ssc_code16, geometry FROM suburb_boundaries")
    boxes = np.array([shapes.bounds(polygons) for _, polygons in suburbs])
    expected = []
    for code, sa1 in sa1s:
        limits = shapes.bounds(sa1)
        for near in np.flatnonzero(
            ((boxes[:, :2] < limits[2:]) & (boxes[:, 2:] > limits[:2])).all(axis=1)
        ):
            suburb_code, suburb = suburbs[near]
            common = shapes.intersection_area(sa1, suburb)
            if common >= 0.001 * shapes.area(sa1):
                expected.append(
                    (
                        code,
                        suburb_code,
                        common / shapes.area(sa1),
                        common / shapes.area(suburb),
                    )
                )
    assert_same_rows(
        collect_sorted_tuples(zones.sa1_suburb_correspondence(spark, root)), expected
    )
