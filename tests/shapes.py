"""Brute-force planar geometry used as a reference for the spatial operators."""

import re
from itertools import pairwise

import numpy as np

Polygons = list[list[np.ndarray]]


def parse(wkt: str | None) -> Polygons:
    """Parse WKT into polygons as lists of rings, exterior first. Return an empty list for invalid input."""
    if not wkt or wkt.count("(") != wkt.count(")"):
        return []
    polygons = [
        [
            np.array([point.split() for point in text.split(",")], float)
            for text in rings
        ]
        for part in re.split(r"\)\s*\)\s*,", wkt)
        if (rings := re.findall(r"\(\s*([^()\s][^()]*)", part))
    ]
    rings = [ring for polygon in polygons for ring in polygon]
    valid = all(
        ring.shape[1] == 2 and len(ring) >= 4 and (ring[0] == ring[-1]).all()
        for ring in rings
    )
    return polygons if valid else []


def contains_point(polygons: Polygons, x: float, y: float, margin: float = 0.0) -> bool:
    """Return whether the point is inside a polygon and more than `margin` from each of its edges."""

    def locate_point(ring: np.ndarray) -> str:
        (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
        side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        between_endpoints = (x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0
        if (
            between_endpoints & (abs(side) <= margin * np.hypot(x2 - x1, y2 - y1))
        ).any():
            return "edge"
        return (
            "in"
            if (((x1 > x) != (x2 > x)) & ((side < 0) == (x2 > x1))).sum() % 2
            else "out"
        )

    return any(
        locate_point(exterior) == "in" and all(locate_point(h) == "out" for h in holes)
        for exterior, *holes in polygons
    )


def fraction_inside(polygons: Polygons, start: np.ndarray, end: np.ndarray) -> float:
    """Return the fraction of a line segment that lies strictly inside the polygons."""
    direction = end - start
    split_fractions = {0.0, 1.0}
    for ring in (ring for polygon in polygons for ring in polygon):
        offset = ring[:-1] - start
        edge = np.diff(ring, axis=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            t_line = _cross(offset, edge) / _cross(direction, edge)
            t_edge = _cross(offset, direction) / _cross(direction, edge)
        split_fractions.update(
            t_line[(abs(t_edge - 0.5) <= 0.5 + 1e-9) & (abs(t_line - 0.5) < 0.5)]
        )
    intervals = pairwise(sorted(split_fractions))
    return sum(
        b - a
        for a, b in intervals
        if contains_point(polygons, *(start + direction * (a + b) / 2), margin=1e-13)
    )


def bounds(polygons: Polygons) -> np.ndarray:
    points = np.vstack([exterior for exterior, *_ in polygons])
    return np.concatenate([points.min(axis=0), points.max(axis=0)])


def area(polygons: Polygons) -> float:
    return sum(
        sign * abs(_signed_area((ring - ring[0]).tolist()))
        for sign, ring in _signed_rings(polygons)
    )


def intersection_area(a: Polygons, b: Polygons) -> float:
    """Compute the intersection area by clipping the rings of `a` to a signed fan triangulation of `b`."""
    origin, total = a[0][0][0], 0.0
    for sign_a, ring_a in _signed_rings(a):
        subject = _counter_clockwise((ring_a[:-1] - origin).tolist())
        for sign_b, ring_b in _signed_rings(b):
            apex, *vertices = _counter_clockwise((ring_b[:-1] - origin).tolist())
            for triangle in ([apex, *edge] for edge in pairwise(vertices)):
                clipped = _clip(subject, _counter_clockwise(triangle))
                total += (
                    sign_a
                    * sign_b
                    * np.sign(_signed_area(triangle))
                    * _signed_area(clipped)
                )
    return float(total)


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _signed_rings(polygons: Polygons) -> list[tuple[int, np.ndarray]]:
    return [
        (-1 if ring_index else 1, ring)
        for polygon in polygons
        for ring_index, ring in enumerate(polygon)
    ]


def _signed_area(points: list) -> float:
    return (
        sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(points + points[:1]))
        / 2
    )


def _counter_clockwise(points: list) -> list:
    return points if _signed_area(points) >= 0 else points[::-1]


def _clip(points: list, convex_polygon: list) -> list:
    for (x1, y1), (x2, y2) in pairwise(convex_polygon + convex_polygon[:1]):
        points_with_side = [
            (x, y, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) for x, y in points
        ]
        points = []
        for (x, y, side), (next_x, next_y, next_side) in pairwise(
            points_with_side + points_with_side[:1]
        ):
            if side >= 0:
                points.append((x, y))
            if side * next_side < 0:
                fraction = side / (side - next_side)
                points.append(
                    (x + fraction * (next_x - x), y + fraction * (next_y - y))
                )
    return points
