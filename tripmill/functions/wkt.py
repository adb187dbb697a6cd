"""Expressions for zone geometries in well-known text (WKT ``POLYGON`` or ``MULTIPOLYGON``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.text import as_column

# All quantifiers are possessive so that Java matches geometries of any length without recursion.
_NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:e[+-]?+\d++)?+"
_POINT = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{3,}}+\)\s*+"
_POLYGON = rf"\s*+\({_RING}(?:,{_RING})*+\)\s*+"
_GEOMETRY = rf"(?i)\A\s*+(?:POLYGON{_POLYGON}|MULTIPOLYGON\s*+\({_POLYGON}(?:,{_POLYGON})*+\))\s*+\z"
_EMPTY = r"(?i)\A\s*(?:MULTI)?POLYGON\s+EMPTY\s*\z"

# Matches a ring and its leading delimiter: '(' for an exterior ring, ',' for a hole.
_RING_IN_CONTEXT = r"[(,]\s*+\([^()]++\)"
_COORDINATE_PAIR = r"([^\s(),]++)\s++([^\s(),]++)"


def is_blank(wkt: Column | str) -> Column:
    """Check whether the WKT is null, empty or only whitespace."""
    wkt = as_column(wkt)
    return wkt.isNull() | ~wkt.rlike(r"\S")


def is_empty_geometry(wkt: Column | str) -> Column:
    """Whether the text is ``POLYGON EMPTY`` or ``MULTIPOLYGON EMPTY``."""
    return as_column(wkt).rlike(_EMPTY)


def parse_rings(wkt: Column | str) -> Column:
    """Parse WKT into rings as ``array<struct<hole, xs, ys>>``, returning null if malformed.

    Each ring must have at least four points. Validate closure separately with ``rings_closed``.
    """
    wkt = as_column(wkt)

    def parse_ring(text: Column) -> Column:
        return F.struct(
            text.startswith(",").alias("hole"),
            F.regexp_extract_all(text, F.lit(_COORDINATE_PAIR), 1)
            .cast("array<double>")
            .alias("xs"),
            F.regexp_extract_all(text, F.lit(_COORDINATE_PAIR), 2)
            .cast("array<double>")
            .alias("ys"),
        )

    ring_texts = F.regexp_extract_all(wkt, F.lit(_RING_IN_CONTEXT), 0)
    return F.when(wkt.rlike(_GEOMETRY), F.transform(ring_texts, parse_ring))


def rings_closed(rings: Column | str) -> Column:
    """Check whether every ring ends at its first point and has only finite coordinates."""

    def is_closed(values: Column) -> Column:
        all_finite = is_finite(F.array_min(values)) & is_finite(F.array_max(values))
        return all_finite & (values[0] == F.element_at(values, -1))

    return F.forall(rings, lambda ring: is_closed(ring["xs"]) & is_closed(ring["ys"]))


def signed_ring_area(ring: Column) -> Column:
    """Compute the signed planar area of a ring, positive for counter-clockwise winding.

    Y values are taken relative to the first point to preserve precision for small rings far from (0, 0).
    """
    xs, ys = ring["xs"], ring["ys"]
    return F.aggregate(
        F.sequence(F.lit(1), F.size(xs) - 1),
        F.lit(0.0),
        lambda area, i: area
        + (xs[i - 1] - xs[i]) * ((ys[i - 1] - ys[0]) + (ys[i] - ys[0])) / 2,
    )


def ring_sign(ring: Column) -> Column:
    """Return 1 for an exterior ring and -1 for a hole."""
    return F.when(ring["hole"], -1).otherwise(1)


def polygon_area(rings: Column | str) -> Column:
    """Compute the planar area of the exterior rings minus holes, regardless of winding order."""
    return F.aggregate(
        rings,
        F.lit(0.0),
        lambda area, ring: area + ring_sign(ring) * F.abs(signed_ring_area(ring)),
    )
