"""Point and distance expressions. Coordinates are longitude and latitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.evaluation import evaluate_once
from tripmill.functions.numbers import parse_double, format_decimal
from tripmill.functions.text import as_column

EARTH_RADIUS_M = 6_371_000.0

# Stored coordinates have at most four integer digits and twenty decimal places.
_COORDINATE_LIMIT = 10_000
_COORDINATE_DECIMALS = 20


def point(lon: Column | str, lat: Column | str) -> Column:
    """Build a ``struct<lon, lat>``, or null if either coordinate is null, non-finite or too large."""
    lon, lat = as_column(lon), as_column(lat)
    return F.when(
        (F.abs(lon) < _COORDINATE_LIMIT) & (F.abs(lat) < _COORDINATE_LIMIT),
        F.struct(
            _round_coordinate(lon).alias("lon"), _round_coordinate(lat).alias("lat")
        ),
    )


def _round_coordinate(coordinate: Column) -> Column:
    """Round near-zero coordinates to the stored scale. Larger doubles have no excess decimal places."""
    rounded = F.round(coordinate, _COORDINATE_DECIMALS)
    return F.when(F.abs(coordinate) < 1e-3, rounded).otherwise(coordinate)


def format_location(lon: Column | str, lat: Column | str) -> Column:
    """Format a position as a ``lon,lat`` string, or null if either coordinate is null."""
    return F.concat(format_decimal(lon), F.lit(","), format_decimal(lat))


def parse_location(text: Column | str) -> Column:
    """Parse a ``lon,lat`` string into ``lon`` and ``lat`` columns, each null if unparseable."""
    parts = F.split(text, ",", 2)
    return evaluate_once(
        lon=parse_double(F.get(parts, 0)), lat=parse_double(F.get(parts, 1))
    )


def is_in_lon_lat_range(lon: Column | str, lat: Column | str) -> Column:
    """Check whether longitude is within [-180, 180] and latitude within [-90, 90]."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def is_valid_position(lon: Column | str, lat: Column | str) -> Column:
    """Check whether a position is in range and not (0, 0), which devices report for 'unknown'."""
    return is_in_lon_lat_range(lon, lat) & (
        (as_column(lon) != 0) | (as_column(lat) != 0)
    )


def great_circle_m(
    lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlon = F.sin(F.radians(as_column(lon2) - as_column(lon1)) / 2)
    sin_half_dlat = F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def to_ecef(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Convert to spherical ECEF coordinates in metres, avoiding pole and antimeridian edge cases."""
    lon, lat = F.radians(lon), F.radians(lat)
    axis_distance = EARTH_RADIUS_M * F.cos(lat)
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        EARTH_RADIUS_M * F.sin(lat),
    )


def chord_m(great_circle_metres: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_metres / (2 * EARTH_RADIUS_M))


def bearing_degrees(
    lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str
) -> Column:
    """Compute the initial bearing from position 1 to 2, in degrees clockwise from north (-180 to 180)."""
    dlon = F.radians(as_column(lon2) - as_column(lon1))
    lat1_rad = F.radians(lat1)
    lat2_rad = F.radians(lat2)
    northward = F.cos(lat1_rad) * F.sin(lat2_rad) - F.sin(lat1_rad) * F.cos(
        lat2_rad
    ) * F.cos(dlon)
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(lat2_rad), northward))


def distance_to_segment(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Compute the shortest planar distance from a point to a line segment."""
    dx, dy = x2 - x1, y2 - y1
    fraction = F.try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy)
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.sqrt((x - x1 - fraction * dx) ** 2 + (y - y1 - fraction * dy) ** 2)
