"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not the (0, 0) placeholder. NaN is out of range."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ~((latitude == 0) & (longitude == 0))
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, which avoids edge cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    return asin(chord_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)
