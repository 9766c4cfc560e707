"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_point(lat: Column, lon: Column) -> Column:
    """Return true for in-range coordinates other than (0, 0), which reports use for "unknown"."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any coordinate is null."""
    lat_term = sin(radians(lat2 - lat1) / 2)
    lon_term = sin(radians(lon2 - lon1) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat1)) * cos(radians(lat2)) * lon_term * lon_term
    )
    return arc_km(2 * EARTH_RADIUS_KM * sqrt(haversine))


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in km, avoiding discontinuities at the poles and date line."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def chord_km(arc_length_km: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(arc_length_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(chord_length_km: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * nanvl(asin(chord_length_km / (2 * EARTH_RADIUS_KM)), lit(math.pi / 2))
    )
