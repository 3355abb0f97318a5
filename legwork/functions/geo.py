"""Coordinates and great-circle distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, pmod, radians, sin, sqrt, when

from legwork.functions.columns import ColumnOrName, as_column, named_struct
from legwork.functions.text import number

EARTH_RADIUS_KM = 6371.0


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Parse coordinate strings into ``struct<lat, lon>`` in degrees, or null if either is invalid or out of range."""
    lat, lon = number(latitude), number(longitude)
    return when(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180), named_struct(lat=lat, lon=lon)
    )


def stop_position(stop: str) -> Column:
    """Return the coordinates of a published itinerary's 'origin', 'via' or 'destination'."""
    return position(f"{stop}_latitude", f"{stop}_longitude")


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance in kilometres, or null if either position is null."""
    start, end = as_column(start), as_column(end)
    lat_term = sin(radians(end["lat"] - start["lat"]) / 2) ** 2
    lon_term = sin(radians(end["lon"] - start["lon"]) / 2) ** 2
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * central_angle)


def longitude_delta(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the shortest signed longitude difference from ``start`` to ``end`` in degrees, positive eastwards."""
    return pmod(as_column(end)["lon"] - as_column(start)["lon"] + 180, 360) - 180


def cartesian_km(point: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates, which are continuous across the antimeridian and poles."""
    lat = radians(as_column(point)["lat"])
    lon = radians(as_column(point)["lon"])
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
