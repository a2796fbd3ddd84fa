"""Planar and spherical geometry on latitude/longitude columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
WEB_MERCATOR_RADIUS_M = 6378137.0

# City geofence used by the route map: strict bounds on both ends.
GEOFENCE_LAT = (40.6, 40.9)
GEOFENCE_LNG = (-74.1, -73.8)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def web_mercator_x(lng: Column) -> Column:
    """Web Mercator easting in metres."""
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(lng)


def web_mercator_y(lat: Column) -> Column:
    """Web Mercator northing in metres."""
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def degree_distance(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                    zero_as: float = 1e-4) -> Column:
    """Euclidean length in degrees; an exact zero becomes ``zero_as``."""
    d = F.sqrt((lat1 - lat2) * (lat1 - lat2) + (lng1 - lng2) * (lng1 - lng2))
    return F.when(d == 0, F.lit(zero_as)).otherwise(d)


def inside_geofence(lat: Column, lng: Column, lat_bounds=GEOFENCE_LAT, lng_bounds=GEOFENCE_LNG) -> Column:
    """Strictly inside the latitude and longitude bounds; NULL fails."""
    cond = (lat > lat_bounds[0]) & (lat < lat_bounds[1]) & (lng > lng_bounds[0]) & (lng < lng_bounds[1])
    return F.coalesce(cond, F.lit(False))
