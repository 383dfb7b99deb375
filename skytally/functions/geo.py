"""Positions on the globe, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def on_globe(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """Both coordinates are known and within their ranges; NaN is not."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, by the haversine formula; null if a value is."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    squared = half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(squared > 1, 1.0).otherwise(squared)))
