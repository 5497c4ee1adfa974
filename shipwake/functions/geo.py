"""Geometry on the sphere and on the 1280 by 720 live map."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852
MAP_WIDTH = 1280
MAP_HEIGHT = 720


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def knots(distance_km: Column, seconds: Column) -> Column:
    """Speed in knots of a leg; null when no time passed."""
    return F.when(seconds > 0, distance_km / KM_PER_NAUTICAL_MILE / (seconds / 3600.0))


def pixel_x(lon: Column, width: int = MAP_WIDTH) -> Column:
    """Map column of a longitude: truncated toward zero, never clamped (180 gives width); null beyond any integer."""
    return ((lon + 180.0) * F.lit(width / 360)).try_cast("int")


def pixel_y(lat: Column, height: int = MAP_HEIGHT) -> Column:
    """Map row of a latitude: truncated toward zero, never clamped; null beyond any integer."""
    return ((90.0 - lat) * F.lit(height / 180)).try_cast("int")


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; 91 and 181 mean not available."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def grid_cell(value: Column, cell_deg: float = 1.0) -> Column:
    """Index of the grid cell holding a coordinate (floor, so negatives work)."""
    return F.floor(value / F.lit(float(cell_deg))).try_cast("int")


def in_box(lat: Column, lon: Column, lat_min: Column, lon_min: Column, lat_max: Column, lon_max: Column) -> Column:
    """Edges included; a null bound or a null coordinate is outside (never null)."""
    return F.coalesce((lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max), F.lit(False))


def map_tile(lat: Column, lon: Column, n_tiles: int) -> Column:
    """Tile of a world map split into 2 rows and n/2 columns, half-open but closed at 90 and 180."""
    if n_tiles % 2 or n_tiles < 2:
        raise ValueError("n_tiles must be even")
    cols = n_tiles // 2
    row = F.when(lat < 0, 0).otherwise(1)
    col = F.least(F.floor((lon + 180.0) / F.lit(360.0 / cols)), F.lit(cols - 1))
    return (row * cols + col).cast("int")


def destination_point(lat: Column, lon: Column, speed_knots: Column, course_deg: Column, minutes: float):
    """Dead reckoning along a great circle: returns (lat, lon) in degrees, lon in [-180, 180)."""
    delta = speed_knots * KM_PER_NAUTICAL_MILE * F.lit(minutes / 60.0) / EARTH_RADIUS_KM
    phi1, lam1, theta = F.radians(lat), F.radians(lon), F.radians(course_deg)
    phi2 = F.asin(F.sin(phi1) * F.cos(delta) + F.cos(phi1) * F.sin(delta) * F.cos(theta))
    lam2 = lam1 + F.atan2(F.sin(theta) * F.sin(delta) * F.cos(phi1), F.cos(delta) - F.sin(phi1) * F.sin(phi2))
    lon2 = F.pmod(F.degrees(lam2) + 180.0, F.lit(360.0)) - 180.0
    return F.degrees(phi2), lon2


__all__ = [name for name in dir() if not name.startswith("_")]
