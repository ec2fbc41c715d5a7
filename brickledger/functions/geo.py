"""Geospatial expressions for coordinates in degrees: range checks, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_coordinates_in_range(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are within their valid ranges, inclusive."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def has_known_location(latitude: Column, longitude: Column) -> Column:
    """Check whether a point is in range and is not (0, 0), the placeholder for "unknown"."""
    return has_coordinates_in_range(latitude, longitude) & (
        (latitude != 0) | (longitude != 0)
    )


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index for a coordinate. The coordinate must be in range."""
    return F.floor(degrees * cells_per_degree).try_cast("int")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Clamp to 1: for antipodal points, rounding can push the value outside the domain of asin.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
