"""Geospatial helpers for coordinates, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that numeric latitude is in [-90, 90] and longitude is in [-180, 180] degrees."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def parse_position(latitude: Column, longitude: Column) -> Column:
    """Parse strings into a ``(lat, lon)`` struct of doubles; null unless both are plain decimals within range."""
    lat = latitude.try_cast("double")
    lon = longitude.try_cast("double")
    is_plain_decimal = latitude.rlike(PLAIN_DECIMAL_PATTERN) & longitude.rlike(
        PLAIN_DECIMAL_PATTERN
    )
    return F.when(
        is_plain_decimal & is_valid_position(lat, lon),
        F.struct(lat.alias("lat"), lon.alias("lon")),
    )


def grid_index(degrees: Column, cells_per_degree: int = 1) -> Column:
    """Return the grid cell index of a coordinate. Values are floored, so -0.5 falls in cell -1."""
    return F.floor(degrees * cells_per_degree).cast("int")


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two ``(lat, lon)`` structs using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(start["lat"]))
        * F.cos(F.radians(end["lat"]))
        * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine)))
    )
