"""Geospatial helpers for points stored as structs of ``lat`` and ``lon`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.functions.columns import as_column, try_parse_number

EARTH_RADIUS_KM = 6371.0


def point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a point from numeric coordinates; return null unless both are finite."""
    lat = as_column(latitude).cast("double")
    lon = as_column(longitude).cast("double")
    return F.when(
        F.abs(lat) + F.abs(lon) < float("inf"),
        F.struct(lat.alias("lat"), lon.alias("lon")),
    )


def parse_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Parse a point from two string columns; return null unless they are numbers within ±90 and ±180."""
    lat = try_parse_number(latitude)
    lon = try_parse_number(longitude)
    return F.when(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180),
        F.struct(lat.alias("lat"), lon.alias("lon")),
    )


def haversine_km(a: str, b: str) -> Column:
    """Return the great-circle distance in km between two point columns, or null if either is null."""
    haversine_sql = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    distance_sql = (
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(greatest(least({haversine_sql}, 1), 0)))"
    )
    return F.expr(f"if({a} is null or {b} is null, null, {distance_sql})")


def cartesian_km_sql(point_col: str) -> tuple[str, str, str]:
    """Return SQL expressions for the geocentric x, y and z coordinates of a point column, in km."""
    xy_radius_sql = f"{EARTH_RADIUS_KM}D * cos(radians({point_col}.lat))"
    return (
        f"{xy_radius_sql} * cos(radians({point_col}.lon))",
        f"{xy_radius_sql} * sin(radians({point_col}.lon))",
        f"{EARTH_RADIUS_KM}D * sin(radians({point_col}.lat))",
    )
