"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column
) -> Column:
    """Return the haversine distance in km between points in degrees: exactly 0 if equal, null if any input is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord_sq = haversine(to_lat - from_lat) + cos_lat_product * haversine(
        to_lng - from_lng
    )
    # Floating-point error can push the squared half chord just outside [0, 1], e.g. for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(half_chord_sq)), F.sqrt(F.abs(1 - half_chord_sq)))
    )
