"""Aggregation of geolocation points into one centroid per zip prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"


def zip_centres(points: DataFrame) -> DataFrame:
    """Return each prefix's mean coordinates and its first non-null city and state, ordered by latitude then longitude."""

    def first_non_null(name: str) -> Column:
        sort_key = F.struct(F.isnull(LAT), LAT, F.isnull(LNG), LNG, name)
        return F.min(F.when(F.col(name).isNotNull(), sort_key))[name].alias(name)

    return (
        points.filter(F.col(PREFIX).isNotNull())
        .groupBy(PREFIX)
        .agg(
            F.avg(LAT).alias(LAT),
            F.avg(LNG).alias(LNG),
            first_non_null("geolocation_city"),
            first_non_null("geolocation_state"),
        )
    )
