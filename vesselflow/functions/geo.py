"""Watch-box geometry.

A watch box is given by two opposite corners in any order. A point lies in it
when its latitude is between the two corner latitudes and its longitude between
the two corner longitudes, edges included. NULL or NaN coordinates never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_boxes(boxes: DataFrame) -> DataFrame:
    """(box_id, min_lat, max_lat, min_lon, max_lon) from corner columns in any order."""
    return boxes.select(
        F.col("box_id"),
        F.least("corner1_lat", "corner2_lat").alias("min_lat"),
        F.greatest("corner1_lat", "corner2_lat").alias("max_lat"),
        F.least("corner1_lon", "corner2_lon").alias("min_lon"),
        F.greatest("corner1_lon", "corner2_lon").alias("max_lon"),
    )


def inside(lat: Column, lon: Column, min_lat, max_lat, min_lon, max_lon) -> Column:
    """Inclusive containment test; False (never NULL) for missing or NaN coordinates."""
    test = lat.between(min_lat, max_lat) & lon.between(min_lon, max_lon)
    return F.coalesce(test & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))
