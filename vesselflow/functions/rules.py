"""The batch cleaning rules, as Column predicates over cast position values.

Bounds are inclusive. Spark orders NaN above every number, so a NaN coordinate
or course fails its range while a NaN speed passes the speed rule (it is not
negative). A NULL optional value (speed, course) passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude and longitude bounds in degrees; course bounds in degrees.
LAT_MIN, LAT_MAX = -90.0, 90.0
LON_MIN, LON_MAX = -180.0, 180.0
COG_MIN, COG_MAX = 0.0, 360.0


def has_required() -> Column:
    """Vessel id, latitude and longitude are all present."""
    return F.col("mmsi").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def valid_latitude() -> Column:
    """Latitude missing or within [-90, 90]."""
    lat = F.col("latitude")
    return lat.isNull() | lat.between(LAT_MIN, LAT_MAX)


def valid_longitude() -> Column:
    """Longitude missing or within [-180, 180]."""
    lon = F.col("longitude")
    return lon.isNull() | lon.between(LON_MIN, LON_MAX)


def valid_speed() -> Column:
    """Speed over ground missing or not negative; there is no upper bound."""
    sog = F.col("sog")
    return sog.isNull() | (sog >= 0)


def valid_course() -> Column:
    """Course over ground missing or within [0, 360]."""
    cog = F.col("cog")
    return cog.isNull() | cog.between(COG_MIN, COG_MAX)


def usable_position() -> Column:
    """All cleaning rules at once: the condition for keeping a position report.

    Equivalent to the conjunction of the five rules, written so that each value
    is referenced once or twice: |latitude| <= 90 is false for NULL (via
    coalesce) and for NaN, so it covers both the required and the range rule.
    """
    lat, lon, sog, cog = (F.col(c) for c in ("latitude", "longitude", "sog", "cog"))
    return (
        F.col("mmsi").isNotNull()
        & F.coalesce(F.abs(lat) <= LAT_MAX, F.lit(False))
        & F.coalesce(F.abs(lon) <= LON_MAX, F.lit(False))
        & F.coalesce(sog >= 0, F.lit(True))
        & F.coalesce(cog.between(COG_MIN, COG_MAX), F.lit(True))
    )


# Rule name -> predicate, in the order reports list them.
RULES = {
    "has_required": has_required,
    "valid_latitude": valid_latitude,
    "valid_longitude": valid_longitude,
    "valid_speed": valid_speed,
    "valid_course": valid_course,
}
