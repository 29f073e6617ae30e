"""Vessels that came near each other, found without comparing all positions.

Space is cut into cubes around the Earth's centre and time into slots. A straight line is
never longer than the way over the surface, so near positions lie in the same or adjoining
cubes everywhere, also at the poles and across the 180th meridian. Each pair is joined in
exactly one cube: that of its earlier position. The later one is copied to all cubes that a
near position can lie in. From a point of the surface these are few, as no way over the
surface leads far up or down from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.operators.tracks import EARTH_RADIUS_KM, great_circle_km, track_points

CELL = ["cell_x", "cell_y", "cell_z", "slot"]
EDGE = 4  # a cube's edge, in greatest distances: larger cubes need fewer copies, but more comparisons


def _cube_axes() -> list[Column]:
    """A position's place in km on three axes through the Earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_KM * axis for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _reach(km: Column, margin: float) -> Column:
    """How far positions at most margin km away can lie from one along an axis, on which it
    is at km: the way over the surface slants by the axis, and falls by margin² / 2R."""
    slant = F.sqrt(F.greatest(F.lit(0.0), 1 - F.pow(km / EARTH_RADIUS_KM, 2)))
    return margin * slant + margin**2 / (2 * EARTH_RADIUS_KM) + 1e-6


def vessel_encounters(lines: DataFrame, max_km: float = 20.0, max_minutes: int = 30) -> DataFrame:
    """Per UTC day and pair of vessels (mmsi_1 < mmsi_2): encounters, the number of pairs of
    their positions at most max_km and max_minutes apart, and closest_km, rounded to metres.
    A pair belongs to the day of its earlier position."""
    points = track_points(lines).withColumn("seconds", F.unix_seconds("time"))
    span, edge, margin = max_minutes * 60, EDGE * max_km, max_km * 1.0001
    slot = lambda seconds: F.floor(seconds / span)
    place = lambda km: F.floor(km / edge)

    earlier = points.withColumns(dict(zip(CELL, [*map(place, _cube_axes()), slot(F.col("seconds"))])))
    later = points.select("mmsi", "seconds", "longitude", "latitude", *[km.alias(c) for km, c in zip(_cube_axes(), CELL)])
    for c in CELL[:3]:
        reach = _reach(F.col(c), margin)
        later = later.withColumn(c, F.explode(F.array_distinct(F.array(place(F.col(c) - reach), place(F.col(c) + reach)))))
    later = later.withColumn("slot", F.explode(F.array(slot(F.col("seconds") - span), slot(F.col("seconds")))))

    a, b = earlier.alias("a"), later.alias("b")
    wait = F.col("b.seconds") - F.col("a.seconds")
    km = great_circle_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    in_order = wait.between(1, span) & (F.col("a.mmsi") != F.col("b.mmsi")) | (wait == 0) & (F.col("a.mmsi") < F.col("b.mmsi"))
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in CELL]
    near_lat = F.abs(F.col("a.latitude") - F.col("b.latitude")) <= F.degrees(F.lit(margin / EARTH_RADIUS_KM))
    pairs = a.join(b, [*same_cell, in_order, near_lat]).select(
        F.col("a.day").alias("day"),
        F.least("a.mmsi", "b.mmsi").alias("mmsi_1"),
        F.greatest("a.mmsi", "b.mmsi").alias("mmsi_2"),
        km.alias("km"),
    )
    return pairs.where(F.col("km") <= max_km).groupBy("day", "mmsi_1", "mmsi_2").agg(
        F.count(F.lit(1)).alias("encounters"), F.round(F.min("km"), 3).alias("closest_km"))
