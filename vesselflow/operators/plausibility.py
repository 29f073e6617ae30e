"""Positions that a vessel can't have reached from its last plausible one.

Whether a position is plausible depends on all earlier ones of its vessel, yet no task has
to walk through a whole track. Positions are put in order of vessel and time once, in parts
of about equal size, so a long track lies in several parts. Only such tracks need to know
where the vessel was last: each of their stretches starts from a guess, the last position
before it. Where the stretch before turns out to end elsewhere, it is walked again, until no
start changes. After n rounds at least the first n stretches of every track are final;
mostly one or two rounds are enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import asin, cos, radians, sin, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.operators.tracks import EARTH_RADIUS_KM, ordered_track_points

MAX_KNOTS = 102.2  # the highest speed that a report can state
KM_PER_NAUTICAL_MILE = 1.852

Stretch = tuple[int, int]  # a vessel's positions in one part: mmsi and part
Place = tuple[int, float, float]  # seconds since 1970, longitude and latitude


def _km(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    lat1, lat2 = radians(lat1), radians(lat2)
    chord = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(min(chord, 1.0)))


def _walk(points: DataFrame, starts: dict[Stretch, Place | None], max_knots: float) -> DataFrame:
    """points with `plausible`, each stretch walked from its start, if it has one."""
    km_per_second = max_knots * KM_PER_NAUTICAL_MILE / 3600

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = last = None
        for batch in batches:
            found = []
            for mmsi, part, seconds, lon, lat in zip(*(column.to_pylist() for column in batch.columns)):
                if (mmsi, part) != current:
                    current = mmsi, part
                    last = starts.get(current)
                fits = last is None or _km(last[1], last[2], lon, lat) <= km_per_second * (seconds - last[0])
                if fits:
                    last = seconds, lon, lat
                found.append(fits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.bool_())], names=[*batch.schema.names, "plausible"])

    kinds = "mmsi bigint, part int, seconds bigint, longitude double, latitude double, plausible boolean"
    return points.select("mmsi", "part", "seconds", "longitude", "latitude").mapInArrow(flags, kinds)


def _ends(points: DataFrame) -> dict[Stretch, Place]:
    """The last position of each stretch."""
    last = points.groupBy("mmsi", "part").agg(F.max(F.struct("seconds", "longitude", "latitude")).alias("end"))
    return {(r.mmsi, r.part): tuple(r.end) for r in last.collect()}


def _starts(points: DataFrame, max_knots: float) -> dict[Stretch, Place | None]:
    """Where the vessels whose tracks lie in several parts were last, before each of their
    stretches. A part shares at most two tracks with others, so these are few."""
    parts = points.groupBy("part").agg(F.min("mmsi").alias("first"), F.max("mmsi").alias("last")).orderBy("part").collect()
    shared = points.where(F.col("mmsi").isin([a.last for a, b in pairwise(parts) if a.last == b.first]))
    ends, starts = _ends(shared), {}
    stretches = sorted(ends)
    while True:
        before = {here: ends[there] if there[0] == here[0] else None for there, here in pairwise([(None, None), *stretches])}
        moved = [stretch for stretch in stretches if stretch not in starts or starts[stretch] != before[stretch]]
        if not moved:
            return starts
        starts = before
        again = shared.where(F.col("mmsi").isin([m for m, _ in moved]) & F.col("part").isin([p for _, p in moved]))
        # A stretch without any plausible position ends where it began.
        ends |= {stretch: starts[stretch] for stretch in moved} | _ends(_walk(again, starts, max_knots).where("plausible"))


def track_plausibility(lines: DataFrame, max_knots: float = MAX_KNOTS) -> DataFrame:
    """mmsi, base_date_time, longitude, latitude and plausible of each vessel's positions, one
    per time. The first is plausible, and each later one that lies no further from the last
    plausible one than max_knots allow. The session needs a checkpoint folder."""
    in_order = ordered_track_points(lines).select("mmsi", F.unix_seconds("time").alias("seconds"), "longitude", "latitude")
    points = in_order.checkpoint().withColumn("part", F.spark_partition_id())
    return _walk(points, _starts(points, max_knots), max_knots).select(
        "mmsi", F.timestamp_seconds("seconds").alias("base_date_time"), "longitude", "latitude", "plausible")
