"""Vessel movements from archive lines: daily tracks, traffic density and box visits.

All three start from the usable lines with a valid time, and count a report once
however often its line or its day's file is repeated. Work is keyed by vessel and
day, so a vessel that sends a large share of all reports is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vesselflow.functions.parsing import strict_date, utc_time_from_text
from vesselflow.operators.boxes import boxes_containing
from vesselflow.operators.cleaning import clean_positions
from vesselflow.operators.evaluation import with_computed
from vesselflow.schemas import EVENT_FIELDS

EARTH_RADIUS_KM = 6371.0


def timed_positions(lines: DataFrame) -> DataFrame:
    """mmsi, day, time, longitude and latitude of the usable lines whose base_date_time
    is a valid 'yyyy-MM-dd HH:mm:ss' time. day is the UTC date of that time. lines are those
    of archives, all text, or the rows of a table of clean positions, which are taken as they are."""
    fields = lines.select(*EVENT_FIELDS)
    usable = fields if isinstance(fields.schema["mmsi"].dataType, T.LongType) else clean_positions(fields)
    clean = with_computed(usable, {"time": utc_time_from_text("base_date_time")})
    day = strict_date(F.substring("base_date_time", 1, len("yyyy-MM-dd")))
    return clean.where("time IS NOT NULL").select("mmsi", day.alias("day"), "time", "longitude", "latitude")


def track_points(lines: DataFrame) -> DataFrame:
    """timed_positions with one position per vessel and time: that with the lowest
    longitude, then latitude. Rows of a vessel's day lie in one partition, which the
    windows and sums over vessel and day then use without another shuffle."""
    points = timed_positions(lines).repartition("mmsi", "day")
    first = points.groupBy("mmsi", "day", "time").agg(F.min(F.struct("longitude", "latitude")).alias("at"))
    return first.select("mmsi", "day", "time", "at.longitude", "at.latitude")


def ordered_track_points(lines: DataFrame) -> DataFrame:
    """mmsi, time, longitude and latitude of track_points, in order of vessel and time over
    all partitions. These are of about equal size, so a long track lies in several."""
    points = timed_positions(lines).select("mmsi", "time", "longitude", "latitude").repartitionByRange("mmsi", "time")
    first = points.groupBy("mmsi", "time").agg(F.min(F.struct("longitude", "latitude")).alias("at"))
    return first.sortWithinPartitions("mmsi", "time").select("mmsi", "time", "at.longitude", "at.latitude")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two points in degrees on a sphere (haversine formula); NULL
    if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def daily_tracks(lines: DataFrame) -> DataFrame:
    """Per vessel and UTC day: positions, first_time, last_time and distance_km, the way
    along the day's positions in time order (0 for a single one)."""
    before = Window.partitionBy("mmsi", "day").orderBy("time")
    step = great_circle_km(
        F.lag("latitude").over(before), F.lag("longitude").over(before), F.col("latitude"), F.col("longitude"))
    return track_points(lines).withColumn("step", step).groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance_km"),
    )


def traffic_density(lines: DataFrame) -> DataFrame:
    """Per UTC month and one-degree cell: vessels seen and different positions reported.

    Repeats are removed by their full key and counted per vessel before the cells are
    put together, so a busy cell is never gathered in one task."""
    different = timed_positions(lines).distinct()
    cells = {
        "month": F.trunc("day", "month"),
        "cell_lat": F.floor("latitude").cast("int"),
        "cell_lon": F.floor("longitude").cast("int"),
    }
    by_vessel = different.withColumns(cells).groupBy(*cells, "mmsi").agg(F.count(F.lit(1)).alias("positions"))
    return by_vessel.groupBy(*cells).agg(F.count(F.lit(1)).alias("vessels"), F.sum("positions").alias("positions"))


def box_visits(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per visit of a vessel to a watch box: entered_at, left_at and positions. A visit is
    a longest run of the vessel's positions, in time order, that lie in the box.

    Runs are found within each day first. A run that reaches the day's last position
    goes on in one that begins with the first position of the vessel's next day."""
    in_day = Window.partitionBy("mmsi", "day")
    points = track_points(lines).withColumns({
        "nth": F.row_number().over(in_day.orderBy("time")),
        "of": F.count(F.lit(1)).over(in_day),
    })
    inside = boxes_containing(points, boxes).withColumn("box_id", F.explode("box_ids"))
    in_box = Window.partitionBy("mmsi", "day", "box_id").orderBy("time")
    runs = inside.withColumn("run", F.col("nth") - F.row_number().over(in_box)).groupBy("mmsi", "day", "box_id", "run").agg(
        F.min("time").alias("entered_at"),
        F.max("time").alias("left_at"),
        F.count(F.lit(1)).alias("positions"),
        (F.min("nth") == 1).alias("from_start"),
        (F.max("nth") == F.max("of")).alias("to_end"),
    )

    days = timed_positions(lines).select("mmsi", "day").distinct()
    days = days.withColumn("day_before", F.lag("day").over(Window.partitionBy("mmsi").orderBy("day")))
    in_order = Window.partitionBy("box_id", "mmsi").orderBy("entered_at")
    goes_on = F.col("from_start") & F.lag("to_end").over(in_order) & (F.lag("day").over(in_order) == F.col("day_before"))
    begun = runs.join(days, ["mmsi", "day"]).withColumn("begins", F.when(goes_on, 0).otherwise(1))
    visits = begun.withColumn("visit", F.sum("begins").over(in_order)).groupBy("box_id", "mmsi", "visit").agg(
        F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"), F.sum("positions").alias("positions"))
    return visits.drop("visit")
