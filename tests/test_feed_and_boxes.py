"""Live-feed frame handling and the watch-box range join."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import canonical
from vesselflow.functions.parsing import utc_text_from_time
from vesselflow.operators.boxes import boxes_containing
from vesselflow.plans import archive_queries

T = dt.datetime(2025, 11, 11, 7, 35, 20, 987654)

# Feed frames made up for the test.
FRAMES = [
    (1, '{"MessageType": "PositionReport", "Message": {"PositionReport": {"UserID": 200000001, "Longitude": -70.5, "Latitude": 43.5, "Sog": 1.5, "Cog": 90}}}'),
    (2, '{"error": "rate limited"}'),
    (3, '{"error": null}'),
    (4, '{"error": 5, "MessageType": "PositionReport", "Message": {"PositionReport": {"UserID": 1}}}'),
    (5, '{"MessageType": "ShipStaticData", "Message": {"ShipStaticData": {"UserID": 1}}}'),
    (6, '{"Message": {"PositionReport": {"UserID": 2}}}'),
    (7, '{"MessageType": "positionreport", "Message": {"PositionReport": {"UserID": 3}}}'),
    (8, '{"MessageType": "PositionReport", "Message": {"PositionReport": {"UserID": 4, "Latitude": 1}}}'),
    (9, '{"MessageType": "PositionReport", "Message": {}}'),
    (10, '{"Message": {"PositionReport": {"Cog": 1.0, "Lat'),
    (11, '[1, 2]'),
    (12, '{"MessageType": "PositionReport", "Message": {"PositionReport": {"UserID": "5", "Sog": "NaN", "Longitude": 181}}}'),
]


def frames(spark):
    rows = [(fid, "ws-1", T, payload) for fid, payload in FRAMES]
    return spark.createDataFrame(rows, "frame_id bigint, session_id string, received_at timestamp, payload string")


# Watch boxes made up for the test: swapped corners, a point box, nested boxes.
BOXES = [
    (1, "a", 24.0, -98.0, 31.0, -80.5),
    (2, "swapped", 45.5, -71.5, 38.0, -64.0),
    (3, "point", 36.5, -122.0, 36.5, -122.0),
    (4, "inner", 29.0, -95.5, 30.5, -93.0),
    (5, None, 20.0, -80.0, 45.0, -40.0),
]
POINTS = [
    (1, 24.0, -98.0), (2, 30.0, -94.0), (3, 36.5, -122.0), (4, 36.5, -122.0001), (5, 40.0, -70.0),
    (6, float("nan"), -70.0), (7, None, -70.0), (8, 0.0, 0.0), (9, 45.5, -64.0), (10, 30.0, -80.0),
]


def boxes(spark):
    return spark.createDataFrame(BOXES, "box_id bigint, box_name string, corner1_lat double, corner1_lon double, corner2_lat double, corner2_lon double")


def points(spark):
    return spark.createDataFrame(POINTS, "pid bigint, latitude double, longitude double")


EXPECTED = {1: [1], 2: [1, 4], 3: [3], 5: [2, 5], 9: [2], 10: [5]}


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_boxes_both_plans(spark, inline_limit):
    out = boxes_containing(points(spark), boxes(spark), inline_limit=inline_limit, cell_degrees=5.0)
    got = {r.pid: list(r.box_ids) for r in out.collect()}
    assert got == EXPECTED
    assert out.columns == ["pid", "latitude", "longitude", "box_ids"]


def test_inline_plan_has_no_join_or_shuffle(spark):
    plan = boxes_containing(points(spark), boxes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grid_join_equals_inline_on_tables(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    inline = archive_queries.archive_positions_in_boxes(spark, root)
    clean = archive_queries.cleaning.clean_positions(archive_queries.archive_lines(spark, root)).select(
        "file_path", "mmsi", "base_date_time", "latitude", "longitude", "sog", "cog"
    )
    grid = boxes_containing(clean, archive_queries.load_table(spark, root, "watch_boxes"), inline_limit=0)
    assert canonical(inline.collect()) == canonical(grid.select(*inline.columns).collect())


def test_few_and_many_boxes_give_the_same_rows(spark):
    points = [(i, lat, lon) for i, (lat, lon) in enumerate([(-0.0, 0.0), (0.0, -0.0), (1.5, 1.5), (float("nan"), 1.0), (None, 1.0), (80.0, 3.0)])]
    positions = spark.createDataFrame(points, "id int, latitude double, longitude double")
    corners = "box_id bigint, corner1_lat double, corner1_lon double, corner2_lat double, corner2_lon double"
    near = [(k, -1.0, -1.0, 1.0 + k / 10, 1.0 + k / 10) for k in range(8)]
    far = [(100 + k, -50.0, k * 1.0, -49.0, k + 0.5) for k in range(92)]
    few = boxes_containing(positions, spark.createDataFrame(near, corners))
    many = boxes_containing(positions, spark.createDataFrame(near + far, corners))
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect()))
    assert many.where("id = 0").first().latitude.hex() == "-0x0.0p+0"


def test_utc_text_where_the_session_zone_skips_the_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = F.timestamp_seconds(F.lit(1710037800))  # 2024-03-10 02:30 UTC
        assert spark.range(1).select(utc_text_from_time(time)).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
