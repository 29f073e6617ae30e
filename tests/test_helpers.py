"""Small helpers: relative file paths, the guard's batch rules,
and the filter form of the watch-box test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vesselflow.fs import path_exists
from vesselflow.operators.boxes import within_boxes
from vesselflow.plans.workspace import discard, new_work_dir, work_dirs
from vesselflow.sources.archives import relative_path


@pytest.mark.parametrize(
    "root, full, want",
    [
        ("hdfs://namenode:9000/data/ais", "hdfs://namenode:9000/data/ais/raw/2024/a.csv", "raw/2024/a.csv"),
        ("s3a://bucket/zone/", "s3a://bucket/zone/raw/2025/b.csv.zst", "raw/2025/b.csv.zst"),
        ("file:///tmp/z", "file:/tmp/z/raw/2024/c.csv", "raw/2024/c.csv"),
        ("/tmp/z", "file:/tmp/z/raw/2024/d.csv", "raw/2024/d.csv"),
        ("/elsewhere", "file:/tmp/z/raw/2024/e.csv", "file:/tmp/z/raw/2024/e.csv"),
    ],
)
def test_relative_path(spark, root, full, want):
    got = spark.range(1).select(relative_path(F.lit(full), root).alias("p")).first().p
    assert got == want


def _log(folder, ids):
    os.makedirs(folder, exist_ok=True)
    for i in ids:
        with open(os.path.join(folder, str(i)), "w") as fh:
            fh.write("v1\n")


def test_within_boxes_keeps_columns(spark):
    # Positions and a box made up for the test.
    points = spark.createDataFrame([(1, 10.0, 10.0), (2, 50.0, 50.0), (3, None, 10.0)], "pid int, latitude double, longitude double")
    boxes = spark.createDataFrame([(7, "b", 0.0, 0.0, 20.0, 20.0)],
                                  "box_id bigint, box_name string, corner1_lat double, corner1_lon double, corner2_lat double, corner2_lon double")
    out = within_boxes(points, boxes)
    assert out.columns == ["pid", "latitude", "longitude"]
    assert [r.pid for r in out.collect()] == [1]


def test_only_own_work_folders_can_be_discarded(spark, work_dir):
    path = new_work_dir(spark, "sample")
    spark.range(3).write.parquet(path)
    assert path in work_dirs()
    discard(spark, path)
    assert not path_exists(spark, path) and path not in work_dirs()
    with pytest.raises(ValueError):
        discard(spark, work_dir)
