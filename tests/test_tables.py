"""Tables that stay readable while they are replaced, appended to, merged or landed."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vesselflow.plans.archive_load import claim_run, land_days, landed_days
from vesselflow.sinks import append_stream, write_table
from vesselflow.sources.tables import MERGED_FOLDER, read_table
from vesselflow.streaming.compaction import merge_stream_files, replaced_files, table_files


def ids(spark, path):
    return sorted(r.id for r in read_table(spark, path).collect())


def test_a_write_that_fails_midway_leaves_the_old_rows(spark, work_dir):
    path = f"{work_dir}/table"
    write_table(spark.range(5), path)
    failing = spark.range(100).repartition(8).select(F.when(F.col("id") == 77, F.raise_error("made to fail")).otherwise(F.col("id")).cast("long").alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="made to fail"):
            write_table(failing, path)
        assert ids(spark, path) == list(range(5))
    began = read_table(spark, path)
    write_table(read_table(spark, path).selectExpr("id + 10 AS id"), path)  # from the table itself
    assert ids(spark, path) == [10, 11, 12, 13, 14] and began.count() == 5
    write_table(spark.range(1), path)
    assert ids(spark, path) == [0]


def test_a_plain_table_is_replaced_only_once_the_new_one_is_complete(spark, work_dir):
    path = f"{work_dir}/table"
    spark.range(3).write.parquet(path)
    assert ids(spark, path) == [0, 1, 2]
    write_table(spark.range(7, 9), path)
    assert ids(spark, path) == [7, 8]


def run_stream(spark, work_dir, numbers, partition_by=None):
    numbers.repartition(6).write.mode("append").parquet(f"{work_dir}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{work_dir}/in").withColumn("odd", F.col("id") % 2)
    writer = append_stream(stream, f"{work_dir}/a table", f"{work_dir}/checkpoint", trigger={"availableNow": True})
    query = (writer.partitionBy(partition_by) if partition_by else writer).start()
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("partition_by", [None, "odd"])
def test_merging_keeps_the_rows_and_the_stream_goes_on(spark, work_dir, partition_by):
    path, columns = f"{work_dir}/a table", [partition_by] if partition_by else []
    run_stream(spark, work_dir, spark.range(60), partition_by)
    before, began = table_files(spark, path), read_table(spark, path)
    assert merge_stream_files(spark, path, partition_by=columns) == before
    assert table_files(spark, path) == (2 if partition_by else 1) < before
    assert ids(spark, path) == sorted(r.id for r in began.collect()) == list(range(60))
    run_stream(spark, work_dir, spark.range(60, 90), partition_by)
    assert ids(spark, path) == list(range(90))
    os.makedirs(f"{path}/{MERGED_FOLDER}/half/rows")  # a merge that did not complete
    many = table_files(spark, path)
    merge_stream_files(spark, path, partition_by=columns)
    assert table_files(spark, path) == (2 if partition_by else 1) < many and merge_stream_files(spark, path, partition_by=columns) == 0
    rows = read_table(spark, path).collect()
    assert sorted(r.id for r in rows) == list(range(90)) and all(r.odd == r.id % 2 for r in rows)
    assert len(replaced_files(spark, path)) > 6


def test_runs_at_the_same_time_have_their_own_numbers(spark, work_dir):
    with ThreadPoolExecutor(4) as pool:
        first = list(pool.map(lambda _: claim_run(spark, f"{work_dir}/raw"), range(4)))
    assert claim_run(spark, f"{work_dir}/raw") > max(first) and min(first) == 1


def test_days_landed_without_a_log_count_as_landed(spark, work_dir):
    target, day = f"{work_dir}/raw", dt.date(2024, 5, 1)
    old = spark.createDataFrame([("x", 2023, dt.date(2023, 7, 2))], "file_path string, year int, date date")
    old.write.partitionBy("year", "date").parquet(target)
    assert [tuple(r) for r in landed_days(spark, target).collect()] == [(2023, dt.date(2023, 7, 2))]
    days = spark.createDataFrame([("p", 2024, day)], "path string, year int, date date")
    land_days(spark.createDataFrame([("p",)], "file_path string"), days, target)
    assert {r.date for r in landed_days(spark, target).collect()} == {day, dt.date(2023, 7, 2)}


def test_a_merge_joins_files_without_dealing_their_rows_anew(spark, work_dir):
    path = f"{work_dir}/table"
    spark.range(0, 4000, 1, 4).write.parquet(path)
    size = max(file.stat().st_size for file in Path(path).glob("*.parquet"))
    assert merge_stream_files(spark, path, target_bytes=size * 5 // 2) == 4 > table_files(spark, path)
    places = read_table(spark, path).selectExpr("id div 1000", "input_file_name()")
    assert places.count() == 4000 and places.distinct().count() == 4
