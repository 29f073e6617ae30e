"""Movements, snapshots of the event stream, merged history and archives held in a table."""

from __future__ import annotations

import csv
import io
import json
import os
from datetime import datetime, timezone

import zstandard

from vesselflow.operators.tracks import box_visits, daily_tracks
from vesselflow.plans.movement_queries import merge_history
from vesselflow.schemas import EVENT_FIELDS, KAFKA_RECORD_SCHEMA
from vesselflow.sources.archive_contents import CONTENT_FIELDS, archive_content_lines, unreadable_contents
from vesselflow.sources.tables import read_table, stream_table
from vesselflow.streaming.ingest import AVAILABLE_NOW
from vesselflow.streaming.snapshots import daily_health, last_positions, start_snapshot

TEXT_EVENT = ", ".join(f"{c} string" for c in EVENT_FIELDS)


def record(offset: int, value: str | None, minute: int = 0):
    """A Kafka record made up for the test."""
    data = None if value is None else bytearray(value.encode())
    return (None, data, "events", 0, offset, datetime(2025, 3, 1, 12, minute, tzinfo=timezone.utc), 0)


def event(mmsi: int, time: str, lat: float = 1.0) -> str:
    return json.dumps(dict(mmsi=mmsi, base_date_time=time, longitude=2.0, latitude=lat, sog=None, cog=3.0))


def test_visit_goes_on_over_midnight_only_without_a_break(spark):
    times = ["2025-01-01 23:50:00", "2025-01-02 00:10:00", "2025-01-04 01:00:00", "2025-01-04 02:00:00", "2025-01-05 00:00:00"]
    places = ["0", "0", "0", "50", "0"]
    lines = [("7", t, "0", lat, None, None) for t, lat in zip(times, places)]
    boxes = spark.createDataFrame([(1, 1.0, 1.0, -1.0, -1.0)], "box_id long, corner1_lat double, corner1_lon double, corner2_lat double, corner2_lon double")
    found = box_visits(spark.createDataFrame(lines + lines, TEXT_EVENT), boxes).orderBy("entered_at").collect()
    assert [(str(v.entered_at), str(v.left_at), v.positions) for v in found] == [(times[0], times[2], 3), (times[4], times[4], 1)]


def test_distance_of_one_position_and_of_a_quarter_meridian(spark):
    lines = [("7", "2025-01-01 10:00:00", "0", "0", None, None), ("8", "2025-01-01 10:00:00", "5", "0", None, None), ("8", "2025-01-01 20:00:00", "5", "90", None, None)]
    found = {t.mmsi: t.distance_km for t in daily_tracks(spark.createDataFrame(lines, TEXT_EVENT)).collect()}
    assert found[7] == 0 and abs(found[8] - 6371 * 3.141592653589793 / 2) < 1e-6


def test_snapshots_go_on_after_a_restart_and_ignore_late_positions(spark, work_dir):
    source = f"{work_dir}/in/records.parquet"
    arrivals = [
        [record(0, event(5, "2025-03-01 11:00:00")), record(1, event(6, "2025-03-01 11:00:00")), record(2, "junk")],
        [record(3, event(5, "2025-02-01 10:00:00"), 5), record(4, event(6, "2025-03-01 11:30:00", 9.0), 6), record(5, None), record(6, event(8, "2025-03-01 11:30:00", 91.0))],
    ]
    for arrival in arrivals:
        spark.createDataFrame(arrival, KAFKA_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for name, aggregate in (("last", last_positions), ("health", daily_health)):
            stream = stream_table(spark, f"{work_dir}/in", "records", KAFKA_RECORD_SCHEMA)
            query = start_snapshot(aggregate(stream), f"{work_dir}/{name}", f"{work_dir}/{name}-checkpoint", AVAILABLE_NOW)
            query.awaitTermination()
            assert query.exception() is None
    last = read_table(spark, f"{work_dir}/last").orderBy("mmsi").collect()
    assert [(r.mmsi, r.latitude, r.offset) for r in last] == [(5, 1.0, 0), (6, 9.0, 4)]
    (health,) = read_table(spark, f"{work_dir}/health").collect()
    assert (health.records, health.rejected, health.max_delay_seconds) == (7, 2, 28 * 86400 + 2 * 3600 + 300)


def test_history_holds_each_report_once(spark):
    lines = [("5", "2025-03-01 11:00:00", "2", "1.0", None, "3")] * 2 + [("5", "soon", "2", "-0.0", "NaN", None), ("x", None, "2", "1", None, None)]
    records = [record(0, event(5, "2025-03-01 11:00:00")), record(1, event(5, "later", 0.0)), record(2, "[]")]
    merged = merge_history(spark.createDataFrame(lines, TEXT_EVENT), spark.createDataFrame(records, KAFKA_RECORD_SCHEMA))
    counts = sorted((r.latitude, str(r.sog), r.archive_lines, r.stream_records) for r in merged.collect())
    assert counts == [(0.0, "None", 0, 1), (0.0, "nan", 1, 0), (1.0, "None", 2, 1)]


def test_archives_in_a_table_are_read_by_their_header(spark):
    text = b'LATITUDE,MMSI,vessel_name,extra\r\n1.5, 7 ,"a ""b"", c",x\r\n,8,,\r\n'
    packed = zstandard.compress(text * 50)
    files = [
        ("a.csv", text), ("a.csv.zst", packed), ("b.csv.zst", zstandard.compress(text)), ("cut.csv.zst", packed[:-9]),
        ("none.csv.zst", b""), ("none.csv", b""), ("head.csv", b"mmsi,latitude\n"), ("one.csv", b"mmsi\n5"), ("cut2.csv.zst", packed[:3]),
    ]
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    rows = sorted((r.path, r.mmsi, r.latitude, r.vessel_name, r.sog) for r in archive_content_lines(table).collect())
    both = [(" 7 ", "1.5", 'a "b", c', None), ("8", None, None, None)]
    assert rows == [("a.csv", *r) for r in both] + [("b.csv.zst", *r) for r in both] + [("one.csv", "5", None, None, None)]
    assert sorted(r.path for r in unreadable_contents(table).collect()) == ["cut.csv.zst", "cut2.csv.zst", "none.csv.zst"]


def test_archive_lines_equal_those_of_a_plain_reader(spark, tables_root):
    files = spark.read.parquet(os.path.join(tables_root, "sf0.01", "zone_files.parquet"))
    contents = {r.path: bytes(r.content) for r in files.collect()}
    want = []
    for path, data in contents.items():
        if path.endswith(".zst"):
            if path[:-4] in contents:
                continue
            try:
                unpacker = zstandard.ZstdDecompressor().decompressobj()
                data = unpacker.decompress(data)
                if not unpacker.eof:
                    continue
            except zstandard.ZstdError:
                continue
        for line in csv.DictReader(io.StringIO(data.decode(), newline="")):
            fields = {k.lower(): v for k, v in line.items()}
            want.append((path, *[fields.get(name) or None for name in CONTENT_FIELDS]))
    got = [tuple(r) for r in archive_content_lines(files).collect()]
    assert len(got) > 100 and sorted(got, key=repr) == sorted(want, key=repr)


def test_damaged_lines_are_set_apart_and_the_rest_is_read(spark, work_dir):
    from vesselflow.plans.zone_cleaning import clean_zone, quarantine_zone

    lines = [  # made up for the test; each with the reasons it should be set apart for
        (b"1,10,20,5,90", []), (b"2,10,20,5", ["bad_line"]), (b"3,10,20,5,90,x", ["bad_line"]), (b"4,1\xff0,20,5,90", ["bad_line"]),
        (b'5,10,20,5,"90', ["bad_line"]), (b'"6",10,20,"5",90', []), (b"x,91,-181,-1,361", ["course_range", "latitude_range", "longitude_range", "missing_required", "negative_speed"]),
        (b"", None), (b"7,NaN,20,abc,abc", ["latitude_range"]), (b"8,,20,,", ["missing_required"]), (b" 9 ,10,20,,\r", []),
    ]
    data = b"MMSI,Latitude,longitude,SOG,cog\n" + b"\n".join(line for line, _ in lines)
    files = [("a.csv", data), ("b.csv.zst", zstandard.compress(data)), ("cut.csv.zst", zstandard.compress(data)[:-5])]
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    report = clean_zone(table, f"{work_dir}/clean")
    assert (report.input_records, report.clean_records, report.bad_lines, report.unreadable_files) == (20, 6, 8, 1)
    assert sorted(r.mmsi for r in read_table(spark, f"{work_dir}/clean").where("path = 'a.csv'").collect()) == [1, 6, 9]
    quarantine_zone(table, f"{work_dir}/quarantine")
    want = [(path, i, line.decode("utf-8", "replace"), why) for path in ("a.csv", "b.csv.zst") for i, (line, why) in enumerate(lines, 2) if why]
    found = [tuple(r) for r in read_table(spark, f"{work_dir}/quarantine").orderBy("path", "line_number").collect()]
    assert found == [*want, ("cut.csv.zst", 0, None, ["unreadable_file"])]
