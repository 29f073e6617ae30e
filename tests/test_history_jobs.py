"""The updated clean table, encounters, plausible tracks, repaired events and vessel particulars."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from math import asin, cos, degrees, radians, sin, sqrt

import pytest

from vesselflow.operators.encounters import vessel_encounters
from vesselflow.operators.plausibility import track_plausibility
from vesselflow.operators.repair import repaired_events
from vesselflow.operators.tracks import daily_tracks
from vesselflow.plans import clean_updates
from vesselflow.plans.clean_updates import read_clean_table, update_clean_table
from vesselflow.plans.stream_queries import repair_rejected
from vesselflow.schemas import EVENT_FIELDS, KAFKA_RECORD_SCHEMA
from vesselflow.sources.tables import read_table, stream_table
from vesselflow.streaming.enrichment import vessel_particulars, with_vessels
from vesselflow.streaming.ingest import AVAILABLE_NOW, start_ingest

TEXT_EVENT = ", ".join(f"{c} string" for c in EVENT_FIELDS)


def km(a, b) -> float:
    lat1, lat2 = radians(a[1]), radians(b[1])
    chord = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(1, chord)))


def archive_lines(spark, rows):
    full = [(path, mmsi, time, "1", lat, None, None) for path, mmsi, time, lat in rows]
    return spark.createDataFrame(full, f"file_path string, {TEXT_EVENT}")


def positions(spark, points):
    """Archive lines of (mmsi, time, longitude, latitude)."""
    return spark.createDataFrame([(str(m), f"{t:%Y-%m-%d %H:%M:%S}", str(x), str(y), None, None) for m, t, x, y in points], TEXT_EVENT)


def test_a_run_replaces_the_days_that_arrived_and_no_others(spark, work_dir, monkeypatch):
    table, time = f"{work_dir}/clean", "2025-01-01 10:00:00"
    first = archive_lines(spark, [("a.csv.zst", "1", time, "5"), ("b.csv.zst", "2", time, "5"), ("b.csv.zst", "2", time, "5"), ("c.csv.zst", "3", time, "5"), ("2025.csv.zst", "x", time, "5")])
    report = update_clean_table(first, table, 1)
    assert (report.input_records, report.clean_records, report.removed_records) == (5, 4, 1)
    before = sorted(map(tuple, read_clean_table(spark, table).collect()), key=repr)
    assert len(before) == 4

    second = archive_lines(spark, [("a.csv", "4", time, "6"), ("c.csv", "5", time, "91"), ("2025.csv", "6", time, "7")])
    with monkeypatch.context() as broken:  # the run fails after its rows are written
        broken.setattr(clean_updates, "archive_of", lambda path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_clean_table(second, table, 2)
    assert sorted(map(tuple, read_clean_table(spark, table).collect()), key=repr) == before

    for _ in range(2):  # the second time changes nothing
        report = update_clean_table(second, table, 2)
        assert (report.input_records, report.clean_records) == (3, 2)
        found = sorted((r.file_path, r.mmsi, r.run) for r in read_clean_table(spark, table).collect())
        assert found == [("2025.csv", 6, 2), ("a.csv", 4, 2), ("b.csv.zst", 2, 1), ("b.csv.zst", 2, 1)]


def test_tracks_are_the_same_from_the_clean_table(spark, tables_root, work_dir):
    lines = spark.read.parquet(f"{tables_root}/odd/archive_rows.parquet")
    update_clean_table(lines, f"{work_dir}/clean", 1)
    tracks = [daily_tracks(rows).selectExpr("mmsi", "day", "positions", "round(distance_km, 6)") for rows in (lines, read_clean_table(spark, f"{work_dir}/clean"))]
    assert sorted(map(tuple, tracks[0].collect())) == sorted(map(tuple, tracks[1].collect()))


def test_encounters_equal_those_of_all_pairs(spark):
    rng, start = random.Random(5), datetime(2025, 1, 1, 23, 30)
    places = [(0.0, 0.0), (179.95, 10.0), (-179.95, 10.0), (0.0, 89.95), (180.0, 89.95), (-90.0, -89.9), (90.0, -90.0)]
    points = {}
    for _ in range(400):
        x, y = rng.choice(places)
        at = (rng.randrange(6), start + timedelta(minutes=rng.randrange(0, 120, 5)))
        points.setdefault(at, (max(-180, min(180, x + rng.uniform(-.2, .2))), max(-90, min(90, y + rng.uniform(-.2, .2)))))
    want, listed = {}, sorted((t, m, *p) for (m, t), p in points.items())
    for i, a in enumerate(listed):
        for b in listed[i + 1:]:
            distance = km(a[2:], b[2:])
            if a[1] != b[1] and b[0] - a[0] <= timedelta(minutes=30) and distance <= 20:
                want.setdefault((a[0].date(), *sorted((a[1], b[1]))), []).append(distance)
    found = vessel_encounters(positions(spark, [(m, t, *p) for (m, t), p in points.items()])).collect()
    assert len(want) > 10 and {(r.day, r.mmsi_1, r.mmsi_2): (r.encounters, r.closest_km) for r in found} == {k: (len(v), round(min(v), 3)) for k, v in want.items()}


def test_encounters_in_the_middle_of_a_cube(spark):
    time = datetime(2025, 1, 1)
    for km_north in (20, 40, 60):
        lat = degrees(asin(km_north / 6371))
        found = vessel_encounters(positions(spark, [(m, time, 0.0, lat) for m in (1, 2)])).collect()
        assert [tuple(r) for r in found] == [(time.date(), 1, 2, 1, 0.0)]


def test_plausible_tracks_equal_a_walk_through_each_track(spark):
    rng, start = random.Random(9), datetime(2025, 1, 1)
    points = {(m, start + timedelta(minutes=rng.randrange(9 * 1440))): (rng.choice([0, 0, 0, 30, 150]) + rng.random(), rng.random()) for m in range(4) for _ in range(60)}
    points[9, start] = (120.0, 0.0)  # wrong from the start: the days after it begin at this position
    points |= {(9, start + timedelta(hours=h)): (0.0, 0.0) for h in range(1, 100, 7)}
    want, last = {}, {}
    for (m, t), p in sorted(points.items()):
        fits = m not in last or km(last[m][1], p) <= 102.2 * 1.852 * (t - last[m][0]).total_seconds() / 3600
        want[m, t] = fits
        if fits:
            last[m] = t, p
    found = track_plausibility(positions(spark, [(m, t, *p) for (m, t), p in points.items()])).collect()
    assert 20 < sum(want.values()) < len(want) - 20
    assert {(r.mmsi, r.base_date_time): r.plausible for r in found} == want


@pytest.fixture
def many_parts(spark):
    """Each shuffle into 16 parts, however small."""
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_long_track_is_walked_in_parts_and_shuffled_once(spark, many_parts):
    start = datetime(2025, 1, 1)
    # Vessel 5 begins at a wrong place, so far off that all parts of its first days start there.
    points = [(5, start, 170.0, 0.0), *[(5, start + timedelta(minutes=10 * i), i % 7 / 100, 0.0) for i in range(1, 900)]]
    points += [(m, start + timedelta(hours=h), 50.0 * (h == 3), 0.0) for m in (4, 6) for h in range(9)]
    found = track_plausibility(positions(spark, points))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    want, last = {}, {}
    for m, t, *p in sorted(points):
        want[m, t] = m not in last or km(last[m][1], p) <= 102.2 * 1.852 * (t - last[m][0]).total_seconds() / 3600
        if want[m, t]:
            last[m] = t, p
    assert {(r.mmsi, r.base_date_time): r.plausible for r in found.collect()} == want
    assert 500 < sum(not fits for (m, _), fits in want.items() if m == 5) < 899
    assert found.rdd.getNumPartitions() > 8


# Payloads made up for the test, each with its mmsi, longitude and sog once repaired, or None.
DAMAGED = [
    ('{"mmsi": " 123 ", "longitude": "1.5", "sog": null}', (123, 1.5, None)), ('{"mmsi": 123.0, "sog": "2e1"} tail', (123, None, 20.0)),
    ('{"mmsi": 1.5}', None), ('{"mmsi": "9223372036854775808"}', None), ('{"mmsi": 5, "longitude": "1,5"}', None),
    ('{"mmsi": "5", "base_date_time": 7}', None), ('{"mmsi": "5", "sog": true}', None), ('{"mmsi": "5", "sog": "NaN"}', None),
    ('{"mmsi": "05"}', None), ('{"mmsi": "5", "sog": {"a": 1}}', None), ("[1]", None), ("", None), (None, None), ('{"mmsi": "5"', None),
    ('{"mmsi": "-7", "name": "\udcff"}', (-7, None, None)), ('{"mmsi": 1.2e3}', (1200, None, None)),
]


def test_readable_events_are_repaired_and_added_once(spark, work_dir):
    texts = ['{"mmsi": 1, "longitude": 1}', *[text for text, _ in DAMAGED]]
    data = [None if text is None else bytearray(text.encode("utf-8", "surrogateescape")) for text in texts]
    rows = [(None, value, "events", 0, i, datetime(2025, 3, 1, tzinfo=timezone.utc), 0) for i, value in enumerate(data)]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).write.parquet(f"{work_dir}/in/records.parquet")
    accepted, rejected = f"{work_dir}/accepted", f"{work_dir}/rejected"
    start_ingest(stream_table(spark, f"{work_dir}/in", "records", KAFKA_RECORD_SCHEMA), accepted, rejected, f"{work_dir}/checkpoints", AVAILABLE_NOW).await_all()
    found = {r.offset: (r.mmsi, r.longitude, r.sog) if r.repaired else None for r in repaired_events(read_table(spark, rejected)).collect()}
    assert found == {i: want for i, (_, want) in enumerate(DAMAGED, 1)}
    repaired = [i for i, want in found.items() if want]
    assert [repair_rejected(spark, rejected, accepted, f"{work_dir}/repairs") for _ in range(2)] == [len(repaired), 0]
    assert sorted(r.offset for r in read_table(spark, accepted).collect()) == [0, *sorted(repaired)]


def test_particulars_are_the_last_known_ones(spark):
    columns = "mmsi string, base_date_time string, vessel_name string, call_sign string, vessel_type string, length string, width string"
    lines = [
        (" 7 ", "2025-01-02 00:00:00", " B ", " ", None, "9", None), ("7.9", "2025-01-02 00:00:00", "A", None, None, None, None),
        ("7", "2025-01-01 00:00:00", "old", "call", "", "8", None), ("7", "soon", "Z", "Z", "Z", "Z", "Z"), ("x", "2025-01-02 00:00:00", "no", None, None, None, None),
    ]
    vessels = vessel_particulars(spark.createDataFrame(lines, columns))
    assert [tuple(r) for r in vessels.collect()] == [(7, "A", "call", None, "9", None)]
    values = ['{"mmsi": 7}', '{"mmsi": 8}', "{}", "junk"]
    rows = [(None, bytearray(v.encode()), "events", 0, i, None, 0) for i, v in enumerate(values)]
    found = with_vessels(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA), vessels).collect()
    assert sorted((r.offset, r.vessel_name) for r in found if r.vessel_name) == [(0, "A")] and len(found) == 3
