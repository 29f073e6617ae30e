"""Kafka payload parsing and routing, event export and replay, checked against a
plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vesselflow.operators import envelopes
from vesselflow.plans import archive_queries, event_queries
from vesselflow.schemas import KAFKA_RECORD_SCHEMA

INT64 = (-(2**63), 2**63 - 1)
JSON_BLANKS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(name)


def brute_parse(value: bytes | None):
    """(malformed, fields) by the rules, read with Python's json module."""
    if value is None:
        return True, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return True, None
    body = text.lstrip(JSON_BLANKS)
    if not body.startswith("{"):
        return True, None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(body)
    except ValueError:
        return True, None
    fields = {k: obj.get(k) for k in ("mmsi", "base_date_time", "longitude", "latitude", "sog", "cog")}
    m = fields["mmsi"]
    if m is not None and (type(m) is not int or not INT64[0] <= m <= INT64[1]):
        return True, None
    if fields["base_date_time"] is not None and not isinstance(fields["base_date_time"], str):
        return True, None
    for k in ("longitude", "latitude", "sog", "cog"):
        v = fields[k]
        if v is not None and type(v) not in (int, float):
            return True, None
        if v is not None:
            fields[k] = float(v)
    return False, fields


def records(spark, values):
    rows = [(None, v, "ais-events", i % 3, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


# Payloads made up for the test, with the route each policy gives.
ROUTING = [
    (None, "rejected", "rejected"),
    (b"", "rejected", "rejected"),
    (b" ", "rejected", "rejected"),
    (b"junk", "accepted", "rejected"),
    (b'{"mmsi":1,"sog":2', "accepted", "rejected"),
    (b"null", "accepted", "rejected"),
    (b"12", "accepted", "rejected"),
    (b'[{"mmsi":1}]', "accepted", "rejected"),
    (b'{"mmsi":"1","sog":2}', "accepted", "rejected"),
    (b'{"mmsi":1.0}', "accepted", "rejected"),
    (b'{"mmsi":99999999999999999999}', "accepted", "rejected"),
    (b'{"mmsi":1,"base_date_time":5}', "accepted", "rejected"),
    (b'{"mmsi":1,"longitude":"NaN"}', "accepted", "rejected"),
    (b'{"mmsi":1,"longitude":NaN}', "accepted", "rejected"),
    (b"{'mmsi':1}", "accepted", "rejected"),
    (b'{"mmsi":1,"x":"\xff"}', "accepted", "rejected"),
    (b"{}", "accepted", "accepted"),
    (b'{"MMSI":1}', "accepted", "accepted"),
    (b'{"mmsi":1,"extra":true}', "accepted", "accepted"),
    (b'{"mmsi":1} tail', "accepted", "accepted"),
    (b'  {"mmsi":1,"latitude":999}', "accepted", "accepted"),
    (b'{"mmsi":1,"base_date_time":"2025-07-09T05:44:31"}', "accepted", "accepted"),
    (b'{"data":{"mmsi":1}}', "accepted", "accepted"),
]


def test_routing_policies(spark):
    df = records(spark, [v for v, _, _ in ROUTING])
    blank = {r.offset: r.route for r in envelopes.route(df, "blank").collect()}
    strict = {r.offset: r.route for r in envelopes.route(df, "malformed").collect()}
    for i, (value, want_blank, want_strict) in enumerate(ROUTING):
        assert blank[i] == want_blank, value
        assert strict[i] == want_strict, value
        assert brute_parse(value)[0] == (want_strict == "rejected"), value


def test_unknown_policy_is_refused(spark):
    with pytest.raises(ValueError):
        envelopes.route(records(spark, [b"{}"]), "lenient")


def test_accepted_fields_and_time(spark):
    # Event payloads made up for the test.
    values = [
        b'{"mmsi": 211000517, "base_date_time": "2023-11-18 21:47:36", "longitude": 8.0625, "latitude": 54.1875, "sog": 11.5, "cog": 303.0}',
        b'{"mmsi": 1, "base_date_time": "2025-01-16 19:17:12.250", "longitude": 2, "latitude": null}',
        b'{"mmsi": 2, "base_date_time": "2025-07-09T05:44:31"}',
    ]
    acc = envelopes.accepted_events(envelopes.parse_envelopes(records(spark, values)), "2026-01-01 00:00:00")
    rows = {r.offset: r for r in acc.collect()}
    assert rows[0].base_date_time == dt.datetime(2023, 11, 18, 21, 47, 36)
    assert (rows[0].mmsi, rows[0].longitude, rows[0].sog) == (211000517, 8.0625, 11.5)
    assert rows[1].base_date_time is None and rows[1].longitude == 2.0 and rows[1].latitude is None
    assert rows[2].base_date_time is None
    assert {r.processed_at for r in rows.values()} == {dt.datetime(2026, 1, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_envelopes_matches_brute_force(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    source = pq.read_table(os.path.join(root, "kafka_records.parquet")).to_pylist()
    got = {(r.topic, r.partition, r.offset): r for r in event_queries.parse_envelopes(spark, root).collect()}
    assert len(got) == len(source)
    for rec in source:
        row = got[(rec["topic"], rec["partition"], rec["offset"])]
        malformed, fields = brute_parse(rec["value"])
        assert row.malformed == malformed, rec["value"]
        want_text = None if rec["value"] is None else rec["value"].decode("utf-8", errors="replace")
        assert row.raw_value == want_text
        if malformed:
            assert all(row[k] is None for k in ("mmsi", "base_date_time", "longitude", "latitude", "sog", "cog"))
        else:
            for k, v in fields.items():
                assert row[k] == v or (isinstance(v, float) and math.isnan(v) and math.isnan(row[k])), (k, rec["value"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routes_partition_the_records(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    strict = envelopes.route(event_queries.kafka_envelopes(spark, root), "malformed")
    blank = event_queries.routing_blank_policy(spark, root)
    n = event_queries.kafka_envelopes(spark, root).count()
    assert strict.count() == n == blank.count()
    strict_rejected = strict.where("route = 'rejected'").select("topic", "partition", "offset")
    blank_rejected = blank.where("route = 'rejected'").select("topic", "partition", "offset")
    assert blank_rejected.subtract(strict_rejected).count() == 0
    trace = event_queries.trace_accepted_to_source(spark, root)
    assert trace.count() == strict.where("route = 'accepted'").count()


def test_latest_records_is_top_ten_by_lineage(spark, tables_root):
    root = os.path.join(tables_root, "sf0.01")
    acc = event_queries.accepted_table(spark, root, "2026-01-01 00:00:00")
    want = sorted(
        ((r.topic, r.partition, r.offset) for r in acc.select("topic", "partition", "offset").collect()),
        reverse=True,
    )[:10]
    got = [(r.topic, r.partition, r.offset) for r in event_queries.latest_accepted_records(spark, root).collect()]
    assert got == want
    via_sql = event_queries.latest_accepted_records_sql(spark, root)
    assert [(r.topic, r.partition, r.offset) for r in via_sql.collect()] == want
    plan = event_queries.latest_accepted_records(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


INTEGER_MMSI = re.compile(r'^\{"mmsi":(null|-?[0-9]+),')


def check_event_json(row):
    obj = json.loads(row.value)
    assert list(obj) == ["mmsi", "base_date_time", "longitude", "latitude", "sog", "cog"]
    assert INTEGER_MMSI.match(row.value), row.value
    for k, v in obj.items():
        assert v == row[k], (k, row.value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_round_trip(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    out = archive_queries.events_export(spark, root)
    rows = out.collect()
    for row in rows:
        check_event_json(row)
        assert not (row.mmsi is None and row.latitude is None and row.longitude is None)
        for k in ("longitude", "latitude", "sog", "cog"):
            assert row[k] is None or math.isfinite(row[k])
    skipped = archive_queries.archive_lines(spark, root).count() - len(rows)
    assert skipped >= 0
    # a has only a NaN latitude, b only NaN and bad text, d an infinite longitude:
    # once NaN and infinities are missing, none has a position key left.


DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
FLOAT_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity)")


def py_id(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not DECIMAL_TEXT.fullmatch(t):
        return None
    whole = t.split(".", 1)[0]
    value = 0 if whole in ("", "+", "-") else int(whole)
    return value if INT64[0] <= value <= INT64[1] else None


def py_finite(text):
    if text is None or not FLOAT_TEXT.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_replay_takes_first_lines_in_stored_order(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    path = "raw/2024/ais-2024-01-01.csv.zst"
    table = pq.read_table(os.path.join(root, "archive_rows.parquet")).to_pylist()
    day = [r for r in table if r["file_path"] == path][:10000]
    expected = {}
    for seq, line in enumerate(day, start=1):
        event = (py_id(line["mmsi"]), py_finite(line["latitude"]), py_finite(line["longitude"]))
        if event != (None, None, None):
            expected[seq] = (event[0], line["base_date_time"], event[1], event[2])
    got = {}
    for row in archive_queries.archive_replay_events(spark, root).collect():
        check_event_json(row)
        got[row.seq] = (row.mmsi, row.base_date_time, row.latitude, row.longitude)
    assert got == expected


def brute_reason(value):
    if value is None:
        return "missing"
    if re.fullmatch(rb"[ \t\n\r\x0b\x0c]*", value):
        return "blank"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    body = text.lstrip(JSON_BLANKS)
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(body) if body.startswith("{") else (None, 0)
    except ValueError:
        obj = None
    return "not_object" if not isinstance(obj, dict) else "wrong_type"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejection_reasons_match_brute_force(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    source = pq.read_table(os.path.join(root, "kafka_records.parquet")).to_pylist()
    want = {}
    for rec in source:
        if brute_parse(rec["value"])[0]:
            reason = brute_reason(rec["value"])
            want[reason] = want.get(reason, 0) + 1
    got = {r.reason: r.records for r in event_queries.rejection_reasons(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_events_parse_back_unchanged(spark, tables_root, scale):
    """Encoding archive lines as events and ingesting those events gives the same
    values: every exported event is well-formed and round-trips exactly."""
    root = os.path.join(tables_root, scale)
    events = archive_queries.events_export(spark, root).withColumn("offset", F.monotonically_increasing_id())
    as_records = events.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("ais-events").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("offset"),
    )
    parsed = envelopes.parse_envelopes(as_records)
    assert parsed.where("malformed").count() == 0
    fields = ["mmsi", "base_date_time", "longitude", "latitude", "sog", "cog"]
    left = events.select("offset", *fields)
    right = parsed.select("offset", *[F.col(c).alias(f"p_{c}") for c in fields])
    joined = left.join(right, "offset")
    assert joined.count() == events.count()
    mismatch = joined.where(" OR ".join(f"NOT ({c} <=> p_{c})" for c in fields))
    assert mismatch.count() == 0
