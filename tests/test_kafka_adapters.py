"""The Kafka source and sink adapters: the options and frames they build (no broker
is needed to check these)."""

from __future__ import annotations

import json
import os

from vesselflow.__main__ import run
from vesselflow.plans import archive_queries
from vesselflow.sinks import kafka_records, kafka_sink_options
from vesselflow.sources.kafka import kafka_source_options, read_kafka


def test_source_options():
    opts = kafka_source_options("kafka:9092", maxOffsetsPerTrigger=1000)
    assert opts == {
        "kafka.bootstrap.servers": "kafka:9092",
        "subscribe": "ais-events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert kafka_source_options("k:1", "t", "earliest")["startingOffsets"] == "earliest"


def test_sink_options_acknowledge_every_record():
    assert kafka_sink_options("kafka:9092") == {"kafka.bootstrap.servers": "kafka:9092", "kafka.acks": "all"}


def test_published_records_are_unkeyed_events(spark, tables_root):
    root = os.path.join(tables_root, "sf0.001")
    events = archive_queries.events_export(spark, root)
    records = kafka_records(events)
    assert records.columns == ["key", "value", "topic"]
    rows = records.collect()
    assert len(rows) == events.count()
    assert all(r.key is None and r.topic == "ais-events" for r in rows)
    for r in rows[:200]:
        assert set(json.loads(r.value)) == {"mmsi", "base_date_time", "longitude", "latitude", "sog", "cog"}


class Recorder:
    """Stands in for Spark's Kafka reader and writer, since no broker is used here."""

    def __init__(self):
        self.calls = {}

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls[name] = args or kwargs
            return self
        return call


def test_all_queries_on_a_topic_start_at_one_time():
    reader = Recorder()
    session = type("Session", (), {"readStream": reader})()
    read_kafka(session, "kafka:9092", maxOffsetsPerTrigger=5)
    assert reader.calls["format"] == ("kafka",)
    options = reader.calls["options"]
    assert int(options["startingTimestamp"]) > 0
    assert options["startingOffsetsByTimestampStrategy"] == "latest" and options["maxOffsetsPerTrigger"] == "5"
    read_kafka(session, "kafka:9092", starting_offsets="earliest")
    assert "startingTimestamp" not in reader.calls["options"]
