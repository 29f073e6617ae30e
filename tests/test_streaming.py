"""Streaming ingestion on a file stream of Kafka records: routing, restarts,
exactly-once landing and the sink/checkpoint guard."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from vesselflow.schemas import ACCEPTED_COLUMNS, KAFKA_RECORD_SCHEMA, REJECTED_COLUMNS
from vesselflow.sources.kafka import read_envelope_files
from vesselflow.sources.tables import read_table
from vesselflow.streaming.ingest import AVAILABLE_NOW, IngestQueries, start_clean_ingest, start_ingest

# Kafka records made up for the test: partition p, offset o, payload text.
GOOD = b'{"mmsi": %d, "base_date_time": "2023-08-09 14:22:51", "longitude": 19.5, "latitude": 58.75, "sog": 13.0, "cog": 47.5}'
BAD = [None, b"", b"junk", b'{"mmsi": 1.0}', b'{"mmsi": "7"}']


def make_records(spark, start, n, payload=None):
    rows = []
    for i in range(start, start + n):
        value = payload if payload is not None else (BAD[i % len(BAD)] if i % 4 == 0 else GOOD % (200000000 + i))
        rows.append((None, value, "ais-events", i % 3, i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), 0))
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


class Job:
    def __init__(self, spark, root):
        self.spark = spark
        self.landing = os.path.join(root, "landing")
        self.accepted = os.path.join(root, "accepted")
        self.rejected = os.path.join(root, "rejected")
        self.checkpoints = os.path.join(root, "checkpoints")

    def arrive(self, df):
        df.write.mode("append").parquet(self.landing)

    def run(self, checkpoints=None):
        handles = start_ingest(
            read_envelope_files(self.spark, self.landing), self.accepted, self.rejected,
            checkpoints or self.checkpoints, AVAILABLE_NOW, now="2026-01-01 00:00:00",
        )
        handles.await_all()

    def keys(self):
        acc = read_table(self.spark, self.accepted).select("topic", "partition", "offset", F.lit("a").alias("r"))
        rej = read_table(self.spark, self.rejected).select("topic", "partition", "offset", F.lit("r").alias("r"))
        return [tuple(r) for r in acc.unionByName(rej).collect()]


def test_restart_lands_every_record_once(spark, work_dir):
    job = Job(spark, work_dir)
    job.arrive(make_records(spark, 0, 40))
    job.run()
    first = job.keys()
    assert len(first) == 40 and len({k[:3] for k in first}) == 40
    assert sum(1 for k in first if k[3] == "r") == 10

    job.run()
    assert sorted(job.keys()) == sorted(first)

    job.arrive(make_records(spark, 40, 40))
    job.run()
    final = job.keys()
    assert len(final) == 80 and len({k[:3] for k in final}) == 80

    # A repeated payload and an old event time at new offsets are new records.
    job.arrive(make_records(spark, 80, 3, payload=GOOD % 200000001))
    job.run()
    assert len(job.keys()) == 83

    acc = read_table(spark, job.accepted)
    assert acc.columns == ACCEPTED_COLUMNS
    rej = read_table(spark, job.rejected)
    assert rej.columns == REJECTED_COLUMNS
    assert rej.where(F.col("raw_value").isNull()).count() > 0


def test_stream_results_equal_batch_results(spark, work_dir):
    from vesselflow.operators import envelopes

    records = make_records(spark, 0, 30)
    job = Job(spark, work_dir)
    job.arrive(records)
    job.run()
    batch = envelopes.route(records)
    want = sorted((r.topic, r.partition, r.offset, r.route[0]) for r in batch.collect())
    got = sorted(job.keys())
    assert got == want


def test_clean_stream_applies_position_rules(spark, work_dir):
    bad_lat = b'{"mmsi": 5, "longitude": 1, "latitude": 999}'
    no_id = b'{"longitude": 1, "latitude": 2}'
    records = make_records(spark, 0, 8).unionByName(make_records(spark, 100, 1, bad_lat)).unionByName(make_records(spark, 101, 1, no_id))
    landing = os.path.join(work_dir, "landing")
    records.write.parquet(landing)
    q = start_clean_ingest(read_envelope_files(spark, landing), os.path.join(work_dir, "clean"), os.path.join(work_dir, "ck"), AVAILABLE_NOW)
    q.awaitTermination()
    out = read_table(spark, os.path.join(work_dir, "clean"))
    offsets = sorted(r.offset for r in out.collect())
    assert offsets == [1, 2, 3, 5, 6, 7]


def test_plan_is_stateless_and_shuffle_free(spark, work_dir):
    from vesselflow.operators.envelopes import accepted_events, parse_envelopes

    landing = os.path.join(work_dir, "landing")
    make_records(spark, 0, 5).write.parquet(landing)
    stream = read_envelope_files(spark, landing)
    plan = accepted_events(parse_envelopes(stream))
    assert plan.isStreaming
    batch_plan = accepted_events(parse_envelopes(spark.read.parquet(landing)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in batch_plan and "StateStore" not in batch_plan and "Python" not in batch_plan


@pytest.mark.parametrize("partitions", [3, 100])
def test_after_offsets_both_plans(spark, partitions):
    from vesselflow.sources.kafka import after_offsets, latest_offsets

    rows = [(None, b"{}", "ais-events", p, o, dt.datetime(2024, 1, 1), 0) for p in range(partitions) for o in range(5)]
    records = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    start = [(r.topic, r.partition, r.offset - 2) for r in latest_offsets(records).collect() if r.partition != 1]
    kept = {(r.partition, r.offset) for r in after_offsets(records, start).collect()}
    want = {(p, o) for p in range(partitions) for o in range(5) if p == 1 or o > 2}
    assert kept == want


def test_latest_start_reads_only_new_records_across_restarts(spark, work_dir):
    from vesselflow.streaming.starting import from_latest

    job = Job(spark, work_dir)
    job.arrive(make_records(spark, 0, 12))

    def run():
        present = spark.read.parquet(job.landing)
        stream = from_latest(spark, read_envelope_files(spark, job.landing), present, job.checkpoints)
        start_ingest(stream, job.accepted, job.rejected, job.checkpoints, AVAILABLE_NOW).await_all()

    run()
    assert job.keys() == []
    job.arrive(make_records(spark, 12, 6))
    run()
    assert sorted(k[2] for k in job.keys()) == list(range(12, 18))
    job.arrive(make_records(spark, 18, 3))
    run()
    assert sorted(k[2] for k in job.keys()) == list(range(12, 21))


def test_blank_policy_stream_accepts_all_but_blank(spark, work_dir):
    job = Job(spark, work_dir)
    job.arrive(make_records(spark, 0, 20))
    start_ingest(
        read_envelope_files(spark, job.landing), job.accepted, job.rejected, job.checkpoints, AVAILABLE_NOW,
        policy="blank",
    ).await_all()
    rejected = read_table(spark, job.rejected).collect()
    # Offsets 0, 4, 8, 12, 16 carry the bad payloads (NULL, '{"mmsi": "7"}',
    # '{"mmsi": 1.0}', 'junk', ''); only the NULL and the empty one are blank.
    assert sorted(r.offset for r in rejected) == [0, 16]
    junk = read_table(spark, job.accepted).where("offset = 12").first()
    assert junk is not None and junk.mmsi is None


def test_routed_ingest_equals_two_sinks(spark, work_dir):
    from vesselflow.streaming.routed import routed_accepted, routed_rejected, start_routed_ingest

    job = Job(spark, os.path.join(work_dir, "two"))
    job.arrive(make_records(spark, 0, 30))
    job.run()
    table, checkpoint = os.path.join(work_dir, "routed"), os.path.join(work_dir, "routed-ck")
    for start, n in ((0, 30), (30, 0), (30, 10)):
        if n:
            make_records(spark, start, n).write.mode("append").parquet(os.path.join(work_dir, "landing2"))
        q = start_routed_ingest(read_envelope_files(spark, os.path.join(work_dir, "landing2")), table, checkpoint,
                                AVAILABLE_NOW, now="2026-01-01 00:00:00")
        q.awaitTermination()
    acc, rej = routed_accepted(spark, table), routed_rejected(spark, table)
    assert acc.columns == ACCEPTED_COLUMNS and rej.columns == REJECTED_COLUMNS
    assert acc.count() + rej.count() == 40
    two_acc = read_table(spark, job.accepted).drop("processed_at")
    assert acc.drop("processed_at").where("offset < 30").exceptAll(two_acc).count() == 0
    assert rej.where("offset < 30").select("offset").exceptAll(read_table(spark, job.rejected).select("offset")).count() == 0
    plan = acc._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(route" in plan


def test_ingest_handles_stop_on_leaving_a_block(spark, work_dir):
    job = Job(spark, work_dir)
    job.arrive(make_records(spark, 0, 4))
    with start_ingest(read_envelope_files(spark, job.landing), job.accepted, job.rejected, job.checkpoints) as handles:
        for q in handles.queries.values():
            q.processAllAvailable()
    assert not handles.accepted.isActive and not handles.rejected.isActive
    assert len(job.keys()) == 4


def test_late_file_with_an_old_time_lands(spark, work_dir):
    job = Job(spark, work_dir)
    job.arrive(make_records(spark, 0, 5))
    job.run()
    present = set(os.listdir(job.landing))
    job.arrive(make_records(spark, 5, 3))
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    for name in set(os.listdir(job.landing)) - present:
        os.utime(os.path.join(job.landing, name), (month_ago, month_ago))
    job.run()
    assert sorted(k[2] for k in job.keys()) == list(range(8))


def test_uncommitted_file_is_not_read(spark, work_dir):
    job = Job(spark, work_dir)
    job.arrive(make_records(spark, 1, 3))
    job.run()
    read_table(spark, job.accepted).write.parquet(os.path.join(work_dir, "copy"))
    name = next(n for n in os.listdir(os.path.join(work_dir, "copy")) if n.endswith(".parquet"))
    shutil.copy(os.path.join(work_dir, "copy", name), os.path.join(job.accepted, "part-stray.parquet"))
    assert len(job.keys()) == 3


class EndedQuery:
    """Stands in for a streaming query."""

    def __init__(self, active, error=None, finishes=True):
        self.isActive, self.error, self.finishes = active, error, finishes

    def awaitTermination(self, timeout=None):
        return self.finishes

    def exception(self):
        return self.error

    def stop(self):
        self.isActive = False


def test_waiting_stops_the_other_sink_and_raises_the_error():
    failed, running = EndedQuery(False, RuntimeError("disk full")), EndedQuery(True)
    with pytest.raises(RuntimeError, match="disk full"):
        IngestQueries({"accepted": failed, "rejected": running}).await_any_then_stop()
    assert not running.isActive


def test_timeout_of_a_bounded_run_is_an_error():
    slow = EndedQuery(True, finishes=False)
    with pytest.raises(TimeoutError, match="rejected"):
        IngestQueries({"accepted": EndedQuery(False), "rejected": slow}).await_all(timeout_seconds=0.01)
    assert not slow.isActive


def test_every_batch_of_a_long_run_is_counted(spark, work_dir):
    from vesselflow.streaming.progress import progress_totals

    spark.range(150).repartition(150).write.parquet(f"{work_dir}/in")
    files = len([f for f in os.listdir(f"{work_dir}/in") if f.endswith(".parquet")])
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{work_dir}/in")
    with progress_totals(spark) as totals:
        query = stream.writeStream.format("noop").option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        batches, rows = totals.of(query)
    assert files > 100 and (batches, rows) == (files, 150)
