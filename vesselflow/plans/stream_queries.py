"""Streaming queries over a warehouse folder holding kafka_records.

The table is read as a file stream of Kafka records (the same frame a Kafka
source gives), ingested with a bounded availableNow trigger into fresh sink and
checkpoint folders under the shared checkpoint folder, and the committed output
is read back as a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vesselflow.operators.repair import missing_repairs, repaired_events
from vesselflow.operators.sizing import broadcast_if_small
from vesselflow.plans.workspace import new_work_dir
from vesselflow.schemas import EVENT_FIELDS, KAFKA_RECORD_SCHEMA, LINEAGE_COLUMNS
from vesselflow.sinks import write_table
from vesselflow.sources.tables import load_table, read_table, stream_table
from vesselflow.streaming.compaction import add_rows
from vesselflow.streaming.enrichment import vessel_particulars, with_vessels
from vesselflow.streaming.guard import SinkCheckpointMismatch
from vesselflow.streaming.ingest import AVAILABLE_NOW, IngestQueries, start_checked, start_clean_ingest, start_ingest
from vesselflow.streaming.progress import progress_totals
from vesselflow.streaming.routed import start_routed_ingest
from vesselflow.streaming.snapshots import daily_health, last_positions, start_snapshot


@dataclass(frozen=True)
class IngestFolders:
    """Sink and checkpoint folders of one ingestion job."""

    accepted: str
    rejected: str
    checkpoints: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "ingest") -> "IngestFolders":
        base = new_work_dir(spark, label)
        return cls(f"{base}/accepted", f"{base}/rejected", f"{base}/checkpoints")


def kafka_stream(spark: SparkSession, root: str) -> DataFrame:
    """kafka_records as a stream of Kafka records."""
    return stream_table(spark, root, "kafka_records", KAFKA_RECORD_SCHEMA)


def run_ingest(spark: SparkSession, root: str, folders: IngestFolders, trigger=AVAILABLE_NOW) -> IngestQueries:
    """One bounded ingestion run over everything available; returns the stopped queries."""
    handles = start_ingest(kafka_stream(spark, root), folders.accepted, folders.rejected, folders.checkpoints, trigger)
    handles.await_all()
    return handles


def stream_ingest_accepted(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job's accepted table: every well-formed event, typed and traced."""
    folders = IngestFolders.fresh(spark)
    run_ingest(spark, root, folders)
    return read_table(spark, folders.accepted)


def stream_ingest_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job's dead-letter table: every malformed record with its raw text."""
    folders = IngestFolders.fresh(spark)
    run_ingest(spark, root, folders)
    return read_table(spark, folders.rejected)


def stream_clean_positions(spark: SparkSession, root: str) -> DataFrame:
    """A stream keeping accepted events that also pass the batch position rules."""
    base = new_work_dir(spark, "stream-clean")
    _finished(start_clean_ingest(kafka_stream(spark, root), f"{base}/clean", f"{base}/checkpoint", AVAILABLE_NOW))
    return read_table(spark, f"{base}/clean")


def committed_output_read(spark: SparkSession, root: str) -> DataFrame:
    """A sink folder read back through its commit log: only committed batches count.

    The accepted and rejected tables are read back and put side by side with the
    route each row took; rows sum to the records ingested.
    """
    folders = IngestFolders.fresh(spark, "committed")
    run_ingest(spark, root, folders)
    lineage = ["topic", "partition", "offset"]
    acc = read_table(spark, folders.accepted).select(*lineage, F.lit("accepted").alias("route"))
    rej = read_table(spark, folders.rejected).select(*lineage, F.lit("rejected").alias("route"))
    return acc.unionByName(rej)


GUARD_SCHEMA = T.StructType(
    [
        T.StructField("attempt", T.StringType(), False),
        T.StructField("started", T.BooleanType(), False),
        T.StructField("reason", T.StringType(), True),
        T.StructField("accepted_rows", T.LongType(), False),
        T.StructField("rejected_rows", T.LongType(), False),
    ]
)


def stream_checkpoint_guard(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion once, then try to restart it on the same sinks with a
    fresh checkpoint folder; the restart is refused and the tables are unchanged.
    One row per attempt with whether it started and the table sizes after it."""
    folders = IngestFolders.fresh(spark, "guard")
    run_ingest(spark, root, folders)

    def sizes() -> tuple[int, int]:
        return read_table(spark, folders.accepted).count(), read_table(spark, folders.rejected).count()

    rows = [("first start", True, None, *sizes())]
    fresh = IngestFolders(folders.accepted, folders.rejected, new_work_dir(spark, "guard-new-checkpoints"))
    try:
        run_ingest(spark, root, fresh)
        rows.append(("fresh checkpoint on used sinks", True, None, *sizes()))
    except SinkCheckpointMismatch as err:
        rows.append(("fresh checkpoint on used sinks", False, str(err), *sizes()))
    return spark.createDataFrame(rows, GUARD_SCHEMA)


WAIT_SCHEMA = T.StructType(
    [
        T.StructField("sink", T.StringType(), False),
        T.StructField("active", T.BooleanType(), False),
        T.StructField("batches", T.LongType(), False),
        T.StructField("input_rows", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def stream_wait_and_stop(spark: SparkSession, root: str) -> DataFrame:
    """Run both sinks continuously until either ends, then stop both.

    Both sinks process everything available; then the accepted sink is stopped,
    as when one query ends or fails, and waiting on the pair stops the other.
    One row per sink: whether it is still active (never, afterwards), its
    batches with input, the input rows it read and the rows its table holds.
    """
    folders = IngestFolders.fresh(spark, "wait")
    rows = []
    with progress_totals(spark) as totals:
        handles = start_ingest(kafka_stream(spark, root), folders.accepted, folders.rejected, folders.checkpoints)
        for query in handles.queries.values():
            query.processAllAvailable()
        handles.accepted.stop()
        handles.await_any_then_stop()
        for name, path in (("accepted", folders.accepted), ("rejected", folders.rejected)):
            query = handles.queries[name]
            rows.append((name, bool(query.isActive), *totals.of(query), read_table(spark, path).count()))
    return spark.createDataFrame(rows, WAIT_SCHEMA)


def _finished(query: StreamingQuery) -> None:
    """Wait for a bounded run to end; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _routed_table(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_dir(spark, "routed")
    _finished(start_routed_ingest(kafka_stream(spark, root), f"{base}/table", f"{base}/checkpoint", AVAILABLE_NOW))
    return read_table(spark, f"{base}/table")


def stream_routed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The single-pass ingestion (one parse per record, one sink partitioned by
    route), read back as (topic, partition, offset, route) for every record."""
    return _routed_table(spark, root).select("topic", "partition", "offset", "route")


def stream_routed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The accepted and rejected rows of the single-pass ingestion, in full."""
    return _routed_table(spark, root).select(
        *LINEAGE_COLUMNS, "route", *EVENT_FIELDS, "raw_value", F.col("ingested_at").alias("routed_at"))


def _snapshot(spark: SparkSession, aggregate: DataFrame, label: str) -> DataFrame:
    base = new_work_dir(spark, label)
    _finished(start_snapshot(aggregate, f"{base}/table", f"{base}/checkpoint", AVAILABLE_NOW))
    return read_table(spark, f"{base}/table")


def stream_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per day and topic partition: records, malformed records and the greatest delay."""
    return _snapshot(spark, daily_health(kafka_stream(spark, root)), "stream-health")


def live_vessel_positions(spark: SparkSession, root: str) -> DataFrame:
    """The last known position of every vessel in the event stream."""
    return _snapshot(spark, last_positions(kafka_stream(spark, root)), "live-positions")


def rejected_events_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the dead-letter table with the event recovered from it, if any. The job
    adds the recovered events to the accepted table, each once however often it runs."""
    folders = IngestFolders.fresh(spark, "repair")
    run_ingest(spark, root, folders)
    repair_rejected(spark, folders.rejected, folders.accepted, f"{folders.checkpoints}/repairs")
    return read_table(spark, f"{folders.checkpoints}/repairs")


def repair_rejected(spark: SparkSession, rejected: str, accepted: str, output: str) -> int:
    """Write repaired_events() of a dead-letter table to output, add those that are new to
    the accepted table, and return their number."""
    write_table(repaired_events(read_table(spark, rejected)), output)
    found = missing_repairs(read_table(spark, output), read_table(spark, accepted)).checkpoint()
    added = found.count()
    if added:
        add_rows(found, accepted)
    return added


def stream_with_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Every event of the stream with its vessel's particulars from the archive. These are
    worked out once, before the stream starts, not in each of its batches."""
    base = new_work_dir(spark, "with-vessels")
    write_table(vessel_particulars(load_table(spark, root, "archive_rows")), f"{base}/vessels")
    vessels = broadcast_if_small(read_table(spark, f"{base}/vessels"))
    _finished(start_checked(with_vessels(kafka_stream(spark, root), vessels), f"{base}/events", f"{base}/checkpoint", AVAILABLE_NOW))
    return read_table(spark, f"{base}/events")
