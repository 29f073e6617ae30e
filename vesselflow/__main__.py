"""Command-line entry points for the jobs, for spark-submit or python -m vesselflow.

    batch-clean    clean the CSV archives of year folders into a Parquet table
    ingest-stream  ingest a Kafka topic into the accepted and rejected tables
    audit-days     check that every day of a range has a usable archive
    land-days      land requested days into the raw table by year and date
    latest         show the most recently processed accepted records
    replay-day     publish the first lines of one day's archive as JSON events
    merge-table    merge the small files of a table that a stream appends to
    publish-feed   publish the position reports among stored live-feed frames as JSON events
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vesselflow.config import session


def build_parser() -> argparse.ArgumentParser:
    """The argument parser of the command-line jobs."""
    parser = argparse.ArgumentParser(
        prog="vesselflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("batch-clean", help="clean CSV archives into Parquet")
    p.add_argument("--zone", required=True, help="raw zone root holding raw/<year>/ais-<day>.csv[.zst]")
    p.add_argument("--years", type=int, nargs="+", default=[2024, 2025])
    p.add_argument("--output", required=True, help="Parquet table folder, replaced on each run")

    p = sub.add_parser("ingest-stream", help="ingest a Kafka topic")
    p.add_argument("--servers", required=True)
    p.add_argument("--topic", default="ais-events")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--accepted", help="accepted table folder (two-sink mode)")
    p.add_argument("--rejected", help="rejected table folder (two-sink mode)")
    p.add_argument("--routed", help="one table partitioned by route (single-pass mode)")
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--policy", choices=["malformed", "blank"], default="malformed")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--trigger-seconds", type=int, help="micro-batch interval; default: back to back")

    p = sub.add_parser("audit-days", help="audit the archives of a date range")
    p.add_argument("--zone", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)

    p = sub.add_parser("land-days", help="land requested days into the raw table")
    p.add_argument("--zone", required=True, help="raw zone root")
    p.add_argument("--days", nargs="+", required=True, help="days as yyyy-MM-dd")
    p.add_argument("--target", required=True, help="raw table folder, partitioned by year and date")
    p.add_argument("--if-exists", choices=["replace", "skip", "refuse"], default="replace")

    p = sub.add_parser("replay-day", help="publish one day's archive as events")
    p.add_argument("--zone", required=True)
    p.add_argument("--day", default="2024-01-01", help="yyyy-MM-dd")
    p.add_argument("--max-lines", type=int, default=10_000)
    p.add_argument("--servers", help="Kafka bootstrap servers; without them the events are shown")
    p.add_argument("--topic", default="ais-events")

    p = sub.add_parser("publish-feed", help="publish live-feed position reports as events")
    p.add_argument("--frames", required=True, help="Parquet table of frames (frame_id, payload, received_at)")
    p.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    p.add_argument("--topic", default="ais-events")

    p = sub.add_parser("merge-table", help="merge the small files of a stream's table")
    p.add_argument("--table", required=True)
    p.add_argument("--partition-by", nargs="*", default=[], help="columns that the stream partitions by")

    p = sub.add_parser("latest", help="show the latest accepted records")
    p.add_argument("--accepted", required=True)
    p.add_argument("-n", type=int, default=10)
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> int:
    """Run one parsed command on a session; returns the exit status."""
    if args.command == "batch-clean":
        from vesselflow.plans.batch_cleaning import run_batch_cleaning_csv

        report = run_batch_cleaning_csv(spark, args.zone, args.output, args.years)
        print(f"Input records: {report.input_records}")
        print(f"Clean records: {report.clean_records}")
        print(f"Removed records: {report.removed_records}")
        return 0
    if args.command == "ingest-stream":
        from vesselflow.sources.kafka import read_kafka
        from vesselflow.streaming.ingest import start_ingest

        extra = {}
        if args.max_offsets_per_trigger:
            extra["maxOffsetsPerTrigger"] = args.max_offsets_per_trigger
        records = read_kafka(spark, args.servers, args.topic, args.starting_offsets, **extra)
        trigger = {"processingTime": f"{args.trigger_seconds} seconds"} if args.trigger_seconds else None
        if args.routed:
            from vesselflow.streaming.routed import start_routed_ingest

            query = start_routed_ingest(records, args.routed, args.checkpoints, trigger, policy=args.policy)
            try:
                query.awaitTermination()
            except KeyboardInterrupt:
                query.stop()
            return 0
        if not (args.accepted and args.rejected):
            raise SystemExit("ingest-stream needs --accepted and --rejected, or --routed")
        job = start_ingest(records, args.accepted, args.rejected, args.checkpoints, trigger, policy=args.policy)
        job.await_any_then_stop()
        return 0
    if args.command == "audit-days":
        from vesselflow.sources.archives import archive_manifest, audit_archives, list_zone

        audit = audit_archives(archive_manifest(spark, args.start, args.end), list_zone(spark, args.zone))
        audit.orderBy("date").show(audit.count(), truncate=False)
        return 0
    if args.command == "land-days":
        from vesselflow.plans.archive_load import run_landing
        from vesselflow.sources.archives import list_zone, read_archive_csv

        now = dt.datetime.now(dt.timezone.utc)
        requests = spark.createDataFrame(
            [(f"cli-{i:06d}", None, day, now) for i, day in enumerate(args.days)],
            "run_id STRING, year INT, date STRING, requested_at TIMESTAMP",
        )
        listing = list_zone(spark, args.zone, {int(day[:4]) for day in args.days if day[:4].isdecimal()})
        wanted = [f"raw/{day[:4]}/ais-{day}.csv.zst" for day in args.days]
        ok_paths = [r.path for r in listing.where((F.col("length") > 0) & F.col("path").isin(wanted)).collect()]
        if ok_paths:
            lines = read_archive_csv(spark, [f"{args.zone.rstrip('/')}/{p}" for p in ok_paths], args.zone)
        else:
            lines = spark.createDataFrame([], "file_path STRING")
        _, outcomes = run_landing(spark, requests, listing, lines, args.target, args.if_exists)
        outcomes.orderBy("run_id").show(len(args.days), truncate=False)
        return 0
    if args.command == "replay-day":
        from vesselflow.operators.export import replay_events
        from vesselflow.sinks import publish_kafka
        from vesselflow.sources.archives import read_archive_csv

        path = f"{args.zone.rstrip('/')}/raw/{args.day[:4]}/ais-{args.day}.csv.zst"
        # A .zst file is not splittable, so it is read as one partition in line
        # order and an increasing id taken right after the read is that order.
        lines = read_archive_csv(spark, path, args.zone).withColumn("_line", F.monotonically_increasing_id())
        events = replay_events(lines, args.max_lines, order=["_line"]).drop("_line")
        if args.servers:
            publish_kafka(events, args.servers, args.topic)
        else:
            events.orderBy("seq").show(args.max_lines, truncate=False)
        return 0
    if args.command == "publish-feed":
        from vesselflow.operators.export import with_event_json
        from vesselflow.operators.feed import normalize_feed
        from vesselflow.sinks import publish_kafka
        from vesselflow.sources.tables import read_table

        publish_kafka(with_event_json(normalize_feed(read_table(spark, args.frames))), args.servers, args.topic)
        return 0
    if args.command == "merge-table":
        from vesselflow.streaming.compaction import merge_stream_files

        print(f"Merged files: {merge_stream_files(spark, args.table, partition_by=args.partition_by)}")
        return 0
    if args.command == "latest":
        from vesselflow.operators.inspection import latest_records_sql, register_view
        from vesselflow.sources.tables import read_table

        register_view(read_table(spark, args.accepted), "ais")
        latest_records_sql(spark, "ais", args.n).show(args.n, truncate=False)
        return 0
    raise ValueError(args.command)


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the command on a session, stop the session."""
    args = build_parser().parse_args(argv)
    spark = session(f"vesselflow {args.command}")
    try:
        return run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
