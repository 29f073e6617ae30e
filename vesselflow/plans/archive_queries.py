"""Archive queries over a warehouse folder.

Each function takes (spark, root), where root is a folder holding the tables as
<name>.parquet: archive_rows (the lines of the daily archive files, all values
text, with the file each came from), archive_files (the listing of the raw
zone), archive_requests (daily load runs) and watch_boxes. Each returns a
DataFrame; jobs that write put their output in a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.operators import cleaning
from vesselflow.operators.boxes import boxes_containing
from vesselflow.operators.export import export_events, replay_events
from vesselflow.operators.inference import infer_text_types
from vesselflow.plans.archive_load import check_requests, landed_table, resolve_requests, run_landing
from vesselflow.plans.workspace import new_work_dir
from vesselflow.schemas import ARCHIVE_COLUMNS
from vesselflow.sinks import kafka_records
from vesselflow.sources.archives import (
    DEFAULT_YEARS,
    archive_manifest,
    audit_archives,
    audit_listing,
    compressed_only,
    in_year_folders,
    prefer_plain_files,
)
from vesselflow.sources.tables import load_table

AUDIT_START, AUDIT_END = "2024-01-01", "2025-12-31"
REPLAY_DAY = "2024-01-01"


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """All archive lines, columns in file order."""
    return load_table(spark, root, "archive_rows").select(*ARCHIVE_COLUMNS)


def multi_year_scan(spark: SparkSession, root: str, years=DEFAULT_YEARS) -> DataFrame:
    """All lines of the chosen year folders as one table, both file forms, repeats kept."""
    return in_year_folders(archive_lines(spark, root), years)


def zstd_archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The lines of compressed (.csv.zst) daily archives only."""
    return compressed_only(archive_lines(spark, root))


def dual_form_day_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every archived day once: a day held plain and compressed is read from the plain file."""
    return prefer_plain_files(archive_lines(spark, root))


def csv_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The type each archive column would be inferred as over the whole input."""
    lines = archive_lines(spark, root)
    return infer_text_types(lines, [c for c in ARCHIVE_COLUMNS if c != "file_path"])


def archive_day_audit(spark: SparkSession, root: str, start: str = AUDIT_START, end: str = AUDIT_END) -> DataFrame:
    """Every day of [start, end] with its compressed archive's status and size."""
    listing = load_table(spark, root, "archive_files")
    return audit_archives(archive_manifest(spark, start, end), listing)


def archive_listing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the raw zone classified as ok, empty or bad_format, with its size."""
    return audit_listing(load_table(spark, root, "archive_files"))


def _land(spark: SparkSession, root: str, policy: str, label: str):
    target = new_work_dir(spark, label)
    checked, outcomes = run_landing(
        spark,
        load_table(spark, root, "archive_requests"),
        load_table(spark, root, "archive_files"),
        archive_lines(spark, root),
        target,
        policy,
    )
    return target, checked, outcomes


def archive_landed_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after landing every requested day, read back: the compressed
    archive lines of each landed day, partitioned by year and date."""
    target, _, _ = _land(spark, root, "replace", "landed")
    return landed_table(spark, target)


def archive_landing_replace(spark: SparkSession, root: str) -> DataFrame:
    """Land requested days, a day already landed being replaced; outcome per request."""
    return _land(spark, root, "replace", "landing-replace")[2]


def archive_landing_skip(spark: SparkSession, root: str) -> DataFrame:
    """Land requested days, a day already landed being skipped; outcome per request."""
    return _land(spark, root, "skip", "landing-skip")[2]


def archive_landing_refuse(spark: SparkSession, root: str) -> DataFrame:
    """Land requested days, a request for a landed day being refused; outcome per request."""
    return _land(spark, root, "refuse", "landing-refuse")[2]


def archive_ingestion_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily archive load: each request resolved to its file, checked, and its
    lines landed by year and date (a day landed again replaces that day only)."""
    _, checked, _ = _land(spark, root, "replace", "ingestion")
    return checked.select("run_id", "date", "year", "path", "status", "size_bytes")


def events_export(spark: SparkSession, root: str) -> DataFrame:
    """Every archive line with a position key as a JSON position event."""
    return export_events(archive_lines(spark, root))


def archive_replay_events(spark: SparkSession, root: str, day: str = REPLAY_DAY) -> DataFrame:
    """One day's replay: the first 10,000 lines of its compressed archive, lines
    without a position key skipped, each encoded as a JSON event."""
    path = f"raw/{day[:4]}/ais-{day}.csv.zst"
    day_lines = load_table(spark, root, "archive_rows").where(F.col("file_path") == path)
    events = replay_events(day_lines)
    return events.select("seq", "mmsi", "base_date_time", "longitude", "latitude", "sog", "cog", "value")


def kafka_publish(spark: SparkSession, root: str) -> DataFrame:
    """The records publishing the exported events writes to the events topic: one
    unkeyed record per event (publish_kafka sends them to a broker)."""
    return kafka_records(export_events(archive_lines(spark, root)))


def archive_positions_in_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Clean archive positions inside any watch box, each once with its box ids."""
    # Only the reported columns are read and cast.
    columns = ["file_path", "mmsi", "base_date_time", "latitude", "longitude", "sog", "cog"]
    clean = cleaning.clean_positions(archive_lines(spark, root).select(*columns))
    return boxes_containing(clean, load_table(spark, root, "watch_boxes"))


def archive_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per load request: the day, its archive file and status, and for a usable
    file how many lines it lands and how many of them pass the cleaning rules.

    The per-file counts are one partial aggregate over the lines; the join with
    the requests (one row per request) is between two small sides.
    """
    checked = check_requests(
        resolve_requests(load_table(spark, root, "archive_requests")), load_table(spark, root, "archive_files")
    )
    per_file = cleaning.cleaning_counts_by_file(archive_lines(spark, root))
    joined = checked.join(per_file, checked["path"] == per_file["file_path"], "left")
    usable = F.col("status") == "ok"
    return joined.select(
        "run_id",
        "date",
        "path",
        "status",
        F.when(usable, F.coalesce(F.col("input_records"), F.lit(0))).alias("landed_lines"),
        F.when(usable, F.coalesce(F.col("clean_records"), F.lit(0))).alias("clean_lines"),
        F.when(usable, F.coalesce(F.col("removed_records"), F.lit(0))).alias("removed_lines"),
    )
