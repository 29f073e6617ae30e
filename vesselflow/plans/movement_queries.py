"""Queries on vessel movements over a warehouse folder (see archive_queries for the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.functions.parsing import utc_time_from_text
from vesselflow.operators import encounters, plausibility, tracks
from vesselflow.operators.cleaning import clean_positions
from vesselflow.operators.envelopes import accepted_clean_events, accepted_events, parse_envelopes
from vesselflow.plans.archive_queries import archive_lines
from vesselflow.plans.workspace import new_work_dir, shared_root
from vesselflow.schemas import EVENT_FIELDS, LINEAGE_COLUMNS
from vesselflow.sinks import write_table
from vesselflow.sources.tables import load_table, read_table


def vessel_daily_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each vessel's track per day: positions, time span and distance covered."""
    return tracks.daily_tracks(archive_lines(spark, root))


def traffic_density(spark: SparkSession, root: str) -> DataFrame:
    """Vessels and positions per month and one-degree cell."""
    return tracks.traffic_density(archive_lines(spark, root))


def watch_box_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit of a vessel to a watch box, with when it entered and left."""
    return tracks.box_visits(archive_lines(spark, root), load_table(spark, root, "watch_boxes"))


def vessel_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Which vessels came within 20 km and 30 minutes of each other, per day, and how close."""
    return encounters.vessel_encounters(archive_lines(spark, root))


def track_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Every archive position, and whether its vessel can have reached it from its last
    plausible one."""
    shared_root(spark)
    return plausibility.track_plausibility(archive_lines(spark, root))


def merge_history(lines: DataFrame, records: DataFrame) -> DataFrame:
    """All usable reports of archive lines and Kafka records, each different report once,
    with the number of lines (archive_lines) and records (stream_records) that hold it."""
    archived = clean_positions(lines.select(*EVENT_FIELDS)).withColumn("base_date_time", utc_time_from_text("base_date_time"))
    streamed = accepted_clean_events(accepted_events(parse_envelopes(records))).select(*EVENT_FIELDS)
    both = archived.withColumn("archived", F.lit(True)).unionByName(streamed.withColumn("archived", F.lit(False)))
    return both.groupBy(*EVENT_FIELDS).agg(
        F.count_if("archived").alias("archive_lines"), F.count_if(~F.col("archived")).alias("stream_records"))


def position_history(spark: SparkSession, root: str) -> DataFrame:
    """The table of all usable position reports of the archive and the event stream."""
    columns = [*LINEAGE_COLUMNS, "value"]
    records = load_table(spark, root, "kafka_records").select(*columns).unionByName(
        load_table(spark, root, "replay_records").select(*columns))
    output = new_work_dir(spark, "history")
    write_table(merge_history(archive_lines(spark, root), records), output)
    return read_table(spark, output)
