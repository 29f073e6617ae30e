"""Cleaning queries over a warehouse folder (see archive_queries for the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.operators import cleaning
from vesselflow.operators.inspection import schema_listing
from vesselflow.plans.archive_queries import archive_lines
from vesselflow.plans.batch_cleaning import run_batch_cleaning, select_batch_input
from vesselflow.plans.clean_updates import read_clean_table, update_clean_table
from vesselflow.plans.workspace import new_work_dir
from vesselflow.plans.zone_cleaning import clean_zone, quarantine_zone
from vesselflow.sources.archive_contents import unreadable_contents
from vesselflow.sources.archives import DEFAULT_YEARS, PLAIN_SUFFIX, compressed_only
from vesselflow.sources.tables import load_table, read_table


def cast_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every archive line with its numeric columns cast in place."""
    return cleaning.cast_positions(archive_lines(spark, root))


def position_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every archive line with a flag per cleaning rule and keep."""
    flagged = cleaning.rule_flags(cleaning.cast_positions(archive_lines(spark, root)))
    return flagged.select(
        "file_path", "mmsi", "latitude", "longitude", "sog", "cog",
        "has_required", "valid_latitude", "valid_longitude", "valid_speed", "valid_course", "keep",
    )


def clean_positions(spark: SparkSession, root: str) -> DataFrame:
    """The usable position reports of the whole archive, with all their columns."""
    return cleaning.clean_positions(archive_lines(spark, root))


def rule_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many lines break each cleaning rule, next to the input, clean and removed totals."""
    return cleaning.rule_failure_counts(archive_lines(spark, root))


def cleaning_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file: lines read, kept and removed."""
    return cleaning.cleaning_counts_by_file(archive_lines(spark, root))


def batch_clean_report(spark: SparkSession, root: str, years=DEFAULT_YEARS) -> DataFrame:
    """The batch job's counts: lines read, kept and removed."""
    return cleaning.cleaning_counts(select_batch_input(archive_lines(spark, root), years))


def batch_clean_archives(spark: SparkSession, root: str, years=DEFAULT_YEARS) -> DataFrame:
    """The batch job: clean the chosen year folders into a Parquet table, read back."""
    output = new_work_dir(spark, "processed")
    run_batch_cleaning(archive_lines(spark, root), output, years)
    return read_table(spark, output)


def batch_overwrite_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The batch job run twice into one output, the second time on 2025 only; the
    table read back holds the second run alone."""
    output = new_work_dir(spark, "processed-rerun")
    lines = archive_lines(spark, root)
    run_batch_cleaning(lines, output, DEFAULT_YEARS)
    run_batch_cleaning(lines, output, (2025,))
    return read_table(spark, output)


def zone_files_clean(spark: SparkSession, root: str) -> DataFrame:
    """The batch job on whole archive files held in a table: the clean lines, written as a
    Parquet table and read back. The job prints its counts and the files it can't read."""
    output, files = new_work_dir(spark, "zone-clean"), load_table(spark, root, "zone_files")
    report = clean_zone(files, output)
    print(f"Input {report.input_records}, clean {report.clean_records}, removed {report.removed_records} ({report.bad_lines} damaged)")
    if report.unreadable_files:
        print(f"Unreadable files: {report.unreadable_files}")
        unreadable_contents(files).show(report.unreadable_files, truncate=False)
    return read_table(spark, output)


def zone_files_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every archive line that the batch job can't use, with its file, number and reasons."""
    output = new_work_dir(spark, "zone-quarantine")
    quarantine_zone(load_table(spark, root, "zone_files"), output)
    return read_table(spark, output)


def clean_archive_update(spark: SparkSession, root: str) -> DataFrame:
    """The table of clean positions after two runs: the compressed archives, then the plain
    files as later arrivals, each in place of its day. Each run prints its counts."""
    table, lines = new_work_dir(spark, "clean-updates"), archive_lines(spark, root)
    arrivals = [compressed_only(lines), lines.where(F.col("file_path").endswith(PLAIN_SUFFIX))]
    for run, arrived in enumerate(arrivals, 1):
        report = update_clean_table(arrived, table, run)
        print(f"Run {run}: input {report.input_records}, clean {report.clean_records}, removed {report.removed_records}")
    return read_clean_table(spark, table)


def processed_schema_listing(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and type of each column of the cleaned table."""
    return schema_listing(spark, cleaning.clean_positions(archive_lines(spark, root)))
