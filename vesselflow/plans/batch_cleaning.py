"""The batch job: archive lines of chosen year folders -> cast -> validate -> Parquet.

One pass over the input: the input and clean counts are observed while the clean
rows are written (Spark's Observation), instead of separate count jobs. The
plan is narrow end to end (scan, project, filter, write), so it never shuffles
and scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vesselflow.functions.rules import usable_position
from vesselflow.operators.cleaning import cast_positions
from vesselflow.sinks import write_table
from vesselflow.sources.archives import (
    DEFAULT_YEARS,
    choose_day_files,
    in_year_folders,
    prefer_plain_files,
    read_archive_csv,
    zone_files,
)


@dataclass(frozen=True)
class CleaningReport:
    """The counts of one batch run: lines read and lines kept."""

    input_records: int
    clean_records: int

    @property
    def removed_records(self) -> int:
        return self.input_records - self.clean_records


def select_batch_input(lines: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """The job's input: lines of the chosen year folders, each day once (the plain
    file where a day exists in both forms)."""
    return prefer_plain_files(in_year_folders(lines, years))


def clean_and_write(lines: DataFrame, output_path: str) -> CleaningReport:
    """Cast and validate lines, write the clean rows to output_path (replacing any
    earlier output) and return the counts observed during the write."""
    positions = cast_positions(lines)
    observation = Observation("cleaning")
    observed = positions.observe(
        observation,
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(usable_position()).alias("clean_records"),
    )
    write_table(observed.where(usable_position()), output_path)
    metrics = observation.get
    return CleaningReport(int(metrics["input_records"]), int(metrics["clean_records"]))


def run_batch_cleaning(
    lines: DataFrame, output_path: str, years: Iterable[int] = DEFAULT_YEARS
) -> CleaningReport:
    """The batch job over a frame of archive lines (file_path plus CSV columns)."""
    return clean_and_write(select_batch_input(lines, years), output_path)


def run_batch_cleaning_csv(
    spark: SparkSession, zone_root: str, output_path: str, years: Iterable[int] = DEFAULT_YEARS
) -> CleaningReport:
    """The batch job over the CSV files of a raw zone: the files of the
    raw/<year>/ folders, each day once (the plain file where a day exists in both
    forms, chosen from the listing so the other copy is never read), with their
    header and all columns as text; then clean and write."""
    paths = [f"{zone_root.rstrip('/')}/{p}" for p in choose_day_files(zone_files(spark, zone_root, years))]
    if not paths:
        raise FileNotFoundError(f"no archive files under {zone_root} for years {list(years)}")
    lines = read_archive_csv(spark, paths, zone_root)
    return clean_and_write(lines, output_path)
