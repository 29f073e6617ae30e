"""A table of clean positions that is kept up to date archive by archive.

A run cleans only the archive files that arrived and replaces only their days. Its rows go
to a folder of their own. Its entries in the table's log, added last and in a single step,
make them current; a run that fails before that leaves the table as it was. Readers take
each archive from the last run that read it.

Runs are numbered by the caller, as a scheduler numbers them, so a repeated run is known
and changes nothing. A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.fs import path_exists
from vesselflow.operators.cleaning import clean_positions
from vesselflow.operators.sizing import broadcast_if_small
from vesselflow.plans.batch_cleaning import CleaningReport

ROWS_FOLDER, LOG_FOLDER = "rows", "log"
LOG_SCHEMA = "archive STRING, input_records BIGINT, clean_records BIGINT, run INT, part STRING"


def archive_of(path: Column) -> Column:
    """A file's archive: its path without .csv or .csv.zst, the same for both forms of a day."""
    return F.regexp_replace(path, r"\.csv(\.zst)?\z", "")


def update_log(spark: SparkSession, path: str) -> DataFrame:
    """The archives that each complete run read, with the lines read and kept of each."""
    log = f"{path.rstrip('/')}/{LOG_FOLDER}"
    if not path_exists(spark, f"{log}/_SUCCESS"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def run_report(spark: SparkSession, path: str, run: int) -> CleaningReport | None:
    """The counts of a complete run, or None if the table has no such run."""
    counts = update_log(spark, path).where(F.col("run") == run).agg(F.sum("input_records"), F.sum("clean_records")).first()
    return None if counts[0] is None else CleaningReport(*counts)


def update_clean_table(lines: DataFrame, path: str, run: int) -> CleaningReport:
    """Clean the lines of newly arrived files (file_path and the archive columns) and put
    them in place of all that the table holds of their archives, also where no line is kept.
    Returns the run's counts; a run that is complete already only returns them."""
    spark, root = lines.sparkSession, path.rstrip("/")
    done = run_report(spark, root, run)
    if done:
        return done
    part = f"{run}-{uuid.uuid4().hex[:12]}"
    rows = f"{root}/{ROWS_FOLDER}/part={part}"
    clean_positions(lines).write.parquet(rows)

    archive = archive_of(F.col("file_path")).alias("archive")
    read = lines.groupBy(archive).agg(F.count(F.lit(1)).alias("input_records"))
    kept = spark.read.parquet(rows).groupBy(archive).agg(F.count(F.lit(1)).alias("clean_records"))
    entries = read.join(kept, "archive", "left").select(
        "archive", "input_records", F.coalesce("clean_records", F.lit(0)).alias("clean_records"),
        F.lit(run).alias("run"), F.lit(part).alias("part"))
    entries.coalesce(1).write.mode("append").parquet(f"{root}/{LOG_FOLDER}")
    return run_report(spark, root, run) or CleaningReport(0, 0)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows: the cleaned columns, and the run that wrote each row."""
    root = path.rstrip("/")
    last = update_log(spark, root).groupBy("archive").agg(F.max(F.struct("run", "part")).alias("last"))
    current = last.select("archive", "last.part", "last.run")
    parts = [r.part for r in current.select("part").distinct().collect()]  # one per run; the scan skips all others
    table = spark.read.parquet(f"{root}/{ROWS_FOLDER}").where(F.col("part").isin(parts))
    own = [table["part"] == current["part"], archive_of(table["file_path"]) == current["archive"]]
    return table.join(broadcast_if_small(current), own).select(*[table[c] for c in table.columns if c != "part"], current["run"])
