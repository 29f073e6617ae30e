"""The daily archive load: requests -> archive file -> check -> land by year and date.

A request names a day (yyyy-MM-dd) and optionally a year. With no day it means
1 January of the year, and with neither 1 January 2024. The day alone decides
the archive path raw/<year of day>/ais-<day>.csv.zst; a requested year that
disagrees is ignored. Text that is not exactly a valid day is a bad date.

Landing copies the lines of each usable archive into a raw table partitioned by
year and date. Requests are handled in order of requested_at, then run_id, and a
day that is already landed (earlier in the run, or by a previous run) is
replaced, skipped or refused depending on the policy.

A log in the table's folder (hidden from readers) notes the days of a run before it
writes them and again once they are complete. A day counts as landed only then; what
an interrupted run left of a day is replaced when that day is landed again. Each run
claims its number by creating a file that must not exist, so runs at the same time have
numbers of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vesselflow.fs import create_marker, list_names, path_exists
from vesselflow.functions.archive_names import archive_path
from vesselflow.functions.parsing import strict_date
from vesselflow.operators.sizing import broadcast_if_small
from vesselflow.plans.workspace import shared_root
from vesselflow.schemas import ARCHIVE_COLUMNS
from vesselflow.sinks import write_partitions
from vesselflow.sources.archives import file_status

DEFAULT_YEAR = 2024
POLICIES = {"replace": "replaced", "skip": "skipped", "refuse": "refused"}
PARTITIONS = ["year", "date"]
LOG_FOLDER, LOG_SCHEMA = "_landings", "date DATE, run BIGINT, complete BOOLEAN"
RUNS_FOLDER = "_runs"


def resolve_requests(requests: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """(run_id, requested_at, date, year, path): the day and archive path of each
    request; all three NULL for a bad date."""
    year_text = F.coalesce(F.col("year"), F.lit(default_year)).cast("string")
    day_text = F.coalesce(F.col("date"), F.concat(year_text, F.lit("-01-01")))
    day = strict_date(day_text)
    return requests.select(
        "run_id",
        "requested_at",
        day.alias("date"),
        F.year(day).alias("year"),
        archive_path(day).alias("path"),
    )


def check_requests(resolved: DataFrame, listing: DataFrame) -> DataFrame:
    """Add status ('bad_date', 'missing', 'empty' or 'ok') and size_bytes, the
    listed length (NULL when missing or bad date), from the raw-zone listing."""
    # The listing is metadata of known size (a small table, or a local relation),
    # so Spark's planner broadcasts it by its statistics.
    files = listing.select(F.col("path").alias("_listed"), F.col("length").alias("size_bytes"))
    joined = resolved.join(files, resolved["path"] == files["_listed"], "left").drop("_listed")
    status = F.when(F.col("date").isNull(), "bad_date").otherwise(file_status(F.col("size_bytes")))
    return joined.withColumn("status", status)


def landing_log(spark: SparkSession, target: str) -> DataFrame:
    """date, run and complete: the days that each run began to write, and completed."""
    log = f"{target.rstrip('/')}/{LOG_FOLDER}"
    if not path_exists(spark, f"{log}/_SUCCESS"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def landed_days(spark: SparkSession, target: str) -> DataFrame:
    """(year, date) of the days a raw table holds complete; empty for a new table. Taken
    from the log, and from the partition folders for days that were landed before the
    table had one, so no data file of the table is opened."""
    last = landing_log(spark, target).groupBy("date").agg(F.max(F.struct("run", "complete")).alias("last"))
    root = target.rstrip("/")
    folders = [
        (name.removeprefix("date="),) for year in list_names(spark, root) if year.startswith("year=")
        for name in list_names(spark, f"{root}/{year}") if name.startswith("date=")
    ]
    unlogged = spark.createDataFrame(folders, "day STRING").select(F.col("day").cast("date").alias("date"))
    days = last.where("last.complete").select("date").union(unlogged.join(last, "date", "left_anti"))
    return days.select(F.year("date").alias("year"), "date")


def claim_run(spark: SparkSession, target: str) -> int:
    """A run number above all others of the table, which no other run gets."""
    runs = f"{target.rstrip('/')}/{RUNS_FOLDER}"
    logged = landing_log(spark, target).agg(F.max("run")).first()[0] or 0
    run = max([logged, *(int(name) for name in list_names(spark, runs) if name.isdecimal())]) + 1
    while not create_marker(spark, f"{runs}/{run}"):
        run += 1
    return run


def plan_outcomes(checked: DataFrame, already_landed: DataFrame, policy: str) -> DataFrame:
    """(run_id, date, outcome) per request. Among the usable requests of a day, in
    order of requested_at then run_id, the first lands the day unless the table
    already holds it; every later one gets the policy's outcome ('replaced',
    'skipped' or 'refused')."""
    repeat_word = POLICIES[policy]
    present = already_landed.select(F.col("date").alias("_present"))
    order = Window.partitionBy("date").orderBy("requested_at", "run_id")
    usable = F.col("status") == "ok"
    staged = checked.withColumn("_rank", F.when(usable, F.row_number().over(order)))
    staged = staged.join(present, F.col("date") == F.col("_present"), "left")
    outcome = (
        F.when(~usable, F.col("status"))
        .when((F.col("_rank") == 1) & F.col("_present").isNull(), "landed")
        .otherwise(F.lit(repeat_word))
    )
    return staged.select("run_id", "date", outcome.alias("outcome"))


def days_to_write(outcomes: DataFrame, checked: DataFrame, policy: str) -> DataFrame:
    """(path, year, date) of the days this run writes: every usable day under
    replace, only newly landed days otherwise; each day once."""
    words = ["landed", "replaced"] if policy == "replace" else ["landed"]
    chosen = outcomes.where(F.col("outcome").isin(words)).select("run_id")
    return checked.join(chosen, "run_id").select("path", "year", "date").distinct()


def land_days(lines: DataFrame, days: DataFrame, target: str) -> None:
    """Write the archive lines of the chosen days into target, partitioned by year and
    date. Whatever the table held of these days is replaced, also by nothing if a day has
    no lines; other days stay. The day set is small (one row per requested day), so after
    a size check it is broadcast and the lines are selected without a shuffle; its first
    and last path let the scan skip the files and row groups outside them."""
    first, last = days.agg(F.min("path"), F.max("path")).first()
    if first is None:
        return
    spark, target = lines.sparkSession, target.rstrip("/")
    run = claim_run(spark, target)

    def note(complete: bool) -> None:
        entries = days.select("date", F.lit(run).cast("bigint").alias("run"), F.lit(complete).alias("complete"))
        entries.coalesce(1).write.mode("append").parquet(f"{target}/{LOG_FOLDER}")

    note(complete=False)
    day_set = broadcast_if_small(days)
    near = lines.where(F.col("file_path").between(first, last))
    rows = near.join(day_set, near["file_path"] == day_set["path"]).select(
        *[near[c] for c in lines.columns], day_set["year"], day_set["date"]
    )
    written = Observation("landing")
    write_partitions(rows.observe(written, F.collect_set("date").alias("dates")), target, PARTITIONS, replace_partitions=True)
    with_lines = set(written.get.get("dates") or [])
    for day in days.collect():
        partition = f"{target}/year={day.year}/date={day.date}"
        if day.date not in with_lines and path_exists(spark, partition):
            lines.limit(0).write.mode("overwrite").parquet(partition)
    note(complete=True)


def run_landing(
    spark: SparkSession,
    requests: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    target: str,
    policy: str = "replace",
) -> tuple[DataFrame, DataFrame]:
    """Handle a batch of requests: check each, land the usable days into target.

    Returns (checked, outcomes): checked has the per-request date, year, path,
    status and size_bytes; outcomes has (run_id, date, outcome). Both are
    materialized in the shared checkpoint folder before anything is written, so
    they describe this run and not the table after it.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown landing policy {policy!r}; expected one of {sorted(POLICIES)}")
    shared_root(spark)
    checked = check_requests(resolve_requests(requests), listing).checkpoint(eager=True)
    outcomes = plan_outcomes(checked, landed_days(spark, target), policy).checkpoint(eager=True)
    land_days(lines, days_to_write(outcomes, checked, policy).checkpoint(eager=True), target)
    return checked, outcomes


def landed_table(spark: SparkSession, target: str) -> DataFrame:
    """The raw table read back: year, date, then the archive columns."""
    df = spark.read.parquet(target)
    cols = [c for c in ARCHIVE_COLUMNS if c in df.columns]
    return df.select("year", "date", *cols)
