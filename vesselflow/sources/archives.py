"""Daily CSV archives of position reports and the listing of the raw archive zone.

Archive lines are handled as a DataFrame with a file_path column (the file a line
came from, relative to the zone root, e.g. raw/2024/ais-2024-01-01.csv.zst) and the
CSV columns as text. read_archive_csv builds that frame from the files themselves;
a table that already holds the lines can be used directly.

A day can exist in two forms, plain (.csv) and compressed (.csv.zst), with the
same lines. Scans that must see every day once take the plain file
(prefer_plain_files).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.fs import list_files, uri_path
from vesselflow.functions.archive_names import (
    ARCHIVE_SUFFIX,
    PLAIN_SUFFIX,
    RAW_PREFIX,
    archive_file_name,
    archive_path,
    has_archive_suffix,
    size_mib,
)
from vesselflow.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from vesselflow.plans.workspace import shared_root

DEFAULT_YEARS = (2024, 2025)


def read_archive_csv(
    spark: SparkSession,
    paths: str | list[str],
    zone_root: str,
    infer: bool = False,
    schema=None,
) -> DataFrame:
    """Read CSV archive files (plain or .zst-compressed) with their header.

    Every column of the files is kept. Without infer or schema all values are
    text, which the cleaning casts itself; infer=True makes Spark infer types in
    an extra pass over the whole input. Files are matched to the header by name:
    a file whose header differs from the schema fails the read instead of
    silently swapping columns. file_path is the file's path relative to zone_root.
    """
    reader = spark.read.option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(paths)
    return df.select(relative_path(F.col("_metadata.file_path"), uri_path(spark, zone_root)).alias("file_path"), *df.columns)


def relative_path(full_path: Column, zone_root: str) -> Column:
    """A file URI made relative to the zone root ('file:/x/raw/..' -> 'raw/..').

    Spark reports file:/x for a local file:///x root, so only the path part of
    the root is matched; a substring search, not a regex, as it runs per line.
    """
    root = zone_root.rstrip("/")
    root_path = (root.split(":", 1)[1] if ":" in root else root).lstrip("/") + "/"
    start = F.instr(full_path, root_path)
    return F.when(start > 0, full_path.substr(start + len(root_path), F.length(full_path))).otherwise(full_path)


def year_folder_glob(zone_root: str, years: Iterable[int] = DEFAULT_YEARS) -> str:
    """Glob for all archive files of the given year folders, both forms."""
    folders = ",".join(str(y) for y in years)
    return f"{zone_root.rstrip('/')}/{RAW_PREFIX}{{{folders}}}/*.csv*"


def in_year_folders(lines: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Lines of files in the raw/<year>/ folders of the chosen years, whatever the
    suffix. The folder decides, not the date in the file name; a year without
    files adds nothing. The prefix test is pushed into the Parquet scan."""
    cond = F.lit(False)
    for y in years:
        cond = cond | F.col("file_path").startswith(f"{RAW_PREFIX}{int(y)}/")
    return lines.where(cond)


def compressed_only(lines: DataFrame) -> DataFrame:
    """Lines of .csv.zst files only (case-sensitive suffix), in any folder."""
    return lines.where(has_archive_suffix(F.col("file_path")))


def prefer_plain_files(lines: DataFrame, max_broadcast_files: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every archived day once: drop the lines of a .csv.zst file when lines of the
    same path without '.zst' are present. Other lines, repeats included, stay.

    The set of plain file paths is small (one per day), so after a size check it
    is broadcast and the lines are filtered by an anti join without a shuffle.
    Lines that are not compressed get a key no path can equal, one per file,
    so that in a shuffled join (past the broadcast limit) they spread over the
    partitions by file instead of all meeting in the partition of a NULL key.
    """
    path = F.col("file_path")
    plain_files = lines.select(path.alias("plain_path")).where(path.endswith(PLAIN_SUFFIX)).distinct()
    shared_root(lines.sparkSession)
    plain_files = broadcast_if_small(plain_files.checkpoint(), max_broadcast_files)
    sibling = F.when(path.endswith(ARCHIVE_SUFFIX), F.regexp_replace(path, r"\.zst$", "")).otherwise(
        F.concat(F.lit("\u0000"), path)
    )
    return (
        lines.withColumn("_sibling", sibling)
        .join(plain_files, F.col("_sibling") == F.col("plain_path"), "left_anti")
        .drop("_sibling")
    )


def choose_day_files(listing: list[tuple[str, int, int]]) -> list[str]:
    """From a file listing (path, length, ...), the archive files to read so that
    each day is read once: a .csv.zst file is skipped when the plain .csv of the
    same folder and name is listed with content. Deciding on the listing means
    the skipped copy is never decompressed. Zero-byte files hold no lines and
    other names are not archives; neither is read."""
    plain = {path for path, length, *_ in listing if path.endswith(PLAIN_SUFFIX) and length > 0}
    chosen = []
    for path, length, *_ in listing:
        if length == 0:
            continue  # no lines to read
        if path.endswith(PLAIN_SUFFIX):
            chosen.append(path)
        elif path.endswith(ARCHIVE_SUFFIX) and path[: -len(".zst")] not in plain:
            chosen.append(path)
    return sorted(chosen)


def archive_manifest(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day of [start, end]: (date, year, file_name, path) of the day's
    compressed archive. The year folder is always the day's own year."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        archive_file_name(F.col("date")).alias("file_name"),
        archive_path(F.col("date")).alias("path"),
    )


def file_status(length: Column) -> Column:
    """'missing' when the file is not listed, 'empty' at zero bytes, else 'ok'."""
    return F.when(length.isNull(), "missing").when(length == 0, "empty").otherwise("ok")


def audit_archives(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Check each manifest path against the raw-zone listing (path, length).

    Adds status ('missing', 'empty' or 'ok'), size_bytes (NULL when missing) and
    size_mib. Only the exact path counts: a file of the same day in another year
    folder or in another form does not. The listing is metadata, one row per file.
    """
    files = listing.select(F.col("path").alias("_listed_path"), F.col("length").alias("size_bytes"))
    joined = manifest.join(files, manifest["path"] == files["_listed_path"], "left")
    return joined.drop("_listed_path").select(
        *manifest.columns,
        file_status(F.col("size_bytes")).alias("status"),
        F.col("size_bytes"),
        size_mib(F.col("size_bytes")).alias("size_mib"),
    )


def audit_listing(listing: DataFrame) -> DataFrame:
    """Classify every listed file; the first failure wins: 'empty' at zero bytes,
    then 'bad_format' when the name does not end with .csv.zst, else 'ok'. The
    contents are never opened."""
    length = F.col("length")
    status = (
        F.when(length == 0, "empty")
        .when(~has_archive_suffix(F.col("path")), "bad_format")
        .otherwise("ok")
    )
    return listing.select(
        F.col("path"),
        status.alias("status"),
        length.alias("size_bytes"),
        size_mib(length).alias("size_mib"),
    )


def zone_files(spark: SparkSession, zone_root: str, years: Iterable[int] | None = None) -> list[tuple[str, int, int]]:
    """(path relative to the zone root, length, modification time in ms) of the files of a
    zone; with years, only those year folders are listed."""
    if years is None:
        return list_files(spark, zone_root)
    folders = [f"{RAW_PREFIX}{int(year)}/" for year in sorted(set(years))]
    return [(folder + path, *rest) for folder in folders for path, *rest in list_files(spark, f"{zone_root.rstrip('/')}/{folder}")]


def list_zone(spark: SparkSession, zone_root: str, years: Iterable[int] | None = None) -> DataFrame:
    """The raw-zone listing as (path, length, modification_time), paths relative to
    the zone root, every file included: zero-byte files, markers such as _SUCCESS
    and checksum files too, since the audit must see them. Contents are not read.
    The listing comes from the file system's metadata (one entry per file); with years,
    only those year folders are listed."""
    rows = [(path, length, _millis_to_time(mtime)) for path, length, mtime in zone_files(spark, zone_root, years)]
    return spark.createDataFrame(rows, "path STRING, length BIGINT, modification_time TIMESTAMP")


def _millis_to_time(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000.0, tz=dt.timezone.utc)
