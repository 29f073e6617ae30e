"""Naming and sizing of daily archive files in the raw zone.

A day d is archived as raw/<year of d>/ais-<d>.csv.zst, relative to the zone root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vesselflow.schemas import DATE_PATTERN

ARCHIVE_SUFFIX = ".csv.zst"
PLAIN_SUFFIX = ".csv"
RAW_PREFIX = "raw/"
BYTES_PER_MIB = 1048576


def archive_file_name(day: Column) -> Column:
    """ais-<yyyy-MM-dd>.csv.zst for a DATE column."""
    return F.concat(F.lit("ais-"), F.date_format(day, DATE_PATTERN), F.lit(ARCHIVE_SUFFIX))


def archive_path(day: Column) -> Column:
    """raw/<year>/ais-<day>.csv.zst: the year folder is always the day's own year."""
    return F.concat(F.lit(RAW_PREFIX), F.year(day).cast("string"), F.lit("/"), archive_file_name(day))


def has_archive_suffix(path: Column) -> Column:
    """The name ends with .csv.zst (case-sensitive)."""
    return path.endswith(ARCHIVE_SUFFIX)


def size_mib(size_bytes: Column) -> Column:
    """Bytes as MiB rounded half up to two decimals.

    Rounding is done on whole hundredths of a MiB in integer arithmetic, so a
    size exactly halfway between two hundredths always rounds up.
    """
    scaled = size_bytes.cast("bigint") * 100 + BYTES_PER_MIB // 2
    hundredths = ((scaled - F.pmod(scaled, F.lit(BYTES_PER_MIB))) / BYTES_PER_MIB).cast("bigint")
    return hundredths / F.lit(100.0)
