"""Batch cleaning of archive lines: casts, rule flags, the clean filter and its counts.

All steps are narrow (per-row) projections and filters, so cleaning itself never
shuffles; the reports aggregate with map-side partial counts, moving one row per
task (per file for the by-file report) rather than the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.parsing import text_to_double, text_to_id
from vesselflow.operators.evaluation import with_computed
from vesselflow.schemas import DOUBLE_COLUMNS, ID_COLUMN


def _casts(lines: DataFrame) -> dict:
    casts = {ID_COLUMN: text_to_id(ID_COLUMN)}
    casts.update({c: text_to_double(c) for c in DOUBLE_COLUMNS})
    return {k: v for k, v in casts.items() if k in lines.columns}


def cast_positions(lines: DataFrame) -> DataFrame:
    """Cast the numeric columns in place: mmsi to a long, the coordinates, speed,
    course and heading to doubles. Unreadable text becomes NULL; no row is dropped,
    other columns (base_date_time included) are unchanged."""
    return lines.withColumns(_casts(lines))


def cast_positions_once(lines: DataFrame) -> DataFrame:
    """cast_positions for plans that go on to filter on the cast values: each text
    value is parsed once per row, however many rules test it (see evaluation)."""
    return with_computed(lines, _casts(lines))


def rule_flags(positions: DataFrame) -> DataFrame:
    """Add one boolean per cleaning rule and keep (all rules pass) to cast positions."""
    flags = {name: rule() for name, rule in rules.RULES.items()}
    keep = F.col("has_required")
    for name in list(rules.RULES)[1:]:
        keep = keep & F.col(name)
    return positions.withColumns(flags).withColumn("keep", keep)


def clean_cast(positions: DataFrame) -> DataFrame:
    """Keep the usable rows of already cast positions."""
    return positions.where(rules.usable_position())


def clean_positions(lines: DataFrame) -> DataFrame:
    """Cast, then keep the usable position reports with all their columns.

    Required: mmsi, latitude and longitude. Ranges: latitude in [-90, 90],
    longitude in [-180, 180], speed not negative, course in [0, 360]; a missing
    speed or course passes. No check on heading, time or id length, and no
    deduplication. Cleaning the output again changes nothing.
    """
    return clean_cast(cast_positions_once(lines))


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """One row: input_records, clean_records and removed_records, in one pass."""
    positions = cast_positions(lines.select(ID_COLUMN, *DOUBLE_COLUMNS[:4]))
    counts = positions.agg(
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(rules.usable_position()).alias("clean_records"),
    )
    return counts.withColumn("removed_records", F.col("input_records") - F.col("clean_records"))


def cleaning_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per file_path: lines read, kept and removed. Files without lines have no row.

    The aggregation is partial on each task before the shuffle, so a file holding
    a large share of all lines costs no more than any other.
    """
    positions = cast_positions(lines.select("file_path", ID_COLUMN, *DOUBLE_COLUMNS[:4]))
    counts = positions.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(rules.usable_position()).alias("clean_records"),
    )
    return counts.withColumn("removed_records", F.col("input_records") - F.col("clean_records"))


# Rule-failure counters, in report order. A line can break several rules.
def _failure_counters() -> list:
    lat, lon, sog, cog = (F.col(c) for c in ("latitude", "longitude", "sog", "cog"))
    return [
        ("input", F.count(F.lit(1))),
        ("missing_required", F.count_if(~rules.has_required())),
        ("latitude_range", F.count_if(lat.isNotNull() & ~lat.between(rules.LAT_MIN, rules.LAT_MAX))),
        ("longitude_range", F.count_if(lon.isNotNull() & ~lon.between(rules.LON_MIN, rules.LON_MAX))),
        ("negative_speed", F.count_if(sog < 0)),
        ("course_range", F.count_if(cog.isNotNull() & ~cog.between(rules.COG_MIN, rules.COG_MAX))),
        ("clean", F.count_if(rules.usable_position())),
    ]


def rule_failure_counts(lines: DataFrame) -> DataFrame:
    """(rule, lines): input, each rule's failures, clean and removed, as eight rows.

    One global aggregate computes every counter in a single pass; the single result
    row is then unpivoted.
    """
    positions = cast_positions(lines.select(ID_COLUMN, *DOUBLE_COLUMNS[:4]))
    counters = _failure_counters()
    wide = positions.agg(*[expr.alias(name) for name, expr in counters])
    wide = wide.withColumn("removed", F.col("input") - F.col("clean"))
    names = [name for name, _ in counters] + ["removed"]
    stack = "stack({n}, {pairs}) AS (rule, lines)".format(
        n=len(names), pairs=", ".join(f"'{name}', `{name}`" for name in names)
    )
    return wide.selectExpr(stack)
