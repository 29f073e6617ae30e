"""The batch job on whole archive files held in a table, with a quarantine.

One pass over the files gives every line with its fields or its damage. The usable lines
become the clean table; every other one goes to the quarantine table, with its file, its
number and the reasons, so that nothing that was read is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.operators.cleaning import cast_positions_once
from vesselflow.plans.batch_cleaning import CleaningReport
from vesselflow.sinks import write_table
from vesselflow.sources.archive_contents import BAD_LINE, CONTENT_FIELDS, UNREADABLE_FILE, archive_content_records


@dataclass(frozen=True)
class ZoneReport(CleaningReport):
    """The counts of one run: lines read and kept, and what was damaged."""

    bad_lines: int
    unreadable_files: int


def with_reasons(records: DataFrame) -> DataFrame:
    """records with cast fields and `reasons`, in ascending order: the line's damage alone,
    or every cleaning rule that it breaks. Empty for usable lines."""
    positions = cast_positions_once(records)
    lat, lon, sog, cog = (F.col(c) for c in ("latitude", "longitude", "sog", "cog"))
    broken = {
        "course_range": cog.isNotNull() & ~cog.between(rules.COG_MIN, rules.COG_MAX),
        "latitude_range": lat.isNotNull() & ~lat.between(rules.LAT_MIN, rules.LAT_MAX),
        "longitude_range": lon.isNotNull() & ~lon.between(rules.LON_MIN, rules.LON_MAX),
        "missing_required": ~rules.has_required(),
        "negative_speed": F.coalesce(sog < 0, F.lit(False)),
    }
    rule_names = F.array_compact(F.array(*[F.when(test, name) for name, test in broken.items()]))
    return positions.withColumn("reasons", F.when(F.col("problem").isNotNull(), F.array("problem")).otherwise(rule_names))


def quarantined(records: DataFrame) -> DataFrame:
    """path, line_number, line and reasons of every line that the batch job can't use."""
    return with_reasons(records).where(F.size("reasons") > 0).select("path", "line_number", "line", "reasons")


def clean_zone(files: DataFrame, clean_path: str) -> ZoneReport:
    """Write the usable lines of all files as a table, replacing any earlier one."""
    seen, problem = Observation("zone"), F.col("problem")
    lines = with_reasons(archive_content_records(files, with_text=False)).observe(
        seen,
        F.count_if(~problem.eqNullSafe(UNREADABLE_FILE)).alias("input_records"),
        F.count_if(F.size("reasons") == 0).alias("clean_records"),
        F.count_if(problem == BAD_LINE).alias("bad_lines"),
        F.count_if(problem == UNREADABLE_FILE).alias("unreadable_files"),
    )
    write_table(lines.where(F.size("reasons") == 0).select("path", *CONTENT_FIELDS), clean_path)
    return ZoneReport(**{name: int(count) for name, count in seen.get.items()})


def quarantine_zone(files: DataFrame, quarantine_path: str) -> None:
    """Write what clean_zone leaves out as a table, replacing any earlier one."""
    write_table(quarantined(archive_content_records(files)), quarantine_path)
