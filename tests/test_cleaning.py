"""Casts, cleaning rules and their counts on small hand-built archive lines."""

from __future__ import annotations

import math
import os

import pytest

from vesselflow.operators import cleaning
from vesselflow.plans import archive_queries, cleaning_queries
from vesselflow.schemas import ARCHIVE_COLUMNS, ARCHIVE_TEXT_SCHEMA

BASE = {
    "file_path": "raw/2024/ais-2024-01-01.csv.zst",
    "mmsi": "200000001",
    "base_date_time": "2024-01-01 00:00:00",
    "longitude": "10",
    "latitude": "20",
    "sog": "5",
    "cog": "90",
    "heading": "90",
}


def lines(spark, *changes):
    rows = []
    for change in changes:
        row = dict(BASE, **change)
        rows.append(tuple(row.get(c) for c in ARCHIVE_COLUMNS))
    return spark.createDataFrame(rows, ARCHIVE_TEXT_SCHEMA)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("007", 7),
        ("12.7", 12),
        (" 5 ", 5),
        ("-12.7", -12),
        (".5", 0),
        ("0", 0),
        ("-1", -1),
        ("200000001.0", 200000001),
        ("abc", None),
        ("NaN", None),
        ("1e5", None),
        ("99999999999999999999", None),
        ("9223372036854775807", 9223372036854775807),
        ("", None),
        (None, None),
    ],
)
def test_id_cast(spark, text, expected):
    out = cleaning.cast_positions(lines(spark, {"mmsi": text})).first()
    assert out["mmsi"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("10", 10.0),
        ("-0.25", -0.25),
        ("1e2", 100.0),
        ("1.5E-3", 0.0015),
        (".5", 0.5),
        ("NaN", "nan"),
        ("nan", "nan"),
        ("Infinity", math.inf),
        ("-INFINITY", -math.inf),
        ("abc", None),
        (" 10 ", None),
        ("1.5d", None),
        ("", None),
        (None, None),
    ],
)
def test_double_cast(spark, text, expected):
    value = cleaning.cast_positions(lines(spark, {"sog": text})).first()["sog"]
    if expected == "nan":
        assert value is not None and math.isnan(value)
    else:
        assert value == expected


# Rows kept and dropped when one field of a valid line changes.
KEPT = [
    {"mmsi": "0"}, {"mmsi": "-1"}, {"mmsi": "007"}, {"mmsi": "12.7"},
    {"latitude": "-90"}, {"latitude": "90"}, {"longitude": "-180"}, {"longitude": "180"},
    {"sog": None}, {"sog": "abc"}, {"sog": "0"}, {"sog": "9999"}, {"sog": "NaN"}, {"sog": "Infinity"},
    {"cog": None}, {"cog": "abc"}, {"cog": "0"}, {"cog": "360"},
    {"heading": None}, {"heading": "abc"}, {"heading": "-1"}, {"heading": "511"},
    {"base_date_time": "not available"}, {"vessel_name": "Ünïcode  "},
]
DROPPED = [
    {"mmsi": None}, {"mmsi": "abc"}, {"mmsi": "NaN"}, {"mmsi": "99999999999999999999"},
    {"latitude": None}, {"latitude": "abc"}, {"latitude": "-90.01"}, {"latitude": "90.01"}, {"latitude": "NaN"},
    {"longitude": None}, {"longitude": "abc"}, {"longitude": "-180.01"}, {"longitude": "180.01"}, {"longitude": "NaN"},
    {"sog": "-0.1"}, {"sog": "-Infinity"},
    {"cog": "-0.1"}, {"cog": "360.1"}, {"cog": "NaN"},
]


@pytest.mark.parametrize("change", KEPT)
def test_kept(spark, change):
    assert cleaning.clean_positions(lines(spark, change)).count() == 1


@pytest.mark.parametrize("change", DROPPED)
def test_dropped(spark, change):
    assert cleaning.clean_positions(lines(spark, change)).count() == 0


def test_clean_keeps_every_column_and_repeats(spark):
    df = lines(spark, {}, {}, {"vessel_name": " Mixed Case "})
    out = cleaning.clean_positions(df)
    assert out.columns == ARCHIVE_COLUMNS
    assert out.count() == 3
    assert out.where("vessel_name = ' Mixed Case '").count() == 1
    assert dict(out.dtypes)["mmsi"] == "bigint"
    assert dict(out.dtypes)["base_date_time"] == "string"


def test_flags_and_counts_agree(spark):
    df = lines(spark, *(KEPT + DROPPED))
    flags = cleaning.rule_flags(cleaning.cast_positions(df))
    assert flags.where("keep").count() == len(KEPT)
    counts = cleaning.cleaning_counts(df).first()
    assert (counts.input_records, counts.clean_records, counts.removed_records) == (
        len(KEPT) + len(DROPPED), len(KEPT), len(DROPPED),
    )
    report = dict(cleaning.rule_failure_counts(df).collect())
    assert report["input"] == len(KEPT) + len(DROPPED)
    assert report["clean"] == len(KEPT)
    assert report["removed"] == len(DROPPED)
    assert report["negative_speed"] == 2
    assert report["course_range"] == 3
    assert report["latitude_range"] == 3
    assert report["missing_required"] == 8


def test_rule_failure_counts_has_eight_rules_in_order(spark):
    rules = [r.rule for r in cleaning.rule_failure_counts(lines(spark, {})).collect()]
    assert rules == [
        "input", "missing_required", "latitude_range", "longitude_range",
        "negative_speed", "course_range", "clean", "removed",
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_laws_on_tables(spark, tables_root, scale):
    root = os.path.join(tables_root, scale)
    lines_df = archive_queries.archive_lines(spark, root)
    clean = cleaning_queries.clean_positions(spark, root)
    cast = cleaning_queries.cast_positions(spark, root)
    assert cast.count() == lines_df.count()
    # Cleaning the clean rows again keeps them all.
    again = cleaning.clean_cast(clean)
    assert again.count() == clean.count()
    report = cleaning_queries.batch_clean_report(spark, root).first()
    assert report.input_records == report.clean_records + report.removed_records
    by_file = cleaning_queries.cleaning_report_by_file(spark, root)
    totals = by_file.groupBy().sum("input_records", "clean_records").first()
    assert totals[0] == lines_df.count()
    assert totals[1] == clean.count()


def test_cleaning_plan_is_narrow_and_jvm_only(spark, tables_root):
    root = os.path.join(tables_root, "sf0.001")
    plan = cleaning_queries.clean_positions(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_each_cast_is_evaluated_once(spark, tables_root):
    from pyspark.sql import functions as F

    root = os.path.join(tables_root, "sf0.001")
    clean = cleaning_queries.clean_positions(spark, root).where(F.col("file_path").startswith("raw/2024/"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    # One regex test per cast column (mmsi and five doubles), however many rules use them.
    assert plan.count("RLIKE(") == 6
    # A filter on a pass-through column still reaches the Parquet scan.
    assert "StringStartsWith(file_path,raw/2024/)" in plan


def test_batch_job_plan_never_shuffles_the_lines(spark, tables_root):
    import re

    from vesselflow.plans.batch_cleaning import select_batch_input

    root = os.path.join(tables_root, "sf0.001")
    df = cleaning.clean_positions(select_batch_input(archive_queries.archive_lines(spark, root)))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    # The set of plain file paths is stored before and broadcast.
    assert not re.findall(r"(?<!Broadcast)Exchange ", final)
    assert "BroadcastHashJoin" in final and "Python" not in final
