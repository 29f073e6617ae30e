"""CSV and zstd archive scans, the raw-zone audit, and day landing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
import zstandard
from pyspark.sql import functions as F

from vesselflow.plans import archive_load
from vesselflow.plans.batch_cleaning import run_batch_cleaning_csv
from vesselflow.sources import archives
from vesselflow.sources.tables import read_table

HEADER = "mmsi,base_date_time,longitude,latitude,sog,cog,heading,vessel_name\n"


def write_zone(root: str, files: dict[str, str]) -> None:
    """Write archive files; names ending in .zst are zstd-compressed, and empty
    text gives a zero-byte file."""
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = text.encode("utf-8")
        if rel.endswith(".zst") and data:
            data = zstandard.ZstdCompressor().compress(data)
        with open(path, "wb") as fh:
            fh.write(data)


# Archive text made up for the test.
DAY1 = HEADER + "200000001,2024-01-01 00:00:00,10,20,5,90,90,ALPHA\n200000002,2024-01-01 00:01:00,abc,20,,,,BETA\n"
DAY2 = HEADER + "200000003,2024-01-02 00:00:00,11,21,1,1,1,GAMMA\n200000003,2024-01-02 00:00:00,11,21,1,1,1,GAMMA\n"
DAY3 = HEADER + "200000004,2025-03-01 00:00:00,12,22,2,2,2,DELTA\n"


def test_csv_and_zstd_scans(spark, work_dir):
    write_zone(work_dir, {
        "raw/2024/ais-2024-01-01.csv": DAY1,
        "raw/2024/ais-2024-01-01.csv.zst": DAY1,
        "raw/2024/ais-2024-01-02.csv.zst": DAY2,
        "raw/2025/ais-2025-03-01.csv.zst": DAY3,
        "raw/2023/ais-2023-12-31.csv.zst": DAY3,
    })
    lines = archives.read_archive_csv(spark, archives.year_folder_glob(work_dir, (2024, 2025, 2026)), work_dir)
    assert lines.columns[0] == "file_path" and "vessel_name" in lines.columns
    assert dict(lines.dtypes)["mmsi"] == "string"
    paths = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    assert paths == [
        "raw/2024/ais-2024-01-01.csv", "raw/2024/ais-2024-01-01.csv.zst",
        "raw/2024/ais-2024-01-02.csv.zst", "raw/2025/ais-2025-03-01.csv.zst",
    ]
    assert lines.count() == 7
    once = archives.prefer_plain_files(lines)
    assert once.count() == 5
    assert once.where(F.col("file_path") == "raw/2024/ais-2024-01-01.csv.zst").count() == 0
    assert archives.compressed_only(lines).count() == 5


def test_reordered_header_fails_the_scan(spark, work_dir):
    write_zone(work_dir, {
        "raw/2024/ais-2024-01-01.csv": DAY1,
        "raw/2024/ais-2024-01-02.csv": "base_date_time,mmsi,longitude,latitude,sog,cog,heading,vessel_name\n2024-01-02 00:00:00,1,1,1,1,1,1,X\n",
    })
    with pytest.raises(Exception):
        archives.read_archive_csv(spark, archives.year_folder_glob(work_dir, (2024,)), work_dir).collect()


def test_batch_job_on_csv_files_replaces_output(spark, work_dir):
    write_zone(work_dir, {
        "raw/2024/ais-2024-01-01.csv": DAY1,
        "raw/2024/ais-2024-01-01.csv.zst": DAY1,
        "raw/2024/ais-2024-01-02.csv.zst": DAY2,
        "raw/2025/ais-2025-03-01.csv.zst": DAY3,
    })
    out = os.path.join(work_dir, "processed")
    report = run_batch_cleaning_csv(spark, work_dir, out)
    assert (report.input_records, report.clean_records, report.removed_records) == (5, 4, 1)
    assert read_table(spark, out).count() == 4
    report = run_batch_cleaning_csv(spark, work_dir, out, years=(2025,))
    assert (report.input_records, report.clean_records) == (1, 1)
    table = read_table(spark, out)
    assert table.count() == 1 and table.first().mmsi == 200000004


def test_infer_matches_typed_columns(spark, work_dir):
    write_zone(work_dir, {"raw/2024/ais-2024-01-02.csv.zst": DAY2})
    lines = archives.read_archive_csv(spark, archives.year_folder_glob(work_dir, (2024,)), work_dir, infer=True)
    types = dict(lines.dtypes)
    assert types["mmsi"] == "int" and types["longitude"] == "int" and types["vessel_name"] == "string"
    from vesselflow.operators.inference import infer_text_types

    text = archives.read_archive_csv(spark, archives.year_folder_glob(work_dir, (2024,)), work_dir)
    inferred = {r.column_name: r.inferred_type for r in infer_text_types(text, ["mmsi", "longitude", "base_date_time", "vessel_name"]).collect()}
    assert inferred == {"mmsi": "int", "longitude": "int", "base_date_time": "timestamp", "vessel_name": "string"}


def test_manifest_and_audit(spark):
    manifest = archives.archive_manifest(spark, "2024-12-30", "2025-01-02")
    rows = manifest.collect()
    assert [r.path for r in rows] == [
        "raw/2024/ais-2024-12-30.csv.zst", "raw/2024/ais-2024-12-31.csv.zst",
        "raw/2025/ais-2025-01-01.csv.zst", "raw/2025/ais-2025-01-02.csv.zst",
    ]
    listing = spark.createDataFrame(
        [
            ("raw/2024/ais-2024-12-30.csv.zst", 3 * 1048576 + 5243, dt.datetime(2025, 1, 1)),
            ("raw/2024/ais-2024-12-31.csv.zst", 0, dt.datetime(2025, 1, 1)),
            ("raw/2024/ais-2025-01-01.csv.zst", 10, dt.datetime(2025, 1, 1)),
            ("raw/2025/ais-2025-01-02.csv", 10, dt.datetime(2025, 1, 1)),
        ],
        "path string, length bigint, modification_time timestamp",
    )
    audit = {r.path: (r.status, r.size_bytes, r.size_mib) for r in archives.audit_archives(manifest, listing).collect()}
    assert audit["raw/2024/ais-2024-12-30.csv.zst"] == ("ok", 3 * 1048576 + 5243, 3.01)
    assert audit["raw/2024/ais-2024-12-31.csv.zst"] == ("empty", 0, 0.0)
    assert audit["raw/2025/ais-2025-01-01.csv.zst"] == ("missing", None, None)
    assert audit["raw/2025/ais-2025-01-02.csv.zst"][0] == "missing"
    files = {r.path: r.status for r in archives.audit_listing(listing).collect()}
    assert files["raw/2025/ais-2025-01-02.csv"] == "bad_format"
    assert files["raw/2024/ais-2024-12-31.csv.zst"] == "empty"


@pytest.mark.parametrize("size, mib", [(5242, 0.0), (5243, 0.01), (1048576 // 200, 0.0), (15728640 + 5243, 15.01), (1048576 * 7 // 8, 0.88)])
def test_size_rounds_half_up(spark, size, mib):
    from vesselflow.functions.archive_names import size_mib

    assert spark.range(1).select(size_mib(F.lit(size)).alias("m")).first().m == mib


def _requests(spark, rows):
    return spark.createDataFrame(rows, "run_id string, year int, date string, requested_at timestamp")


def _listing(spark, paths):
    return spark.createDataFrame([(p, n, dt.datetime(2025, 1, 1)) for p, n in paths], "path string, length bigint, modification_time timestamp")


def _lines(spark):
    rows = [
        ("raw/2024/ais-2024-01-01.csv.zst", "1"), ("raw/2024/ais-2024-01-01.csv.zst", "1"),
        ("raw/2024/ais-2024-01-02.csv.zst", "2"), ("raw/2025/ais-2025-02-01.csv.zst", "3"),
    ]
    return spark.createDataFrame(rows, "file_path string, mmsi string")


T0 = dt.datetime(2026, 1, 5)


def test_request_resolution(spark):
    req = _requests(spark, [
        ("a", 2025, "2024-01-02", T0), ("b", None, None, T0), ("c", 2025, None, T0),
        ("d", 2024, "01/02/2024", T0), ("e", 2024, " 2024-01-02 ", T0), ("f", 2024, "2024-02-30", T0),
    ])
    got = {r.run_id: (r.date, r.year, r.path) for r in archive_load.resolve_requests(req).collect()}
    assert got["a"] == (dt.date(2024, 1, 2), 2024, "raw/2024/ais-2024-01-02.csv.zst")
    assert got["b"] == (dt.date(2024, 1, 1), 2024, "raw/2024/ais-2024-01-01.csv.zst")
    assert got["c"] == (dt.date(2025, 1, 1), 2025, "raw/2025/ais-2025-01-01.csv.zst")
    for bad in "def":
        assert got[bad] == (None, None, None)


@pytest.mark.parametrize("policy, word", [("replace", "replaced"), ("skip", "skipped"), ("refuse", "refused")])
def test_landing_policies(spark, work_dir, policy, word):
    listing = _listing(spark, [
        ("raw/2024/ais-2024-01-01.csv.zst", 100), ("raw/2024/ais-2024-01-02.csv.zst", 100),
        ("raw/2025/ais-2025-02-01.csv.zst", 100), ("raw/2024/ais-2024-01-03.csv.zst", 0),
    ])
    target = os.path.join(work_dir, "raw_table")
    first = _requests(spark, [("r1", None, "2024-01-01", T0)])
    _, out = archive_load.run_landing(spark, first, listing, _lines(spark), target, policy)
    assert [r.outcome for r in out.collect()] == ["landed"]
    req = _requests(spark, [
        ("r2", None, "2024-01-02", T0 + dt.timedelta(hours=2)),
        ("r3", None, "2024-01-02", T0 + dt.timedelta(hours=1)),
        ("r4", None, "2024-01-01", T0 + dt.timedelta(hours=3)),
        ("r5", None, "2024-01-03", T0), ("r6", None, "2024-01-04", T0), ("r7", None, "bad", T0),
    ])
    _, out = archive_load.run_landing(spark, req, listing, _lines(spark), target, policy)
    outcomes = {r.run_id: r.outcome for r in out.collect()}
    assert outcomes == {"r2": word, "r3": "landed", "r4": word, "r5": "empty", "r6": "missing", "r7": "bad_date"}
    table = archive_load.landed_table(spark, target)
    per_day = {(r.year, r.date): r["count"] for r in table.groupBy("year", "date").count().collect()}
    assert per_day == {(2024, dt.date(2024, 1, 1)): 2, (2024, dt.date(2024, 1, 2)): 1}
    assert "year=2024" in os.listdir(target) and "date=2024-01-01" in os.listdir(os.path.join(target, "year=2024"))


def test_replace_touches_only_landed_days(spark, work_dir):
    listing = _listing(spark, [("raw/2024/ais-2024-01-01.csv.zst", 100), ("raw/2024/ais-2024-01-02.csv.zst", 100)])
    target = os.path.join(work_dir, "raw_table")
    archive_load.run_landing(spark, _requests(spark, [("a", None, "2024-01-01", T0), ("b", None, "2024-01-02", T0)]), listing, _lines(spark), target, "replace")
    changed = spark.createDataFrame([("raw/2024/ais-2024-01-01.csv.zst", "9")], "file_path string, mmsi string")
    _, out = archive_load.run_landing(spark, _requests(spark, [("c", None, "2024-01-01", T0)]), listing, changed, target, "replace")
    assert [r.outcome for r in out.collect()] == ["replaced"]
    table = archive_load.landed_table(spark, target)
    assert sorted((str(r.date), r.mmsi) for r in table.collect()) == [("2024-01-01", "9"), ("2024-01-02", "2")]


def test_listing_of_a_real_zone(spark, work_dir):
    write_zone(work_dir, {
        "raw/2024/ais-2024-01-01.csv.zst": DAY1,
        "raw/2024/ais-2024-01-02.csv.zst": "",
        "raw/2024/_SUCCESS": "",
        "raw/2024/ais-2024-01-03.CSV.ZST": DAY1,
        "raw/2025/ais-2025-01-01.csv": DAY3,
    })
    listing = archives.list_zone(spark, work_dir)
    got = {r.path: r.status for r in archives.audit_listing(listing).collect()}
    assert got == {
        "raw/2024/ais-2024-01-01.csv.zst": "ok",
        "raw/2024/ais-2024-01-02.csv.zst": "empty",
        "raw/2024/_SUCCESS": "empty",
        "raw/2024/ais-2024-01-03.CSV.ZST": "bad_format",
        "raw/2025/ais-2025-01-01.csv": "bad_format",
    }
    days = archives.audit_archives(archives.archive_manifest(spark, "2024-01-01", "2024-01-03"), listing)
    assert [r.status for r in days.orderBy("date").collect()] == ["ok", "empty", "missing"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plain_preference_same_with_and_without_broadcast(spark, tables_root, scale):
    from tests.oracle import canonical
    from vesselflow.plans.archive_queries import archive_lines

    lines = archive_lines(spark, os.path.join(tables_root, scale))
    broadcast = archives.prefer_plain_files(lines)
    shuffled = archives.prefer_plain_files(lines, max_broadcast_files=0)
    assert canonical(broadcast.collect()) == canonical(shuffled.collect())


def test_truncated_archive_passes_audit_and_fails_scan(spark, work_dir):
    write_zone(work_dir, {"raw/2024/ais-2024-01-01.csv.zst": DAY1 * 50})
    path = os.path.join(work_dir, "raw/2024/ais-2024-01-01.csv.zst")
    with open(path, "rb") as fh:
        data = fh.read()
    with open(path, "wb") as fh:
        fh.write(data[: len(data) // 2])  # cut off, as by an interrupted copy
    listing = archives.list_zone(spark, work_dir)
    assert [r.status for r in archives.audit_listing(listing).collect()] == ["ok"]
    with pytest.raises(Exception):
        archives.read_archive_csv(spark, path, work_dir).collect()


def test_choose_day_files_from_listing():
    listing = [
        ("raw/2024/ais-2024-01-01.csv", 10, 0), ("raw/2024/ais-2024-01-01.csv.zst", 8, 0),
        ("raw/2024/ais-2024-01-02.csv", 0, 0), ("raw/2024/ais-2024-01-02.csv.zst", 8, 0),
        ("raw/2024/ais-2024-01-03.csv.zst", 8, 0), ("raw/2024/_SUCCESS", 0, 0), ("raw/2024/notes.txt", 3, 0),
    ]
    assert archives.choose_day_files(listing) == [
        "raw/2024/ais-2024-01-01.csv",
        "raw/2024/ais-2024-01-02.csv.zst",
        "raw/2024/ais-2024-01-03.csv.zst",
    ]


def test_replaced_day_without_lines_is_emptied(spark, work_dir):
    listing = _listing(spark, [("raw/2024/ais-2024-01-01.csv.zst", 100), ("raw/2024/ais-2024-01-02.csv.zst", 100)])
    target = os.path.join(work_dir, "raw_table")
    both = _requests(spark, [("a", None, "2024-01-01", T0), ("b", None, "2024-01-02", T0)])
    archive_load.run_landing(spark, both, listing, _lines(spark), target)
    without = _lines(spark).where("mmsi = '2'")
    archive_load.run_landing(spark, both, listing, without, target)
    assert [str(r.date) for r in archive_load.landed_table(spark, target).collect()] == ["2024-01-02"]
    archive_load.run_landing(spark, both, listing, without.limit(0), target)
    assert archive_load.landed_table(spark, target).count() == 0


def test_day_of_an_interrupted_run_is_landed_again(spark, work_dir):
    listing = _listing(spark, [("raw/2024/ais-2024-01-01.csv.zst", 100)])
    target, request = os.path.join(work_dir, "raw_table"), _requests(spark, [("a", None, "2024-01-01", T0)])

    # A fault made up for the test: writing fails after the run was noted.
    broken = _lines(spark).withColumn("mmsi", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        archive_load.run_landing(spark, request, listing, broken, target, "skip")
    half = os.path.join(target, "year=2024", "date=2024-01-01")
    spark.createDataFrame([("half",)], "mmsi string").write.mode("overwrite").parquet(half)

    for outcome in ("landed", "skipped"):
        _, out = archive_load.run_landing(spark, request, listing, _lines(spark), target, "skip")
        assert [r.outcome for r in out.collect()] == [outcome]
        assert [r.mmsi for r in archive_load.landed_table(spark, target).collect()] == ["1", "1"]
