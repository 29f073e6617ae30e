"""The command-line jobs, run against the test session on a small raw zone."""

from __future__ import annotations

import os

from tests.test_archives import DAY1, DAY2, DAY3, write_zone
from vesselflow.__main__ import build_parser, run
from vesselflow.sources.tables import read_table


def test_batch_clean_and_land(spark, work_dir, capsys):
    write_zone(work_dir, {
        "raw/2024/ais-2024-01-01.csv": DAY1,
        "raw/2024/ais-2024-01-01.csv.zst": DAY1,
        "raw/2024/ais-2024-01-02.csv.zst": DAY2,
        "raw/2025/ais-2025-03-01.csv.zst": DAY3,
    })
    out = os.path.join(work_dir, "processed")
    assert run(build_parser().parse_args(["batch-clean", "--zone", work_dir, "--output", out]), spark) == 0
    printed = capsys.readouterr().out
    assert "Input records: 5" in printed and "Removed records: 1" in printed
    assert read_table(spark, out).count() == 4

    target = os.path.join(work_dir, "raw_table")
    args = ["land-days", "--zone", work_dir, "--target", target, "--days", "2024-01-02", "2025-03-01", "2024-01-05", "2024-01-02"]
    assert run(build_parser().parse_args(args), spark) == 0
    table = read_table(spark, target)
    assert table.count() == 3
    printed = capsys.readouterr().out
    assert "missing" in printed and "replaced" in printed


def test_audit_days(spark, work_dir, capsys):
    write_zone(work_dir, {"raw/2024/ais-2024-01-01.csv.zst": DAY1, "raw/2024/ais-2024-01-02.csv.zst": ""})
    args = build_parser().parse_args(["audit-days", "--zone", work_dir, "--start", "2024-01-01", "--end", "2024-01-03"])
    assert run(args, spark) == 0
    printed = capsys.readouterr().out
    assert printed.count("ok") >= 1 and "empty" in printed and "missing" in printed


def test_recommended_settings_fill_only_unset_keys(spark):
    from vesselflow.config import RECOMMENDED_CONF, session

    same = session("vesselflow-test")
    assert same is spark
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == RECOMMENDED_CONF[
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    ]
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_replay_day_shows_events_in_line_order(spark, work_dir, capsys):
    # Archive text made up for the test: 12 lines, the third without any position key.
    rows = [f"2000000{i:02d},2024-01-01 00:00:{i:02d},1.5,2.5,,,,V{i}" for i in range(12)]
    rows[2] = ",2024-01-01 00:00:02,,,3,,,EMPTY"
    write_zone(work_dir, {"raw/2024/ais-2024-01-01.csv.zst": DAY1.splitlines()[0] + "\n" + "\n".join(rows) + "\n"})
    args = build_parser().parse_args(["replay-day", "--zone", work_dir, "--day", "2024-01-01", "--max-lines", "10"])
    assert run(args, spark) == 0
    printed = capsys.readouterr().out
    seqs = [int(line.split("|")[1]) for line in printed.splitlines() if line.startswith("|") and line.split("|")[1].strip().isdigit()]
    assert seqs == [1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert "200000003" in printed and "200000010" not in printed


def test_zone_with_a_space_or_a_relative_name_lands(spark, work_dir, capsys):
    zone = os.path.join(work_dir, "my zone")
    write_zone(zone, {"raw/2024/ais-2024-01-02.csv.zst": DAY2})
    for name, root in (("a", zone), ("b", os.path.relpath(zone))):
        target = os.path.join(work_dir, name)
        assert run(build_parser().parse_args(["land-days", "--zone", root, "--target", target, "--days", "2024-01-02"]), spark) == 0
        assert read_table(spark, target).count() == 2


def test_every_requested_day_is_shown(spark, work_dir, capsys):
    days = [f"2024-03-{day:02d}" for day in range(1, 26)]
    args = ["land-days", "--zone", work_dir, "--target", os.path.join(work_dir, "table"), "--days", *days]
    assert run(build_parser().parse_args(args), spark) == 0
    assert capsys.readouterr().out.count("missing") == 25


def test_latest_shows_as_many_records_as_asked_for(spark, work_dir, capsys):
    from vesselflow.schemas import ACCEPTED_COLUMNS

    rows = spark.range(60).selectExpr(*[f"{'id' if c == 'offset' else 'NULL'} AS `{c}`" for c in ACCEPTED_COLUMNS])
    rows.selectExpr(*[f"CAST(`{c}` AS long) AS `{c}`" for c in ACCEPTED_COLUMNS]).write.parquet(f"{work_dir}/accepted")
    assert run(build_parser().parse_args(["latest", "--accepted", f"{work_dir}/accepted", "-n", "50"]), spark) == 0
    assert capsys.readouterr().out.count("|NULL|") >= 50
