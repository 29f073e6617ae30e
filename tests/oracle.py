"""Compare a Spark DataFrame with the result of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

PLANS_DIR = Path(__file__).resolve().parents[1] / "vesselflow" / "plans"


def oracle_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def oracle_names() -> list[str]:
    return sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def canonical(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def same_row(got: tuple, want: tuple) -> bool:
    """Equal values; sums of doubles may differ by the order they were added in."""
    return len(got) == len(want) and all(
        g == w or isinstance(g, float) and isinstance(w, float) and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-6)
        for g, w in zip(got, want)
    )


def assert_same(df, sql: str, tables_dir: str) -> None:
    names, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = canonical(df.collect())
    want = canonical(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert same_row(g, w), f"first differing row:\n spark {g}\n sql   {w}"
