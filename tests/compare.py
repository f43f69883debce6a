"""Row comparison between a Spark result and reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """Bring Spark and DuckDB values to one comparable form."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def assert_same_rows(df, sql: str, root: str, ordered: bool = False):
    cols, expected = duck_rows(sql, root)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    g = [tuple(norm(v) for v in r) for r in got]
    e = [tuple(norm(v) for v in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=repr), sorted(e, key=repr)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs duckdb {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
