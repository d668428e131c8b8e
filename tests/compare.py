"""Comparing Spark results with DuckDB results as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["feed_messages", "rating_lines", "point_lines", "sonar_lines", "specimens", "impressions",
          "digit_images", "sentences", "baskets"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(v):
    tag, x = v
    if tag == "f":
        return ("f", 0.0 if math.isnan(x) else round(x, 6))
    if tag == "l":
        return ("l", tuple(_key(e) for e in x))
    return (tag, repr(x))


def _close(a, b, tol):
    if a[0] != b[0] and {a[0], b[0]} == {"f", "v"}:
        a = ("f", float(a[1])) if a[1] is not None else a
        b = ("f", float(b[1])) if b[1] is not None else b
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, tol: float = 1e-9):
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: tuple(_key(x) for x in r))
    want.sort(key=lambda r: tuple(_key(x) for x in r))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
