"""Compare a Spark result with a DuckDB reference query over the same Parquet sources."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCES = ["business", "review", "reviewer", "tip", "checkin", "friend", "elite", "calendar"]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, sql: str, folder: str, sort_key=None, surrogate=None):
    """Same columns and the same multiset of rows; with ``sort_key`` (a
    function of a row tuple) the Spark rows must also come in that order.
    ``surrogate`` names a column of ids that must be unique but may have any value."""
    if surrogate:
        ids = [r[0] for r in df.select(surrogate).collect()]
        assert None not in ids and len(set(ids)) == len(ids)
        df = df.drop(surrogate)
    cols, expected = duckdb_rows(sql, folder)
    got_rows = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    g, e = normalize(got_rows), normalize(expected)
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    if sort_key is not None:
        keys = [sort_key(tuple(r)) for r in got_rows]
        assert keys == sorted(keys), "rows are not in report order"


def nulls_first(v):
    return (v is not None, v if v is not None else 0)


def desc_count_then_name(row):
    return (-row[1], row[0])


def year_month(row):
    return (nulls_first(row[0]), nulls_first(row[1]))
