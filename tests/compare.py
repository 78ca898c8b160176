"""Compare a Spark result with a DuckDB statement over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(base: str, sql: str, columns: list[str]):
    con = duck(base)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    rows = rel.fetchall()
    out = []
    for r in rows:
        vals = []
        for i in idx:
            v = r[i]
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same(df, base: str, sql: str):
    columns = df.columns
    got = spark_rows(df)
    want = duck_rows(base, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark: {g}\nduck:  {w}\ncolumns: {columns}"
