"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(norm(x) for x in v))
    return ("s", str(v))


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(norm(x) for x in r))
    return out


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = []
    for r in res.fetchall():
        rows.append(tuple(norm(x) for x in r))
    return cols, rows


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql, check_order=False):
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if check_order:
        assert got == expected
    else:
        g = sorted(got, key=_key)
        e = sorted(expected, key=_key)
        for a, b in zip(g, e):
            assert a == b, (a, b)
