"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _close(a, b):
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if k == "n" else v) for k, v in row)


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    """Same column names, same rows (as a multiset, or in order), doubles to 1e-9."""
    got_cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, exp_raw = duckdb_rows(tables_dir, sql)
    exp = [tuple(_norm(v) for v in r) for r in exp_raw]
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {i}: {g} != {e}"


def assert_same_multiset(got_rows, expected_rows):
    """Same rows as a multiset, doubles to 1e-9."""
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
