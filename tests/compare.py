"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("listings", "reviews", "import_files", "catalogue_pages", "timing_samples")


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        return None if math.isnan(value) else value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _split(row):
    """Separate a row into its exact part and its floating-point part."""
    exact, approx = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            approx.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(approx)


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
               for x, y in zip(a, b))


def assert_same(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    assert_same_rows([tuple(r[c] for c in cols) for r in df.collect()], expected)


def assert_same_dataframes(got, want):
    """Two DataFrames hold the same multiset of rows (floats compared with a tolerance)."""
    assert sorted(got.columns) == sorted(want.columns), (got.columns, want.columns)
    cols = want.columns
    assert_same_rows([tuple(r[c] for c in cols) for r in got.collect()], [tuple(r) for r in want.select(*cols).collect()])


def assert_same_rows(got_rows, want_rows):
    got = [tuple(norm(v) for v in r) for r in got_rows]
    want = [tuple(norm(v) for v in r) for r in want_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    groups = {}
    for side, rows in ((0, got), (1, want)):
        for r in rows:
            exact, approx = _split(r)
            groups.setdefault(exact, ([], []))[side].append(approx)
    for exact, (g, w) in groups.items():
        assert len(g) == len(w), f"row {exact}: {len(g)} got, {len(w)} expected"
        key = lambda t: tuple((v is None, v or 0.0) for v in t)
        for a, b in zip(sorted(g, key=key), sorted(w, key=key)):
            assert _close(a, b), f"row {exact}: {a} != {b}"
