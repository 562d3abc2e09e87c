"""Comparison helpers: Spark results against DuckDB expected-result SQL over the same Parquet tables."""
from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listen_log", "song_catalog", "log_lines", "song_files", "log_manifest")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def explained(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]
