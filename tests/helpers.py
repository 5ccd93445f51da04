"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        return (1, round(float(v), 6))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (5, str(v))


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(r[i]) for i in idx) for r in cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    assert got == want
