"""Run expected-result SQL in DuckDB over the extracts and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{source_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, source_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = _coarse_sorted(got), _coarse_sorted(expected)
        assert len(a) == len(b), (len(a), len(b))
        for x, y in zip(a, b):
            assert _close(x, y), (x, y)


def _coarse(v):
    if isinstance(v, float) and not math.isnan(v):
        return ("n", float(f"{v:.4g}"))
    return _norm(v)


def _coarse_sorted(rows):
    return [tuple(_norm(v) for v in r) for r in sorted(rows, key=lambda r: repr(tuple(_coarse(v) for v in r)))]


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "n":
            if not math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif a != b:
            return False
    return True
