"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trips", "rider_registry", "stations", "trip_feed")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if hasattr(v, "item"):
        v = v.item()
    return (3, str(v))


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str, float_tol: float = 1e-9):
    """The Spark rows and the SQL rows are equal as multisets, columns by position."""
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    got = rows_of_spark(df)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    def key(row):
        return tuple(_norm(v) for v in row)

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert a == b, (g, e)
