"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, tables_dir: str, sql: str, tables: list[str]) -> None:
    """The Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql, tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got, want = ([tuple(_norm(v) for v in r) for r in rows] for rows in (df.collect(), expected))
    exact_got, exact_want = (Counter(tuple(v for v in r if not isinstance(v, float)) for r in rows) for rows in (got, want))
    missing = exact_want - exact_got
    extra = exact_got - exact_want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    def order(row):
        return [str(v) for v in row if not isinstance(v, float)], [v for v in row if isinstance(v, float)]

    # Rows agree but for their floating-point numbers, which are compared in a fixed order.
    for a, b in zip(sorted(got, key=order), sorted(want, key=order)):
        assert all(x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b) if isinstance(x, float)), (a, b)
