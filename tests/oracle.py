"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file in ``root``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(df, con, sql: str, digits: int = 6):
    """Same columns (by position) and the same multiset of rows, floats rounded."""
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want = res.fetchall()
    names = [d[0] for d in res.description]
    assert list(df.columns) == names, (df.columns, names)
    g, w = bag(got, digits), bag(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; extra {extra}; missing {missing}")
