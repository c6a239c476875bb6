"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        text = v.isoformat()[:19]
        return text[:-9] if text.endswith("T00:00:00") else text
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        row = []
        for v in rec:
            row.append(_norm(v))
        out.append(tuple(row))
    def key(r):
        return tuple(
            (x is None, "n" if isinstance(x, (int, float)) and not isinstance(x, bool) else str(type(x)),
             x if x is not None else 0)
            for x in r
        )

    return sorted(out, key=key)


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 0.011):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, got.columns), rows_of(expected, expected.columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            num = (int, float)
            if isinstance(x, num) and isinstance(y, num) and not isinstance(x, bool) and (isinstance(x, float) or isinstance(y, float)):
                assert abs(x - y) <= float_tol, (ra, rb)
            else:
                assert x == y, (ra, rb)
