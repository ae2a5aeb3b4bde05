"""Compare a Spark DataFrame with a DuckDB reference query over the same landing tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

LANDING = ("biz_raw", "member_raw", "review_raw", "county_income_raw", "zip_county_raw",
           "label_lines", "content_lines", "lemma_lines")


def data_root(scale: str) -> str:
    """Folder of one scale's landing tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(df, root: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark result equals the DuckDB query: columns, rows, values (order-free)."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalised(df.collect(), digits)
    want = normalised(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
