"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("apps", "app_descriptions_1", "app_descriptions_2",
          "app_descriptions_3", "app_descriptions_4", "case_reports",
          "vaccinations", "diner_orders", "menu_items", "memberships",
          "property_sales")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, con, sql, ordered: bool = False):
    """Equal column names, and equal rows as a multiset (or in order)."""
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    assert df.columns == expected_cols, (df.columns, expected_cols)
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = rows_of(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}"
            f" extra {list(extra.items())[:5]}")
