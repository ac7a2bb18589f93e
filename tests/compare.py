"""Helpers comparing Spark results with DuckDB oracle SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

VIEWS = (
    "customers",
    "products",
    "promotions",
    "transactions",
    "return_products",
    "landing_lines",
    "source_schemas",
    "product_prices",
    "promotion_periods",
    "return_quantities",
)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for v in VIEWS:
        path = os.path.join(root, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def as_bag(rows, places=6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_bag(spark_df, root: str, sql: str, places: int = 6, ordered: bool = False):
    cols, expected = duck_rows(root, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        g = [tuple(_norm(v, places) for v in r) for r in got]
        e = [tuple(_norm(v, places) for v in r) for r in expected]
        assert g == e
        return
    gb, eb = as_bag(got, places), as_bag(expected, places)
    if gb != eb:
        missing = list((eb - gb).items())[:5]
        extra = list((gb - eb).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
