"""Shared test helpers: DuckDB checks and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from sluice.plans.checks import check_sql

TABLES = (
    "tick_bars tick_feed sales_feed purchase_log click_log text_objects file_events "
    "person_dim person_updates digit_pixels digit_labels"
).split()


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def assert_matches_check(df, root: str, name: str):
    cols, expected = duck(root, check_sql(name))
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    want = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
