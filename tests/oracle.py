"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("daily_obs", "station_lines", "obs_csv_lines")


def duckdb_rows(root: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(statement)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 12) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df: DataFrame, root: str, statement: str, digits: int = 12) -> None:
    cols, expected = duckdb_rows(root, statement)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
