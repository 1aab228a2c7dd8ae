"""Compare a Spark result with DuckDB SQL over the same lake, as bags."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

from cinelake.sources.lake import LANDED_TABLES


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _coarse(v):
    """Sort key: floats rounded so near-equal values sort together."""
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    if isinstance(v, float):
        return ("f", round(v, 3))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duckdb_rows(lake: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*LANDED_TABLES, "provider_prices"):
        path = os.path.join(lake, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [_norm(r) for r in rows]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def assert_same_bag(df: DataFrame, lake: str, sql: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(lake, sql)
    assert_rows_close(got, want)


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    """Equal as bags, floats compared with a tolerance."""
    exact_got, exact_want = Counter(got), Counter(want)
    missing = exact_want - exact_got
    extra = exact_got - exact_want
    if not missing and not extra:
        return
    a = sorted(extra.elements(), key=_coarse)
    b = sorted(missing.elements(), key=_coarse)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert len(a) == len(b) and not bad, (
        f"{len(b)} rows missing, e.g. {b[:3]}; {len(a)} extra, e.g. {a[:3]}"
    )
