"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "trolley_counts", "report_pages", "site_regions", "catchment_population",
    "map_regions", "region_shapes", "sampler_draws", "early_bulletins", "weekly_area_rates",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0)) if mag < digits else float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(records, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, digits: int = 9) -> int:
    """Spark rows equal the SQL rows as multisets; doubles agree to about ``digits`` digits.

    Rows are sorted on a coarse rounding of every value, then compared pairwise
    with a relative tolerance, so a value near a rounding boundary cannot break
    the match.
    """
    cols = spark_df.columns
    res = con.sql(sql)
    assert [c.lower() for c in res.columns] == [c.lower() for c in cols], (res.columns, cols)
    got = [tuple(_norm(v, 15) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, 15) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    coarse = lambda row: repr(tuple(_norm(v, 5) for v in row))
    got.sort(key=coarse)
    want.sort(key=coarse)
    rel = 10.0 ** (1 - digits)
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
    return len(got)
