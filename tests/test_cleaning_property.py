"""The cleaning rules against a plain-Python statement of them, on generated dirty rows."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gurney.operators import cleaning
from gurney.sources.tables import RAW_COUNTS_SCHEMA

# Made-up names, with the padding and subtotal rows scraped tables carry.
NAMES = ["Alpha Hospital", " Alpha Hospital", "Alpha Hospital ", "Beta Infirmary", "North Total", "National Total", "alpha hospital"]
DATES = ["01/02/2024", "1/2/2024", "3/7/2024", "31/12/2023", "32/01/2024", "2024-02-01", "", "29/02/2023"]
COUNTS = ["1", " 2", "9.0", "-3", "n/a", "-", "", None, "2.5", "NaN", "0", "12 ", "1e1"]
COLOURS = ["green", " Amber", "RED", "none", None]
TIMES = [dt.datetime(2024, 6, 1, 9, 0), dt.datetime(2024, 6, 1, 9, 0, 0, 5), dt.datetime(2024, 6, 2, 8, 0)]

ROW = st.tuples(
    st.sampled_from(DATES), st.sampled_from(NAMES),
    *[st.sampled_from(COUNTS) for _ in range(3)], st.sampled_from(COLOURS),
    st.sampled_from(COUNTS), st.sampled_from(COUNTS), st.sampled_from(COLOURS),
    st.sampled_from(COUNTS), st.sampled_from(COUNTS), st.sampled_from(TIMES),
)


def _strip(s):
    return None if s is None else s.strip(" \t\n\u000b\f\r ")


def _day(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def _count(s):
    s = _strip(s)
    try:
        v = float(s)
    except (TypeError, ValueError):
        return None
    if not math.isfinite(v) or v != math.floor(v) or abs(v) >= 9e18:
        return None
    return int(v)


def _status(s):
    s = _strip(s)
    return None if s is None else s.lower()


def _expected(rows):
    best = {}
    for r in rows:
        name, day = _strip(r[1]), _day(r[0])
        if day is None or name.endswith(" Total"):
            continue
        rec = (r[11], _count(r[4]), _count(r[2]), _count(r[3]), _status(r[5]), _count(r[6]), _count(r[7]),
               _status(r[8]), _count(r[9]), _count(r[10]))
        key = tuple((v is not None, v if v is not None else 0) for v in rec)
        k = (name, day)
        if k not in best or key > best[k][0]:
            best[k] = (key, rec)
    out = set()
    for (name, day), (_, rec) in best.items():
        ts, total, ed, ward, tstat, surge, delayed, dstat, o24, o75 = rec
        out.add((name, day, ed, ward, total, tstat, surge, delayed, dstat, o24, o75, ts))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_typed_resolution_matches_rules(spark, rows):
    raw = spark.createDataFrame(rows, RAW_COUNTS_SCHEMA)
    got = cleaning.latest_per_key(cleaning.drop_subtotals(cleaning.type_records(raw)))
    cols = ["hospital", "date", "ed", "ward", "total", "total_status", "surge", "delayed", "delayed_status",
            "over_24h", "over_24h_75plus", "scraped_at"]
    assert {tuple(r) for r in got.select(*cols).collect()} == _expected(rows)
