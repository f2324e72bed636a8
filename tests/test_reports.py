"""Reports over the store, the archive and the rates: SQL statements of their results, and small cases by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gurney.plans import archive, observations, rates, statuses, store as store_jobs
from gurney.sources import store
from gurney.sources.tables import RAW_COUNTS_SCHEMA, SCHEMAS
from tests.test_pages import RECORDS, _render


def folder_of(spark, path, **tables):
    """A data folder with made-up rows; tables not named are empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def count_row(day, hospital, total, at, colour=None, ed=None):
    return (day, hospital, ed, None, total, colour, None, None, None, None, None, at)


NOON = dt.datetime(2025, 2, 1, 12)


def test_statuses_and_spells_by_hand(spark, tmp_path):
    shown = {1: ("2", "green"), 2: ("5", "amber"), 3: ("9", "red"), 4: ("12", None), 5: ("8", " NONE "), 6: (None, "RED"), 8: ("1", "red"), 9: (None, None), 10: ("9", None)}
    rows = [count_row(f"{d}/1/2025", "A", t, NOON, c) for d, (t, c) in shown.items()]
    rows += [count_row("1/1/2025", "B", "50", NOON), count_row("1/1/2025", "B Total", "50", NOON, "red")]
    folder = folder_of(spark, tmp_path, trolley_counts=rows)
    found = {(r.hospital, r.date.day): (r.status, r.origin) for r in statuses.hospital_day_status(spark, folder).collect()}
    # Red was seen at 1, so every total without a colour is at or above the red threshold.
    assert found == {
        ("A", 1): ("green", "reported"), ("A", 2): ("amber", "reported"), ("A", 3): ("red", "reported"), ("A", 4): ("red", "inferred"), ("A", 5): ("red", "inferred"),
        ("A", 6): ("red", "reported"), ("A", 8): ("red", "reported"), ("A", 9): (None, None), ("A", 10): ("red", "inferred"), ("B", 1): (None, None),
    }
    day = lambda n: dt.date(2025, 1, n)
    assert sorted(map(tuple, statuses.red_spells(spark, folder).collect())) == [("A", day(3), day(6), 4, 2, 12), ("A", day(8), day(8), 1, 1, 1), ("A", day(10), day(10), 1, 0, 9)]


def test_printed_totals_by_hand(spark, tmp_path):
    rows = [count_row("1/1/2025", "A", "3", NOON), count_row("1/1/2025", "B", "-1", NOON), count_row("1/1/2025", "C", "7", NOON), count_row("1/1/2025", "D", None, NOON)]
    rows += [count_row("1/1/2025", n, t, NOON) for n, t in (("North Total", "2"), ("South Total", "9"), ("National Total ", "9"), ("north Total", None))]
    sites = [(s, r, dt.date(2020, 1, 1), None) for s, r in (("A", "North"), ("B", "North"), ("D", "South"))]
    found = archive.printed_total_audit(spark, folder_of(spark, tmp_path, trolley_counts=rows, site_regions=sites)).drop("date")
    assert sorted(map(tuple, found.collect()), key=str) == [("National Total", 9, 9, 0, 3), ("North Total", 2, 2, 0, 2), ("South Total", 9, None, None, 0), ("north Total", None, None, None, 0)]


def test_catching_up_keeps_rows_apart_by_case_and_space(spark, tmp_path):
    late = dt.datetime(2025, 3, 5)
    rows = [count_row("1/1/2025", h, None, t) for h, t in (("A", late), ("A", late), ("a", late), ("A ", late), ("B", dt.datetime(2024, 5, 6)), ("B", dt.datetime(2024, 5, 6)))]
    folder, path = folder_of(spark, tmp_path / "in", trolley_counts=rows), str(tmp_path / "store")
    report = lambda: [tuple(r)[1:] for r in store_jobs.store_catch_up(spark, folder, store_path=path).orderBy("batch_month").collect()]
    assert report() == [(1, 2, 0, 1), (1, 4, 3, 4)]
    assert report() == [(4, 2, 0, 4), (4, 4, 0, 4)]
    assert spark.read.parquet(path).count() == 4


def test_compaction_changes_nothing_for_readers(spark, mid_dir, tmp_path):
    path = str(tmp_path / "store")
    current = lambda: store_jobs.CompactedStore(spark, path).current()
    clean = observations.clean_observations(spark, mid_dir).drop("region")
    same = lambda a, b: a.select(clean.columns).exceptAll(b.select(clean.columns)).count() == 0 and a.count() == b.count()
    store_jobs.store_compaction(spark, mid_dir, "2024-07-01", path)
    assert same(current(), clean)
    again = store_jobs.store_compaction(spark, mid_dir, "2025-01-01", path)
    assert same(current(), clean)
    twice = store_jobs.store_compaction(spark, mid_dir, "2025-01-01", path)
    assert twice.where("log_rows_before <> log_rows_after").count() == 0 and twice.count() <= again.count()
    batch = spark.createDataFrame([count_row("2/1/2023", "New", "4", NOON), count_row("2/1/2023", "New", "5", NOON), count_row("x", "New", "6", NOON)], RAW_COUNTS_SCHEMA)
    store_jobs.CompactedStore(spark, path).append(batch)
    assert [r.total for r in current().where("hospital = 'New'").collect()] == [5] and current().count() == clean.count() + 1


@pytest.fixture(scope="module")
def bulletins(spark, tmp_path_factory):
    """Made-up bulletins of two days, one fetched twice, and a store that lacks a row, has one more and differs in one."""
    day, later = dt.date(2025, 1, 6), dt.date(2025, 1, 7)
    changed = [tuple("99" if i == 3 else v for i, v in enumerate(r)) if n == 0 else r for n, r in enumerate(RECORDS)]
    pages = [(1, day, _render(RECORDS)), (2, day, _render(changed)), (3, later, "<p>none</p>"), (4, day, _render(changed))]
    names = [r[1] for r in RECORDS]
    return folder_of(spark, tmp_path_factory.mktemp("bulletins"), report_pages=pages, catchment_population=[("North", 20_000, 0)],
                     site_regions=[(n, "North", dt.date(2020, 1, 1), None) for n in names[:2]],
                     trolley_counts=[count_row("6/1/2025", "Only stored", "1", NOON), count_row("7/1/2025", "Another day", "1", NOON), count_row("6/1/2025", names[0], "98", NOON)])


def whole(text):
    return int(text) if text and text.lstrip("-").isdigit() else None


def test_whole_run_from_pages_to_rates(spark, bulletins, tmp_path):
    totals = [99 if n == 0 else whole(r[4]) for n, r in enumerate(RECORDS)]
    found = archive.bulletins_to_weekly_rates(spark, bulletins, str(tmp_path)).collect()
    read = lambda name: spark.read.parquet(store.current(spark, os.path.join(str(tmp_path), name)))
    assert [(r.region, r.week_end, r.n_days) for r in found] == [("North", dt.date(2025, 1, 12), 1)]
    changed = whole(RECORDS[0][4])
    assert found[0].value == pytest.approx(sum(t or 0 for t in [changed, totals[1]]) / 2)
    assert [(r.page_id, r.reason) for r in read("rejects").collect()] == [(3, "no_table")]
    assert {r.hospital for r in read("unmapped").collect()} == {r[1] for r in RECORDS[2:] if not r[1].endswith(" Total")}
    assert read("daily/wide").columns == ["date", "North"] and read("weekly/wide").columns == ["region", "2025-01-12"]


def test_store_is_held_against_the_archive(spark, bulletins):
    found = {r.hospital: (r.finding, r.n_different) for r in archive.archive_store_audit(spark, bulletins).collect()}
    assert found.pop("Only stored") == ("not archived", None)
    assert found.pop(RECORDS[0][1])[0] == "differs"
    assert found == {r[1]: ("not stored", None) for r in RECORDS[1:] if not r[1].endswith(" Total")}


WIDE = """<table><tr><th colspan="8">Hospital</th></tr><tr><th></th></tr><tr><td colspan="8">No area</td>{0}<td colspan="20">Area East &amp; Co</td><td></td>
<td colspan="8">Oak</td>{1}<td colspan="8">Short</td><td></td><td>1</td></tr><tr><td colspan="8">Elm</td>{2}<td colspan="8">Oak</td>{0}</table>"""
SPANNED = """<table><tr><th rowspan="2">Region</th><th colspan="2" rowspan="2">Hospital</th><th colspan="3">Trolleys</th><th></th><th rowspan="2">Delayed</th></tr>
<tr><th>ED</th><th>Wards</th><th>Total</th><th></th></tr><tr><td rowspan="9">East</td><td colspan="2" rowspan="2">Oak</td><td>1</td><td>2</td><td>3</td><td></td><td rowspan="3">4</td></tr>
<tr><td>7</td><td>7</td><td>7</td></tr><tr><td colspan="2">Elm</td><td colspan="5">No return</td></tr><tr></tr><tr><td colspan="2">Ash</td><td>x</td></tr></table>"""


def test_early_layouts_by_hand(spark, tmp_path):
    """Made-up pages: hospitals listed in one row, or one per row with spans."""
    cells = lambda *v: "<td></td>" + "".join(f"<td>{x}</td>" for x in v)
    wide = WIDE.format(cells(9, 9, 9, "", 9, "", 9, ""), cells(1, 2, 3, "", 5, "", "6.5", ""), cells("-1", "n/a", "", "", 5, "", 7, ""))
    day = dt.date(2021, 5, 4)
    folder = folder_of(spark, tmp_path / "in", early_bulletins=[(1, day, wide), (2, day, SPANNED), (3, day, "<p>none</p>"), (4, day, "")])
    found = archive.early_bulletin_observations(spark, folder, str(tmp_path / "out"))
    assert sorted(map(tuple, found.drop("report_date").collect()), key=str) == sorted([
        (1, None, "No area", 9, 9, 9, 9), (1, "East & Co", "Oak", 1, 2, 3, None), (1, "East & Co", "Elm", -1, None, None, 7),
        (2, "East", "Oak", 1, 2, 3, 4), (2, "East", "Elm", None, None, None, None), (2, "East", "Ash", None, None, None, None),
    ], key=str)
    assert {r.page_id for r in spark.read.parquet(store.current(spark, str(tmp_path / "out" / "rejects"))).collect()} == {3, 4}


def test_early_bulletins_of_a_folder(spark, mid_dir):
    found = archive.early_bulletin_observations(spark, mid_dir)
    assert found.count() == found.select("page_id", "hospital").distinct().count() > 100
    assert found.where(F.col("total").isNotNull() & (F.col("ed") + F.col("ward") == F.col("total"))).count() > 0.8 * found.where("total IS NOT NULL").count()
