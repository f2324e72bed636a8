"""Page jobs over a data folder of bulletins rendered by the test (names and figures are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from gurney.plans import pages as jobs
from tests.test_pages import RECORDS, _render, page, section


@pytest.fixture(scope="module")
def page_dir(spark):
    folder = tempfile.mkdtemp(prefix="gurney-pages-")
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 4)
    rows = [
        (1, d1, _render(RECORDS, legend=True)),
        (2, d1, _render(RECORDS, close_rows=False)),  # the same day fetched twice
        (3, d2, "<html><body><p>Service notice only</p></body></html>"),
        (4, d3, page([section("North"), "<tr><td>nothing here</td></tr>"])),
    ]
    spark.createDataFrame(rows, "page_id long, report_date date, html string").write.parquet(
        os.path.join(folder, "report_pages.parquet")
    )
    return folder


def test_range_ingest_outcomes(spark, page_dir):
    got = {r.date: (r.n_pages, r.n_records, r.outcome) for r in jobs.report_range_ingest(spark, page_dir, "2024-03-01", "2024-03-05").collect()}
    assert got == {
        dt.date(2024, 3, 1): (2, 6, "ok"),
        dt.date(2024, 3, 2): (1, 0, "no_table"),
        dt.date(2024, 3, 3): (0, 0, "missing"),
        dt.date(2024, 3, 4): (1, 0, "no_records"),
        dt.date(2024, 3, 5): (0, 0, "missing"),
    }


def test_rejects_name_their_reason(spark, page_dir):
    got = sorted((r.page_id, r.reason) for r in jobs.colour_report_rejects(spark, page_dir).collect())
    assert got == [(3, "no_table"), (4, "no_records")]


def test_grid_backfill_round_trip(spark, page_dir):
    obs = jobs.reports_to_observations(spark, page_dir).where("page_id = 1").orderBy("row_no").collect()
    got = [(r.hospital, r.ed, r.ward, r.total, r.surge, r.delayed, r.over_24h, r.over_24h_75plus) for r in obs]
    assert got == [tuple(rec[1:9]) for rec in RECORDS]


def test_section_header_rules(spark):
    html = page([
        section("North"),
        '<tr><td colspan="8">Area North Total</td></tr>',
        '<tr><td colspan="8">Area General Hospital</td></tr>',
        '<tr><td colspan="8">Area Totals Office</td></tr>',
        '<tr><td colspan="3">Area Narrow</td></tr>',
    ])
    folder = tempfile.mkdtemp(prefix="gurney-headers-")
    spark.createDataFrame([(1, dt.date(2024, 1, 1), html)], "page_id long, report_date date, html string").write.parquet(
        os.path.join(folder, "report_pages.parquet")
    )
    got = {r.text: (r.rule_a, r.rule_b, r.rule_c) for r in jobs.section_headers(spark, folder).collect()}
    assert got == {
        "Area North": (True, True, True),
        "Area General Hospital": (True, False, False),
        "Area Totals Office": (False, False, True),
    }
    assert "Area North Total" not in got
    assert "Area Narrow" not in got


def test_master_row_needs_enough_names(spark):
    one_row = "<tr>" + "".join(f'<td colspan="8">Site {i}</td>' for i in range(50)) + "</tr>"
    html = page([section("North"), one_row])
    folder = tempfile.mkdtemp(prefix="gurney-master-")
    spark.createDataFrame([(1, dt.date(2024, 1, 1), html), (2, dt.date(2024, 1, 2), _render(RECORDS))],
                          "page_id long, report_date date, html string").write.parquet(os.path.join(folder, "report_pages.parquet"))
    got = {r.page_id: (r.row_no, r.max_names) for r in jobs.master_row_choice(spark, folder).collect()}
    assert got[1] == (3, 50)
    assert got[2][0] is None
