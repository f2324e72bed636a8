"""Bulletin extraction on pages rendered by the tests (names and figures are made up)."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from gurney.operators import extract

HEAD = (
    '<tr><th colspan="8">Hospital</th><th></th><th colspan="3">Emergency Department</th><th></th>'
    '<th colspan="7">Other measures</th></tr>'
    '<tr><th colspan="8"></th><th></th><th>ED</th><th>Wards</th><th>Total</th><th></th><th>Surge</th><th></th>'
    '<th>Delayed</th><th></th><th>&gt;24hrs</th><th></th><th>75+ &gt;24hrs</th><th></th></tr>'
)


def _cell(v, width, cls=None):
    c = f' class="{cls}"' if cls else ""
    return f'<td width="{width}"{c}>{"&nbsp;" if v is None else v}</td>'


def record_row(name, ed, ward, total, surge, delayed, o24, o75, total_cls=None, delayed_cls=None, close=True):
    cells = [f'<td colspan="8" class="name">{name}</td>', "<td></td>",
             _cell(ed, 10), _cell(ward, 10), _cell(total, 30, total_cls), "<td></td>", _cell(surge, 10), "<td></td>",
             _cell(delayed, 50, delayed_cls), "<td></td>", _cell(o24, 10), "<td></td>", _cell(o75, 10), "<td></td>"]
    return "<tr>" + "".join(cells) + ("</tr>" if close else "")


def section(name):
    return f'<tr><td colspan="20" class="section">Area {name}</td></tr>'


def page(rows, legend=False, close=True):
    legend_html = '<table><tr><td class="bg-green">Green</td></tr></table>' if legend else ""
    return "<html><body>" + legend_html + '<table class="t">' + HEAD + "".join(rows) + ("</table>" if close else "") + "</body></html>"


RECORDS = [
    ("North", "Alpha Hospital", "3", "1", "4", "2", "5", "1", "0", "bg-green", "cell-RED"),
    ("North", "Beta Infirmary", None, None, None, "7", "1", None, None, None, "Yellow bordered"),
    ("South", "Gamma General Hospital", "-1", "12", "11", "0", "9.0", "3", "2", "bordered", "cell-orange"),
]


def _pages_df(spark, items):
    return spark.createDataFrame(
        [(pid, d, html) for pid, d, html in items], "page_id long, report_date date, html string"
    )


def _render(records, **kw):
    rows, last = [], None
    for reg, *rec in records:
        if reg != last:
            rows.append(section(reg))
            last = reg
        rows.append(record_row(*rec[:8], total_cls=rec[8], delayed_cls=rec[9], close=kw.get("close_rows", True)))
    return page(rows, legend=kw.get("legend", False), close=kw.get("close_table", True))


def test_colour_records_round_trip(spark):
    day = dt.date(2024, 3, 1)
    html = _render(RECORDS, legend=True, close_rows=False)
    pages = _pages_df(spark, [(1, day, html), (2, day, "<html><p>no table today</p></html>")])
    elements = extract.page_elements(pages)
    mains = extract.main_tables(pages, elements)
    m = {r.page_id: r for r in mains.collect()}
    assert (m[1].n_tables, m[1].main_table_no) == (2, 1)
    assert (m[2].n_tables, m[2].main_table_no, m[2].n_rows) == (0, None, None)
    recs = extract.page_records(pages).orderBy("page_id", "record_no").collect()
    assert [(r.page_id, r.n_tables, r.record_no, r.hospital) for r in recs[3:]] == [(2, 0, None, None)]
    recs = recs[:3]
    got = [(r.hospital, r.ed, r.ward, r.total, r.surge, r.delayed, r.over_24h, r.over_24h_75plus, r.total_status, r.delayed_status) for r in recs]
    assert got == [
        ("Alpha Hospital", "3", "1", "4", "2", "5", "1", "0", "green", "red"),
        ("Beta Infirmary", None, None, None, "7", "1", None, None, "none", "amber"),
        ("Gamma General Hospital", "-1", "12", "11", "0", "9.0", "3", "2", "red", "amber"),
    ]
    assert [r.record_no for r in recs] == [0, 1, 2]


def test_truncated_page_keeps_complete_records(spark):
    html = _render(RECORDS, close_table=False)
    cut = html[: html.index("Gamma") + 60]
    pages = _pages_df(spark, [(5, dt.date(2024, 1, 1), cut)])
    recs = extract.page_records(pages).collect()
    assert sorted(r.hospital for r in recs) == ["Alpha Hospital", "Beta Infirmary"]


def test_cells_positions_text_spans_and_classes(spark):
    html = (
        '<table><td>before any row</td><tr><th colspan="3" class="a  b">x&amp;y&nbsp;</th>'
        '<td rowspan="two" width="10"> 5 </td><tr><td colspan=" 2 ">&nbsp;</td></table>'
        "<table><tr><td>t1</td></tr></table>"
    )
    pages = _pages_df(spark, [(9, dt.date(2024, 1, 1), html)])
    got = [tuple(r) for r in extract.cells(extract.page_elements(pages)).orderBy("table_no", "cell_no").collect()]
    assert got == [
        (9, 0, None, 0, "before any row", 1, 1, None, []),
        (9, 0, 0, 1, "x&y", 3, 1, None, ["a", "b"]),
        (9, 0, 0, 2, "5", 1, 1, "10", []),
        (9, 0, 1, 3, "", 2, 1, None, []),
        (9, 1, 0, 0, "t1", 1, 1, None, []),
    ]


def test_status_rule_order(spark):
    df = spark.createDataFrame(
        [(1, 0, 0, c) for c in []] + [
            (1, 0, 0, ["bordered"]), (1, 0, 1, ["Yellow", "bordered"]), (1, 0, 2, ["cellGreen", "bordered"]),
            (1, 0, 3, ["plain"]), (1, 0, 4, []), (1, 0, 5, ["bg-AMBER"]),
        ],
        "page_id long, table_no int, cell_no int, classes array<string>",
    )
    got = {r.cell_no: r.status for r in extract.cell_statuses(df).collect()}
    assert got == {0: "red", 1: "amber", 2: "green", 3: "none", 5: "amber"}


def test_width_records_shift_on_blank_cells(spark):
    html = page([section("North"), record_row("Alpha Hospital", "3", None, "4", "2", "5", "1", "0", "bg-red", "green")])
    pages = _pages_df(spark, [(1, dt.date(2024, 1, 1), html)])
    elements = extract.page_elements(pages)
    recs = extract.width_records(extract.cells(elements)).collect()
    assert [(r.hospital, r.ed, r.ward, r.total, r.total_status, r.surge, r.delayed, r.delayed_status) for r in recs] == [
        ("Alpha Hospital", "3", "4", "2", "none", "5", "1", "none")
    ]


def test_span_grid_repeats_spanning_text(spark):
    html = '<table><tr><td colspan="2">a</td><td rowspan="2">b</td></tr><tr><td>c</td></tr></table>'
    pages = _pages_df(spark, [(1, dt.date(2024, 1, 1), html)])
    grid = extract.span_grid(extract.page_elements(pages))
    got = {(r.row_no, r.col_no): r.text for r in grid.collect()}
    assert got == {(0, 0): "a", (0, 1): "a", (0, 2): "b", (1, 0): "c", (1, 1): None, (1, 2): "b"}


def test_row_profile_kinds(spark):
    html = page([section("North"), "<tr><td></td><td></td></tr>", record_row("Alpha Hospital", "1", "1", "2", "0", "0", "0", "0")])
    pages = _pages_df(spark, [(1, dt.date(2024, 1, 1), html)])
    prof = {r.row_no: r for r in extract.row_profile(extract.cells(extract.page_elements(pages))).collect()}
    assert prof[2].kind == "header" and prof[2].names == ["Area North"]
    assert prof[3].kind == "blank" and prof[3].n_cells == 2
    assert prof[4].kind == "entries" and prof[4].names == ["Alpha Hospital"] and prof[4].n_names == 1


def test_plain_parser_needs_all_eleven_cells(spark):
    short = '<tr><td colspan="8">Delta Hospital</td><td></td>' + "".join(f"<td>{i}</td>" for i in range(10)) + "</tr>"
    html = page([section("North"), record_row("Alpha Hospital", "1", "1", "2", "0", "0", "0", "0"), short])
    pages = _pages_df(spark, [(1, dt.date(2024, 1, 1), html)])
    recs = extract.page_records(pages, colours=False).collect()
    assert [r.hospital for r in recs] == ["Alpha Hospital"]


def test_width_records_with_three_kept_cells(spark):
    row = ('<tr><td colspan="8">Alpha Hospital</td><td></td><td width="10">1</td><td width="10">2</td>'
           '<td width="30" class="red">3</td><td></td><td></td></tr>')
    pages = _pages_df(spark, [(1, dt.date(2024, 1, 1), page([section("North"), row]))])
    recs = extract.width_records(extract.cells(extract.page_elements(pages))).collect()
    assert [(r.ed, r.ward, r.total, r.total_status, r.surge, r.surge_status, r.delayed) for r in recs] == [
        ("1", "2", "3", "red", None, None, None)
    ]


def test_saved_html_files_read_back_as_pages(spark):
    import os
    import tempfile

    from gurney.sources.tables import read_html_pages

    folder = tempfile.mkdtemp(prefix="gurney-html-")
    os.makedirs(os.path.join(folder, "2024"))
    want = {"2024-03-01": _render(RECORDS), "2024-03-02": "<html><p>notice</p></html>"}
    for day, html in want.items():
        with open(os.path.join(folder, "2024", f"bulletin-{day}.html"), "w", encoding="utf-8") as fh:
            fh.write(html)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a page")
    pages = read_html_pages(spark, folder).collect()
    assert {r.report_date.isoformat(): r.html for r in pages} == want
    assert len({r.page_id for r in pages}) == 2
    recs = extract.page_records(read_html_pages(spark, folder)).where("record_no IS NOT NULL").collect()
    assert sorted(r.hospital for r in recs) == sorted(rec[1] for rec in RECORDS)


def test_span_grid_keeps_wholly_spanned_rows_and_cleanup_drops_empty_ones(spark):
    html = ("<table><tr><td rowspan=2>a</td><td rowspan=2></td><td rowspan=2>b</td></tr><tr></tr>"
            "<tr><td></td><td></td><td></td></tr><tr><td>c</td><td></td><td>d</td></tr></table>")
    grid = extract.span_grid(extract.page_elements(spark.createDataFrame([(1, html)], "page_id long, html string")))
    assert {(r.row_no, r.col_no): r.text for r in grid.collect()} == {
        (r, c): t for r, row in enumerate([("a", "", "b"), ("a", "", "b"), ("", "", ""), ("c", "", "d")]) for c, t in enumerate(row)}
    left = extract.drop_empty(grid).collect()
    assert {(r.row_no, r.col_no) for r in left} == {(r, c) for r in (0, 1, 3) for c in (0, 2)}


def test_colours_in_a_parse_follow_the_column_rule(spark):
    from gurney.functions import status_from_classes

    classes = [[], ["bordered"], ["x", "cell-ORANGE", "red"], ["bg-green"], ["greenred"], ["Yellow", "green"], ["plain"], ["amber"]]
    table = spark.createDataFrame([(c,) for c in classes], "classes array<string>")
    assert [r[0] for r in table.select(status_from_classes("classes")).collect()] == [extract.colour_of(c) for c in classes]


def test_parse_holds_the_rows_of_few_pages():
    html = _render(RECORDS)
    rows = len(extract.parse_page(1, html))
    pages = pd.DataFrame({"page_id": range(3000), "html": html})
    frames = [len(f) for f in extract._parse_batches([pages])]
    assert sum(frames) == 3000 * rows
    assert max(frames) < extract.FRAME_ROWS + rows
