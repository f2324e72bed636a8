"""Bulletin-page extraction: HTML tables to cells, and cells to records.

Parsing runs once per page in Python (``mapInPandas`` over the pages, no
shuffle) and emits one row per table, row and cell start tag. Everything after
that - choosing the main table, classifying headers and colours, profiling
rows, width-based records - is DataFrame work. Records by cell offsets are
walked in the page's own parse: the walk is sequential within a page (cells a
record takes are never looked at again), and so no cell is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gurney.functions import status_from_classes
from gurney.session import ship_package

ELEMENT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cell_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("colspan", T.IntegerType()),
    T.StructField("rowspan", T.IntegerType()),
    T.StructField("width", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
])

CELL_COLUMNS = ["page_id", "table_no", "row_no", "cell_no", "text", "colspan", "rowspan", "width", "classes"]

_INT = re.compile(r"^\s*[+-]?\d+\s*$")

#: Minimum colspan of a cell that names a hospital or a section.
NAME_SPAN = 8


def _span(value) -> int:
    return int(value) if value is not None and _INT.match(value) else 1


class _TableCells(HTMLParser):
    """Collects table, row and cell start tags with each cell's decoded text.

    A cell's text runs until its end tag or the next cell, row or table tag of
    the same table, so pages that never close ``td`` or ``tr`` still parse;
    a truncated page yields the cells it has.
    """

    def __init__(self, page_id: int):
        super().__init__(convert_charrefs=True)
        self.page_id = page_id
        self.stack: list[dict] = []
        self.n_tables = 0
        self.rows: list[tuple] = []

    def _close(self) -> None:
        if self.stack and self.stack[-1]["cur"] is not None:
            cell = self.stack[-1]["cur"]
            cell[5] = "".join(cell[5]).strip()
            self.rows.append(tuple(cell))
            self.stack[-1]["cur"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            no = self.n_tables
            self.n_tables += 1
            self.stack.append({"no": no, "row": None, "rows": 0, "cells": 0, "cur": None})
            self.rows.append((self.page_id, "table", no, None, None, None, None, None, None, None))
        elif not self.stack:
            return
        elif tag == "tr":
            self._close()
            t = self.stack[-1]
            t["row"] = t["rows"]
            t["rows"] += 1
            self.rows.append((self.page_id, "row", t["no"], t["row"], None, None, None, None, None, None))
        elif tag in ("td", "th"):
            self._close()
            t = self.stack[-1]
            a = {}
            for k, v in attrs:
                a.setdefault(k, v)
            classes = (a.get("class") or "").split()
            t["cur"] = [self.page_id, "cell", t["no"], t["row"], t["cells"], [],
                        _span(a.get("colspan")), _span(a.get("rowspan")), a.get("width"), classes]
            t["cells"] += 1

    def handle_endtag(self, tag):
        if not self.stack:
            return
        if tag in ("td", "th", "tr"):
            self._close()
        elif tag == "table":
            self._close()
            self.stack.pop()

    def handle_data(self, data):
        if self.stack and self.stack[-1]["cur"] is not None:
            self.stack[-1]["cur"][5].append(data)

    def finish(self) -> list[tuple]:
        self.close()
        while self.stack:
            self._close()
            self.stack.pop()
        return self.rows


def parse_page(page_id: int, html: str) -> list[tuple]:
    parser = _TableCells(page_id)
    parser.feed(html or "")
    return parser.finish()


#: Rows after which a parse hands on what it has; a batch of pages can hold millions of cells.
FRAME_ROWS = 20_000


def _in_frames(found: Iterable[list[tuple]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each page as frames of about ``FRAME_ROWS`` rows, so that few pages' rows are held at a time."""
    out: list[tuple] = []
    for rows in found:
        out += rows
        if len(out) >= FRAME_ROWS:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def _parse_batches(batches):
    for pdf in batches:
        yield from _in_frames((parse_page(int(pid), html) for pid, html in zip(pdf["page_id"], pdf["html"])), ELEMENT_SCHEMA.names)


def page_elements(pages: DataFrame) -> DataFrame:
    """Table, row and cell start tags of every page (``kind`` says which)."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_parse_batches, ELEMENT_SCHEMA)


def cells(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("kind") == "cell").select(*CELL_COLUMNS)


def main_tables(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """Per page: number of tables and the table with most rows (lowest number wins ties)."""
    tables = elements.where(F.col("kind") == "table").select("page_id", "table_no")
    rows = elements.where(F.col("kind") == "row").groupBy("page_id", "table_no").agg(F.count(F.lit(1)).alias("n_rows"))
    per_table = tables.join(rows, ["page_id", "table_no"], "left").fillna(0, ["n_rows"])
    best = per_table.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tables"),
        F.min_by(F.struct("table_no", "n_rows"), F.struct((-F.col("n_rows")).alias("r"), F.col("table_no"))).alias("_best"),
    )
    out = pages.select("page_id", "report_date").join(best, "page_id", "left")
    return out.select(
        "page_id", "report_date",
        F.coalesce("n_tables", F.lit(0)).cast("int").alias("n_tables"),
        F.col("_best.table_no").cast("int").alias("main_table_no"),
        F.col("_best.n_rows").cast("int").alias("n_rows"),
    )


def main_table_cells(cell_rows: DataFrame, mains: DataFrame) -> DataFrame:
    keep = mains.where(F.col("main_table_no").isNotNull()).select("page_id", F.col("main_table_no").alias("table_no"))
    return cell_rows.join(keep, ["page_id", "table_no"], "left_semi")


def is_name_cell() -> F.Column:
    return (F.col("colspan") >= NAME_SPAN) & (F.col("text") != "")


def header_rules(text: F.Column, prefix: str = "Area ") -> dict[str, F.Column]:
    """The three section-header tests the parsers use."""
    starts = text.startswith(prefix)
    rule_a = starts & ~text.contains("Total")
    return {
        "rule_a": rule_a,
        "rule_b": rule_a & ~text.endswith("Hospital"),
        "rule_c": starts & ~text.endswith("Total") & ~text.endswith("Hospital"),
    }


def section_headers(cell_rows: DataFrame) -> DataFrame:
    rules = header_rules(F.col("text"))
    tagged = cell_rows.where(is_name_cell()).select("page_id", "table_no", "cell_no", "text", *[r.alias(k) for k, r in rules.items()])
    return tagged.where(F.col("rule_a") | F.col("rule_b") | F.col("rule_c"))


def cell_statuses(cell_rows: DataFrame) -> DataFrame:
    return cell_rows.where(F.size("classes") > 0).select(
        "page_id", "table_no", "cell_no", status_from_classes("classes").alias("status")
    )


def row_profile(cell_rows: DataFrame) -> DataFrame:
    """Per table row: cell count, name cells in order, and a layout kind."""
    rows = cell_rows.where(F.col("row_no").isNotNull()).groupBy("page_id", "table_no", "row_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_cells"),
        F.sort_array(F.collect_list(F.when(is_name_cell(), F.struct("cell_no", "text")))).alias("_names"),
        F.max(F.col("text") != "").alias("_has_text"),
    )
    names = F.transform("_names", lambda s: s["text"])
    kind = F.when(~F.col("_has_text"), "blank").when(F.col("n_cells") == 1, "header").otherwise("entries")
    return rows.select(
        "page_id", "table_no", "row_no", kind.alias("kind"), "n_cells",
        F.size("_names").cast("int").alias("n_names"), names.alias("names"),
    )


def width_records(cell_rows: DataFrame, widths=("10", "30", "50"), min_kept: int = 3) -> DataFrame:
    """Records from rows that start with a name cell, reading cells by their width.

    Kept cells are non-empty, unspanned and of a listed width; blank cells are
    not kept, so a missing value shifts later fields.
    """
    cell = F.struct("cell_no", "text", "colspan", "rowspan", "width", "classes")
    rows = cell_rows.where(F.col("row_no").isNotNull()).groupBy("page_id", "table_no", "row_no").agg(
        F.sort_array(F.collect_list(cell)).alias("cells")
    )
    first = F.col("cells")[0]
    qualifies = (F.size("cells") >= 5) & (first["colspan"] >= NAME_SPAN) & (first["text"] != "")
    kept = F.filter(
        "cells",
        lambda c: (c["text"] != "") & (c["colspan"] == 1) & (c["rowspan"] == 1) & c["width"].isin(*widths),
    )
    rec = rows.where(qualifies).select("page_id", "table_no", "row_no", first["text"].alias("hospital"), kept.alias("k"))
    rec = rec.where(F.size("k") >= min_kept)
    # ``get`` gives NULL past the end: a row may keep as few as three cells.
    out = [F.get(F.col("k"), i)["text"].alias(name) for i, name in enumerate(["ed", "ward", "total", "surge", "delayed"])]
    stat = {
        name: F.when(F.size("k") > i, status_from_classes(F.get(F.col("k"), i)["classes"])).alias(f"{name}_status")
        for i, name in [(2, "total"), (3, "surge"), (4, "delayed")]
    }
    return rec.select(
        "page_id", "row_no", "hospital", out[0], out[1], out[2], stat["total"], out[3], stat["surge"], out[4], stat["delayed"]
    )


#: Offsets of the seven count measures within a record's cells.
MEASURE_OFFSETS = {
    "ed": 0, "ward": 1, "total": 2, "surge": 4, "delayed": 6, "over_24h": 8, "over_24h_75plus": 10,
}


def _walk(texts, spans, statuses, header, take: int, need: int, with_status: bool):
    """Sequential record walk over one table's cells in document order."""
    records = []
    started = False
    i, n = 0, len(texts)
    while i < n:
        text, span = texts[i], spans[i]
        if span >= NAME_SPAN and text:
            if header(text):
                started = True
                i += 1
                continue
            if not started:
                i += 1
                continue
            j = i + 1
            if j < n and texts[j] == "":
                j += 1
            got = list(range(j, min(j + take, n)))
            i = j + len(got)
            if len(got) < need:
                continue
            rec = {"hospital": text}
            for name, off in MEASURE_OFFSETS.items():
                rec[name] = (texts[got[off]] or None) if off < len(got) else None
            if with_status:
                rec["total_status"] = statuses[got[2]] if len(got) > 2 else None
                rec["delayed_status"] = statuses[got[6]] if len(got) > 6 else None
            records.append(rec)
            continue
        i += 1
    return records


def _rule_b(text: str) -> bool:
    return text.startswith("Area ") and "Total" not in text and not text.endswith("Hospital")


def _rule_c(text: str) -> bool:
    return text.startswith("Area ") and not text.endswith("Total") and not text.endswith("Hospital")


def colour_of(classes: list[str]) -> str:
    """The status of a cell by the rule of ``functions.status_from_classes``, for use within a page's parse."""
    for name in map(str.lower, classes):
        for colour, parts in (("green", ("green",)), ("red", ("red",)), ("amber", ("orange", "amber", "yellow"))):
            if any(part in name for part in parts):
                return colour
    return "none"


def main_cells(elements: list[tuple]) -> tuple[int, list[tuple]]:
    """The number of a page's tables, and the cells of the one with most rows (the first of equal ones) in order."""
    tables = [e[2] for e in elements if e[1] == "table"]
    if not tables:
        return 0, []
    n_rows = Counter(e[2] for e in elements if e[1] == "row")
    best = min(tables, key=lambda t: (-n_rows[t], t))
    return len(tables), sorted((e for e in elements if e[1] == "cell" and e[2] == best), key=lambda e: e[4])


def page_records(pages: DataFrame, colours: bool = True) -> DataFrame:
    """Records by cell offsets after each name cell of a page's main table.

    With ``colours`` (the colour parser): headers follow rule b, up to 12 cells
    are taken and 11 needed, and statuses are read at offsets 2 and 6. Without
    (the plain parser): headers follow rule c and exactly 11 are taken and needed.
    Each row has the page's ``n_tables``; a page without records has one row, without ``record_no``.
    """
    header, take, need = (_rule_b, 12, 11) if colours else (_rule_c, 11, 11)
    names = ["hospital", *MEASURE_OFFSETS, *(("total_status", "delayed_status") if colours else ())]
    columns = ["page_id", "report_date", "n_tables", "record_no", *names]

    def records(page, day, html):
        n_tables, cells = main_cells(parse_page(int(page), html))
        found = _walk([c[5] for c in cells], [c[6] for c in cells], [colour_of(c[9]) for c in cells], header, take, need, colours)
        return [(page, day, n_tables, k, *(r[n] for n in names)) for k, r in enumerate(found)] or [(page, day, n_tables, *[None] * (1 + len(names)))]

    def walk(frames):
        for frame in frames:
            yield from _in_frames((records(*row) for row in frame[["page_id", "report_date", "html"]].itertuples(index=False)), columns)

    ship_package(pages.sparkSession)
    schema = "page_id long, report_date date, n_tables int, record_no int, " + ", ".join(f"{n} string" for n in names)
    return pages.select("page_id", "report_date", "html").mapInPandas(walk, schema)


def span_grid(elements: DataFrame) -> DataFrame:
    """Each table as a rectangular grid; a spanning cell repeats its text over its span.

    Rows are the table's ``tr`` tags, also those without cells of their own; a cell with rowspan also fills the rows below, pushing
    their cells right (the usual HTML table layout). Positions nothing covers
    hold NULL. One table is laid out at a time.
    """
    schema = "page_id long, table_no int, row_no int, col_no int, text string"

    def layout(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cell_no")
        row_ids = sorted(pdf["row_no"].dropna().unique().tolist())
        pdf = pdf[pdf["cell_no"].notna()]
        index = {r: k for k, r in enumerate(row_ids)}
        taken: dict[tuple, str] = {}
        for r, cells_in_row in pdf.dropna(subset=["row_no"]).groupby("row_no", sort=True):
            ri = index[r]
            col = 0
            for text, cs, rs in zip(cells_in_row["text"], cells_in_row["colspan"], cells_in_row["rowspan"]):
                while (ri, col) in taken:
                    col += 1
                for dr in range(max(int(rs), 1)):
                    if ri + dr >= len(row_ids):
                        break
                    for dc in range(max(int(cs), 1)):
                        taken[(ri + dr, col + dc)] = text
                col += max(int(cs), 1)
        if not taken:
            return pd.DataFrame(columns=["page_id", "table_no", "row_no", "col_no", "text"])
        width = max(c for _, c in taken) + 1
        out = [
            (int(pdf["page_id"].iloc[0]), int(pdf["table_no"].iloc[0]), int(row_ids[ri]), c, taken.get((ri, c)))
            for ri in range(len(row_ids)) for c in range(width)
        ]
        return pd.DataFrame(out, columns=["page_id", "table_no", "row_no", "col_no", "text"])

    ship_package(elements.sparkSession)
    parts = elements.where("kind IN ('row', 'cell')").select("page_id", "table_no", "row_no", "cell_no", "text", "colspan", "rowspan")
    return parts.groupBy(
        "page_id", "table_no"
    ).applyInPandas(layout, schema)


def drop_empty(grid: DataFrame, blank_values=()) -> DataFrame:
    """Grid cleanup per table: blank out listed texts, then drop columns and rows
    that hold no text or only empty text.

    Column and row emptiness are window counts over each table's cells, so a
    page is never gathered in one place.
    """
    g = grid.withColumn("text", F.when(~F.col("text").isin(*blank_values), F.col("text"))) if blank_values else grid
    held = F.count(F.nullif("text", F.lit("")))
    col_w = Window.partitionBy("page_id", "table_no", "col_no")
    g = g.withColumn("_col_n", held.over(col_w)).where(F.col("_col_n") > 0).drop("_col_n")
    row_w = Window.partitionBy("page_id", "table_no", "row_no")
    return g.withColumn("_row_n", held.over(row_w)).where(F.col("_row_n") > 0).drop("_row_n")
