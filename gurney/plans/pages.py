"""Jobs over archived bulletin pages: cells, layout checks and record extraction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.operators import extract
from gurney.plans.store import write_chunks
from gurney.session import cut_lineage, scratch_path
from gurney.sources import store
from gurney.sources.tables import read_table


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_pages")


def _parsed(spark: SparkSession, data_dir: str):
    """Pages and their parsed table elements.

    Several branches of a job read the elements (tables, rows, cells), and
    Spark would run the Python parse once per branch; the elements are
    therefore written once to the shared checkpoint folder and read from there.
    """
    p = pages(spark, data_dir)
    return p, cut_lineage(extract.page_elements(p))


def cell_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every td/th of every table with position, text, spans, width and classes."""
    return extract.cells(extract.page_elements(pages(spark, data_dir)))


def main_table_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's table count and its main table: the one with most rows."""
    p, elements = _parsed(spark, data_dir)
    return extract.main_tables(p, elements)


def section_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-width cells that pass any of the three section-header rules."""
    return extract.section_headers(cell_extraction(spark, data_dir))


def status_from_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status colour read from each classed cell's CSS classes."""
    return extract.cell_statuses(cell_extraction(spark, data_dir))


def row_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row classified as header, entries or blank, with its name cells."""
    return extract.row_profile(cell_extraction(spark, data_dir))


def _main_cells(spark: SparkSession, data_dir: str):
    p, elements = _parsed(spark, data_dir)
    mains = extract.main_tables(p, elements)
    return p, mains, extract.main_table_cells(extract.cells(elements), mains)


def width_row_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the main table read by cell width (tolerates missing spacer cells)."""
    p, _, main_cells = _main_cells(spark, data_dir)
    recs = extract.width_records(main_cells)
    return recs.join(p.select("page_id", "report_date"), "page_id").select(
        "page_id", "report_date", "row_no", "hospital", "ed", "ward", "total", "total_status",
        "surge", "surge_status", "delayed", "delayed_status",
    )


COLOUR_RECORD_COLUMNS = [
    "page_id", "report_date", "record_no", "hospital", "ed", "ward", "total", "total_status",
    "surge", "delayed", "delayed_status", "over_24h", "over_24h_75plus",
]


def records_and_rejects(pages: DataFrame, colours: bool = True) -> tuple[DataFrame, DataFrame]:
    """Records of every page, and the pages that yield none with the reason, from one parse."""
    found = cut_lineage(extract.page_records(pages, colours))
    reason = F.when(F.col("n_tables") == 0, "no_table").otherwise("no_records")
    return found.where("record_no IS NOT NULL").drop("n_tables"), found.where("record_no IS NULL").select("page_id", "report_date", reason.alias("reason"))


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append rows whose ``key`` the table at ``path`` does not hold yet, so a rerun adds nothing."""
    spark = rows.sparkSession
    if store.exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select(key).distinct()
        rows = rows.join(held, key, "left_anti")
    rows.write.mode("append").parquet(path)


def colour_report_extract(spark: SparkSession, data_dir: str, records_path: str | None = None) -> DataFrame:
    """Hospital records with status colours from each page's main table, appended to the table of raw records."""
    records = bulletin_records(spark, data_dir)[0]
    append_new(records, records_path or scratch_path(spark, "raw-records"), "page_id")
    return records


def bulletin_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records of every archived page, and the pages that yield none with the reason."""
    records, rejects = records_and_rejects(pages(spark, data_dir))
    return records.select(*COLOUR_RECORD_COLUMNS), rejects


def colour_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that yield nothing, with the reason: no table, or a table without records."""
    return bulletin_records(spark, data_dir)[1]


def plain_report_extract(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
                         rejects_path: str | None = None) -> DataFrame:
    """Seven count measures per hospital by cell offsets, stamped with the run time; pages without a table are written as rejects."""
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    records, rejects = records_and_rejects(pages(spark, data_dir), colours=False)
    rejects = rejects.where("reason = 'no_table'").select("page_id", "report_date")
    append_new(rejects, rejects_path or scratch_path(spark, "plain-rejects"), "page_id")
    return records.select(
        "page_id", "record_no", "report_date", "hospital", "ed", "ward", "total", "surge", "delayed",
        "over_24h", "over_24h_75plus", F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("ingested_at"),
    )


def plain_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without a table, which the plain parser cannot read."""
    return main_table_choice(spark, data_dir).where(F.col("n_tables") == 0).select("page_id", "report_date")


def master_row_choice(spark: SparkSession, data_dir: str, min_names: int = 50, header_rows: int = 2) -> DataFrame:
    """Each page's master row: the first main-table row after the headers with at least 50 name cells.

    One row per page; pages without such a row get NULL row_no (and show why in
    n_names, the most name cells any row of the main table holds).
    """
    p, mains, main_cells = _main_cells(spark, data_dir)
    prof = extract.row_profile(main_cells).where(F.col("row_no") >= header_rows)
    per_page = prof.groupBy("page_id").agg(
        F.min(F.when(F.col("n_names") >= min_names, F.col("row_no"))).alias("row_no"),
        F.max("n_names").alias("max_names"),
    )
    return mains.join(per_page, "page_id", "left").select(
        "page_id", "report_date", "main_table_no", F.col("row_no").cast("int").alias("row_no"),
        F.coalesce("max_names", F.lit(0)).cast("int").alias("max_names"),
    )


def span_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table as a rectangular grid of text; spanning cells repeat their text."""
    return extract.span_grid(extract.page_elements(pages(spark, data_dir)))


def report_range_ingest(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2025-11-15",
                        records_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """One row per calendar day of the range: pages, records and the day's outcome.

    Only pages of the range are parsed. Their records are appended to
    ``records_path``. The table at ``rejects_path`` gets the range's days without any
    in place of those it held of the range, so a day that succeeds later leaves it.
    """
    archived = pages(spark, data_dir).where(F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    found = cut_lineage(extract.page_records(archived))
    records = found.where("record_no IS NOT NULL").select(*COLOUR_RECORD_COLUMNS)
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    # A page has one row that is its first record or says that it has none.
    per_day = found.groupBy(F.col("report_date").alias("date")).agg(
        F.count_if(F.coalesce("record_no", F.lit(0)) == 0).alias("n_pages"),
        F.count("record_no").alias("n_records"),
        F.max(F.col("n_tables") > 0).alias("_tables"),
    )
    out = days.join(per_day, "date", "left")
    n_pages = F.coalesce("n_pages", F.lit(0)).cast("bigint")
    n_records = F.coalesce("n_records", F.lit(0)).cast("bigint")
    outcome = (
        F.when(n_pages == 0, "missing").when(~F.col("_tables"), "no_table").when(n_records == 0, "no_records").otherwise("ok")
    )
    report = cut_lineage(out.select("date", n_pages.alias("n_pages"), n_records.alias("n_records"), outcome.alias("outcome")))
    append_new(records, records_path or scratch_path(spark, "raw-records"), "page_id")
    rejects_path = rejects_path or scratch_path(spark, "rejected-days")
    held = store.read_current(spark, rejects_path, report.schema).where(~F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    store.write_next(held.unionByName(report.where("outcome <> 'ok'")), rejects_path)
    return report


#: Second header row labels of the bulletin table, mapped to measure names.
HEADER_LABELS = {
    "ED": "ed", "Wards": "ward", "Total": "total", "Surge": "surge", "Delayed": "delayed",
    ">24hrs": "over_24h", "75+ >24hrs": "over_24h_75plus",
}


def grid_observations(grid: DataFrame, mains: DataFrame, label_row: int = 1, first_data_row: int = 2) -> DataFrame:
    """Observation rows from each page's main-table grid, columns named by the second header row.

    Section rows (one text across the whole row) and rows without a name are
    dropped; the name's repeated span columns collapse to the first one; blank
    cells become NULL.
    """
    main = grid.join(
        mains.select("page_id", F.col("main_table_no").alias("table_no"), "report_date"), ["page_id", "table_no"], "left_semi"
    )
    labels = F.create_map(*[x for k, v in HEADER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    heads = main.where(F.col("row_no") == label_row).select(
        "page_id", "table_no", "col_no", labels[F.col("text")].alias("measure")
    ).where(F.col("measure").isNotNull())
    data = main.where(F.col("row_no") >= first_data_row)
    per_row = data.groupBy("page_id", "table_no", "row_no").agg(
        F.min_by("text", "col_no").alias("hospital"),
        F.count_distinct("text").alias("_distinct"),
    )
    rows = per_row.where((F.col("_distinct") > 1) & F.col("hospital").isNotNull() & (F.col("hospital") != ""))
    vals = data.join(heads, ["page_id", "table_no", "col_no"]).groupBy("page_id", "table_no", "row_no").pivot(
        "measure", list(HEADER_LABELS.values())
    ).agg(F.first(F.when(F.col("text") != "", F.col("text"))))
    return rows.join(vals, ["page_id", "table_no", "row_no"], "left").join(
        mains.select("page_id", "report_date"), "page_id"
    ).select("page_id", "report_date", "row_no", "hospital", *HEADER_LABELS.values())


def reports_to_observations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Backfill: every page's main table as a grid without empty rows and columns, turned
    into observation rows and written in half-year chunks."""
    p, elements = _parsed(spark, data_dir)
    mains = extract.main_tables(p, elements)
    grid = extract.drop_empty(extract.span_grid(extract.main_table_cells(elements, mains)))
    found = grid_observations(grid, mains)
    path = path or scratch_path(spark, "half-year-observations")
    write_half_years(found, path)
    return spark.read.parquet(path).select(found.columns)


def write_half_years(obs: DataFrame, path: str, date: str = "report_date") -> None:
    """Write in half-year chunks (1 Jan-1 Jun, 2 Jun-31 Dec); only the chunks present are replaced."""
    write_chunks(obs, path, date)
