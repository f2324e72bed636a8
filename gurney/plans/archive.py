"""From archived bulletins to cleaned observations and rates, and checks of the store against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.functions import parse_count, strip_space
from gurney.functions.text import normalise_status
from gurney.operators import cleaning, extract, reshape, rollups
from gurney.plans.observations import TYPED_RECORDS_SQL, observations, totals
from gurney.plans.pages import bulletin_records
from gurney.plans.rates import weekly_wide
from gurney.session import cut_lineage, scratch_path
from gurney.sources import store
from gurney.sources.tables import read_table


def archived_observations(records: DataFrame) -> DataFrame:
    """One typed row per hospital and report day from bulletin records, subtotals removed.

    Of several records, that of the latest fetched page wins, and of one page
    the last.
    """
    typed = records.select(
        strip_space("hospital").alias("hospital"), F.col("report_date").alias("date"), "page_id", "record_no",
        *[parse_count(c).alias(c) for c in cleaning.COUNTS],
        *[normalise_status(c).alias(c) for c in ("total_status", "delayed_status")],
    )
    rest = [*cleaning.COUNTS, "total_status", "delayed_status"]
    best = F.max(F.struct("page_id", "record_no", *rest)).alias("best")
    return cleaning.drop_subtotals(typed).groupBy("hospital", "date").agg(best).select("hospital", "date", *[f"best.{c}" for c in rest])


def bulletins_to_weekly_rates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The whole run: archived pages to weekly rates per 10,000 persons and region.

    Written below ``path``: ``daily`` and ``weekly`` rates, each ``long`` and ``wide``,
    ``rejects`` (pages without records, with the reason) and ``unmapped`` (hospitals
    without a current region, which no rate includes).
    """
    path = path or scratch_path(spark, "bulletin-rates")
    records, rejects = bulletin_records(spark, data_dir)
    store.write_next(rejects, f"{path}/rejects")
    obs = cleaning.assign_region(archived_observations(records).select("hospital", "date", "total"), read_table(spark, data_dir, "site_regions"))
    obs = cut_lineage(obs)
    unmapped = obs.where("region IS NULL").groupBy("hospital").agg(F.count("*").alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    store.write_next(unmapped, f"{path}/unmapped")
    daily = cut_lineage(rollups.daily_rollup(obs, read_table(spark, data_dir, "catchment_population")))
    store.write_next(daily, f"{path}/daily/long")
    store.write_next(reshape.to_wide(daily, "date", "region", "value"), f"{path}/daily/wide")
    weekly = cut_lineage(rollups.weekly_rollup(daily).select("region", "week_end", "value", "n_days"))
    store.write_next(weekly, f"{path}/weekly/long")
    store.write_next(weekly_wide(weekly), f"{path}/weekly/wide")
    return weekly


def archive_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-days that only the archive or only the store has, or whose counts differ.

    Only days with an archived record are compared. A NULL count equals only
    another NULL.
    """
    records, _ = bulletin_records(spark, data_dir)
    archived = cut_lineage(archived_observations(records).select("hospital", "date", *cleaning.COUNTS))
    days = archived.select("date").distinct()
    stored = observations(spark, data_dir).select("hospital", "date", *cleaning.COUNTS).join(days, "date", "left_semi")
    sides = [side.select("hospital", "date", F.struct(*cleaning.COUNTS).alias(name)) for side, name in ((archived, "archived"), (stored, "stored"))]
    both = sides[0].join(sides[1], ["hospital", "date"], "full")
    different = sum((F.when(F.col(f"archived.{c}").eqNullSafe(F.col(f"stored.{c}")), 0).otherwise(1) for c in cleaning.COUNTS), F.lit(0))
    finding = F.when(F.col("stored").isNull(), "not stored").when(F.col("archived").isNull(), "not archived").when(different > 0, "differs")
    found = both.select(
        "hospital", "date", finding.alias("finding"), F.when(finding == "differs", different).cast("int").alias("n_different"),
        F.col("archived.total").alias("archived_total"), F.col("stored.total").alias("stored_total"),
    )
    return found.where(F.col("finding").isNotNull())


def printed_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each printed regional or national total beside the sum of that day's hospitals."""
    typed = cleaning.type_records(read_table(spark, data_dir, "trolley_counts")).where(F.col("hospital").endswith(" Total"))
    printed = cleaning.latest_per_key(typed.select("hospital", "date", "total", "scraped_at"))
    per_region = cut_lineage(totals(spark, data_dir).groupBy("date", "region").agg(F.sum("total").alias("computed"), F.count("total").alias("n")))
    national = per_region.groupBy("date").agg(F.sum("computed").alias("computed"), F.sum("n").alias("n")).withColumn("name", F.lit("National Total"))
    regional = per_region.select("date", "computed", "n", F.concat("region", F.lit(" Total")).alias("name")).where("name <> 'National Total'")
    sums = regional.unionByName(national)
    return printed.withColumnRenamed("hospital", "name").join(sums, ["name", "date"], "left").select(
        "name", "date", F.col("total").alias("printed"), "computed", (F.col("total") - F.col("computed")).alias("difference"),
        F.coalesce("n", F.lit(0)).alias("n_hospitals"),
    )


#: Columns of a grid with one row per hospital, and of the cells after a hospital's name where one row lists many.
SPANNED_COLUMNS = {"region": 0, "hospital": 1, "ed": 3, "ward": 4, "total": 5, "delayed": 7}
WIDE_OFFSETS = {"ed": 2, "ward": 3, "total": 4, "delayed": 8}
HEADER_ROWS = 2


def _spanned(grid: DataFrame) -> DataFrame:
    """A row per grid row of pages whose top left place reads 'Region'."""
    at = {name: F.max(F.when(F.col("col_no") == c, F.col("text"))).alias(name) for name, c in SPANNED_COLUMNS.items()}
    rows = grid.where(F.col("row_no") >= HEADER_ROWS).groupBy("page_id", "row_no").agg(*at.values())
    return rows.where(F.col("hospital") != "").select("page_id", F.col("row_no").alias("place"), *at)


def _wide(cells: DataFrame) -> DataFrame:
    """A row per hospital label; the last 'Area' label before it names its region."""
    page = Window.partitionBy("page_id").orderBy("cell_no")
    row = Window.partitionBy("page_id", "row_no").orderBy("cell_no")
    text, label = F.col("text"), extract.is_name_cell()
    area = label & text.startswith("Area ")
    after = {name: F.lead("text", n).over(row).alias(name) for name, n in WIDE_OFFSETS.items()}
    rows = cells.where(F.col("row_no") >= HEADER_ROWS).select(
        "page_id", F.col("cell_no").alias("place"), text.alias("hospital"), (label & ~area).alias("named"),
        F.last(F.when(area, F.substr(text, F.lit(len("Area ") + 1))), ignorenulls=True).over(page).alias("region"),
        *after.values(), F.lead("cell_no", max(WIDE_OFFSETS.values())).over(row).alias("end"),
    )
    return rows.where("named AND end IS NOT NULL").select("page_id", "place", "region", "hospital", *after)


def early_observations(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """Observations of the bulletins' two early layouts: one row per page and hospital, from its first mention."""
    mains = extract.main_tables(pages, elements)
    main = cut_lineage(extract.main_table_cells(elements, mains))
    grid = cut_lineage(extract.span_grid(main))
    spanned = grid.where("text = 'Region'").join(grid.groupBy("page_id").agg(F.min("row_no").alias("row_no"), F.lit(0).alias("col_no")), ["page_id", "row_no", "col_no"]).select("page_id")
    spanned = cut_lineage(spanned)
    found = _spanned(grid.join(spanned, "page_id", "left_semi")).unionByName(_wide(extract.cells(main).join(spanned, "page_id", "left_anti")))
    counts = list(WIDE_OFFSETS)
    first = found.groupBy("page_id", "hospital").agg(F.min_by(F.struct("region", *counts), "place").alias("row"))
    return first.join(pages.select("page_id", "report_date"), "page_id").select(
        "page_id", "report_date", "row.region", "hospital", *[parse_count(F.col(f"row.{c}")).alias(c) for c in counts]
    )


def early_bulletin_observations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Backfill of the years before the current layout.

    Written below ``path``: the ``observations``, and as ``rejects`` the pages that yield none.
    """
    path = path or scratch_path(spark, "early-bulletins")
    pages = read_table(spark, data_dir, "early_bulletins")
    found = early_observations(pages, cut_lineage(extract.page_elements(pages)))
    written = spark.read.schema(found.schema).parquet(store.write_next(found, f"{path}/observations"))
    store.write_next(pages.select("page_id", "report_date").join(written, "page_id", "left_anti"), f"{path}/rejects")
    return written


PRINTED_TOTAL_AUDIT_SQL = f"""WITH {TYPED_RECORDS_SQL},
printed AS (SELECT hospital AS name, date, total FROM typed WHERE hospital LIKE '% Total'
            QUALIFY row_number() OVER (PARTITION BY hospital, date ORDER BY scraped_at DESC, total DESC NULLS LAST) = 1)
SELECT p.name, p.date, p.total AS printed, sum(c.total)::BIGINT AS computed, p.total - sum(c.total)::BIGINT AS difference,
       count(c.total) AS n_hospitals
FROM printed p LEFT JOIN clean c ON c.date = p.date AND (p.name = 'National Total' OR c.region || ' Total' = p.name)
GROUP BY p.name, p.date, p.total"""
