"""Jobs over the cleaned observation table: cleaning, audits and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.functions import parse_day, strip_space, weekday_index
from gurney.operators import cleaning, rollups
from gurney.session import dealt, small
from gurney.sources.tables import read_table


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "trolley_counts")
    regions = read_table(spark, data_dir, "site_regions")
    return cleaning.clean_observations(raw, regions)


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital, day, current region and total of the cleaned table (a narrower scan)."""
    raw = read_table(spark, data_dir, "trolley_counts")
    regions = read_table(spark, data_dir, "site_regions")
    return cleaning.clean_totals(raw, regions)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, deduplicated row per hospital and report day with its current region."""
    return observations(spark, data_dir)


def trolley_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-days whose ED and ward counts do not add up to the reported total."""
    obs = observations(spark, data_dir)
    return cleaning.total_mismatches(obs).select("hospital", "date", "ed", "ward", "total", "calculated", "difference")


def negative_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-days with any negative count (kept by the cleaning, but reported)."""
    obs = observations(spark, data_dir)
    return cleaning.negative_rows(obs).select(
        "hospital", "date", "region", *cleaning.COUNTS, "n_negative"
    )


def store_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, hospitals and report days of the raw store."""
    raw = read_table(spark, data_dir, "trolley_counts")
    keyed = raw.select(strip_space("hospital").alias("h"), parse_day("report_date").alias("d"))
    counts = keyed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("h").alias("n_hospitals"),
        F.count_distinct("d").alias("n_report_dates"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    distinct_rows = dealt(raw).distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return counts.crossJoin(distinct_rows).select(
        "n_rows", "n_distinct_rows", "n_hospitals", "n_report_dates", "first_date", "last_date"
    )


def name_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trimmed name, whether it is a summary row, and whether it is mapped."""
    raw = read_table(spark, data_dir, "trolley_counts")
    sites = read_table(spark, data_dir, "site_regions").select(F.col("site").alias("hospital")).distinct()
    names = (
        raw.select(strip_space("hospital").alias("hospital"))
        .where(F.col("hospital") != "")
        .groupBy("hospital")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    mapped = names.join(small(sites.withColumn("mapped", F.lit(True))), "hospital", "left")
    return mapped.select(
        "hospital",
        "n_rows",
        F.lower("hospital").contains("total").alias("is_summary"),
        F.coalesce("mapped", F.lit(False)).alias("mapped"),
    )


def unmapped_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals with no current region, whose rows regional roll-ups lose."""
    obs = totals(spark, data_dir)
    return (
        obs.where(F.col("region").isNull())
        .groupBy("hospital")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("total").alias("n_with_total"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def lowest_total_sites(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hospitals with the smallest all-time totals (a top-k report)."""
    sums = rollups.entity_totals(totals(spark, data_dir))
    top = sums.orderBy(F.col("total_sum").asc(), F.col("hospital").asc()).limit(k)
    # The ranked frame holds at most k rows, so one window partition is fine.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("total_sum").asc(), F.col("hospital").asc())
    return top.select("hospital", "total_sum", F.row_number().over(w).cast("int").alias("rank"))


def missing_total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital, report days without a total, largest first."""
    return rollups.missing_counts(totals(spark, data_dir)).orderBy(
        F.col("n_missing").desc(), F.col("hospital")
    )


def hospital_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hospital daily totals with region, weekday and an activity flag."""
    obs = totals(spark, data_dir)
    # One row per hospital-day: a hospital's window is bounded by the calendar.
    active = F.coalesce(F.sum("total").over(Window.partitionBy("hospital")), F.lit(0)) > 1
    return obs.select(
        "hospital", "date", "region", "total", weekday_index("date").alias("weekday"), active.alias("active")
    )


def status_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital and status colour: days, days with a total, and the total's range."""
    obs = cleaning.resolved_statuses(read_table(spark, data_dir, "trolley_counts"))
    return (
        obs.where(F.col("total_status").isNotNull())
        .groupBy("hospital", F.col("total_status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count("total").alias("n_with_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )


def population_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated regions in the population table, the figure used, and sites per region."""
    pop = read_table(spark, data_dir, "catchment_population")
    sites = read_table(spark, data_dir, "site_regions")
    pop_stats = pop.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_population_rows"),
        F.max_by("population", "row_no").alias("population"),
        F.count_distinct("population").alias("n_distinct_figures"),
    )
    site_stats = (
        sites.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count_distinct(F.when(F.col("valid_to").isNull(), F.col("site"))).alias("n_sites"))
    )
    out = pop_stats.join(site_stats, "region", "full")
    return out.select(
        "region",
        F.coalesce("n_population_rows", F.lit(0)).cast("bigint").alias("n_population_rows"),
        "population",
        F.coalesce("n_distinct_figures", F.lit(0)).cast("bigint").alias("n_distinct_figures"),
        F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
    )


# --- Portable SQL statements of the same results (views named after the tables) ---

_STRIP = "regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"


def _strip(c: str) -> str:
    return _STRIP.format(c=c)


def _count(c: str) -> str:
    d = f"try_cast({_strip(c)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) AND abs({d}) < 9e18 AND {d} = round({d}) THEN CAST({d} AS BIGINT) END"


TYPED_RECORDS_SQL = f"""
typed AS (
  SELECT {_strip('hospital')} AS hospital,
         CAST(try_strptime(report_date, '%d/%m/%Y') AS DATE) AS date,
         {_count('ed_trolleys')} AS ed, {_count('ward_trolleys')} AS ward,
         {_count('total_trolleys')} AS total,
         lower({_strip('total_color')}) AS total_status,
         {_count('surge')} AS surge, {_count('delayed')} AS delayed,
         lower({_strip('delayed_color')}) AS delayed_status,
         {_count('gt_24hrs')} AS over_24h, {_count('gt_75_24hrs')} AS over_24h_75plus,
         scraped_at
  FROM trolley_counts
  WHERE try_strptime(report_date, '%d/%m/%Y') IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital, date ORDER BY scraped_at DESC,
      total DESC NULLS LAST, ed DESC NULLS LAST, ward DESC NULLS LAST, total_status DESC NULLS LAST,
      surge DESC NULLS LAST, delayed DESC NULLS LAST, delayed_status DESC NULLS LAST,
      over_24h DESC NULLS LAST, over_24h_75plus DESC NULLS LAST) AS rn
    FROM typed WHERE NOT hospital LIKE '% Total')
  WHERE rn = 1
),
cur AS (
  SELECT site, arg_max(region, valid_from) AS region FROM site_regions
  WHERE valid_to IS NULL AND site IS NOT NULL GROUP BY site
),
clean AS (
  SELECT l.hospital, l.date, c.region, l.ed, l.ward, l.total, l.total_status, l.surge, l.delayed,
         l.delayed_status, l.over_24h, l.over_24h_75plus, l.scraped_at
  FROM latest l LEFT JOIN cur c ON c.site = l.hospital
)"""

CLEAN_OBSERVATIONS_SQL = f"WITH {TYPED_RECORDS_SQL} SELECT * FROM clean"

TROLLEY_TOTALS_AUDIT_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT hospital, date, ed, ward, total, ed + ward AS calculated, total - (ed + ward) AS difference
FROM clean WHERE ed IS NOT NULL AND ward IS NOT NULL AND total IS NOT NULL AND ed + ward <> total"""

NEGATIVE_COUNT_AUDIT_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT * FROM (
  SELECT hospital, date, region, ed, ward, total, surge, delayed, over_24h, over_24h_75plus,
    CAST((coalesce(ed < 0, false)::INT + coalesce(ward < 0, false)::INT + coalesce(total < 0, false)::INT
     + coalesce(surge < 0, false)::INT + coalesce(delayed < 0, false)::INT
     + coalesce(over_24h < 0, false)::INT + coalesce(over_24h_75plus < 0, false)::INT) AS INTEGER) AS n_negative
  FROM clean) WHERE n_negative > 0"""

UNMAPPED_SITES_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT hospital, count(*) AS n_rows, count(total) AS n_with_total, min(date) AS first_date, max(date) AS last_date
FROM clean WHERE region IS NULL GROUP BY hospital"""

LOWEST_TOTAL_SITES_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT hospital, total_sum, CAST(row_number() OVER (ORDER BY total_sum, hospital) AS INTEGER) AS rank FROM (
  SELECT hospital, CAST(coalesce(sum(total), 0) AS BIGINT) AS total_sum FROM clean GROUP BY hospital)
ORDER BY total_sum, hospital LIMIT 20"""

MISSING_TOTAL_COUNTS_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT hospital, count(*) FILTER (WHERE total IS NULL) AS n_missing, count(*) AS n_rows
FROM clean GROUP BY hospital HAVING count(*) FILTER (WHERE total IS NULL) > 0"""

HOSPITAL_DAILY_TOTALS_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT hospital, date, region, total, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       coalesce(sum(total) OVER (PARTITION BY hospital), 0) > 1 AS active
FROM clean"""

STATUS_COVERAGE_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT hospital, total_status AS status, count(*) AS n_days, count(total) AS n_with_total,
       min(total) AS min_total, max(total) AS max_total
FROM clean WHERE total_status IS NOT NULL GROUP BY hospital, total_status"""

STORE_KEY_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM trolley_counts) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trolley_counts)) AS n_distinct_rows,
       count(DISTINCT {_strip('hospital')}) AS n_hospitals,
       count(DISTINCT CAST(try_strptime(report_date, '%d/%m/%Y') AS DATE)) AS n_report_dates,
       min(CAST(try_strptime(report_date, '%d/%m/%Y') AS DATE)) AS first_date,
       max(CAST(try_strptime(report_date, '%d/%m/%Y') AS DATE)) AS last_date
FROM trolley_counts"""

NAME_INVENTORY_SQL = f"""
SELECT h AS hospital, count(*) AS n_rows, contains(lower(h), 'total') AS is_summary,
       h IN (SELECT site FROM site_regions WHERE site IS NOT NULL) AS mapped
FROM (SELECT {_strip('hospital')} AS h FROM trolley_counts) WHERE h <> '' GROUP BY h"""

POPULATION_LOOKUP_AUDIT_SQL = """
WITH p AS (SELECT region, count(*) AS n_population_rows, arg_max(population, row_no) AS population,
                  count(DISTINCT population) AS n_distinct_figures FROM catchment_population GROUP BY region),
s AS (SELECT region, count(DISTINCT site) FILTER (WHERE valid_to IS NULL) AS n_sites
      FROM site_regions WHERE region IS NOT NULL GROUP BY region)
SELECT coalesce(p.region, s.region) AS region, coalesce(n_population_rows, 0) AS n_population_rows,
       population, coalesce(n_distinct_figures, 0) AS n_distinct_figures, coalesce(n_sites, 0) AS n_sites
FROM p FULL JOIN s ON p.region = s.region"""
