"""Regional per-capita rates: daily and weekly roll-ups, panels, profiles and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.functions import region_label, round_half_even
from gurney.operators import cleaning, reshape, rollups
from gurney.plans.observations import TYPED_RECORDS_SQL, totals
from gurney.session import cut_lineage, small
from gurney.sources.tables import read_table


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trolley rate per 10,000 persons per region (the long daily panel)."""
    obs = totals(spark, data_dir)
    pop = read_table(spark, data_dir, "catchment_population")
    return rollups.daily_rollup(obs, pop)


def weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rate per 10,000 persons per region, weeks ending Sunday, with days summed."""
    return rollups.weekly_rollup(daily_rates(spark, data_dir)).select("region", "week_end", "value", "n_days")


def weekly_rates_dated_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rates using the region each hospital belonged to on each day."""
    raw = read_table(spark, data_dir, "trolley_counts")
    sites = read_table(spark, data_dir, "site_regions")
    pop = read_table(spark, data_dir, "catchment_population")
    typed = cleaning.drop_subtotals(cleaning.type_records(raw)).select("hospital", "date", "total", "scraped_at")
    resolved = cleaning.latest_per_key(typed)
    dated = cleaning.assign_region_at(resolved, sites)
    daily = rollups.daily_rollup(dated, pop)
    return rollups.weekly_rollup(daily).select("region", "week_end", "value", "n_days")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily rate per region and weekday (Monday 0)."""
    return rollups.weekday_profile(daily_rates(spark, data_dir))


def daily_complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seen date for every seen region, NULL where a region reported nothing."""
    # One row per region-day, read by three branches: materialised once.
    daily = cut_lineage(daily_rates(spark, data_dir))
    return reshape.complete_panel(daily, "region", "date").select("region", "date", "value")


def model_input_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete region-by-week panel with a 1-based week index and completeness flag."""
    # One row per region-week, read by three branches: materialised once.
    return reshape.weekly_panel(cut_lineage(weekly_rates(spark, data_dir)))


def weekly_wide(weekly: DataFrame) -> DataFrame:
    """Region by week table: one DOUBLE column per week-ending date (ISO text names)."""
    return reshape.to_wide(weekly, "region", "week_end", "value", fmt=lambda c: F.date_format(c, "yyyy-MM-dd"))


def weekly_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rates as a region-by-week table, ready to write as a headed file."""
    # Read for the column names and for the values.
    return weekly_wide(cut_lineage(weekly_rates(spark, data_dir)))


def weekly_panel_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the wide export back to long form, keeping empty cells."""
    wide = weekly_wide(cut_lineage(weekly_rates(spark, data_dir)))
    long = reshape.to_long(wide, ["region"], "week", "value")
    return long.select("region", F.to_date("week").alias("week_end"), "value")


def dashboard_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly rate per region with map name, label anchor and display label."""
    weekly = weekly_rates(spark, data_dir)
    maps = read_table(spark, data_dir, "map_regions")
    means = weekly.groupBy("region").agg(round_half_even(F.avg("value"), 2).alias("mean_rate"))
    anchored = maps.where(F.col("label_lat").isNotNull() & F.col("label_lon").isNotNull())
    joined = means.join(small(anchored), "region", "inner")
    label = region_label("region", "mean_rate", 1, dashboard=True)
    return joined.select("region", "map_name", "label_lat", "label_lon", "mean_rate", label.alias("label"))


def regional_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's year: mean daily rate, worst week, and the change from the year before.

    The change compares the days (month and day) for which the region has a rate
    in both years, so a half year is held against the same half.
    """
    # One row per region-day, read by three branches: materialised once.
    daily = cut_lineage(daily_rates(spark, data_dir))
    weekly = rollups.weekly_rollup(daily).where("value IS NOT NULL")
    days = daily.where("value IS NOT NULL").withColumn("year", F.year("date"))
    years = days.groupBy("region", "year").agg(F.count("*").alias("n_days"), F.avg("value").alias("mean_daily_rate"))
    ending = weekly.withColumn("year", F.year("week_end"))
    most = F.max("value").over(Window.partitionBy("region", "year"))
    # Weeks that differ by no more than rounding are equal; the earliest of them counts.
    peaks = ending.withColumn("most", most).where(F.col("value") >= F.col("most") - F.abs("most") * 1e-12)
    peaks = peaks.groupBy("region", "year").agg(F.min(F.struct("week_end", "value")).alias("peak"))
    leap_day = (F.month("date") == 2) & (F.dayofmonth("date") == 29)
    before = days.where(~leap_day).select("region", F.add_months("date", 12).alias("date"), F.col("value").alias("last_value"))
    change = days.where(~leap_day).join(before, ["region", "date"]).groupBy("region", "year").agg(
        F.try_divide(F.sum("value"), F.sum("last_value")).alias("ratio_to_last_year")
    )
    return years.join(peaks, ["region", "year"], "left").join(change, ["region", "year"], "left").select(
        "region", "year", "n_days", "mean_daily_rate", F.col("peak.week_end").alias("peak_week_end"),
        F.col("peak.value").alias("peak_weekly_rate"), "ratio_to_last_year",
    )


# --- Portable SQL statements of the same results ---

RATES_SQL = f"""{TYPED_RECORDS_SQL},
pop AS (SELECT region, arg_max(population, row_no) AS population FROM catchment_population GROUP BY region),
daily AS (
  SELECT s.region, s.date, CASE WHEN p.population <> 0 THEN s.total_sum * 10000.0 / p.population END AS value
  FROM (SELECT region, date, coalesce(sum(total), 0) AS total_sum FROM clean WHERE region IS NOT NULL
        GROUP BY region, date) s LEFT JOIN pop p ON p.region = s.region
),
weekly AS (
  SELECT region, CAST(date + INTERVAL ((7 - isodow(date)) % 7) DAY AS DATE) AS week_end,
         sum(value) AS value, count(*) AS n_days
  FROM daily GROUP BY ALL
)"""

DAILY_REGIONAL_RATES_SQL = f"WITH {RATES_SQL} SELECT region, date, value FROM daily"

WEEKLY_REGIONAL_RATES_SQL = f"WITH {RATES_SQL} SELECT region, week_end, value, n_days FROM weekly"

WEEKDAY_PROFILE_SQL = f"""WITH {RATES_SQL}
SELECT region, CAST(isodow(date) - 1 AS INTEGER) AS weekday, avg(value) AS mean_value, count(*) AS n_days
FROM daily GROUP BY ALL"""

DAILY_COMPLETE_PANEL_SQL = f"""WITH {RATES_SQL}
SELECT r.region, d.date, daily.value
FROM (SELECT DISTINCT region FROM daily) r CROSS JOIN (SELECT DISTINCT date FROM daily) d
LEFT JOIN daily ON daily.region = r.region AND daily.date = d.date"""

MODEL_INPUT_PANEL_SQL = f"""WITH {RATES_SQL},
span AS (SELECT min(week_end) AS lo, max(week_end) AS hi FROM weekly),
grid AS (SELECT r.region, CAST(g.w AS DATE) AS week_end, span.lo
         FROM (SELECT DISTINCT region FROM weekly) r, span,
              generate_series(span.lo, span.hi, INTERVAL 7 DAY) g(w))
SELECT grid.region, CAST((grid.week_end - grid.lo) / 7 + 1 AS INTEGER) AS t, grid.week_end, weekly.value,
       count(weekly.value) OVER (PARTITION BY grid.region) = count(*) OVER (PARTITION BY grid.region) AS complete
FROM grid LEFT JOIN weekly ON weekly.region = grid.region AND weekly.week_end = grid.week_end"""

WEEKLY_RATES_DATED_MAP_SQL = f"""{TYPED_RECORDS_SQL.replace('clean AS', 'clean_current AS')},
sites AS (SELECT DISTINCT ON (site, valid_from) site, region, valid_from, valid_to FROM site_regions
          WHERE site IS NOT NULL AND valid_from IS NOT NULL),
dated AS (SELECT l.*, s.region FROM latest l JOIN sites s ON s.site = l.hospital AND s.valid_from <= l.date
          AND (s.valid_to IS NULL OR l.date < s.valid_to)),
pop AS (SELECT region, arg_max(population, row_no) AS population FROM catchment_population GROUP BY region),
daily AS (
  SELECT s.region, s.date, CASE WHEN p.population <> 0 THEN s.total_sum * 10000.0 / p.population END AS value
  FROM (SELECT region, date, coalesce(sum(total), 0) AS total_sum FROM dated GROUP BY region, date) s
  LEFT JOIN pop p ON p.region = s.region
)
SELECT region, CAST(date + INTERVAL ((7 - isodow(date)) % 7) DAY AS DATE) AS week_end,
       sum(value) AS value, count(*) AS n_days
FROM daily GROUP BY ALL"""
WEEKLY_RATES_DATED_MAP_SQL = "WITH " + WEEKLY_RATES_DATED_MAP_SQL

DASHBOARD_REGION_LABELS_SQL = f"""WITH {RATES_SQL},
m AS (SELECT region, round_even(avg(value), 2) AS mean_rate FROM weekly GROUP BY region)
SELECT m.region, map_name, label_lat, label_lon, mean_rate,
       replace(m.region, ' and ', ' & ') || ': ' || printf('%.1f', round_even(mean_rate, 1)) AS label
FROM m JOIN map_regions mr ON mr.region = m.region
WHERE label_lat IS NOT NULL AND label_lon IS NOT NULL"""

WEEKLY_PANEL_UNPIVOT_SQL = f"""WITH {RATES_SQL}
SELECT r.region, w.week_end, weekly.value
FROM (SELECT DISTINCT region FROM weekly) r CROSS JOIN (SELECT DISTINCT week_end FROM weekly) w
LEFT JOIN weekly ON weekly.region = r.region AND weekly.week_end = w.week_end"""

REGIONAL_YEAR_REVIEW_SQL = f"""WITH {RATES_SQL},
days AS (SELECT region, date, value, year(date) AS year FROM daily WHERE value IS NOT NULL),
peaks AS (SELECT region, year(week_end) AS year, week_end, value FROM weekly WHERE value IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY region, year(week_end) ORDER BY round(value, 9) DESC, week_end) = 1),
ratios AS (SELECT d.region, d.year, CASE WHEN sum(p.value) <> 0 THEN sum(d.value) / sum(p.value) END AS ratio
           FROM days d JOIN days p ON p.region = d.region AND p.year = d.year - 1 AND month(p.date) = month(d.date) AND day(p.date) = day(d.date)
           GROUP BY ALL)
SELECT d.region, d.year::INTEGER AS year, count(*) AS n_days, avg(d.value) AS mean_daily_rate, any_value(k.week_end) AS peak_week_end,
       any_value(k.value) AS peak_weekly_rate, any_value(r.ratio) AS ratio_to_last_year
FROM days d LEFT JOIN peaks k USING (region, year) LEFT JOIN ratios r USING (region, year) GROUP BY d.region, d.year"""
