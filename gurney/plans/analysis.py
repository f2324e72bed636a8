"""Exploratory jobs: autocorrelation, spectra and kernel densities of trolley rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.operators import density, timeseries
from gurney.plans.observations import TYPED_RECORDS_SQL, totals
from gurney.plans.rates import RATES_SQL, daily_rates, model_input_panel


def weekly_autocorrelation(spark: SparkSession, data_dir: str, nlags: int = 24) -> DataFrame:
    """ACF and PACF of each complete region's weekly rate, lags 0..24, with 95% bands."""
    panel = model_input_panel(spark, data_dir).where(F.col("complete"))
    return timeseries.autocorrelation(panel, "region", "t", "value", nlags)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regional rates of regions with a row on every day of their span."""
    return timeseries.complete_daily_series(daily_rates(spark, data_dir), "region", "date")


def daily_autocorrelation(spark: SparkSession, data_dir: str, nlags: int = 60) -> DataFrame:
    """ACF and PACF of each region's daily rate, lags 0..60, with 95% bands."""
    return timeseries.autocorrelation(daily_series(spark, data_dir), "region", "date", "value", nlags)


def daily_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral density of each region's daily rate (cycles per day and period in days)."""
    series = timeseries.varying_series(daily_series(spark, data_dir), "region", "value")
    return timeseries.periodogram(series, "region", "date", "value")


def site_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of daily totals of each active hospital on 1,000 points."""
    obs = totals(spark, data_dir).where(F.col("total").isNotNull())
    # One row per hospital-day: a hospital's window is bounded by the calendar.
    vals = obs.select("hospital", "total", F.sum("total").over(Window.partitionBy("hospital")).alias("_s"))
    return density.kde(vals.where(F.col("_s") > 1).select("hospital", "total"), "hospital", "total", 1000, pad="range")


def regional_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly normalised densities of weekly regional rates on 200 points per region."""
    from gurney.plans.rates import weekly_rates

    return density.kde(weekly_rates(spark, data_dir), "region", "value", 200, pad="bw3", common_norm=True)


# --- Portable SQL statements of the same results ---

SITE_DENSITY_SQL = f"""WITH {TYPED_RECORDS_SQL},
vals AS (SELECT hospital, total::DOUBLE AS v FROM clean WHERE total IS NOT NULL
         AND hospital IN (SELECT hospital FROM clean GROUP BY hospital HAVING sum(total) > 1)),
stats AS (SELECT hospital, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals
          GROUP BY hospital HAVING count(DISTINCT v) >= 2),
grid AS (SELECT hospital, n, s * pow(n, -0.2) AS bw, p AS point,
                lo - (hi - lo) / 2 + p * (2 * (hi - lo)) / 999 AS x
         FROM stats, range(1000) r(p))
SELECT g.hospital, g.point::INTEGER AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.bw) ^ 2)) / sqrt(2 * pi()) / (g.n * g.bw) AS density
FROM grid g JOIN vals v USING (hospital) GROUP BY g.hospital, g.point, g.x, g.n, g.bw"""

REGIONAL_DENSITY_SQL = f"""WITH {RATES_SQL},
vals AS (SELECT region, value AS v FROM weekly WHERE value IS NOT NULL),
total AS (SELECT count(*) AS N FROM vals),
stats AS (SELECT region, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS bw, min(v) AS lo, max(v) AS hi
          FROM vals GROUP BY region HAVING count(DISTINCT v) >= 2),
grid AS (SELECT region, n, bw, p AS point,
                (lo - 3 * bw) + p * ((hi + 3 * bw) - (lo - 3 * bw)) / 199 AS x
         FROM stats, range(200) r(p))
SELECT g.region, g.point::INTEGER AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.bw) ^ 2)) / sqrt(2 * pi()) / (g.n * g.bw) * g.n / (SELECT N FROM total)
         AS density
FROM grid g JOIN vals v USING (region) GROUP BY g.region, g.point, g.x, g.n, g.bw"""

DAILY_PERIODOGRAM_SQL = f"""WITH {RATES_SQL},
ok AS (SELECT region FROM daily GROUP BY region
       HAVING count(*) = date_diff('day', min(date), max(date)) + 1 AND min(value) < max(value)
          AND count(value) = count(*)),
s AS (SELECT region, value - avg(value) OVER (PARTITION BY region) AS d,
             row_number() OVER (PARTITION BY region ORDER BY date) - 1 AS t,
             count(*) OVER (PARTITION BY region) AS n
      FROM daily WHERE region IN (SELECT region FROM ok)),
ks AS (SELECT region, n, unnest(range(1, n // 2 + 1)) AS k FROM (SELECT DISTINCT region, n FROM s)),
x AS (SELECT ks.region, ks.n, ks.k,
             sum(s.d * cos(2 * pi() * ks.k * s.t / ks.n)) AS re, sum(s.d * sin(2 * pi() * ks.k * s.t / ks.n)) AS im
      FROM ks JOIN s USING (region) GROUP BY ALL)
SELECT region, k::INTEGER AS k, k / n AS frequency, n / k AS period,
       CASE WHEN 2 * k = n THEN 1 ELSE 2 END * (re * re + im * im) / n AS density
FROM x"""
