"""Status colours by hospital and day, published or implied, and spells of red days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gurney.operators import cleaning, thresholds as colours
from gurney.plans.thresholds import THRESHOLDS_SQL, thresholds_from_observations
from gurney.session import cut_lineage
from gurney.sources.tables import read_table


def hospital_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital-day's colour: the published one, else the one its total has under the hospital's thresholds."""
    # Read for the thresholds and for the days themselves.
    obs = cut_lineage(cleaning.resolved_statuses(read_table(spark, data_dir, "trolley_counts")))
    cuts = thresholds_from_observations(obs).select("hospital", "amber_threshold", "red_threshold")
    total = F.col("total")
    published = F.when(F.col("total_status").isin(*colours.COLOURS), F.col("total_status"))
    known = total.isNotNull() & F.col("amber_threshold").isNotNull() & F.col("red_threshold").isNotNull()
    implied = F.when(known, F.when(total >= F.col("red_threshold"), "red").when(total >= F.col("amber_threshold"), "amber").otherwise("green"))
    return obs.join(cuts, "hospital", "left").select(
        "hospital", "date", "total", F.coalesce(published, implied).alias("status"),
        F.when(published.isNotNull(), "reported").when(implied.isNotNull(), "inferred").alias("origin"),
    )


def red_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest runs of consecutive red days per hospital, with their length and peak."""
    red = hospital_day_status(spark, data_dir).where("status = 'red'")
    # A hospital has one row per report day. Within a run, the date moves on with the row number.
    number = F.row_number().over(Window.partitionBy("hospital").orderBy("date"))
    return red.withColumn("run", F.date_sub("date", number)).groupBy("hospital", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_days"),
        F.count_if(F.col("origin") == "reported").alias("n_reported"), F.max("total").alias("peak_total"),
    ).drop("run")


STATUSES_SQL = f"""{THRESHOLDS_SQL},
statuses AS (
  SELECT hospital, date, total,
    CASE WHEN total_status IN ('green', 'amber', 'red') THEN total_status
         WHEN total IS NULL OR amber_threshold IS NULL OR red_threshold IS NULL THEN NULL
         WHEN total >= red_threshold THEN 'red' WHEN total >= amber_threshold THEN 'amber' ELSE 'green' END AS status,
    CASE WHEN total_status IN ('green', 'amber', 'red') THEN 'reported'
         WHEN total IS NOT NULL AND amber_threshold IS NOT NULL AND red_threshold IS NOT NULL THEN 'inferred' END AS origin
  FROM clean LEFT JOIN thresholds USING (hospital))"""

HOSPITAL_DAY_STATUS_SQL = f"WITH {STATUSES_SQL} SELECT * FROM statuses"

RED_SPELLS_SQL = f"""WITH {STATUSES_SQL},
marked AS (SELECT *, date - lag(date) OVER w IS DISTINCT FROM 1 AS starts FROM statuses WHERE status = 'red'
           WINDOW w AS (PARTITION BY hospital ORDER BY date)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY hospital ORDER BY date) AS spell FROM marked)
SELECT hospital, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       count(*) FILTER (WHERE origin = 'reported') AS n_reported, max(total) AS peak_total
FROM numbered GROUP BY hospital, spell"""
