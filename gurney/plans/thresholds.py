"""Jobs that infer hospitals' status-colour thresholds from observed totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.operators import cleaning, thresholds
from gurney.plans.observations import TYPED_RECORDS_SQL
from gurney.sources.tables import read_table

THRESHOLD_COLUMNS = [
    "hospital", "green_min", "green_max", "green_count", "amber_min", "amber_max", "amber_count",
    "red_min", "red_max", "red_count", "amber_threshold", "red_threshold",
]


def thresholds_from_observations(obs: DataFrame) -> DataFrame:
    """Colour ranges and inferred amber and red thresholds per hospital."""
    ranges = thresholds.status_ranges(obs, "hospital", "total", "total_status")
    return thresholds.infer_thresholds(ranges).select(*THRESHOLD_COLUMNS)


def hospital_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's amber and red thresholds inferred from observed totals and colours."""
    raw = read_table(spark, data_dir, "trolley_counts")
    return thresholds_from_observations(cleaning.resolved_statuses(raw))


def coloured_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a status colour, typed and resolved per hospital-day, subtotals kept."""
    raw = read_table(spark, data_dir, "trolley_counts").where(F.col("total_color").isNotNull())
    return cleaning.resolved_statuses(raw, keep_subtotals=True).where(
        F.col("total_status").isNotNull() & F.col("total").isNotNull()
    )


def colour_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring totals of a hospital, in total order, whose colours differ."""
    obs = coloured_observations(spark, data_dir).select(
        "hospital", F.col("total").cast("double").alias("value"), F.col("total_status").alias("status"), "date"
    )
    return thresholds.status_transitions(obs, "hospital", "value", "status", "date")


def exact_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour changes between totals exactly one apart, summary rows left out."""
    trans = colour_transitions(spark, data_dir).where(~F.col("hospital").endswith(" Total"))
    return thresholds.exact_boundaries(trans)


def threshold_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hospitals share each inferred amber and each red threshold."""
    return thresholds.threshold_counts(hospital_thresholds(spark, data_dir))


# --- Portable SQL statements of the same results ---

_RANGES = ",\n".join(
    f"min(total) FILTER (WHERE total_status = '{c}')::DOUBLE AS {c}_min, "
    f"max(total) FILTER (WHERE total_status = '{c}')::DOUBLE AS {c}_max, "
    f"count(*) FILTER (WHERE total_status = '{c}') AS {c}_count"
    for c in thresholds.COLOURS
)

THRESHOLDS_SQL = f"""{TYPED_RECORDS_SQL},
ranges AS (SELECT hospital, {_RANGES} FROM clean WHERE total IS NOT NULL GROUP BY hospital),
thresholds AS (
  SELECT *,
    CASE WHEN amber_min IS NULL THEN NULL WHEN green_max IS NOT NULL THEN least(green_max + 1, amber_min)
         ELSE amber_min END AS amber_threshold,
    CASE WHEN red_min IS NULL THEN NULL WHEN amber_max IS NOT NULL THEN least(amber_max + 1, red_min)
         ELSE red_min END AS red_threshold
  FROM ranges)"""

HOSPITAL_THRESHOLDS_SQL = f"WITH {THRESHOLDS_SQL} SELECT * FROM thresholds"

THRESHOLD_DISTRIBUTION_SQL = f"""WITH {THRESHOLDS_SQL}
SELECT threshold_type, threshold, count(*) AS n_hospitals FROM (
  SELECT 'amber' AS threshold_type, amber_threshold AS threshold FROM thresholds
  UNION ALL SELECT 'red', red_threshold FROM thresholds) WHERE threshold IS NOT NULL GROUP BY ALL"""

_COLOURED = (
    TYPED_RECORDS_SQL.replace("FROM trolley_counts\n", "FROM trolley_counts WHERE total_color IS NOT NULL\n")
    .replace("  WHERE try_strptime", "  AND try_strptime")
    .replace("FROM typed WHERE NOT hospital LIKE '% Total')", "FROM typed)")
)

TRANSITIONS_SQL = f"""{_COLOURED},
obs AS (SELECT hospital, total::DOUBLE AS value, total_status AS status, date FROM latest
        WHERE total_status IS NOT NULL AND total IS NOT NULL),
paired AS (
  SELECT hospital, value, status, date,
    lag(value) OVER w AS pv, lag(status) OVER w AS ps, lag(date) OVER w AS pd
  FROM obs WINDOW w AS (PARTITION BY hospital ORDER BY value, date, status)),
transitions AS (
  SELECT hospital, pv AS from_value, ps AS from_status, value AS to_value, status AS to_status,
         value - pv AS difference, pd AS from_date, date AS to_date
  FROM paired WHERE ps IS NOT NULL AND ps <> status)"""

COLOUR_TRANSITIONS_SQL = f"WITH {TRANSITIONS_SQL} SELECT * FROM transitions"

EXACT_BOUNDARIES_SQL = f"""WITH {TRANSITIONS_SQL}
SELECT hospital, from_date, from_status || '→' || to_status AS boundary_type,
       from_value::BIGINT AS below_threshold, to_value::BIGINT AS at_threshold, true AS proven
FROM transitions WHERE difference = 1 AND NOT hospital LIKE '% Total'"""


def threshold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred thresholds beside the exactly proven boundaries of each hospital.

    ``exact_amber`` and ``exact_red`` are the totals at which a green→amber or
    amber→red change was seen between totals one apart; a threshold is
    consistent when every such boundary equals it (NULL when either side is
    missing). ``n_reversed`` counts exact changes to a lower colour, which a
    clean feed never shows.
    """
    th = hospital_thresholds(spark, data_dir)
    ex = exact_boundaries(spark, data_dir)
    kind = F.col("boundary_type")
    at = F.col("at_threshold").cast("double")
    per = ex.groupBy("hospital").agg(
        F.min(F.when(kind == "green→amber", at)).alias("exact_amber"),
        F.max(F.when(kind == "green→amber", at)).alias("_amber_hi"),
        F.min(F.when(kind == "amber→red", at)).alias("exact_red"),
        F.max(F.when(kind == "amber→red", at)).alias("_red_hi"),
        F.count(F.lit(1)).alias("n_exact"),
        F.count_if(kind.isin("amber→green", "red→amber", "red→green")).alias("n_reversed"),
    )
    joined = th.join(per, "hospital", "left")

    def consistent(threshold: str, low: str, high: str):
        both = F.col(threshold).isNotNull() & F.col(low).isNotNull()
        return F.when(both, (F.col(low) == F.col(high)) & (F.col(threshold) == F.col(low)))

    return joined.select(
        "hospital",
        "amber_threshold", "exact_amber", consistent("amber_threshold", "exact_amber", "_amber_hi").alias("amber_consistent"),
        "red_threshold", "exact_red", consistent("red_threshold", "exact_red", "_red_hi").alias("red_consistent"),
        F.coalesce("n_exact", F.lit(0)).cast("bigint").alias("n_exact"),
        F.coalesce("n_reversed", F.lit(0)).cast("bigint").alias("n_reversed"),
    )

THRESHOLD_CHECKS_SQL = f"""
WITH th AS ({HOSPITAL_THRESHOLDS_SQL}),
ex AS ({EXACT_BOUNDARIES_SQL}),
per AS (
  SELECT hospital,
         min(at_threshold::DOUBLE) FILTER (WHERE boundary_type = 'green→amber') AS exact_amber,
         max(at_threshold::DOUBLE) FILTER (WHERE boundary_type = 'green→amber') AS amber_hi,
         min(at_threshold::DOUBLE) FILTER (WHERE boundary_type = 'amber→red') AS exact_red,
         max(at_threshold::DOUBLE) FILTER (WHERE boundary_type = 'amber→red') AS red_hi,
         count(*) AS n_exact,
         count(*) FILTER (WHERE boundary_type IN ('amber→green', 'red→amber', 'red→green')) AS n_reversed
  FROM ex GROUP BY hospital)
SELECT th.hospital, th.amber_threshold, per.exact_amber,
       CASE WHEN th.amber_threshold IS NOT NULL AND per.exact_amber IS NOT NULL
            THEN per.exact_amber = per.amber_hi AND th.amber_threshold = per.exact_amber END AS amber_consistent,
       th.red_threshold, per.exact_red,
       CASE WHEN th.red_threshold IS NOT NULL AND per.exact_red IS NOT NULL
            THEN per.exact_red = per.red_hi AND th.red_threshold = per.exact_red END AS red_consistent,
       coalesce(per.n_exact, 0) AS n_exact, coalesce(per.n_reversed, 0) AS n_reversed
FROM th LEFT JOIN per USING (hospital)"""
