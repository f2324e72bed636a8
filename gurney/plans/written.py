"""Jobs that write their tables and return the rows written.

Every run adds a version beside the earlier ones (``sources.store.write_next``),
so a rerun repeats no rows and readers never see half a table. Without a path,
the tables go to a new folder of the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.operators import reshape
from gurney.plans import model, observations, posterior, rates, thresholds
from gurney.session import cut_lineage, scratch_path
from gurney.sources import store


def _written(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    target = store.write_next(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(df.columns)


def clean_observations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The cleaned observations, in one folder per report year."""
    obs = observations.clean_observations(spark, data_dir).withColumn("year", F.year("date"))
    return _written(obs, path or scratch_path(spark, "observations"), ["year"]).drop("year")


def daily_rates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Daily rates per region: ``long`` as returned, and ``wide`` with a column per region."""
    path = path or scratch_path(spark, "daily-rates")
    long = _written(rates.daily_rates(spark, data_dir), f"{path}/long")
    store.write_next(reshape.to_wide(long, "date", "region", "value"), f"{path}/wide")
    return long


def weekly_rates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Weekly rates per region: ``long`` as returned, and ``wide`` with a column per week."""
    path = path or scratch_path(spark, "weekly-rates")
    long = _written(rates.weekly_rates(spark, data_dir), f"{path}/long")
    store.write_next(rates.weekly_wide(long), f"{path}/wide")
    return long


def hospital_thresholds(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each hospital's inferred colour thresholds."""
    return _written(thresholds.hospital_thresholds(spark, data_dir), path or scratch_path(spark, "thresholds"))


def exact_boundaries(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Boundaries between colours that observed totals prove exactly."""
    return _written(thresholds.exact_boundaries(spark, data_dir), path or scratch_path(spark, "boundaries"))


def posterior_summary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Summary of every node of every run."""
    return _written(posterior.posterior_summary(spark, data_dir), path or scratch_path(spark, "posterior-summary"))


def parameter_tables(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One table per parameter family."""
    return _written(posterior.parameter_tables(spark, data_dir), path or scratch_path(spark, "parameters"), ["parameter"])


def credible_bands(spark: SparkSession, data_dir: str, path: str | None = None, run_id: int | None = None) -> DataFrame:
    """Bands in long form (``long``), and a table of weeks by regions for each statistic."""
    path = path or scratch_path(spark, "bands")
    long = _written(posterior.credible_bands(spark, data_dir, run_id), f"{path}/long")
    for statistic in ("mean", "q025", "q975"):
        wide = long.groupBy("target", "t").pivot("region").agg(F.first(statistic))
        store.write_next(wide, f"{path}/{statistic}", ["target"])
    return long


def seasonal_ar1_fit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Summary of the fitted seasonal model: one table per parameter family, and the regions ``left_out`` for gaps."""
    path = path or scratch_path(spark, "seasonal-fit")
    panel = cut_lineage(rates.model_input_panel(spark, data_dir))
    store.write_next(model.gap_regions(panel), f"{path}/left_out")
    return _written(model.seasonal_ar1_fit(spark, data_dir, panel=panel), f"{path}/parameters", ["parameter"])
