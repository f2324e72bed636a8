"""Population lookup, per-capita rates and daily and weekly regional roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gurney.functions import week_ending_sunday, weekday_index
from gurney.session import small


def population_lookup(population: DataFrame, key: str = "region", order: str = "row_no") -> DataFrame:
    """One figure per region: the row with the largest ``order`` wins a repeat."""
    return population.groupBy(key).agg(F.max_by("population", order).alias("population"))


def daily_rollup(obs: DataFrame, population: DataFrame, value: str = "total", per: float = 10000.0) -> DataFrame:
    """Daily rate per ``per`` persons for each region and date.

    Counts are summed exactly first and divided once, which equals summing
    per-hospital rates and does not depend on partitioning. A region-date with
    rows but no count gives 0; a region with no population gives NULL.
    """
    sums = (
        obs.where(F.col("region").isNotNull())
        .groupBy("region", "date")
        .agg(F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    )
    pops = population_lookup(population)
    return (
        sums.join(small(pops, bound_by=population), "region", "left")
        .select("region", "date", (F.try_divide(F.col("_sum") * F.lit(per), F.col("population"))).alias("value"))
    )


def weekly_rollup(daily: DataFrame, by=("region",), date: str = "date", value: str = "value") -> DataFrame:
    """Sum of daily values per week ending Sunday, with the number of days summed."""
    return (
        daily.groupBy(*by, week_ending_sunday(date).alias("week_end"))
        .agg(F.sum(value).alias("value"), F.count(F.lit(1)).alias("n_days"))
    )


def weekday_profile(daily: DataFrame, by=("region",), date: str = "date", value: str = "value") -> DataFrame:
    """Mean daily value per series and weekday (Monday 0)."""
    return (
        daily.groupBy(*by, weekday_index(date).alias("weekday"))
        .agg(F.avg(value).alias("mean_value"), F.count(F.lit(1)).alias("n_days"))
    )


def entity_totals(obs: DataFrame, by: str = "hospital", value: str = "total") -> DataFrame:
    """All-time sum per entity; all missing gives 0."""
    return obs.groupBy(by).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total_sum"))


def missing_counts(obs: DataFrame, by: str = "hospital", value: str = "total") -> DataFrame:
    """Missing values per entity, with its row count; complete entities are absent."""
    return (
        obs.groupBy(by)
        .agg(F.count_if(F.col(value).isNull()).alias("n_missing"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_missing") > 0)
    )
