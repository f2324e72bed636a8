"""Fit the seasonal AR(1) model to weekly regional rates and produce posterior draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.operators import posterior, seasonal_ar1
from gurney.plans.posterior import region_index
from gurney.plans.rates import MODEL_INPUT_PANEL_SQL, model_input_panel

CHAINS = 4
DRAWS_PER_CHAIN = 5000
SEED = 20240201


def model_series(panel: DataFrame) -> DataFrame:
    """Weekly rates of the regions whose panel has no gap, as (series, t, value)."""
    return panel.where(F.col("complete")).select(F.col("region").alias("series"), "t", "value")


def regions_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions the model leaves out because their weekly panel has gaps."""
    return gap_regions(model_input_panel(spark, data_dir))


def gap_regions(panel: DataFrame) -> DataFrame:
    """Regions of a panel that lack weeks, and how many."""
    return panel.groupBy("region").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing_weeks"), F.bool_and("complete").alias("complete")
    ).where(~F.col("complete")).select("region", "n_missing_weeks")


def posterior_draw_table(spark: SparkSession, data_dir: str, chains: int = CHAINS,
                         draws_per_chain: int = DRAWS_PER_CHAIN, seed: int = SEED, panel: DataFrame | None = None) -> DataFrame:
    """Joint posterior draws in the sampler's long layout: (run_id, chain, iteration, node, value).

    Nodes are ``alpha[i]``, ``beta[i]``, ``gamma[i]``, ``tau[i]`` with i the
    region's number in the population table, and the shared ``phi``.
    """
    index = region_index(spark, data_dir).select(F.col("region").alias("series"), "idx")
    panel = panel if panel is not None else model_input_panel(spark, data_dir)
    draws = seasonal_ar1.fit_panel(model_series(panel), index, chains, draws_per_chain, seed)
    return draws.select(F.lit(0).cast("bigint").alias("run_id"), "chain", "iteration", "node", "value")


def seasonal_ar1_fit(spark: SparkSession, data_dir: str, chains: int = CHAINS,
                     draws_per_chain: int = DRAWS_PER_CHAIN, seed: int = SEED, panel: DataFrame | None = None) -> DataFrame:
    """Posterior mean and 95% interval of alpha, beta, gamma, tau per region and of the shared phi."""
    draws = posterior_draw_table(spark, data_dir, chains, draws_per_chain, seed, panel)
    # Each node has chains × draws_per_chain values: a bounded group.
    summ = posterior.summarize(draws, by=("node",), probs={"q025": 0.025, "q975": 0.975})
    parsed = summ.select("node", *posterior.parse_node("node"), "mean", "q025", "q975")
    names = region_index(spark, data_dir)
    out = parsed.join(F.broadcast(names), "idx", "left")
    return out.select("parameter", F.when(F.col("parameter") != "phi", F.col("region")).alias("region"), "mean", "q025", "q975")


MODEL_GAP_REGIONS_SQL = (
    MODEL_INPUT_PANEL_SQL.replace("WITH ", "WITH panel AS (WITH ", 1)
    + ")\nSELECT region, count(*) FILTER (WHERE value IS NULL) AS n_missing_weeks FROM panel\n"
    "GROUP BY region HAVING count(*) FILTER (WHERE value IS NULL) > 0 OR NOT bool_and(complete)"
)
